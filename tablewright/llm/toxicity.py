"""Toxicity scores learnt by weak supervision.

Many simple voters look at every text: lexicons, some written down here and some
found in labelled texts, and patterns such as an insult next to "you". A
generative model of their votes tells how accurate each voter is and which of
them vote alike. Its posterior labels texts that nobody labelled, and on
these labels a linear classifier over words and votes is trained, which gives the scores.

Only bounded data reaches the driver: counts of the 2**16 possible vote patterns
over all texts, a few words that mark toxic texts, and the hashed words of a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import text_blocks
from tablewright.plans.graph import ensure_checkpoint_dir

# Plain insults and threats in English, German, French and Spanish, by what they attack.
LEXICONS = {
    "intellect": "idiot idiots stupid moron morons dumb imbecile fool idiotin dumm dummkopf trottel débile crétin imbécile estúpido tonto",
    "worth": "worthless loser losers pathetic useless failure wertlos versager nul minable raté inútil perdedor patético",
    "disgust": "disgusting scum trash filth vermin garbage abschaum dreck widerlich ordure dégoûtant racaille basura asqueroso escoria",
    "ridicule": "clown clowns joke laughable ridiculous witzfigur lächerlich bouffon ridicule payaso ridículo",
    "threat": "kill die hurt destroy umbringen verrecke crève tuer muérete matar",
}
ADDRESSED = frozenset("you your you're u ur du dich dein ihr tu toi vous te tú usted".encode().split())
MINED_GROUPS, MINED_WORDS = 6, 600
VOTERS = len(LEXICONS) + MINED_GROUPS + 5  # a vote pattern has one bit each
LEAST_TEXTS, LEAST_LIFT = 4, 10  # a marking word's toxic texts, and how much commoner it is there than elsewhere
SAMPLE_PER_LABEL = 4000  # labelled texts searched for words, and texts the classifier learns from, of either label
FEATURES = 1 << 18
BLOCK_BYTES = 2 << 20

# Digits, letters and everything beyond ASCII stay, A-Z in lower case; the rest separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_LOOKALIKES = dict(zip(b"013457@$!", b"oieastasi", strict=True))
_UNDISGUISED = bytes(_LOOKALIKES.get(b, _WORD_BYTES[b]) for b in range(256))
_FILLERS = b"*._-"


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Voters:
    """Lexicon and pattern voters; every voter marks a text as toxic or stays silent."""

    lexicons: tuple[frozenset[bytes], ...]

    @cached_property
    def known(self) -> frozenset[bytes]:
        return frozenset().union(*self.lexicons)

    def votes(self, text: bytes, words: list[bytes], distinct: set[bytes]) -> int:
        """The votes on one text, as bits."""
        known, found = self.known, self.known & distinct
        pattern = sum(1 << i for i, lexicon in enumerate(self.lexicons) if not found.isdisjoint(lexicon))
        near_address = False
        if found and not ADDRESSED.isdisjoint(distinct):
            near_address = any(w in found and not ADDRESSED.isdisjoint(words[max(0, i - 3) : i + 4]) for i, w in enumerate(words))
        disguised = not (known - found).isdisjoint(text.translate(_UNDISGUISED, _FILLERS).split())
        for i, vote in enumerate((len(found) > 1, len(found) > 2, near_address, disguised, b"!!" in text), VOTERS - 5):
            pattern |= vote << i
        return pattern


def _bits(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(VOTERS)) & 1


def _dependence_tree(joint: np.ndarray) -> list[int]:
    """For each voter an earlier one that its vote depends on most, given the label; -1 for the first voter.

    ``joint[c, i, a, j, b]`` is the probability of label c with votes a and b of voters i and j.
    """
    apart = joint.sum(axis=4, keepdims=True) * joint.sum(axis=2, keepdims=True) / joint.sum(axis=(2, 4), keepdims=True)
    information = (joint * np.log(joint / apart)).sum(axis=(0, 2, 4))
    parents, nearest, closeness = [-1] * VOTERS, np.zeros(VOTERS, int), information[0].copy()
    waiting = set(range(1, VOTERS))
    while waiting:
        new = max(waiting, key=closeness.__getitem__)
        waiting.discard(new)
        parents[new] = int(nearest[new])
        closer = information[new] > closeness
        nearest, closeness = np.where(closer, new, nearest), np.maximum(information[new], closeness)
    return parents


def label_posteriors(patterns: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray, turns: int = 30) -> np.ndarray:
    """Probability that a text with each vote pattern is toxic, from a generative model fitted by expectation maximisation.

    ``unlabelled`` counts the texts per pattern, and ``labelled`` has two columns, for label 0 and 1. Given the label,
    votes follow a tree: each voter depends on the one it agrees with most beyond what the
    label explains, so voters that repeat each other don't count twice. Labelled texts keep their
    label and weigh at least as much as all others together.
    """
    votes = _bits(patterns)
    states = np.stack([1 - votes, votes], axis=2).astype(float)  # pattern, voter, silent or not
    weight = unlabelled * min(1.0, labelled.sum() / max(unlabelled.sum(), 1) or 1.0)
    toxic = np.where(patterns > 0, 0.9, 0.02)  # where to start from
    for _ in range(turns):
        classes = np.stack([weight * (1 - toxic), weight * toxic]) + labelled.T
        joint = np.einsum("cp,pia,pjb->ciajb", classes, states, states, optimize=True) + 0.1
        joint /= joint.sum(axis=(0, 2, 4), keepdims=True)
        likelihood = np.log(joint[:, 0, :, 0, :].sum(axis=(1, 2)))[:, None]
        for i, parent in enumerate(_dependence_tree(joint)):
            if parent < 0:
                alone = joint[:, i, :, 1, :].sum(axis=2)
                likelihood = likelihood + np.log(alone / alone.sum(axis=1, keepdims=True))[:, votes[:, i]]
            else:
                pair = joint[:, i, :, parent, :]
                likelihood = likelihood + np.log(pair / pair.sum(axis=1, keepdims=True))[:, votes[:, i], votes[:, parent]]
        toxic = 1 / (1 + np.exp(np.clip(likelihood[0] - likelihood[1], -500, 500)))
    return toxic


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over votes and hashed words."""

    voters: Voters
    vote_weights: np.ndarray
    word_weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Likelihood from 0 to 1 that the text is toxic."""
        words = _words(text)
        distinct = set(words)
        votes = _bits(np.array([self.voters.votes(text, words, distinct)]))[0]
        slots = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % FEATURES
        total = self.bias + votes @ self.vote_weights + self.word_weights[slots].sum() / max(1, len(slots)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _train(votes: np.ndarray, words: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, turns: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of a logistic regression on soft labels, by gradient steps of adapted length."""
    sizes = np.array([len(w) for w in words])
    slots, rows = np.concatenate(words), np.repeat(np.arange(len(words)), sizes)
    value = (1 / np.sqrt(np.maximum(sizes, 1)))[rows]
    weight = weight / weight.sum()
    parameters = np.zeros(VOTERS + FEATURES + 1)
    steps = np.full(len(parameters), 1e-8)
    for _ in range(turns):
        total = votes @ parameters[:VOTERS] + np.bincount(rows, parameters[VOTERS:-1][slots] * value, len(words)) + parameters[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(total, -500, 500))) - toxic)
        gradient = np.concatenate([error @ votes, np.bincount(slots, error[rows] * value, FEATURES), [error.sum()]])
        gradient[:-1] += 1e-4 * parameters[:-1]
        steps += gradient**2
        parameters -= 0.3 * gradient / np.sqrt(steps)
    return parameters[:VOTERS], parameters[VOTERS:-1].astype(np.float32), float(parameters[-1])


def _sampled(docs: DataFrame, chosen: DataFrame, id_column: str) -> DataFrame:
    """One text for each of the chosen ids, of which there are at most 2 * SAMPLE_PER_LABEL."""
    return docs.select(id_column, "text").join(F.broadcast(chosen), id_column).where(F.col("text").isNotNull())


def _marking_words(docs: DataFrame, known: DataFrame, id_column: str) -> list[bytes]:
    """Words that many toxic texts of a labelled sample hold and hardly any other, the commonest first."""
    samples = [known.where(F.col("label") == value).orderBy(F.xxhash64(id_column), id_column).limit(SAMPLE_PER_LABEL) for value in (0, 1)]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text", BLOCK_BYTES):
            words = [_words(t) for t in texts]
            # Copies and near copies mostly share the three neighbouring words with the smallest checksum.
            kinds = [min(crc32(b" ".join(w[i : i + 3])) for i in range(max(1, len(w) - 2))) for w in words]
            columns = [block.column("label"), pa.array(kinds, pa.int64()), pa.array([list(set(w)) for w in words], pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "kind", "words"])

    texts = _sampled(docs, samples[0].unionByName(samples[1]), id_column).select("label", "text")
    words = texts.mapInArrow(listed, "label int, kind long, words array<binary>").dropDuplicates(["label", "kind"]).persist()
    counts = {r["label"]: r["count"] for r in words.groupBy("label").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    marking = (
        words.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
        .where((F.col("toxic") >= max(LEAST_TEXTS, 0.01 * toxic)) & (F.col("toxic") * (clean + 1) > LEAST_LIFT * (F.col("clean") + 1) * toxic))
        .orderBy(F.desc("toxic"), "clean", "word")
        .limit(MINED_WORDS)
        .collect()
    )
    words.unpersist()
    return [bytes(r["word"]) for r in marking]


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """Model from all texts and the 0/1 ``label`` of some of them.

    Rows of ``labels`` without an id or a label are ignored, and an id labelled both ways counts as 0. The votes are
    counted over every row of ``docs``. The classifier learns from at most SAMPLE_PER_LABEL texts on
    either side, chosen by a hash of their ids. Without labels the voters' lexicons alone decide.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(id_column).agg(F.min(label).cast("int").alias("label"))
    mined = _marking_words(docs, known, id_column)
    fixed = [frozenset(words.encode().split()) for words in LEXICONS.values()]
    groups = [frozenset(mined[i::MINED_GROUPS]) for i in range(MINED_GROUPS)]
    voters = Voters((*fixed, *groups))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text", BLOCK_BYTES):
            patterns = [voters.votes(t, w, set(w)) for t, w in ((t, _words(t)) for t in texts)]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(patterns, pa.int32())], [id_column, "pattern"])

    rows = docs.select(F.col(id_column).alias("id"), "text")
    votes = rows.mapInArrow(voted, T.StructType([T.StructField(id_column, rows.schema["id"].dataType)]).add("pattern", "integer")).checkpoint()
    counted = votes.join(known, id_column, "left").groupBy("pattern").agg(
        F.count_if(F.col("label").isNull()).alias("unlabelled"), *(F.count_if(F.col("label") == v).alias(f"label{v}") for v in (0, 1))
    )
    counts = np.array([tuple(r) for r in counted.collect()], np.int64).reshape(-1, 4)
    toxic = label_posteriors(counts[:, 0], counts[:, 1], counts[:, 2:])

    # Texts for the classifier come from either side of the posterior and are weighted back to their true numbers.
    posterior = {int(p): (float(t), int(t >= 0.5)) for p, t in zip(counts[:, 0], toxic, strict=True)}
    likely = [p for p, (_, side) in posterior.items() if side]
    side = F.col("pattern").isin(likely).cast("int")
    sides = [votes.where((side == v) & F.col(id_column).isNotNull()).orderBy(F.xxhash64(id_column), id_column).limit(SAMPLE_PER_LABEL) for v in (0, 1)]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text", BLOCK_BYTES):
            packed = []
            for text in texts:
                used = np.zeros(FEATURES, np.uint8)
                used[[crc32(w) % FEATURES for w in set(_words(text))]] = 1
                packed.append(compress(np.packbits(used).tobytes(), 1))
            yield pa.RecordBatch.from_arrays([block.column("pattern"), pa.array(packed, pa.binary())], ["pattern", "words"])

    chosen = sides[0].unionByName(sides[1]).dropDuplicates([id_column])
    sample = _sampled(docs, chosen, id_column).select("pattern", "text").mapInArrow(hashed, "pattern int, words binary").collect()
    if not sample:
        return ToxicityModel(voters, np.zeros(VOTERS), np.zeros(FEATURES, np.float32), 0.0)
    patterns = np.array([r["pattern"] for r in sample])
    words = [np.flatnonzero(np.unpackbits(np.frombuffer(decompress(r["words"]), np.uint8))) for r in sample]
    soft, of_side = np.array([posterior[p] for p in patterns.tolist()]).T
    totals = [counts[(toxic >= 0.5) == v, 1:].sum() for v in (False, True)]
    weight = np.where(of_side == 1, totals[1] / max(1, (of_side == 1).sum()), totals[0] / max(1, (of_side == 0).sum()))
    return ToxicityModel(voters, *_train(_bits(patterns), words, soft, weight))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score``, the likelihood from 0 to 1 that a text is toxic, to every row.

    Only the text counts; a null text is scored like an empty one. An existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text", BLOCK_BYTES):
            scores = pa.array([shared.value.score(t) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([block.column("row"), scores], ["row", "score"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    result = rows.mapInArrow(scored, T.StructType([rows.schema["row"]]).add("score", "double"))
    return result.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "score"), "score")
