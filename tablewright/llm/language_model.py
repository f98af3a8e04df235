"""Byte-level language model by context-tree weighting.

Every byte is eight binary decisions. For each decision and each context of up
to CONTEXT_BYTES preceding bytes, Krichevsky-Trofimov counts estimate the next
bit; the tree of contexts mixes the estimates of all depths by how well each
depth explains the learning texts. The result is a proper probability of the
whole text, so its negative logarithm is a code length.

The counts cover every context of the corpus and grow with it, so no task holds
the model. Documents travel in packs of bounded size; a pack asks for each of
its distinct byte strings (contexts with next byte) once, the tree is built in
parts, and each part answers the packs. A part's strings share their two latest
context bytes, or more where such a context is too common for one task: a sample
of the texts shows which contexts to split by a further byte. Only the contexts
above the parts are gathered and sent to all. A word-count model with add-one
smoothing is computed in the same passes as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import mix, text_blocks, word_hashes
from tablewright.plans.graph import ensure_checkpoint_dir

CONTEXT_BYTES = 6
PACK_BYTES = 8 << 20
SLICE_ROWS = 256  # so that a row's number fits the byte beside a packed string
SLICE_BYTES = 512 << 10
END_WORD = np.uint64(0)  # stands for the end of a text among word hashes
STRINGS, WORDS = 0, 1
PART_CONTEXT = 2  # latest context bytes that a part's strings share at least
PART_BYTES = 16 << 20  # of text, whose strings a task can hold
SAMPLES = 4096  # of the strings of PART_BYTES
LEVEL_SHIFT = 56  # a node's number has the length of its context above the context
LOG_2 = np.log(2)
PRECISION = 10_000  # a byte's log10 probability travels as a multiple of 1 / PRECISION

_zstd = pa.Codec("zstd")


def _squeezed(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes; ascending ones as differences."""
    return _zstd.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), asbytes=True)


def _unsqueezed(data: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(_zstd.decompress(data, count * width, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


def _normalised(texts: list[bytes]) -> list[bytes]:
    """Lower-case words joined by single spaces and closed by a line end, which no word contains."""
    return [b" ".join(t.lower().split()) + b"\n" for t in texts]


def _strings(texts: list[bytes]) -> np.ndarray:
    """Per byte of up to SLICE_ROWS texts, its context (latest byte first), itself and the text's number in one integer."""
    margin = b"\n" * CONTEXT_BYTES
    data = np.frombuffer(margin + margin.join(texts), np.uint8).astype(np.uint64)
    size = len(data) - CONTEXT_BYTES
    packed = np.zeros(size, np.uint64)
    for back in [*range(1, CONTEXT_BYTES + 1), 0]:
        packed = packed << np.uint64(8) | data[CONTEXT_BYTES - back : CONTEXT_BYTES - back + size]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)
    starts = np.cumsum(lengths + CONTEXT_BYTES) - lengths - CONTEXT_BYTES
    at = np.arange(len(rows)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return packed[at] << np.uint64(8) | rows


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and each key's position among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    runs = _runs(ordered)
    position = np.empty(len(keys), np.int64)
    position[order] = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(keys))))
    return ordered[runs], position


def _sampled(texts: list[bytes], step: int, seed: int) -> np.ndarray:
    """Context (latest byte first) at a random byte out of every ``step``."""
    margin = b"\n" * CONTEXT_BYTES
    data = np.frombuffer(margin + margin.join(_normalised(texts)), np.uint8).astype(np.int64)
    at = np.arange(CONTEXT_BYTES, len(data), step)
    at += np.random.RandomState(seed % 2**32).randint(0, step, len(at))
    at = at[at < len(data)]
    return sum(data[at - back] << 8 * (CONTEXT_BYTES - back) for back in range(1, CONTEXT_BYTES + 1))


def _shared_bytes(strings: np.ndarray, common: list[np.ndarray]) -> np.ndarray:
    """How many latest context bytes the part of each of the ordered strings shares.

    ``common`` holds the ordered contexts to split, by length from PART_CONTEXT on.
    """
    shared = np.full(len(strings), PART_CONTEXT)
    for length, contexts in enumerate(common, PART_CONTEXT):
        shift = np.uint64(8 * (CONTEXT_BYTES + 1 - length))
        first = np.searchsorted(strings, contexts << shift)
        last = np.searchsorted(strings, contexts + np.uint64(1) << shift)
        for a, b in zip(first.tolist(), last.tolist(), strict=True):
            shared[a:b] = length + 1
    return shared


class _Pack:
    """Texts of one pack: its distinct strings and words with their counts in learning texts."""

    def __init__(self, texts: list[bytes], learn: np.ndarray) -> None:
        texts = _normalised(texts)
        learn = learn.astype(np.uint64)
        self.slices: list[tuple[int, np.ndarray]] = []  # first text, its and the following texts' strings
        hashes, word_rows, bounds, size = [], [], [0], 0
        for i, text in enumerate(texts):
            if i > bounds[-1] and (i - bounds[-1] == SLICE_ROWS or size + len(text) > SLICE_BYTES):
                bounds.append(i)
                size = 0
            size += len(text)
        for start, end in zip(bounds, [*bounds[1:], len(texts)], strict=True):
            self.slices.append((start, _strings(texts[start:end])))
            words, firsts = word_hashes(texts[start:end])
            hashes.append(words)
            word_rows.append(np.repeat(np.arange(start, end), np.diff(firsts)))
        row_byte = np.uint64(255)
        every = np.concatenate([s & ~row_byte | learn[start + (s & row_byte).astype(np.int64)] for start, s in self.slices])
        every.sort()
        strings = every >> np.uint64(8)
        runs = _runs(strings)
        self.strings = strings[runs]
        self.string_counts = np.add.reduceat(every & row_byte, runs).astype(np.int64)
        self.word_rows = np.concatenate([*word_rows, np.arange(len(texts))])
        self.word_keys = np.concatenate([*hashes, np.full(len(texts), END_WORD)])
        self.words, position = _distinct(self.word_keys)
        self.word_counts = np.bincount(position, learn[self.word_rows], len(self.words)).astype(np.int64)

    def parts(self, buckets: int, common: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Kind, bucket and positions of the keys that go there."""
        latest = mix(self.strings >> (8 * (CONTEXT_BYTES + 1 - _shared_bytes(self.strings, common))).astype(np.uint64))
        for kind, spread in ((STRINGS, latest), (WORDS, mix(self.words))):
            bucket = (spread % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            runs = _runs(bucket[order])
            for positions in np.split(order, runs[1:]):
                yield kind, int(bucket[positions[0]]), positions


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up to where it is exact to double precision's needs here."""
    rising = np.ones_like(x)
    for i in range(8):
        rising *= x + i
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(rising)


_SMALL = np.arange(1024.0)
_SMALL_HALF, _SMALL_WHOLE = _log_gamma(_SMALL + 0.5), _log_gamma(_SMALL + 1)


def _kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    total = zeros + ones
    small = np.minimum(total, len(_SMALL) - 1).astype(np.int64)
    result = _SMALL_HALF[np.minimum(zeros, small).astype(np.int64)] + _SMALL_HALF[np.minimum(ones, small).astype(np.int64)] - _SMALL_WHOLE[small]
    large = np.flatnonzero(total >= len(_SMALL))
    if len(large):
        a, b = zeros[large], ones[large]
        result[large] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1)
    return result - np.log(np.pi)


class _Levels:
    """Context tree from the deepest level up to contexts of ``shared`` bytes, for all strings of some such contexts, in order."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray, shared: int) -> None:
        # Per level: ordered strings, their counts, and where each string of the level below goes.
        self.levels = [(strings, counts.astype(float), np.arange(len(strings)))]
        for _ in range(CONTEXT_BYTES + 1 - shared):
            below, seen, _ = self.levels[-1]
            shorter, position = _distinct(below >> np.uint64(16) << np.uint64(8) | below & np.uint64(255))
            self.levels.append((shorter, np.bincount(position, seen, len(shorter)), position))

    def decisions(self) -> Iterator[tuple[np.ndarray, ...]]:
        """For each of a byte's eight bits: the strings' bits, mixed chances, whether learnt and places among the nodes above; then those nodes and their sums.

        Ordered strings are ordered by any leading part of their last byte too,
        so a node (a context and the byte's bits so far) is a run of strings.
        """
        for depth in range(8):
            element = np.arange(len(self.levels[0][0]))
            bit = self.levels[0][0] >> np.uint64(7 - depth) & np.uint64(1) == 1
            chance = learnt = weight = runs = None
            for level, (strings, seen, position) in enumerate(self.levels):
                part = strings >> np.uint64(8 - depth)
                starts = _runs(part)
                node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(part))))
                ones = np.bincount(node, seen * (strings >> np.uint64(7 - depth) & np.uint64(1)), len(starts))
                zeros = np.bincount(node, seen, len(starts)) - ones
                element = position[element]
                at = node[element]
                if level:
                    children = np.bincount(node[position[runs]], weight, len(starts))
                if level == len(self.levels) - 1:
                    # Context, then the bits so far behind a leading one.
                    so_far = (strings & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - depth)
                    names = (strings >> np.uint64(8) << np.uint64(8) | so_far).astype(np.int64)
                    yield bit, chance, learnt, at, names[starts], zeros, ones, children
                    break
                estimate = _kt_log(zeros, ones)
                here = (np.where(bit, ones[at], zeros[at]) + 0.5) / ((zeros + ones)[at] + 1)
                if level:
                    weight = np.logaddexp(estimate, children) - LOG_2
                    stop = np.exp(estimate - LOG_2 - weight)[at]
                    chance = np.where(learnt, stop * here + (1 - stop) * chance, here)
                else:
                    weight, chance = estimate, here
                learnt, runs = (zeros + ones)[at] > 0, starts


def _trees(strings: np.ndarray, counts: np.ndarray, common: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, _Levels]]:
    """Trees of a bucket's ordered strings: shared context bytes, positions of the strings, and levels."""
    shared = _shared_bytes(strings, common)
    for length in np.unique(shared).tolist():
        at = np.flatnonzero(shared == length)
        yield length, at, _Levels(strings[at], counts[at], length)


def _shorter(names: np.ndarray) -> np.ndarray:
    """Nodes without the oldest byte of their contexts."""
    return names >> 16 << 8 | names & 255


class _TopLevels:
    """Contexts above the parts, by length."""

    def __init__(self, nodes: np.ndarray, *sums: np.ndarray) -> None:
        """``sums`` are the zeros, ones and children's weights that the parts add to the nodes."""
        self.levels: list[tuple[np.ndarray, ...]] = []
        length = nodes >> LEVEL_SHIFT
        names, carried = np.zeros(0, np.int64), [np.zeros(0)] * 3
        for level in range(CONTEXT_BYTES - 1, -1, -1):
            own = length == level
            names, position = _distinct(np.concatenate([names, nodes[own] & (1 << LEVEL_SHIFT) - 1]))
            zeros, ones, children = (
                np.bincount(position, np.concatenate([a, b[own]]), len(names)) for a, b in zip(carried, sums, strict=True)
            )
            estimate = _kt_log(zeros, ones)
            weight = np.logaddexp(estimate, children) - LOG_2
            self.levels.insert(0, (names, zeros, ones, np.exp(estimate - LOG_2 - weight)))
            names, carried = _shorter(names), [zeros, ones, weight]

    def log10(self, level: int, bit: np.ndarray, chance: np.ndarray, learnt: np.ndarray, at: np.ndarray, names: np.ndarray) -> np.ndarray:
        """Log10 probability of each string's bit; ``at`` is its place among the nodes ``names`` of the level."""
        for known, zeros, ones, stop in self.levels[level::-1]:
            node = np.searchsorted(known, names)[at]
            total = zeros[node] + ones[node]
            here = (np.where(bit, ones[node], zeros[node]) + 0.5) / (total + 1)
            chance = np.where(learnt, stop[node] * here + (1 - stop[node]) * chance, here)
            learnt = total > 0
            names = _shorter(names)
        return np.log10(chance)


def _unpacked(rows: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows).read_next_batch()


def _pack_rows(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for rows, texts in text_blocks(batches, "text", PACK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows)
        columns = [[number], [sink.getvalue().to_pybytes()], [_sampled(texts, step, number)]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pack", "rows", "contexts"])
        number += 1


def _opened(rows: bytes) -> tuple[pa.RecordBatch, _Pack]:
    batch = _unpacked(rows)
    texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
    return batch, _Pack(texts, batch.column("learn").to_numpy(zero_copy_only=False).astype(bool))


def _common_contexts(packs: DataFrame, step: int, part_bytes: int) -> tuple[int, list[np.ndarray]]:
    """Bytes of text, and the ordered contexts by length that stand before more than a quarter of a part's bytes."""
    lengths = [0, *range(PART_CONTEXT, CONTEXT_BYTES)]
    prefixes = F.array(*(F.struct(F.lit(n).alias("length"), F.shiftright("context", 8 * (CONTEXT_BYTES - n)).alias("context")) for n in lengths))
    found = (
        packs.select(F.explode("contexts").alias("context"))
        .select(F.inline(prefixes))
        .groupBy("length", "context")
        .agg((F.count("*") * step).alias("bytes"))
        .where((F.col("length") == 0) | (F.col("bytes") > part_bytes // 4))
        .collect()  # at most four contexts of each length for every part
    )
    common = [np.array(sorted(r["context"] for r in found if r["length"] == n), np.uint64) for n in lengths[1:]]
    return sum(r["bytes"] for r in found if r["length"] == 0), common


def _ask(batches: Iterator[pa.RecordBatch], buckets: int, common: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, rows in zip(batch.column("pack").to_pylist(), batch.column("rows"), strict=True):
            _, pack = _opened(rows.as_py())
            asked = []
            for kind, bucket, at in pack.parts(buckets, common):
                keys, counts = (pack.strings, pack.string_counts) if kind == STRINGS else (pack.words, pack.word_counts)
                steps = np.diff(keys[at], prepend=np.uint64(0))
                asked.append((kind, bucket, number, len(at), _squeezed(steps), _squeezed(counts[at].astype(np.uint32))))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*asked, strict=True)],
                                             ["kind", "bucket", "pack", "size", "keys", "counts"])


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Kind, distinct keys with their counts over all packs, and each asked key's position among them."""
    sizes = table.column("size").to_pylist()
    keys = [np.cumsum(_unsqueezed(k.as_py(), n, np.uint64), dtype=np.uint64) for k, n in zip(table.column("keys"), sizes, strict=True)]
    counts = [_unsqueezed(c.as_py(), n, np.uint32) for c, n in zip(table.column("counts"), sizes, strict=True)]
    ordered, position = _distinct(np.concatenate(keys))
    return table.column("kind")[0].as_py(), ordered, np.bincount(position, np.concatenate(counts), len(ordered)), position


def _summary(table: pa.Table, common: list[np.ndarray]) -> pa.Table:
    """What a bucket adds to the top levels; for words, node -1 with the sum of counts and the number of words learnt."""
    kind, keys, counts, _ = _merged(table)
    if kind == WORDS:
        columns = [[-1], [float(counts.sum())], [float((counts > 0).sum())], [0.0]]
    else:
        sums = [(d[4] | shared - 1 << LEVEL_SHIFT, *d[5:]) for shared, _, tree in _trees(keys, counts, common) for d in tree.decisions()]
        columns = [np.concatenate(c) for c in zip(*sums, strict=True)]
    return pa.table([pa.array(c) for c in columns], ["node", "zeros", "ones", "children"])


def _answer(table: pa.Table, top: _TopLevels, common: list[np.ndarray]) -> pa.Table:
    kind, keys, counts, position = _merged(table)
    values = counts
    if kind == STRINGS:
        values = np.zeros(len(keys))
        for shared, at, tree in _trees(keys, counts, common):
            values[at] = PRECISION * sum(top.log10(shared - 1, *d[:5]) for d in tree.decisions())
    sizes = table.column("size").to_numpy()
    parts = np.split(np.rint(np.abs(values)).astype(np.uint32)[position], np.cumsum(sizes)[:-1])
    return pa.table([table.column(c) for c in ("kind", "bucket", "pack")] + [pa.array([_squeezed(p) for p in parts], pa.binary())],
                    ["kind", "bucket", "pack", "values"])


def _score(packs: pa.Table, answers: pa.Table, buckets: int, common: list[np.ndarray], tokens: float, distinct: float) -> pa.Table:
    batch, pack = _opened(packs.column("rows")[0].as_py())
    found = {(k, b): v for k, b, v in zip(*(answers.column(c).to_pylist() for c in ("kind", "bucket", "values")), strict=True)}
    chances, counts = np.zeros(len(pack.strings)), np.zeros(len(pack.words))
    for kind, bucket, at in pack.parts(buckets, common):
        target, unit = (chances, -PRECISION) if kind == STRINGS else (counts, 1)
        target[at] = _unsqueezed(found[kind, bucket], len(at), np.uint32) / unit
    rows = batch.num_rows
    score = np.zeros(rows)
    for start, packed in pack.slices:
        packed.sort()
        string = packed >> np.uint64(8)
        runs = _runs(string)
        each = np.repeat(chances[np.searchsorted(pack.strings, string[runs])], np.diff(np.append(runs, len(string))))
        sums = np.bincount((packed & np.uint64(255)).astype(np.int64), each)
        score[start : start + len(sums)] += sums
    seen = counts[np.searchsorted(pack.words, pack.word_keys)]
    base = np.bincount(pack.word_rows, np.log10((seen + 1) / (tokens + distinct + 1)), rows)
    known = np.bincount(pack.word_rows, seen > 0, rows).astype(np.int64)
    columns = [batch.column("row"), batch.column("text"), np.bincount(pack.word_rows, minlength=rows), known, np.full(rows, int(tokens)), base, score]
    return pa.table([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                    ["row", "text", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, learn_from: str, buckets: int = 128, part_bytes: int = PART_BYTES) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where the condition ``learn_from`` holds.

    Texts are lower-cased (A-Z) sequences of words and an end mark. Adds to all
    rows and columns of ``docs``: ``score`` of the context-tree model,
    ``base_score`` of the add-one word-count model, ``n_tokens`` (words and the
    end), ``n_known`` (tokens met in learning) and ``train_tokens``; columns of
    these names are replaced. A null text is an empty one: just the end. Without
    any learning rows every bit has probability one half. The model is
    divided into ``buckets``, or more if a bucket would get the strings of more
    than ``part_bytes`` of text, which must fit a task.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    others = [F.col(c) for c in docs.columns if c != "text"] or [F.lit(0).alias("none")]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(F.expr(learn_from), F.lit(False)).alias("learn"), F.col("text").cast("string").alias("text"))
    step = max(1, part_bytes // SAMPLES)
    packs = rows.mapInArrow(lambda batches: _pack_rows(batches, step), "pack long, rows binary, contexts array<long>").checkpoint()
    size, common = _common_contexts(packs, step, part_bytes)
    packs, buckets = packs.drop("contexts"), max(buckets, -(-size // part_bytes))
    asked = packs.mapInArrow(
        lambda batches: _ask(batches, buckets, common), "kind long, bucket long, pack long, size long, keys binary, counts binary"
    )  # asked for twice below: packing the answers' keys again costs less than storing them
    parts = asked.groupBy("kind", "bucket")
    nodes = (
        parts.applyInArrow(lambda table: _summary(table, common), "node long, zeros double, ones double, children double")
        .groupBy("node")
        .agg(F.sum("zeros"), F.sum("ones"), F.sum("children"))
        .toArrow()  # the contexts above the parts, and the word totals
    )
    node, *sums = (c.to_numpy() for c in nodes.columns)
    tokens, distinct = (float(c[node == -1].sum()) for c in sums[:2])
    top = docs.sparkSession.sparkContext.broadcast(_TopLevels(node[node >= 0], *(c[node >= 0] for c in sums)))
    answers = parts.applyInArrow(lambda table: _answer(table, top.value, common), "kind long, bucket long, pack long, values binary")
    added = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    schema = T.StructType([rows.schema["row"], rows.schema["text"]])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    scored = packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
        lambda own, answered: _score(own, answered, buckets, common, tokens, distinct), schema
    )
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return scored.select(*columns, *added)
