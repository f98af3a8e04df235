"""Fill-in-the-middle, importance sampling and toxicity against plain versions, on small invented rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm.blocks import text_blocks
from tablewright.llm.fill_middle import fill_in_middle, rearrange, restore
from tablewright.llm.importance_sampling import BUCKETS, rank_highest, sample_by_importance
from tablewright.llm.toxicity import VOTERS, fit_toxicity_model, label_posteriors, score_toxicity

# "row", "n", "score", "rank", "weight" and "pattern" clash with names that the operators use or add.
SCHEMA = "doc_id long, text string, row string, n int, score double, rank int, weight string, pattern int, label int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def rows_of(spark, texts):
    made = [(i, t, "r", 1, 0.5, 2, "w", 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(made, SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice(["the", "Of", "harbour,", "mill", "größe", "tide.", "lamp", "7", "É"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [sentence(rng, rng.randint(1, 80)) for _ in range(120)]
    return [*made, made[0], None, "", " \n", "a <P> sentinel", "<<P", "S>", "漢字" * 9, sentence(rng, 60_000)]


def test_blocks_hold_bounded_text_and_every_row():
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 5, None, "", "b" * 100, "cc", "dd", "ee"])], ["text"])
    blocks = list(text_blocks(iter([batch.slice(1), batch]), "text", max_bytes=10, max_rows=2))
    assert [t for _, texts in blocks for t in texts] == [(t or "").encode() for t in [*batch["text"].to_pylist()[1:], *batch["text"].to_pylist()]]
    assert all(rows.num_rows == len(t) <= 2 and (len(t) == 1 or sum(map(len, t)) <= 10) for rows, t in blocks)


def test_parts_change_places_and_come_back():
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice("ab<PSM>é漢") for _ in range(rng.randint(1, 12)))
        if re.search("<[PSM]>", text):
            continue
        a, b = sorted((rng.randint(0, len(text)), rng.randint(0, len(text))))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        expected = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "plain": text}
        for form, wanted in expected.items():
            output = rearrange(text.encode(), a, b - a, form)
            assert output.decode() == wanted
            assert restore(output, form).decode() == text


def test_fill_in_middle_cuts_by_id_and_keeps_other_columns(spark, texts):
    filled = fill_in_middle(rows_of(spark, texts), with_restored=True)
    assert set(filled.columns) == {*SCHEMA.replace(",", "").split()[::2], "fim_text", "fim_form", "prefix_chars", "middle_chars", "restored_text"}
    forms = Counter()
    for r in filled.collect():
        text = texts[r.doc_id] or ""
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        first, second = sorted(int(digest[i : i + 8], 16) % (len(text) + 1) for i in (0, 8))
        assert (r.n, r.restored_text, r.row) == (len(text), text, "r")
        if r.fim_form == "plain":
            assert (r.fim_text, r.prefix_chars, r.middle_chars) == (text, None, None)
        else:
            assert (r.prefix_chars, r.middle_chars) == (first, second - first)
            assert r.fim_text.endswith("<M>" + text[first:second])
        forms[r.fim_form] += 1
        assert r.fim_form == "plain" or (text and not re.search("<[PSM]>", text))
    assert forms["psm"] > forms["spm"] > 0


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(f.encode()) % BUCKETS for f in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))]]


def test_importance_sample_matches_counting_and_sorting_everything(spark, texts):
    target = ["the harbour mill", "harbour mill lamp", None]
    found = [features(t) for t in texts]
    source, wanted = Counter(b for f in found for b in f), Counter(b for t in target for b in features(t))
    s_all, t_all = source.total() + BUCKETS, wanted.total() + BUCKETS
    scored = []
    for i, f in enumerate(found):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in f]
        weight = sum(gains) // len(f) if f else 0
        draw = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(draw)))))
    running = sorted((r for r in scored if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: place + 1 for place, r in enumerate(running[: 25 * len(running) // 100])}
    docs = sample_by_importance(rows_of(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"))
    assert [tuple(r) for r in docs.select("doc_id", "n_features", "weight", "score", "rank").orderBy("doc_id").collect()] == [
        (*r, ranks.get(r[0])) for r in scored
    ]


@pytest.mark.parametrize("percent", [0, 1, 37, 100])
def test_ranks_with_ties_nulls_and_repeated_rows(spark, percent):
    rng = random.Random(percent)
    rows = [(rng.choice([None, *range(40)]), rng.choice([None, 1, 2, 3])) for _ in range(500)]
    ranked = rank_highest(spark.createDataFrame(rows, "doc_id long, score long").repartition(5), percent, among="score is null or score < 3")
    got = ranked.collect()
    assert Counter((r.doc_id, r.score) for r in got) == Counter(rows)
    order = sorted((r for r in rows if r[1] != 3), key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is not None, r[0] or 0))
    winners = sorted((r for r in got if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in winners] == list(range(1, len(order) * percent // 100 + 1))
    assert [(r.doc_id, r.score) for r in winners] == order[: len(winners)]


def test_label_model_knows_accuracies_and_repeated_voters():
    rng = np.random.default_rng(1)
    truth = rng.random(200_000) < 0.2
    rates = np.array([[0.02, 0.6], [0.05, 0.5], [0.1, 0.7], [0.3, 0.3]])  # per voter, votes on clean and toxic texts
    votes = [rng.random(len(truth)) < np.where(truth, toxic, clean) for clean, toxic in rates]
    votes += [votes[2]] * 3  # three voters that only repeat another
    patterns = sum(v.astype(int) << i for i, v in enumerate(votes))
    kinds, index = np.unique(patterns, return_inverse=True)
    labelled = np.arange(len(truth)) < 20_000
    counts = np.stack([np.bincount(index[labelled & (truth == v)], minlength=len(kinds)) for v in (False, True)], axis=1)
    posterior = label_posteriors(kinds, np.bincount(index[~labelled], minlength=len(kinds)), counts)
    for pattern, got in zip(kinds, posterior, strict=True):
        said = (pattern >> np.arange(4)) & 1
        clean, toxic = (np.prod(np.where(said, r, 1 - r)) for r in rates.T)
        assert got == pytest.approx(0.2 * toxic / (0.2 * toxic + 0.8 * clean), abs=0.05)
    assert len(votes) <= VOTERS


def test_toxicity_is_learnt_from_labels_and_found_in_unlabelled_texts(spark):
    rng = random.Random(8)
    made_up_insults = ["grobnik", "snarfel", "wuzzock", "plimph"]  # invented for this test
    texts, toxic = [], []
    for i in range(600):
        words = [f"{rng.choice('bcdfgl')}{rng.choice('aeiou')}{rng.choice('mnprst')}{rng.choice('aeiou')}" for _ in range(rng.randint(8, 60))]
        toxic.append(i % 5 == 0)
        if toxic[-1]:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(made_up_insults))
        texts.append(" ".join(words))
    texts += [None, "", " !! ", "calm " * 30_000, "you are an IDIOT"]
    docs = rows_of(spark, texts)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 2] + [(None, 1), (1, None)], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    assert set(scored.columns) == set(docs.columns)
    got = {r.doc_id: r.score for r in scored.collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    held_out = [(toxic[i], got[i] >= 0.5) for i in range(0, 600, 2)]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert max(got[i] for i in range(600, 604)) < 0.5


def test_empty_tables_and_missing_labels(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fill_in_middle(empty).count() == 0
    assert sample_by_importance(empty, empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(empty, fit_toxicity_model(empty, labels)).count() == 0
    docs = rows_of(spark, ["you idiot, pathetic scum", "a quiet harbour", "the tide", "lamps of the mill"] * 5)
    scores = {r.text: r.score for r in score_toxicity(docs, fit_toxicity_model(docs, labels)).collect()}
    assert max(scores, key=scores.get) == "you idiot, pathetic scum"
    assert docs.where(F.col("text").isNull()).count() == 0
