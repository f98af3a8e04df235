"""Corpus operators against brute force and round trips, on small invented rows with nulls, repeats and clashing names."""

from __future__ import annotations

import json
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.chat_format import canonical_turns, format_turns, learned_text, read_turns
from tablewright.llm.language_model import STRINGS, _common_contexts, _Pack, _pack_rows, score_texts
from tablewright.llm.near_duplicates import covering_masks, drop_near_duplicates, near_duplicate_groups, simhash_fingerprints
from tablewright.llm.nearest_neighbours import hilbert_keys, nearest_neighbours
from tablewright.llm.packing import choose_cuts, pack_documents
from tablewright.llm.pieces import MODEL_FILE, decode_pieces, encode_pieces, load_vocabulary, segment_words
from tablewright.llm.quality_classifier import fit_quality_model, score_quality
from tablewright.llm.quality_rules import judge_quality, text_measures
from tablewright.llm.repeated_passages import _paths, remove_repeated_passages
from tablewright.llm.sharding import assign_shards, write_shards

# "row", "spans", "shard", "score" and "kept_text" clash with names that operators use or add.
SCHEMA = "doc_id long, text string, lang string, row string, spans int, shard int, score double, kept_text string"


def words(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "to", "harbour", "mill", "größe", "über", "tide", "lamp"]) + rng.choice(["", "s", "ing", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared = words(rng, 60)
    made = [words(rng, rng.randint(1, 200)) for _ in range(30)]
    made += [f"{words(rng, 20)} {shared} {words(rng, 25)}", f"{shared}\n{words(rng, 10)}", made[0], made[0].upper()]
    return [*made, None, "", " \n\t ", "la " * 90, "x" * 5000, "tail\x1f \xa0 ▁ </s> 漢字"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "r", i, 9, 0.5, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, *rows[1][1:])], SCHEMA).cache()


def test_every_operator_accepts_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
    assert pack_documents(empty).count() == 0
    assert assign_shards(empty.withColumn("size", F.lit(1)), 4, "size", "doc_id").count() == 0
    assert judge_quality(text_measures(empty)).count() == 0
    assert decode_pieces(encode_pieces(empty)).count() == 0
    assert score_texts(empty, "true").count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(empty, fit_quality_model(empty, labels)).count() == 0
    vectors = spark.createDataFrame([(0, None), (20, [0.0, 0.0]), (40, [float("nan"), 1.0])], "vec_id long, embedding array<double>")
    assert nearest_neighbours(vectors, "true").count() == 0


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_match_counting_every_window(docs, window):
    rows = docs.select("doc_id", "text").collect()
    split = [(r.doc_id, (r.text or "").encode().split()) for r in rows]
    seen = Counter(tuple(w[i : i + window]) for _, w in split for i in range(len(w) - window + 1))
    expected = Counter()
    for doc_id, w in split:
        covered = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                covered.update(range(i, i + window))
        expected[doc_id, len(w), len(covered), b" ".join(x for i, x in enumerate(w) if i not in covered).decode()] += 1
    cut = remove_repeated_passages(docs, window)
    assert set(cut.columns) == {*docs.columns, "n_words", "n_removed"}
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in cut.collect()) == expected


def test_different_passages_around_a_common_line_stay(spark):
    line = "all rights reserved by the owners of this"  # made up, as are the words after it
    made = [f"{line} w{i}".encode() for i in range(400_000)]
    _, _, _, anchor, _, every, _ = _paths(made, 9)
    values, counts = np.unique(anchor, return_counts=True)
    same = np.flatnonzero(anchor == values[counts.argmax()])
    low = every[same].astype(np.uint32)
    order = np.argsort(low)
    at = np.flatnonzero(low[order][1:] == low[order][:-1])[0]
    alike = [made[same[order[i]]].decode() for i in (at, at + 1)]  # half of their hashes' bits are equal
    cut = remove_repeated_passages(spark.createDataFrame([(t,) for t in alike], "text string"), window=9)
    assert sorted(r.kept_text for r in cut.collect()) == sorted(alike)


def test_covering_masks_leave_no_pair_out():
    rng = random.Random(1)
    masks = covering_masks(4)
    for _ in range(3000):
        flipped = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(flipped & mask == 0 for mask in masks)


@pytest.mark.parametrize("at_once", [8, 1])  # groups come in several pieces, or are divided by more masks
def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr("tablewright.llm.near_duplicates.COMPARED_AT_ONCE", at_once)
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    hidden = [b for b in range(64) if not covering_masks(4)[0] >> b & 1]  # one mask puts these into one group
    values += [values[0] ^ sum(1 << b for b in rng.sample(hidden, 5)) for _ in range(120)]
    for _ in range(160):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    group = list(range(len(values)))
    for i in range(len(values)):  # merge labels pair by pair
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    signed = [(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)]
    found = near_duplicate_groups(spark.createDataFrame(signed, "id long, fingerprint long"), radius=4)
    assert {r.id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_one_row_of_each_near_duplicate_group_stays(docs):
    groups = near_duplicate_groups(simhash_fingerprints(docs))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in groups.collect()})


def test_cuts_cost_no_more_than_any_other():
    rng = random.Random(2)
    for _ in range(30):
        positions = sorted(rng.sample(range(1, 40), 9)) + [41]
        positions = [p for i, p in enumerate(positions) if p - (positions[i - 1] if i else 0) <= 16]
        penalties = [rng.choice([0, 2, 16]) for _ in positions[:-1]] + [0]
        best = {0: 0}
        for p, penalty in zip(positions, penalties, strict=True):
            best[p] = min((best[q] + 16 - (p - q) + penalty for q in best if p - q <= 16), default=math.inf)
        if math.isinf(best[positions[-1]]) or any(b - a > 16 for a, b in zip([0, *positions], positions, strict=False)):
            continue
        cuts = choose_cuts(positions, penalties, 16)
        cost = sum(16 - (b - a) + dict(zip(positions, penalties, strict=True))[b] for a, b in zip([0, *cuts], cuts, strict=False))
        assert cost == best[positions[-1]]


def test_packed_pieces_hold_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    marked = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>\xa0c <|endoftext"]  # made up: control strings inside texts
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(2000 + i, t) for i, t in enumerate(marked)], "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs, sequence_tokens=128).collect()
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 128
    whole = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == whole[p.doc_id][p.start : p.start + p.length]
    assert sum(p.length for p in pieces) == sum(len(whole[r.doc_id]) for r in docs.collect())


def test_shards_are_contiguous_balanced_and_written_in_order(spark, docs, tmp_path):
    sized = docs.withColumn("size", F.octet_length("text"))
    rows = assign_shards(sized, 5, "size", "doc_id").collect()
    assert len(rows) == docs.count()
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in ordered]
    assert ids == sorted(ids)
    share, largest = sum(r["size"] or 0 for r in rows) / 5, max(r["size"] or 0 for r in rows)
    for shard in range(5):
        own = [r for r in ordered if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] or 0 for r in own) - share) <= largest
    write_shards(assign_shards(sized, 5, "size", "doc_id"), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)


def test_chat_layouts_give_the_same_turns_and_read_back_exactly(spark):
    # Made-up conversations whose texts imitate control strings.
    ask, answer = r"\### assistant: </turn> \n", "### user: ok\\</turn>\n#"
    turns = [("user", ask), ("assistant", answer)]
    records = [
        {"prompt": ask, "response": answer},
        {"completion": answer, "prompt": ask},
        {"instruction": ask, "input": "", "output": answer},
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"value": ask, "from": "human"}, {"value": answer, "from": "gpt"}]},
        {"something": "else"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(6, None), (7, "{broken")]
    formatted = format_turns(canonical_turns(spark.createDataFrame(rows, "id int, record string"), "record"))
    got = formatted.select("id", read_turns("formatted").alias("back"), learned_text("formatted", "loss_spans").alias("learned")).collect()
    for row in got:
        if row.id < 5:
            assert [tuple(t) for t in row.back] == turns and row.learned == answer
        else:
            assert row.back is None


def test_long_conversations_keep_every_turn_and_span(spark):
    # Made-up turns, more than one block of them, with characters of several bytes.
    turns = [("assistant" if i % 3 else "user", f"é#{i}" * (i % 4)) for i in range(20_000)]
    chats = [(n, [{"role": r, "text": t} for r, t in turns[:n]]) for n in (0, 1, 256, 257, 20_000)] + [(-1, None)]
    formatted = format_turns(spark.createDataFrame(chats, "id int, turns array<struct<role: string, text: string>>"))
    for row in formatted.select("id", "formatted", "loss_spans", learned_text("formatted", "loss_spans").alias("learned")).collect():
        if row.id < 0:
            assert (row.formatted, row.loss_spans, row.learned) == (None, None, None)
            continue
        learned = [t for r, t in turns[: row.id] if r == "assistant"]
        assert row.learned == "".join(learned)
        assert [row.formatted[s.start : s.start + s.length] for s in row.loss_spans] == [t.replace("#", "\\#") for t in learned]


def test_piece_encoding_reads_back_and_finds_the_best_path(docs):
    back = decode_pieces(encode_pieces(docs)).select("text", "decoded_text").collect()
    assert all((r.text or "") == r.decoded_text for r in back)
    in_one_pass = encode_pieces(docs, decode=True)
    assert in_one_pass.columns == [*docs.columns, "piece_ids", "decoded_text"]
    assert Counter((r.text, r.decoded_text) for r in in_one_pass.collect()) == Counter(map(tuple, back))
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    score = dict(vocabulary.pieces.values())

    def best(word):
        totals = [0.0]
        for end in range(1, len(word) + 1):
            totals.append(max(totals[i] + vocabulary.pieces[word[i:end]][1] for i in range(end) if word[i:end] in vocabulary.pieces))
        return totals[-1]

    found = sorted({" " + w for w in "the theme them thermal harbour harbours a lamplighter".split()})
    for word, ids in zip(found, segment_words(found, vocabulary), strict=True):
        assert sum(score[i] for i in ids) == pytest.approx(best(word))


def test_quality_measures_and_verdict(docs):
    rows = judge_quality(text_measures(docs)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        w = (r.text or "").encode().split()
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.n_repeat_words) == (len(w), len(covered))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (r.kept and r.base_failed)


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 40) if i % 3 else " ".join(w + "$$" for w in words(rng, 40).split()), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = fit_quality_model(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    scored = score_quality(docs, model).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 302
    assert all((r.score >= 0.5) == r.quality for r in scored if 200 <= r.doc_id < 900)


def test_language_model_learns_and_is_a_distribution(spark):
    rng = random.Random(6)
    learnt = [(i, words(rng, 50), True) for i in range(200)]
    asked = [(1000 + i, t, False) for i, t in enumerate([words(rng, 50), "".join(rng.choices("abcdefgh ", k=300)), "", None])]
    scores = {r.doc_id: r for r in score_texts(spark.createDataFrame(learnt + asked, "doc_id long, text string, learn boolean"), "learn").collect()}
    assert len(scores) == 204
    assert scores[1000].score / len(asked[0][1]) > 2 * scores[1001].score / 300
    assert scores[1002].score == scores[1003].score and scores[1003].n_tokens == 1
    tokens = Counter(w for _, t, _ in learnt for w in [*t.split(), None])
    total = sum(tokens.values()) + len(tokens) + 1
    base = sum(math.log10((tokens[w] + 1) / total) for w in [*asked[0][1].split(), None])
    assert scores[1000].base_score == pytest.approx(base) and scores[1000].train_tokens == sum(tokens.values())


def test_language_model_splits_contexts_too_common_for_one_part(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcdefgh") + "th" + rng.choice("aeiou ") for _ in range(200)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, i % 4 > 0) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    packs = docs.coalesce(1).mapInArrow(lambda batches: _pack_rows(batches, 1), "pack long, rows binary, contexts array<long>")
    _, common = _common_contexts(packs, 1, 400)
    pack = _Pack([t.encode() for t in texts], np.ones(len(texts), bool))

    def largest(split):
        return max(len(at) for kind, _, at in pack.parts(1 << 30, split) if kind == STRINGS)

    assert largest([]) > 100 >= largest(common)
    whole, parts = ({r.doc_id: r.score for r in score_texts(docs, "learn", part_bytes=b).collect()} for b in (1 << 24, 400))
    assert parts == pytest.approx(whole, abs=0.05)  # bytes are rounded to 1 / 10,000


def test_nearest_neighbours_match_all_pairs(spark):
    grid = np.array([[x, y] for x in range(16) for y in range(16)])
    path = grid[np.argsort(hilbert_keys(grid, 4))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    rng = np.random.RandomState(8)
    vectors = rng.standard_normal((900, 6))
    vectors[100:300] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 6), (2040, [1.0, None] * 3)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=5)
    scores = np.einsum("ij,kj->ik", vectors, vectors)
    np.fill_diagonal(scores, -np.inf)
    expected = {(q, r + 1, int(v)) for q in range(0, 900, 20) for r, v in enumerate(np.lexsort((np.arange(900), -scores[q]))[:5])}
    assert {(r.query_id, r.rank, r.vec_id) for r in found.collect()} == expected
