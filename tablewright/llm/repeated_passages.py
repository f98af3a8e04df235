"""Removal of word passages that stand more than once in a corpus.

The corpus is read as a De Bruijn graph: every run of ``window`` consecutive
words is an edge between the two overlapping runs that are one word shorter.
An edge seen twice is a repeated passage, and every word it covers goes.

Comparing all edges would move several times the corpus through shuffles, so
the graph is compacted first. Neighbouring edges of a document that share
their smallest ``ANCHOR_WORDS``-word hash (their anchor) form a path. Equal
edges have equal anchors, so edges only need comparing within an anchor:

1. Paths with equal words compact to one record with a count. A path that no
   other path of its anchor branches from is decided as a whole.
2. Where different paths meet at an anchor, their edges are compared one by one.
3. The decisions join the paths' source coordinates (text and first word), and
   each document cuts the spans out of its own words.

Paths compare by 64 bits of hash and single edges by 56, within their anchor's 64, not
word by word: among ten million different edges of one anchor, the chance that
any two are taken for equal is below one in a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import span_hashes, text_blocks, word_hashes

ANCHOR_WORDS = 8
MAX_EDGES = 32  # of a path, so that a decision per edge fits one long
EDGE_BYTES = 7  # of each edge's hash travel
BLOCK_BYTES = 1 << 20
COMBINE_BYTES = 8 << 20


def _paths(texts: list[bytes], window: int) -> tuple[np.ndarray, ...] | None:
    """Paths of the texts: text index, first word, number of edges, anchor, path hash; and all edge hashes."""
    words, firsts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    at = np.arange(max(0, len(words) - window + 1))
    at = at[owner[at] == owner[at + window - 1]] if len(at) else at
    if not len(at):
        return None
    size = min(ANCHOR_WORDS, window)
    grams = np.arange(len(words) - size + 1)
    lowest = span_hashes(words, grams, grams + size)
    span, width = window - size + 1, 1
    while width < span:  # doubling the reach of a running minimum
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    anchor = lowest[at]
    opens = np.ones(len(at), bool)
    opens[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    index = np.arange(len(at))
    opens |= (index - np.maximum.accumulate(np.where(opens, index, 0))) % MAX_EDGES == 0
    heads = np.flatnonzero(opens)
    edges = np.diff(np.append(heads, len(at)))
    starts = at[heads]
    path = span_hashes(words, starts, starts + edges + window - 1)
    every = span_hashes(words, at, at + window)
    return owner[starts], starts - firsts[owner[starts]], edges, anchor[heads], path, every, heads


def _repeat_an_edge(every: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Which paths hold an edge twice, as "la la la" does."""
    path = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(every))))
    found = np.zeros(len(heads), bool)
    for distance in range(1, min(MAX_EDGES, len(every))):
        at = np.flatnonzero(every[distance:] == every[:-distance])
        found[path[at[path[at] == path[at + distance]]]] = True
    return found


def _distinct_paths(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each path once per stretch of input, with its count and edges: combined before anything is shuffled."""

    def combined(parts: list[tuple]) -> pa.RecordBatch:
        anchor, path, copies, counts, loops, edges = (np.concatenate([p[i] for p in parts]) for i in range(6))
        order = np.lexsort((anchor, path))
        new = np.ones(len(order), bool)
        new[1:] = (path[order][1:] != path[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
        keep = order[new]
        copies = np.add.reduceat(copies[order], np.flatnonzero(new))
        offsets = np.concatenate([[0], np.cumsum(counts)])
        lengths = counts[keep]
        out = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(offsets[keep] - out[:-1], lengths) + np.arange(out[-1])
        data = np.ascontiguousarray(edges[take].view(np.uint8).reshape(-1, 8)[:, :EDGE_BYTES])
        places = pa.py_buffer((out * EDGE_BYTES).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(anchor[keep].view(np.int64)),
                pa.array(path[keep].view(np.int64)),
                pa.array(copies),
                pa.array(loops[keep]),
                pa.Array.from_buffers(pa.binary(), len(keep), [None, places, pa.py_buffer(data)]),
            ],
            ["anchor", "path", "copies", "loops", "edges"],
        )

    parts, size = [], 0
    for _, texts in text_blocks(batches, "text", BLOCK_BYTES):
        found = _paths(texts, window)
        if found:
            _, _, counts, anchor, path, every, heads = found
            parts.append((anchor, path, np.ones(len(path), np.int64), counts, _repeat_an_edge(every, heads), every))
        size += sum(map(len, texts))
        if parts and size >= COMBINE_BYTES:
            yield combined(parts)
            parts, size = [], 0
    if parts:
        yield combined(parts)


def _coordinates(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Where each path stands: text key and first word. A text met before in the same task is skipped."""
    seen: set[tuple[int, int]] = set()
    for rows, texts in text_blocks(batches, "text", BLOCK_BYTES):
        keys = list(zip(rows.column("key1").to_pylist(), rows.column("key2").to_pylist(), strict=True))
        fresh = []
        for i, key in enumerate(keys):
            if key not in seen:
                seen.add(key)
                fresh.append(i)
        found = _paths([texts[i] for i in fresh], window)
        if found:
            owner, start, _, anchor, path, _, _ = found
            rows = rows.take(pa.array(fresh)).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("key1"),
                    rows.column("key2"),
                    pa.array(start.astype(np.int32)),
                    pa.array(anchor.view(np.int64)),
                    pa.array(path.view(np.int64)),
                ],
                ["key1", "key2", "start", "anchor", "path"],
            )


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("row").field("text").cast(pa.binary()).to_pylist()
        kept, n_words, n_removed = [], [], []
        for text, spans in zip(texts, batch.column("spans").to_pylist(), strict=True):
            words = (text or b"").split()
            if spans:
                steps = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    for i in range(span["repeated"].bit_length()):
                        if span["repeated"] >> i & 1:
                            steps[span["start"] + i] += 1
                            steps[span["start"] + i + window] -= 1
                left = [w for w, covers in zip(words, np.cumsum(steps), strict=False) if not covers]
            else:
                left = words
            kept.append(b" ".join(left).decode())
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["row", "kept_text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Cut every word covered by a ``window``-word passage that starts anywhere else too.

    Returns all rows and columns of ``docs`` (which needs ``text``) plus
    ``kept_text`` (the words that stay, joined by single spaces), ``n_words``
    and ``n_removed``; input columns of these three names are replaced. All
    copies of a passage are removed, also within one text. A null or empty text
    has no words and an empty ``kept_text``; repeated rows count as copies of
    each other. Memory per task follows the longest text.
    """
    key = {"key1": F.xxhash64("text"), "key2": F.xxhash64(F.lit(1), "text")}
    texts = docs.select("text", *(c.alias(n) for n, c in key.items()))

    paths = docs.select("text").mapInArrow(
        lambda batches: _distinct_paths(batches, window), "anchor long, path long, copies long, loops boolean, edges binary"
    )
    # Everything up to `decided` is clustered by anchor: one shuffle serves all steps.
    compact = (
        paths.repartition("anchor")
        .groupBy("anchor", "path")
        .agg(F.sum("copies").alias("copies"), F.first("loops").alias("loops"), F.first("edges").alias("edges"))
        .withColumn("branches", F.count("*").over(Window.partitionBy("anchor")))
        # A lone path can still repeat an edge within itself ("la la la ...").
        .where("branches > 1 or copies > 1 or loops")
        .withColumn("whole", F.expr("branches = 1 and copies > 1"))
    )
    length = F.expr(f"octet_length(edges) div {EDGE_BYTES}").cast("int")
    positions = F.sequence(F.lit(0), F.when(F.col("whole"), 0).otherwise(F.col("length") - 1))
    edges = (
        compact.withColumn("length", length)
        .select("anchor", "path", "copies", "whole", "length", "edges", F.explode(positions).alias("position"))
        .withColumn("edge", F.expr(f"substring(edges, {EDGE_BYTES} * position + 1, {EDGE_BYTES})"))
        .drop("edges")
    )
    decided = (
        edges.withColumn("seen", F.sum("copies").over(Window.partitionBy("anchor", "edge")))
        .where("seen > 1")
        .withColumn("bits", F.expr("if(whole, shiftleft(1L, length) - 1, shiftleft(1L, position))"))
        .groupBy("anchor", "path")
        .agg(F.bit_or("bits").alias("repeated"))
    )
    spans = (
        texts.mapInArrow(
            lambda batches: _coordinates(batches, window), "key1 long, key2 long, start int, anchor long, path long"
        )
        .join(decided, ["anchor", "path"])
        .groupBy("key1", "key2")
        .agg(F.collect_set(F.struct("start", "repeated")).alias("spans"))
    )
    rows = docs.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in key.items()))
    joined = rows.join(spans, ["key1", "key2"], "left").select("row", "spans")
    schema = (
        T.StructType([joined.schema["row"]]).add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    )
    added = ["kept_text", "n_words", "n_removed"]
    cut = joined.mapInArrow(lambda batches: _cut(batches, window), schema)
    return cut.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in added), *added)
