"""Draws documents that resemble a target corpus, by hashed word and word-pair counts.

Every feature falls into one of a fixed number of buckets. A bucket's gain is
the logarithm of how much commoner it is in the target than in the documents;
a document's weight is the mean gain of its features. Random noise from the
Gumbel distribution on top of the weights turns "take the highest" into
sampling without replacement in proportion to the importance.

The highest scores are found without sorting all of them: random pivot keys
cut the keys into ranges, exact counts tell in which range the last winner lies,
and only that range is cut again. The winners alone are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import text_blocks
from tablewright.plans.graph import ensure_checkpoint_dir

BUCKETS = 10_000
BLOCK_BYTES = 2 << 20
PIVOTS = 31
# Digits, letters and everything beyond ASCII stay, A-Z in lower case; the rest separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def text_buckets(text: bytes) -> np.ndarray:
    """Buckets of the words and of the pairs of neighbouring words, repeats included."""
    words = text.translate(_WORD_BYTES).split()
    singles = list(map(crc32, words))
    # A checksum goes on from where the one of the first word ended.
    pairs = [crc32(b" " + word, before) for word, before in zip(words[1:], singles, strict=False)]
    return np.array(singles + pairs, np.int64) % BUCKETS


def _bucket_totals(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for _, block in text_blocks(batches, "text", BLOCK_BYTES):
            for text in block:
                totals += np.bincount(text_buckets(text), minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much commoner it is in the target, rounded down."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log(((t + 1) * s_all) / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``n_features`` and ``weight`` to every row of ``docs``.

    ``weight`` is the mean gain of the text's features, rounded down, 0 for a text without words or null.
    Both corpora are counted whole; only the gain of each of the BUCKETS buckets passes through the driver. Existing
    columns of these names are replaced.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(_bucket_totals(docs), _bucket_totals(target)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text", BLOCK_BYTES):
            found = [(len(b), int(gains.value[b].sum())) for b in map(text_buckets, texts)]
            sizes, weights = [n for n, _ in found], [total // n if n else 0 for n, total in found]
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                                             ["row", "n_features", "weight"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    added = ["n_words", "n_features", "weight"]
    result = rows.mapInArrow(weighed, T.StructType([rows.schema["row"]]).add("n_features", "long").add("weight", "long"))
    return result.select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in added),
        F.expr("(n_features + 1) div 2").alias("n_words"), "n_features", "weight",
    )


def gumbel_noise(id_column: str, seed: int) -> Column:
    """1000 times a standard Gumbel value, rounded down, which the seed and the row's id decide."""
    digest = F.sha2(F.encode(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), "UTF-8"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def _last_winner(keys: DataFrame, winners: int) -> Column:
    """The ``winners``-th smallest ``key``; keys are structs without repeats, and there are at least that many."""
    fields = keys.schema["key"].dataType.fields
    left, before, turn = keys, 0, 0
    while True:
        turn += 1
        drawn = left.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PIVOTS).collect()
        # Python orders no nulls, so Spark sorts the few pivots too.
        ordered = keys.sparkSession.createDataFrame(drawn, keys.schema).orderBy("key").collect()
        pivots = [F.struct(*(F.lit(r["key"][f.name]).cast(f.dataType).alias(f.name) for f in fields)) for r in ordered]
        # Place 2i + 1 is the i-th pivot itself, and even places are the ranges between pivots.
        place = sum(((F.col("key") >= p).cast("int") + (F.col("key") > p).cast("int") for p in pivots), F.lit(0))
        counts = {r["place"]: r["count"] for r in left.groupBy(place.alias("place")).count().collect()}
        at = 0
        while before + counts.get(at, 0) < winners:
            before += counts.get(at, 0)
            at += 1
        if at % 2:
            return pivots[at // 2]
        if at:
            left = left.where(F.col("key") > pivots[at // 2 - 1])
        if at // 2 < len(pivots):
            left = left.where(F.col("key") < pivots[at // 2])


def rank_highest(rows: DataFrame, percent: int, *, score: str = "score", id_column: str = "doc_id", among: str = "true") -> DataFrame:
    """Adds ``rank``: 1, 2, 3 and so on for the highest ``percent`` of the rows that meet ``among``, null for all others.

    The number of winners is rounded down. Equal scores go to the smaller id, a null id first, and rows equal in both
    to any of them; a null score comes last. An existing ``rank`` is replaced. Select only the columns
    that are needed: all of them are stored and shuffled once.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    tie = F.monotonically_increasing_id()
    key = F.struct(F.col(score).isNull().alias("unscored"), (-F.col(score)).alias("score"), F.col(id_column).alias("id"), F.col("tie"))
    stored = (
        rows.select(F.struct("*").alias("row"), score, id_column, F.coalesce(F.expr(among), F.lit(False)).alias("runs"))
        .withColumn("tie", tie)
        .select("row", "runs", key.alias("key"))
        .checkpoint()  # the tie-break of a row must not change between the passes
    )
    running = stored.where("runs").select("key")
    winners = running.count() * percent // 100
    columns = [F.col("row")[c].alias(c) for c in rows.columns if c != "rank"]
    if not winners:
        return stored.select(*columns, F.lit(None).cast("long").alias("rank"))
    # Sorted partitions number their rows by partition and position.
    drawn = (
        running.where(F.col("key") <= _last_winner(running, winners))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .select(F.col("key.tie").alias("tie"), F.monotonically_increasing_id().alias("place"))
        .withColumn("part", F.shiftright("place", 33))
        .checkpoint()
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = drawn.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranks = drawn.join(parts, "part").select("tie", (F.col("before") + F.col("place").bitwiseAND(2**33 - 1) + 1).alias("rank"))
    return stored.join(ranks, stored["key.tie"] == ranks["tie"], "left").select(*columns, "rank")


def sample_by_importance(
    docs: DataFrame, target: DataFrame, *, percent: int = 25, least_words: int = 20, seed: int = 7, id_column: str = "doc_id"
) -> DataFrame:
    """Adds ``n_features``, ``weight``, ``score`` and ``rank``; rows with a rank are the sample, in order of their score.

    ``target`` has a ``text`` column too. Texts with fewer than ``least_words`` words are never drawn. See
    :func:`importance_weights` and :func:`rank_highest` for nulls, ties and clashing names.
    """
    weighed = importance_weights(docs, target).withColumn("score", F.col("weight") + gumbel_noise(id_column, seed))
    return rank_highest(weighed, percent, id_column=id_column, among=f"n_words >= {least_words}").drop("n_words")
