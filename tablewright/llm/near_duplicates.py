"""Near-duplicate documents by SimHash with covering locality-sensitive hashing.

Every text gets a 64-bit SimHash of its word shingles. Fingerprints that differ
in at most ``radius`` bits are linked. To find all such pairs, each of
2**(radius + 1) - 1 tables groups the fingerprints by a structured bit mask:
every bit position owns a vector of radius + 1 bits, and table v keeps the
positions whose vector has an odd number of bits in common with v. At most
``radius`` differing positions never span the whole vector space, so some v is
orthogonal to all of them, and in that table the two fingerprints are equal
(Pagh, "Locality-sensitive hashing without false negatives").
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.blocks import text_blocks
from tablewright.plans.graph import connected_components, ensure_checkpoint_dir

BITS = 64
HASH_SEED = 42
BLOCK_BYTES = 8 << 20
COMPARED_AT_ONCE = 4096  # fingerprints of one side of a comparison
SECOND_STRIDE = 11  # deals the bit positions anew for the second set of masks


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:count].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, count, 1 << 16):
        block = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, "text", BLOCK_BYTES):
        prints = np.array([_simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("text_hash"), pa.array(prints)],
                                         ["id", "text_hash", "fingerprint"])


def simhash_fingerprints(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = 4) -> DataFrame:
    """``id``, ``text_hash`` (XXH64 of the text) and ``fingerprint`` (the 64 bits as a long) of every row.

    A-Z count as lower case. A fingerprint bit is set where more than half of
    the shingles' hashes have it; repeats count. A text with fewer words than a
    shingle hashes as a whole; a null text or one without words has fingerprint 0.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(
        lambda batches: _fingerprints(batches, shingle_words), "id long, text_hash long, fingerprint long"
    )


def covering_masks(radius: int, stride: int = 1) -> list[int]:
    """Bit masks of which at least one hides any ``radius`` chosen bit positions; another stride gives other masks."""
    vectors = [1 + position * stride % (2 ** (radius + 1) - 1) for position in range(BITS)]
    return [
        sum(1 << position for position, vector in enumerate(vectors) if (vector & table).bit_count() % 2)
        for table in range(1, 2 ** (radius + 1))
    ]


def _spanning_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect what the links within each list connect, one fewer than the fingerprints joined."""
    for batch in batches:
        sources, targets = [], []
        members = batch.column("members")
        offsets, flat = members.offsets.to_numpy(), members.values.to_numpy(zero_copy_only=False).view(np.uint64)
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            waiting = flat[a:b]
            while len(waiting):
                reached, waiting = waiting[:1], waiting[1:]
                while len(reached) and len(waiting):
                    near = np.bitwise_count(waiting ^ reached[0]) <= radius
                    found = waiting[near]
                    sources.append(np.full(len(found), reached[0]))
                    targets.append(found)
                    reached, waiting = np.concatenate([reached[1:], found]), waiting[~near]
        ends = [np.concatenate(x or [np.zeros(0, np.uint64)]).view(np.int64) for x in (sources, targets)]
        yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["src", "dst"])


def _masked(masks: list[int]) -> Column:
    """One struct per mask: its number and the fingerprint's bits that it keeps."""
    value = F.col("fingerprint")
    return F.array(*(
        F.struct(F.lit(number).alias("number"), value.bitwiseAND(F.lit(mask - 2**64 if mask >> 63 else mask)).alias("bits"))
        for number, mask in enumerate(masks)
    ))


def _sized(members: DataFrame) -> DataFrame:
    """The members that share their table and key with others, with the ``size`` of that group.

    Sizes come from an aggregation and are joined back, so a large group can be
    spread over many tasks.
    """
    sizes = members.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, ["table", "key"])


def near_duplicate_links(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``src``, ``dst`` between distinct fingerprints that connect all pairs within ``radius`` bits.

    ``fingerprints`` has one row per distinct ``fingerprint``. A group that a
    mask leaves very large is divided by a second set of masks, which again
    hides the differing bits of every near pair in some table. What is still
    large is compared in pieces of bounded size, every piece with every other,
    so no task holds a whole group and no pair is missed; each piece gives only
    as many links as it takes to connect its members.
    """
    masks = covering_masks(radius)
    first = _sized(
        fingerprints.select("fingerprint", F.explode(_masked(masks)).alias("in"))
        .select("fingerprint", F.col("in.number").alias("table"), F.col("in.bits").alias("key"))
    )
    # A second set pays where a group would otherwise be copied more often than there are masks.
    crowded = F.col("size") > COMPARED_AT_ONCE * len(masks)
    second = _sized(
        first.where(crowded)
        .select("fingerprint", "table", "key", F.explode(_masked(covering_masks(radius, SECOND_STRIDE))).alias("in"))
        .select(
            "fingerprint",
            (F.col("table") * len(masks) + F.col("in.number") + len(masks)).alias("table"),
            F.col("key").bitwiseOR(F.col("in.bits")).alias("key"),
        )
    )
    members = (
        first.where(~crowded).unionByName(second)
        .withColumn("pieces", F.ceil(F.col("size") / COMPARED_AT_ONCE).cast("int"))
        .withColumn("piece", F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("table", "key", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"), "fingerprint")
    )
    lists = members.groupBy("table", "key", "low", "high").agg(F.collect_list("fingerprint").alias("members"))
    return lists.select("members").mapInArrow(
        lambda batches: _spanning_links(batches, radius), "src long, dst long"
    ).distinct()


def near_duplicate_groups(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Adds ``component_id`` to rows with ``id`` and ``fingerprint``: the smallest id linked to the row, directly or not.

    Rows with one fingerprint are linked, whatever their number. A null id is
    never smallest unless all ids of its group are null. Ids must be numbers.
    """
    ensure_checkpoint_dir(fingerprints.sparkSession)
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("id").alias("smallest")).checkpoint()
    links = near_duplicate_links(distinct, radius).checkpoint()
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
    linked = connected_components(links, nodes).withColumnRenamed("node", "fingerprint")
    # A fingerprint without links is a component of its own.
    labelled = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = labelled.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    return fingerprints.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row of each group of near duplicates, with the columns of ``docs``: the one with the smallest id.

    Ties between rows with equal ids go to the smallest text hash, then to any
    of the identical rows. Rows whose texts have no words form one group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = simhash_fingerprints(docs, id_column, shingle_words).checkpoint()
    keep = (
        near_duplicate_groups(prints, radius)
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("kept"))
        .select(F.col("kept.id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    )
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_column).cast("long").alias("kept_id"), F.xxhash64("text").alias("kept_hash")
    ).alias("rows")
    same = F.col("rows.kept_id").eqNullSafe(F.col("keep.kept_id")) & (F.col("rows.kept_hash") == F.col("keep.kept_hash"))
    kept = rows.join(keep.alias("keep"), same, "left_semi")
    return kept.dropDuplicates(["kept_id", "kept_hash"]).select("row.*")
