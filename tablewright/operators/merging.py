"""Keeping stored tables current as deliveries arrive, rewriting only what a delivery changes.

Every operation can be repeated: merging a delivery twice, or again after a
stop, leaves the table as merging it once. One job at a time may write to a table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.windows import differs_from_previous, hour_bucket, next_marked, running_sum
from tablewright.operators.catalog import partition_columns, table_exists
from tablewright.operators.names import qualified
from tablewright.operators.writer import save
from tablewright.plans.graph import ensure_checkpoint_dir

_BUCKET_COLUMN = re.compile(r"bucket_of_(\d+)")


def _latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    newest = F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("row")
    return rows.groupBy(*keys).agg(newest).select("row.*")


def _same(left: str, right: str, columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns))


def merge_latest(rows: DataFrame, database: str, table: str, keys: Sequence[str], order: Sequence[str], buckets: int = 64) -> int:
    """Keep the latest row of every key in a table; returns how many of its buckets were written.

    A delivered row replaces the stored row of its key as a whole if it is greater in ``order`` (compared from left to
    right, nulls first); keys are compared exactly, and nulls are one key. The table is partitioned by a hash
    of the key into ``buckets``, fixed by the first delivery and named in the partition column ``bucket_of_N``: choose it so that a
    bucket is small next to the table. Only buckets with a new or later row are rewritten.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    created = table_exists(spark, database, table)
    bucket = partition_columns(spark, database, table)[0] if created else f"bucket_of_{buckets}"
    count = int(_BUCKET_COLUMN.fullmatch(bucket).group(1))
    delivered = _latest(rows, keys, order).withColumn(bucket, F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int"))
    if not created:
        save(delivered, database, table, partition_cols=[bucket], rebalance=True)
        return count
    stored = spark.table(qualified(database, table))
    known = stored.select(bucket, *keys, F.struct(*order).alias("stored_order")).alias("known")
    newer = F.col("stored_order").isNull() | (F.struct(*(F.col(f"new.{c}") for c in order)) > F.col("stored_order"))
    changes = delivered.alias("new").join(known, _same("new", "known", [bucket, *keys]), "left").where(newer).select("new.*").checkpoint()
    touched = [r[0] for r in changes.select(bucket).distinct().collect()]  # one number per bucket at most
    if touched:
        kept = stored.where(F.col(bucket).isin(touched)).alias("old").join(changes.alias("new"), _same("old", "new", [bucket, *keys]), "left_anti")
        save(kept.unionByName(changes), database, table, mode="overwrite_partitions", rebalance=True)
    return len(touched)


def value_periods(rows: DataFrame, key: str, value: str, at: str) -> DataFrame:
    """From when to when each key had each value: the longest runs of rows, in the order of ``at``, that agree in it.

    Returns ``key``, ``value``, ``valid_from``, ``valid_to`` (null for a key's last period) and ``n_rows``. Instants
    are distinct within a key, and keys are never null. Rows of one key are spread over many tasks.
    """
    marked = differs_from_previous(rows.select(key, value, at), [key], at, value, hour_bucket(F.col(at)), "__starts")
    marked = marked.withColumn("__starts", F.col("__starts").cast("long"))
    runs = running_sum(marked, [key], [at], "__starts", hour_bucket(F.col(at)), "__run")
    periods = runs.groupBy(key, "__run").agg(F.first(value).alias(value), F.min(at).alias("valid_from"), F.count(F.lit(1)).alias("n_rows"))
    ended = next_marked(periods, [key], "valid_from", F.lit(True), hour_bucket(F.col("valid_from")), "valid_to")
    return ended.select(key, value, "valid_from", "valid_to", "n_rows")


def merge_periods(
    rows: DataFrame, database: str, table: str, key: str, value: str, at: str, order: Sequence[str], buckets: int = 64
) -> int:
    """Keep the :func:`value_periods` of every key in a table as rows arrive, late ones too; returns how many buckets were written.

    Of rows equal in ``key`` and ``at`` the greatest in ``order`` counts. The rows that count are kept in
    ``<table>_rows``, because a late row can split or join periods. Only the delivered keys are worked out again, and only
    the buckets of the history that hold them are rewritten. If the call stops midway, delivering the rows again completes it.
    """
    spark = rows.sparkSession
    merge_latest(rows.select(key, at, value, *order), database, f"{table}_rows", keys=[key, at], order=order, buckets=buckets)
    created = table_exists(spark, database, table)
    bucket = partition_columns(spark, database, table)[0] if created else f"bucket_of_{buckets}"
    number = F.pmod(F.xxhash64(key), F.lit(int(_BUCKET_COLUMN.fullmatch(bucket).group(1)))).cast("int").alias(bucket)
    keys = rows.select(key).distinct().checkpoint()
    counted = spark.table(qualified(database, f"{table}_rows")).join(keys, key, "left_semi")
    periods = value_periods(counted, key, value, at).select("*", number)
    if not created:
        save(periods, database, table, partition_cols=[bucket], rebalance=True)
        return int(_BUCKET_COLUMN.fullmatch(bucket).group(1))
    touched = [r[0] for r in keys.select(number).distinct().collect()]  # one number per bucket at most
    others = spark.table(qualified(database, table)).where(F.col(bucket).isin(touched)).join(keys, key, "left_anti")
    save(others.unionByName(periods), database, table, mode="overwrite_partitions", rebalance=True)
    return len(touched)


def _on_days(rows: DataFrame, day: str, days: Sequence[object]) -> DataFrame:
    """Rows of the given days, as literals so that a scan reads no other partition."""
    known = [d for d in days if d is not None]
    return rows.where(F.col(day).isin(known) | F.col(day).isNull() if None in days else F.col(day).isin(known))


def _days(rows: DataFrame, day: str) -> list[object]:
    return [r[0] for r in rows.select(day).distinct().collect()]  # one value per calendar day


def add_new_rows(rows: DataFrame, database: str, table: str, keys: Sequence[str], day: str) -> list[object]:
    """Append the rows whose ``keys`` the table doesn't hold yet; returns the days that were delivered.

    Rows equal in ``keys`` are copies and must agree in ``day``, by which the table is partitioned. Only the
    delivered days are searched for copies.
    """
    spark = rows.sparkSession
    days = _days(rows, day)
    fresh = rows.dropDuplicates([day, *keys])
    if table_exists(spark, database, table):
        known = _on_days(spark.table(qualified(database, table)), day, days).select(day, *keys)
        fresh = fresh.alias("new").join(known.alias("known"), _same("new", "known", [day, *keys]), "left_anti")
    save(fresh, database, table, mode="append", partition_cols=[day], rebalance=True)
    return days


def refresh_days(
    spark: SparkSession, database: str, source: str, target: str, day: str, days: Sequence[object], summarise: Callable[[DataFrame], DataFrame]
) -> list[object]:
    """Bring the given days of ``target`` up to date with ``source``; returns the days that were replaced.

    ``summarise`` turns rows of whole days into rows with ``day`` and ``n_rows``, the number of rows behind each. A
    day is out of date if these counts don't add up to its rows in ``source``, so a refresh that never ran
    after its rows arrived is made up for when they are delivered again. ``source`` only ever gains rows.
    """
    rows = _on_days(spark.table(qualified(database, source)), day, days)
    if table_exists(spark, database, target):
        present = rows.groupBy(day).agg(F.count(F.lit(1)).alias("n"))
        counted = _on_days(spark.table(qualified(database, target)), day, days).groupBy(day).agg(F.sum("n_rows").alias("n"))
        days = _days(present.alias("p").join(counted.alias("c"), _same("p", "c", [day, "n"]), "left_anti"), day)
    if days:
        save(summarise(_on_days(rows, day, days)), database, target, mode="overwrite_partitions", partition_cols=[day], rebalance=True)
    return days


def merge_key_sketches(rows: DataFrame, database: str, table: str, key: str, day: str, log2_slots: int = 14) -> None:
    """Keep one HyperLogLog sketch of the distinct ``key`` values per ``day``, as column ``sketch``.

    A sketch takes at most about 2**log2_slots bytes however many keys it has seen, and unions of sketches estimate within
    some 1 / sqrt(2**log2_slots) of the true count. Only delivered days are replaced; the rows themselves are not kept.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    sketches = rows.groupBy(day).agg(F.hll_sketch_agg(key, log2_slots).alias("sketch"))
    if table_exists(spark, database, table):
        delivered = sketches.checkpoint()
        stored = _on_days(spark.table(qualified(database, table)), day, _days(delivered, day))
        sketches = delivered.unionByName(stored).groupBy(day).agg(F.hll_union_agg("sketch").alias("sketch"))
    save(sketches, database, table, mode="overwrite_partitions", partition_cols=[day], rebalance=True)


def distinct_keys_in_window(sketches: DataFrame, day: str, window_days: int) -> DataFrame:
    """Per stored ``day``, about how many distinct keys the ``window_days`` days up to it had, as ``n_keys``."""
    reached = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("later")
    spread = sketches.select(day, "sketch", reached).select(F.date_add(day, F.col("later")).alias(day), "sketch", (F.col("later") == 0).alias("own"))
    merged = spread.groupBy(day).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_keys"), F.max("own").alias("own"))
    return merged.where("own").select(day, "n_keys")
