"""Ordered window computations that stay parallel when one key holds most rows.

A window partitioned by a key alone puts every row of that key into one
task. These helpers split each key's ordered rows into buckets of a
monotone bucket column (for example the hour of a timestamp that leads the
ordering): the exact answer is a window inside each (key, bucket) plus a
window over the per-bucket aggregates of the key, which has one row per
bucket. Both windows stay small however hot the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: Column) -> Column:
    """Hour of an instant, as a monotone bucket for ordering by that instant."""
    return F.date_trunc("hour", ts)


def next_marked(
    df: DataFrame, keys: Sequence[str], order: str, marked: Column, bucket: Column, out: str
) -> DataFrame:
    """Add ``out``: the smallest ``order`` among marked rows of the same keys with a larger ``order``.

    ``order`` values must be distinct within a key and ``bucket`` must not
    decrease as ``order`` grows. Null when no later row is marked.
    """
    keys = list(keys)
    df = df.withColumn("_bucket", bucket).withColumn("_mark", F.when(marked, F.col(order)))
    later_in_bucket = (
        Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    )
    df = df.withColumn("_next_in", F.min("_mark").over(later_in_bucket))
    buckets = df.groupBy(*keys, "_bucket").agg(F.min("_mark").alias("_first"))
    later_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    buckets = buckets.select(*keys, "_bucket", F.min("_first").over(later_buckets).alias("_next_later"))
    joined = df.join(buckets, [*keys, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce("_next_in", "_next_later")).drop(
        "_bucket", "_mark", "_next_in", "_next_later"
    )


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same keys up to and including this row.

    Rows are ordered by ``order``; ``bucket`` must not decrease along it.
    """
    keys = list(keys)
    df = df.withColumn("_bucket", bucket)
    upto = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = df.withColumn("_in_bucket", F.sum(value).over(upto))
    buckets = df.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *keys, "_bucket", F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("_before")
    )
    joined = df.join(buckets, [*keys, "_bucket"], "left")
    return joined.withColumn(out, F.col("_before") + F.col("_in_bucket")).drop(
        "_bucket", "_in_bucket", "_before"
    )


def differs_from_previous(df: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: whether ``value`` differs from that of the row before it with the same keys; true for the first row.

    ``order`` values must be distinct within a key and ``bucket`` must not
    decrease as ``order`` grows. A null equals a null.
    """
    keys = list(keys)
    df = df.withColumn("_bucket", bucket).withColumn("_value", F.struct(F.col(value).alias("v")))
    df = df.withColumn("_previous", F.lag("_value").over(Window.partitionBy(*keys, "_bucket").orderBy(order)))
    buckets = df.groupBy(*keys, "_bucket").agg(F.max_by("_value", order).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    joined = df.join(buckets.select(*keys, "_bucket", before.alias("_before")), [*keys, "_bucket"], "left")
    previous = F.coalesce("_previous", "_before")
    changed = previous.isNull() | ~previous["v"].eqNullSafe(F.col(value))
    return joined.withColumn(out, changed).drop("_bucket", "_value", "_previous", "_before")
