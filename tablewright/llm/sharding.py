"""Contiguous shards of nearly equal byte size.

Rows are ordered once by range partitioning. Each partition's byte total is
summed over the partitions before it, which gives every row its global byte
position from a running sum inside its own partition only. Shards are cut
where the position passes equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.plans.graph import ensure_checkpoint_dir


def assign_shards(rows: DataFrame, shards: int, size: str, order_by: str) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard) to every row.

    ``size`` names the column with a row's bytes (a null counts as 0) and
    ``order_by`` the column whose order the shards follow; nulls come first and
    ties keep the order of the input. A shard's bytes differ from the equal
    share by less than its largest rows, so one row larger than a share leaves
    a neighbouring shard small or empty. Existing columns named ``shard`` or
    ``slot`` are replaced. Select only the columns that are needed: all of them
    are shuffled.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = (
        rows.select(
            F.struct("*").alias("row"),
            F.coalesce(F.col(size), F.lit(0)).cast("long").alias("bytes"),
            F.col(order_by).alias("rank"),
            F.monotonically_increasing_id().alias("tie"),
        )
        .repartitionByRange("rank", "tie")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()  # range bounds come from a sample, so the partitions are kept, not computed again
    )
    # One row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("part")
        .agg(F.sum("bytes").alias("part_bytes"), F.count("*").alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.sum("part_bytes").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
        )
    )
    within = Window.partitionBy("part").orderBy("rank", "tie")
    middle = F.col("bytes_before") + F.sum("bytes").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes") / 2
    numbered = placed.join(parts, "part").select(
        "row",
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("position"),
        F.least(F.floor(middle * shards / F.greatest("total", F.lit(1))), F.lit(shards - 1)).cast("int").alias("shard"),
    )
    first = numbered.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    columns = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return numbered.join(first, "shard").select(*columns, "shard", (F.col("position") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard to its own folder ``shard=N``, rows in slot order; large shards span several files."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
