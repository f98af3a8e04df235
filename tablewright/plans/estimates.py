"""Approximate statistics over the landing rows and run history.

Sketches keep these single-pass and mergeable: partial aggregates are built
in every task and merged after the shuffle, so a hot key costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import seconds_between
from tablewright.sources.warehouse_log import load_warehouse_log

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
HOT_SHARE = 0.01


def approx_distinct_entities_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct account keys (exact text) per business day."""
    rows = load_warehouse_log(spark, folder).landed_rows
    return rows.groupBy("business_date").agg(
        F.approx_count_distinct("entity_key", DISTINCT_RSD).alias("n_entities")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per region code as stored."""
    rows = load_warehouse_log(spark, folder).landed_rows
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("region_code").agg(q.alias("q")).select(
        "region_code",
        F.col("q")[0].alias("q50"),
        F.col("q")[1].alias("q90"),
        F.col("q")[2].alias("q99"),
    )


def approx_run_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile run time per transformation."""
    runs = load_warehouse_log(spark, folder).job_runs.where(F.col("ended_ts").isNotNull())
    seconds = seconds_between(F.col("started_ts"), F.col("ended_ts"))
    q = F.percentile_approx(seconds, [0.5, 0.95], QUANTILE_ACCURACY)
    return runs.groupBy("transformation").agg(q.alias("q")).select(
        "transformation", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


HOT_ENTITIES_SQL = """
SELECT entity_key, count(*) AS n_rows, count(*)::DOUBLE / (SELECT count(*) FROM landed_rows) AS share
FROM landed_rows GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM landed_rows)
"""


def hot_entities(spark: SparkSession, folder: str, share: float = HOT_SHARE) -> DataFrame:
    """Account keys carrying at least ``share`` of all landing rows."""
    rows = load_warehouse_log(spark, folder).landed_rows
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("entity_key").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") >= F.lit(share) * total).select(
        "entity_key", "n_rows", (F.col("n_rows") / total).cast("double").alias("share")
    )
