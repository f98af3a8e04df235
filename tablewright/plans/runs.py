"""Transformation runs: outcomes, restarts, and whether their saves match their declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import normalised_status, seconds_between
from tablewright.plans.graph import ensure_checkpoint_dir
from tablewright.plans.save_log import distinct_requests
from tablewright.sources.warehouse_log import load_warehouse_log


def restart_roots(job_runs: DataFrame) -> DataFrame:
    """``run_id`` with ``root_run_id``: follow ``restart_of`` to a run that restarts nothing known.

    Pointer jumping: each step replaces a run's pointer by its pointer's
    pointer, so a chain of length n resolves in about log2(n) steps. Runs that
    restart each other in a circle have no root and are left out.
    """
    ensure_checkpoint_dir(job_runs.sparkSession)
    ids = job_runs.select(F.col("run_id").alias("known"))
    pointers = (
        job_runs.select("run_id", "restart_of")
        .join(ids, F.col("restart_of") == F.col("known"), "left")
        .select("run_id", F.when(F.col("known").isNotNull(), F.col("known")).otherwise(F.col("run_id")).alias("ptr"))
        .checkpoint()
    )
    roots = pointers.where("run_id = ptr").select(F.col("ptr").alias("root_run_id"))
    for _ in range(pointers.count().bit_length() + 1):  # longer than any chain takes
        hop = pointers.alias("a").join(pointers.alias("b"), F.col("a.ptr") == F.col("b.run_id")).select(
            F.col("a.run_id").alias("run_id"),
            F.col("b.ptr").alias("ptr"),
            (F.col("b.ptr") != F.col("a.ptr")).alias("moved"),
        ).checkpoint()
        pointers = hop.select("run_id", "ptr")
        if hop.where("moved").isEmpty():
            break
    return pointers.withColumnRenamed("ptr", "root_run_id").join(roots, "root_run_id").select("run_id", "root_run_id")


RESTART_CHAINS_SQL = """
WITH RECURSIVE known AS (
    SELECT run_id, CASE WHEN restart_of IN (SELECT run_id FROM job_runs) THEN restart_of END AS parent
    FROM job_runs
),
chain(run_id, cur) AS (
    SELECT run_id, run_id FROM known
    UNION ALL
    SELECT c.run_id, k.parent FROM chain c JOIN known k ON k.run_id = c.cur WHERE k.parent IS NOT NULL
),
roots AS (SELECT c.run_id, c.cur AS root FROM chain c JOIN known k ON k.run_id = c.cur WHERE k.parent IS NULL),
family AS (
    SELECT r.root, j.*, row_number() OVER (PARTITION BY r.root ORDER BY j.started_ts DESC, j.run_id DESC) AS rn,
           count(*) OVER (PARTITION BY r.root) AS n_runs, max(j.attempt) OVER (PARTITION BY r.root) AS max_attempt
    FROM roots r JOIN job_runs j USING (run_id)
)
SELECT root AS root_run_id, n_runs, run_id AS last_run_id, lower(trim(status)) AS last_status, max_attempt
FROM family WHERE rn = 1 AND n_runs > 1
"""


def restart_chains(spark: SparkSession, folder: str) -> DataFrame:
    """For each restarted run: its family of attempts and how the latest attempt ended."""
    runs = load_warehouse_log(spark, folder).job_runs
    roots = restart_roots(runs)
    family = runs.join(roots, "run_id").groupBy("root_run_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.max(F.struct("started_ts", "run_id", "status")).alias("last"),
        F.max("attempt").alias("max_attempt"),
    )
    return family.where(F.col("n_runs") > 1).select(
        "root_run_id",
        "n_runs",
        F.col("last.run_id").alias("last_run_id"),
        normalised_status(F.col("last.status")).alias("last_status"),
        F.col("max_attempt").cast("int"),
    )


UNFINISHED_RUNS_SQL = """
SELECT run_id, transformation, started_ts FROM job_runs
WHERE ended_ts IS NULL AND run_id NOT IN (SELECT restart_of FROM job_runs WHERE restart_of IS NOT NULL)
"""


def unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs without an end that no later run restarted."""
    runs = load_warehouse_log(spark, folder).job_runs
    restarted = runs.where(F.col("restart_of").isNotNull()).select(F.col("restart_of").alias("run_id"))
    return (
        runs.where(F.col("ended_ts").isNull())
        .join(restarted, "run_id", "left_anti")
        .select("run_id", "transformation", "started_ts")
    )


TRANSFORMATION_STATS_SQL = """
SELECT transformation,
       count(*) AS n_runs,
       count(*) FILTER (WHERE lower(trim(status)) = 'succeeded') AS n_succeeded,
       count(*) FILTER (WHERE lower(trim(status)) IN ('failed', 'killed')) AS n_failed,
       count(*) FILTER (WHERE ended_ts IS NULL) AS n_unfinished,
       coalesce(sum((epoch_us(ended_ts) - epoch_us(started_ts)) / 1e6), 0)::DOUBLE AS total_seconds
FROM job_runs GROUP BY 1
"""


def transformation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run counts by outcome and total run time per transformation."""
    runs = load_warehouse_log(spark, folder).job_runs
    status = normalised_status(F.col("status"))
    return runs.groupBy("transformation").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(status == "succeeded").alias("n_succeeded"),
        F.count_if(status.isin("failed", "killed")).alias("n_failed"),
        F.count_if(F.col("ended_ts").isNull()).alias("n_unfinished"),
        F.coalesce(F.sum(seconds_between(F.col("started_ts"), F.col("ended_ts"))), F.lit(0.0)).alias(
            "total_seconds"
        ),
    )


def declared_outputs(job_runs: DataFrame) -> DataFrame:
    """One row per run and declared output, with case-folded name keys."""
    return job_runs.select("run_id", F.explode("outputs").alias("o")).select(
        "run_id",
        F.col("o.param").alias("param"),
        F.col("o.db_name").alias("db_name"),
        F.col("o.table_name").alias("table_name"),
        F.lower("o.db_name").alias("_db_key"),
        F.lower("o.table_name").alias("_table_key"),
    )


def _request_keys(save_requests: DataFrame) -> DataFrame:
    return distinct_requests(save_requests).select(
        "request_id", "run_id", F.lower("db_name").alias("_db_key"), F.lower("table_name").alias("_table_key")
    )


UNDELIVERED_OUTPUTS_SQL = """
WITH o AS (SELECT run_id, unnest(outputs) AS o FROM job_runs),
     r AS (SELECT DISTINCT request_id, run_id, lower(db_name) AS d, lower(table_name) AS t FROM save_requests)
SELECT o.run_id, o.o.param AS param, o.o.db_name AS db_name, o.o.table_name AS table_name,
       (SELECT count(DISTINCT r.request_id) FROM r
        WHERE r.run_id = o.run_id AND r.d = lower(o.o.db_name) AND r.t = lower(o.o.table_name)) AS n_saves
FROM o
"""


def undelivered_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """For every declared output of every run, the number of saves the run issued to it."""
    log = load_warehouse_log(spark, folder)
    outputs = declared_outputs(log.job_runs)
    saves = (
        _request_keys(log.save_requests)
        .where(F.col("run_id").isNotNull())
        .groupBy("run_id", "_db_key", "_table_key")
        .agg(F.count(F.lit(1)).alias("n_saves"))
    )
    return outputs.join(saves, ["run_id", "_db_key", "_table_key"], "left").select(
        "run_id", "param", "db_name", "table_name", F.coalesce(F.col("n_saves"), F.lit(0)).alias("n_saves")
    )


SAVES_OUTSIDE_OUTPUTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, run_id, lower(db_name) AS d, lower(table_name) AS t
           FROM save_requests WHERE run_id IS NOT NULL),
     o AS (SELECT run_id, lower(u.o.db_name) AS d, lower(u.o.table_name) AS t
           FROM (SELECT run_id, unnest(outputs) AS o FROM job_runs) u)
SELECT request_id, run_id FROM r
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.run_id = r.run_id AND o.d = r.d AND o.t = r.t)
"""


def saves_outside_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Saves a run issued to a table it never declared as an output (or by an unknown run)."""
    log = load_warehouse_log(spark, folder)
    outputs = declared_outputs(log.job_runs).select("run_id", "_db_key", "_table_key").distinct()
    saves = _request_keys(log.save_requests).where(F.col("run_id").isNotNull())
    return saves.join(outputs, ["run_id", "_db_key", "_table_key"], "left_anti").select("request_id", "run_id")
