"""Work on the contents of all catalog tables at once: profiles, withdrawn saves and copies kept in step.

The contents come from replaying the save log. Where they are stored, all
catalog tables share one stored table and its partitions (see
:mod:`tablewright.plans.contents`), so that jobs and files grow with the rows
and not with the number of tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.catalog import create_located_database
from tablewright.operators.names import qualified
from tablewright.operators.writer import save
from tablewright.plans.contents import GROUP, replace_tables, table_group
from tablewright.plans.replay import REPLAY_COLUMNS, decisions_and_accepted, final_contents, final_rows, materialised
from tablewright.sources.reader import read_table
from tablewright.sources.warehouse_log import LANDED_COLUMNS, WarehouseLog, load_warehouse_log

LOG2_SLOTS = 14  # of a distinct-count sketch: a standard error of 0.8 %


def _value_hash(name: str, dtype: T.DataType) -> Column:
    """64-bit hash of a column's value, null for a null; sketches of plain text would leave out empty strings."""
    value = F.to_json(name, {"ignoreNullFields": "false"}) if isinstance(dtype, (T.StructType, T.ArrayType)) else F.col(name)
    return F.when(F.col(name).isNotNull(), F.xxhash64(value))


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog table and column: stored rows, nulls and about how many distinct values.

    One pass with a sketch per table and column, merged from partial sketches,
    so that nothing grows with the number of values. Estimates lie within a few
    percent. A table without rows has zeros.
    """
    log = load_warehouse_log(spark, folder)
    rows = final_contents(log)
    measures = []
    for name in LANDED_COLUMNS:
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(_value_hash(name, rows.schema[name].dataType), LOG2_SLOTS))
        measures += [F.count(name).alias(f"{name}_filled"), distinct.alias(f"{name}_distinct")]
    measured = rows.groupBy("table_id").agg(F.count(F.lit(1)).alias("stored"), *measures)
    columns = F.explode(F.array(*(
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col("stored") - F.col(f"{name}_filled")).alias("n_nulls"),
            F.col(f"{name}_distinct").alias("n_distinct"),
        )
        for name in LANDED_COLUMNS
    ))).alias("c")
    return log.table_defs.select("table_id").join(measured, "table_id", "left").select("table_id", "stored", columns).select(
        "table_id", "c.column_name", *(F.coalesce(c, F.lit(0)).alias(n) for c, n in
                                       (("stored", "n_rows"), ("c.n_nulls", "n_nulls"), ("c.n_distinct", "n_distinct"))),
    )


def _digests(rows: DataFrame) -> DataFrame:
    """Per table, a count and hash sums that are equal for equal rows in any order."""
    values = [*REPLAY_COLUMNS, *(F.col(c).isNull() for c in REPLAY_COLUMNS)]  # hashes skip nulls
    sums = [F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(20,0)")) for i in range(2)]
    return rows.groupBy("table_id").agg(F.struct(F.count(F.lit(1)), *sums).alias("digest"))


def replace_contents(new: DataFrame, touched: DataFrame, database: str, table: str) -> int:
    """Give the catalog tables in ``touched`` the rows of ``new``; returns how many changed.

    ``touched`` has each ``table_id`` with the partition its rows are to lie in. Partitions without a table
    that changes keep their files; a table without new rows is emptied. After a stop,
    the same call does the rest.
    """
    spark = new.sparkSession
    new = materialised(new.select(*REPLAY_COLUMNS))  # it may be computed from the rows it replaces
    stored = spark.table(qualified(database, table)).join(touched, "table_id", "left_semi")
    differs = ~F.col("old.digest").eqNullSafe(F.col("new.digest"))
    differing = _digests(stored).alias("old").join(_digests(new).alias("new"), "table_id", "full").where(differs).select("table_id")
    changed = materialised(touched.join(differing, "table_id", "left_semi"))
    n_changed = changed.count()
    if n_changed:
        replace_tables(new, changed, database, table)
    return n_changed


def failed_run_requests(log: WarehouseLog) -> DataFrame:
    """``request_id`` of every save that a failed or killed run asked for."""
    failed = log.job_runs.where(F.lower(F.trim("status")).isin("failed", "killed")).select("run_id")
    return log.save_requests.join(failed, "run_id", "left_semi").select("request_id").distinct()


def tables_saved_to(accepted: DataFrame, requests: DataFrame) -> DataFrame:
    """``table_id`` of every table that one of the requests wrote to."""
    return accepted.join(requests, "request_id", "left_semi").select("table_id").distinct()


def withdraw_requests(log: WarehouseLog, accepted: DataFrame, withdrawn: DataFrame, database: str, table: str) -> int:
    """Make stored tables hold what they would hold without the withdrawn requests; returns how many changed.

    Only tables that such a request wrote to are worked out again: its rows go,
    and rows that it replaced come back unless another request replaced them too.
    """
    touched = materialised(tables_saved_to(accepted, withdrawn).withColumn(GROUP, table_group(apart=True)))
    remaining = accepted.join(touched, "table_id", "left_semi").join(withdrawn, "request_id", "left_anti")
    return replace_contents(final_rows(remaining, log.landed_rows), touched, database, table)


def store_contents(log: WarehouseLog, accepted: DataFrame, doubtful: DataFrame, database: str, table: str) -> None:
    """Store what all tables hold after the accepted requests.

    Tables that a ``doubtful`` request wrote to lie apart from the others, which thus
    keep their files when these requests are withdrawn.
    """
    apart = tables_saved_to(accepted, doubtful).withColumn("__apart", F.lit(True))
    group = F.when(F.col("__apart"), table_group(apart=True)).otherwise(table_group())
    rows = final_rows(accepted, log.landed_rows).select(*REPLAY_COLUMNS).join(apart, "table_id", "left")
    save(rows.select(*REPLAY_COLUMNS, group.alias(GROUP)), database, table, partition_cols=[GROUP], rebalance=True)


def roll_back_failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Store all tables as the whole log leaves them, then undo the saves of failed and killed runs."""
    log = load_warehouse_log(spark, folder)
    _, accepted = decisions_and_accepted(log)
    failed = materialised(failed_run_requests(log))
    db = create_located_database(spark, "rollback")
    store_contents(log, accepted, failed, db, "contents")
    withdraw_requests(log, accepted, failed, db, "contents")
    return read_table(spark, db, "contents").select(*REPLAY_COLUMNS)


LAST_UPDATE = dt.datetime(2026, 4, 1, tzinfo=dt.UTC)
NEW_UPDATE = dt.datetime(2026, 6, 1, tzinfo=dt.UTC)


def contents_at(log: WarehouseLog, accepted: DataFrame, instant: dt.datetime) -> DataFrame:
    """Rows of the tables in ``accepted`` as they stood at an instant."""
    return final_rows(accepted.where(F.col("requested_ts") <= F.lit(instant)), log.landed_rows).select(*REPLAY_COLUMNS)


def changes_between(log: WarehouseLog, accepted: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Rows that a table holds more often at one instant than at the other, with ``change`` and ``n_copies``.

    Only tables that were saved to in between are compared.
    """
    low, high = sorted((since, until))
    saved = accepted.where((F.col("requested_ts") > F.lit(low)) & (F.col("requested_ts") <= F.lit(high))).select("table_id").distinct()
    between = materialised(accepted.join(saved, "table_id", "left_semi"))
    sides = [contents_at(log, between, instant).withColumn("n", F.lit(n)) for instant, n in ((since, -1), (until, 1))]
    counts = sides[0].unionByName(sides[1]).groupBy(*REPLAY_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
    return counts.select(*REPLAY_COLUMNS, F.expr("if(n > 0, 'added', 'removed')").alias("change"), F.abs("n").alias("n_copies"))


def apply_changes(changes: DataFrame, database: str, table: str) -> int:
    """Add and remove the changed rows in stored copies; returns how many tables changed. Changes are applied once."""
    touched = materialised(changes.select("table_id").distinct().withColumn(GROUP, table_group()))
    stored = changes.sparkSession.table(qualified(database, table)).join(touched, "table_id", "left_semi")
    signed = changes.select(*REPLAY_COLUMNS, F.expr("if(change = 'added', n_copies, -n_copies)").alias("n"))
    counts = stored.select(*REPLAY_COLUMNS, F.lit(1).cast("long").alias("n")).unionByName(signed).groupBy(*REPLAY_COLUMNS).agg(F.sum("n").alias("n"))
    rows = counts.where("n > 0").select(*REPLAY_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("n"))))
    return replace_contents(rows, touched, database, table)


def sync_table_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Bring copies of all tables from their last update to the new one; returns the changes that were sent."""
    log = load_warehouse_log(spark, folder)
    _, accepted = decisions_and_accepted(log)
    db = create_located_database(spark, "copies")
    copies = contents_at(log, accepted, LAST_UPDATE).withColumn(GROUP, table_group())
    save(copies, db, "copies", partition_cols=[GROUP], rebalance=True)
    save(changes_between(log, accepted, LAST_UPDATE, NEW_UPDATE), db, "changes")
    changes = read_table(spark, db, "changes")
    apply_changes(changes, db, "copies")
    return changes
