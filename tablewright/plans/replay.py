"""Replaying the save log: what every catalog table holds after the accepted saves.

Applying tens of thousands of saves one write at a time does not scale, so
the replay is stated as a set computation over the whole log. Accepted
requests are ordered by ``(requested_ts, request_id)``. A row carried by
request ``r`` into table ``t`` is stored in the end unless a later accepted
request on ``t``

* is a full overwrite (``overwrite`` or a null mode), or
* is a partition reload (``overwrite_partitions``) whose rows include the
  row's partition (its values of the table's partition columns).

That is exactly the outcome of applying the requests in log order: appends
add rows, full overwrites replace everything (an empty one empties the
table), reloads replace the partitions they carry (an empty one changes
nothing). Partition values are compared as stored, where an empty string in
a partition column becomes null.

The same formulation answers "what did the table hold at instant T" (apply
only requests at or before T) and, through each row's lifetime (from its
request until the first later request that removes it), row counts at many
instants at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.windows import hour_bucket, next_marked, running_sum
from tablewright.operators.catalog import create_located_database
from tablewright.operators.writer import save
from tablewright.plans.graph import ensure_checkpoint_dir
from tablewright.plans.save_log import refused_rows, validate_requests
from tablewright.sources.reader import read_table
from tablewright.sources.warehouse_log import LANDED_COLUMNS, WarehouseLog, load_warehouse_log

ORDER = "log_order"
REPLAY_COLUMNS = ["table_id", "request_id", "row_seq", "entity_key", "business_date", "region_code", "amount"]


def log_order() -> Column:
    """Position of a request in the log: ``(requested_ts, request_id)``, comparable as a struct."""
    return F.struct(F.col("requested_ts").alias("ts"), F.col("request_id").alias("id"))


def accepted_requests(checked: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Accepted requests with target, effective mode, stored partitioning and log position."""
    accepted = checked.where("accepted")
    if as_of is not None:
        accepted = accepted.where(F.col("requested_ts") <= F.lit(as_of))
    return accepted.select(
        "request_id",
        "table_id",
        "mode",
        "requested_ts",
        "stored_partition_cols",
        log_order().alias(ORDER),
    )


def materialised(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint directory and read it from there.

    Used for the request-level decisions that several branches of a replay
    plan consume, so that validation (and its schema UDF) runs once, and a
    lost executor does not send the job back to the raw log.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def decisions_and_accepted(log: WarehouseLog, as_of: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Request decisions, materialised once, and the accepted requests among them."""
    checked = validate_requests(log.save_requests, log.table_defs, log.warehouse_dbs)
    decisions = materialised(
        checked.select("request_id", "table_id", "accepted", "reason", "mode", "requested_ts", "stored_partition_cols")
    )
    return decisions, accepted_requests(decisions, as_of)


def _stored_value(name: str, dtype: T.DataType) -> Column:
    """A landed column as stored: an empty string in a partition column becomes null."""
    col = F.col(name)
    if isinstance(dtype, T.StringType):
        is_partition = F.array_contains(F.col("stored_partition_cols"), name)
        return F.when(is_partition, F.nullif(col, F.lit(""))).otherwise(col)
    return col


def partition_column_names(accepted: DataFrame, columns: list[str]) -> list[str]:
    """Landed columns that some target table is partitioned by, in landed-column order.

    The list is at most as long as the landed schema, so it is brought to the
    driver; expressions then refer to these columns only, and the scan of the
    landed rows keeps its column pruning.
    """
    used = accepted.select(F.explode("stored_partition_cols").alias("c")).distinct().collect()
    names = {r.c for r in used}
    return [c for c in columns if c in names]


def partition_key(schema: T.StructType, names: list[str]) -> Column:
    """JSON text of the row's partition values, in partition-column order; nulls kept."""
    candidates = [f for f in schema.fields if f.name in names]

    def value(name: Column) -> Column:
        expr = F.lit(None).cast("string")
        for f in candidates:
            stored = _stored_value(f.name, f.dataType).cast("string")
            expr = F.when(name == f.name, stored).otherwise(expr)
        return expr

    return F.to_json(F.transform(F.col("stored_partition_cols"), value))


def stored_rows(accepted: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Every landed row of an accepted request, as its target would store it.

    Columns: the landed columns (as stored), ``table_id``, ``mode``,
    ``log_order`` and ``partition_key``. Repeated landed rows stay repeated.
    Only columns that some table is partitioned by are rewritten, so unused
    columns are still pruned from the scan.
    """
    schema = landed_rows.schema
    names = partition_column_names(accepted, schema.names)
    rows = landed_rows.join(accepted, "request_id")
    stored = [
        (_stored_value(f.name, f.dataType) if f.name in names else F.col(f.name)).alias(f.name)
        for f in schema.fields
    ]
    return rows.select(
        *stored,
        "table_id",
        "mode",
        "stored_partition_cols",
        ORDER,
        partition_key(schema, names).alias("partition_key"),
    )


def surviving_rows(rows: DataFrame) -> DataFrame:
    """Rows of live requests that no later reload of their partition removed."""
    last_reload = (
        rows.where(F.col("mode") == "overwrite_partitions")
        .groupBy("table_id", "partition_key")
        .agg(F.max(ORDER).alias("_last_reload"))
    )
    kept = rows.join(last_reload, ["table_id", "partition_key"], "left").where(
        F.col("_last_reload").isNull() | (F.col(ORDER) >= F.col("_last_reload"))
    )
    return kept.drop("_last_reload")


def live_requests(accepted: DataFrame) -> DataFrame:
    """Accepted requests at or after the last full overwrite of their table.

    Rows of earlier requests can never be stored in the end, so they are left
    out before the landed rows are joined, and never travel through a shuffle.
    """
    last_full = (
        accepted.where(F.col("mode") == "overwrite").groupBy("table_id").agg(F.max(ORDER).alias("_last_full"))
    )
    live = accepted.join(last_full, "table_id", "left")
    return live.where(F.col("_last_full").isNull() | (F.col(ORDER) >= F.col("_last_full"))).drop("_last_full")


def final_rows(accepted: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Stored rows after applying ``accepted`` in log order (see the module description)."""
    live = live_requests(accepted)
    return surviving_rows(stored_rows(live, landed_rows))


def final_contents(log: WarehouseLog, as_of: dt.datetime | None = None) -> DataFrame:
    """Stored rows of every catalog table after the accepted saves (at or before ``as_of``)."""
    _, accepted = decisions_and_accepted(log, as_of)
    return final_rows(accepted, log.landed_rows)


def _clustered(df: DataFrame) -> DataFrame:
    """Sort each output file by table and request, so row-group statistics on table_id let a
    read of one table skip the rest. Sorting within the existing partitions adds no shuffle
    (a range repartition would run the whole replay once more just to sample its bounds)."""
    return df.sortWithinPartitions("table_id", "request_id", "row_seq")


def replay_save_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole save log and return every table's final rows.

    The final rows are saved as one managed table, clustered by table so that
    reads of a single table skip other tables' files; refused requests' rows
    are saved to a quarantine table with their reason. Rerunning the job
    overwrites both tables with the same result, so a stopped run can simply
    be started again.
    """
    log = load_warehouse_log(spark, folder)
    checked, accepted = decisions_and_accepted(log)
    final = final_rows(accepted, log.landed_rows)
    db = create_located_database(spark, "replay")
    save(_clustered(final.select(*REPLAY_COLUMNS)), db, "replayed_rows")
    save(refused_rows(checked, log.landed_rows), db, "quarantined_rows")
    return read_table(spark, db, "replayed_rows")


def quarantine_refused_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows of refused requests with the refusal reason, saved as their own table."""
    log = load_warehouse_log(spark, folder)
    checked = validate_requests(log.save_requests, log.table_defs, log.warehouse_dbs)
    db = create_located_database(spark, "quarantine")
    save(refused_rows(checked, log.landed_rows), db, "quarantined_rows")
    return read_table(spark, db, "quarantined_rows")


# Instant and table used by the registered as-of query: the shared daily
# postings table (id 2) as it stood at the start of April 2026.
AS_OF_TABLE_ID = 2
AS_OF_INSTANT = dt.datetime(2026, 4, 1, tzinfo=dt.UTC)


def table_state(log: WarehouseLog, table_id: int, as_of: dt.datetime) -> DataFrame:
    """Rows of one table as they stood at ``as_of``."""
    checked = validate_requests(log.save_requests, log.table_defs, log.warehouse_dbs)
    accepted = materialised(accepted_requests(checked, as_of).where(F.col("table_id") == F.lit(table_id)))
    rows = final_rows(accepted, log.landed_rows)
    return rows.select(*REPLAY_COLUMNS[1:])


def table_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Contents of table 2 at 2026-04-01T00:00Z, replayed from the save log."""
    return table_state(load_warehouse_log(spark, folder), AS_OF_TABLE_ID, AS_OF_INSTANT)


def entity_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, account key and business day: rows, exact amount total, null amounts.

    Aggregated over the final table contents and saved partitioned by day.
    """
    final = final_contents(load_warehouse_log(spark, folder))
    totals = final.groupBy("table_id", "entity_key", "business_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("amount").isNull()).alias("n_null_amount"),
    )
    db = create_located_database(spark, "entity_daily_totals")
    # The totals are small next to the rows; rebalancing them on the day keeps one file set per day.
    save(totals, db, "entity_daily_totals", partition_cols=["business_date"], rebalance=True)
    return read_table(spark, db, "entity_daily_totals").select(
        "table_id", "entity_key", "business_date", "n_rows", "total_amount", "n_null_amount"
    )


def table_sizes_after_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog table: stored rows, partitions and last applied request after the replay."""
    log = load_warehouse_log(spark, folder)
    _, accepted = decisions_and_accepted(log)
    final = final_rows(accepted, log.landed_rows)
    sizes = final.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("partition_key").alias("_partitions")
    )
    last = accepted.groupBy("table_id").agg(F.max(ORDER).alias("_last"))
    tables = log.table_defs.select("table_id", "partition_cols")
    joined = tables.join(sizes, "table_id", "left").join(last, "table_id", "left")
    partitioned = F.size("partition_cols") > 0
    return joined.select(
        "table_id",
        F.coalesce(F.col("_rows"), F.lit(0)).alias("n_rows"),
        F.when(partitioned, F.coalesce(F.col("_partitions"), F.lit(0))).alias("n_partitions"),
        F.col("_last.id").alias("last_request_id"),
    )


def replay_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: stored rows, distinct rows (request_id ignored) and extra copies."""
    final = final_contents(load_warehouse_log(spark, folder))
    row_columns = [c for c in LANDED_COLUMNS if c != "request_id"]
    copies = final.groupBy("table_id", *row_columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_table = copies.groupBy("table_id").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_table.withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))


# ---------------------------------------------------------------------------
# Row lifetimes


def row_groups(accepted: DataFrame, rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Rows grouped by (table, request, partition) with each removal request.

    ``killer`` is the log position of the first later accepted request that
    removes the group's rows: the next full overwrite of the table or the next
    reload of the same partition; null when the rows survive to the end.
    ``measures`` are aggregates over the group's rows (counts).
    """
    groups = rows.groupBy("table_id", "request_id", "mode", ORDER, "partition_key").agg(
        *[m.alias(name) for name, m in measures.items()]
    )
    # Windows run per (table, hour of request) so that a table taking most of
    # the log never lands in a single task.
    bucket = hour_bucket(F.col(f"{ORDER}.ts"))
    groups = next_marked(
        groups, ["table_id", "partition_key"], ORDER, F.col("mode") == "overwrite_partitions", bucket, "_next_reload"
    )
    next_full = next_marked(
        accepted.select("request_id", "table_id", "mode", ORDER),
        ["table_id"],
        ORDER,
        F.col("mode") == "overwrite",
        bucket,
        "_next_full",
    ).select("request_id", "_next_full")
    groups = groups.join(next_full, "request_id")
    return groups.withColumn("killer", F.least("_next_full", "_next_reload")).drop("_next_full", "_next_reload")


def reload_row_losses(spark: SparkSession, folder: str) -> DataFrame:
    """For each accepted overwrite or reload: stored rows it removed and rows it wrote."""
    log = load_warehouse_log(spark, folder)
    _, accepted = decisions_and_accepted(log)
    rows = stored_rows(accepted, log.landed_rows)
    # One pass over the landed rows: both answers come from the (table, request, partition) counts.
    groups = materialised(row_groups(accepted, rows, {"n": F.count(F.lit(1))}))
    removed = (
        groups.where(F.col("killer").isNotNull())
        .groupBy(F.col("killer.id").alias("request_id"))
        .agg(F.sum("n").alias("n_removed"))
    )
    added = groups.groupBy("request_id").agg(F.sum("n").alias("n_added"))
    overwrites = accepted.where(F.col("mode").isin("overwrite", "overwrite_partitions")).select(
        "request_id", "table_id"
    )
    return overwrites.join(removed, "request_id", "left").join(added, "request_id", "left").select(
        "request_id",
        "table_id",
        F.coalesce(F.col("n_removed"), F.lit(0)).alias("n_removed"),
        F.coalesce(F.col("n_added"), F.lit(0)).alias("n_added"),
    )


def _predicate_column(stored: DataFrame, text: str) -> Column:
    """The predicate as a boolean column over the stored columns, or null when it cannot be analysed."""
    try:
        column = F.expr(text)
        stored.select(column).schema  # analyse now: unknown columns or bad syntax surface here
    except AnalysisException:
        return F.lit(None).cast("boolean")
    return column.cast("boolean")


PREDICATES_PER_PASS = 200


def _count_changes(groups: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """``table_id, p, ts, delta``: how each measure of a table changes at each instant.

    A group's counts are added at its request time and removed at its killer's time.
    """
    numbered = [int(name.split("_")[1]) for name in measures]
    counts = F.array(*[F.struct(F.lit(i).alias("p"), F.col(f"n_{i}").alias("n")) for i in numbered])
    births = groups.select("table_id", F.col(f"{ORDER}.ts").alias("ts"), F.explode(counts).alias("c"))
    deaths = groups.where(F.col("killer").isNotNull()).select(
        "table_id", F.col("killer.ts").alias("ts"), F.explode(counts).alias("c")
    )
    deaths = deaths.withColumn("c", F.struct(F.col("c.p").alias("p"), (-F.col("c.n")).alias("n")))
    return (
        births.unionByName(deaths)
        .groupBy("table_id", F.col("c.p").alias("p"), "ts")
        .agg(F.sum("c.n").alias("delta"))
    )


def point_in_time_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's declared reads evaluated against the tables as they stood at the run's start.

    For every (run, input) naming a catalog table exactly: ``n_rows`` stored
    rows at the run's ``started_ts`` and ``n_matching`` of them for which the
    input's predicate is true (a null predicate matches all rows).

    Rows are counted through their lifetimes: a (table, request, partition)
    group adds its counts at its request time and removes them when the
    first later overwrite or reload takes it out. The count at instant T is
    the running total of these changes up to T, computed per table and
    predicate with one window over the change events and the read instants.
    Distinct predicate texts (a small vocabulary of filters) are brought to
    the driver to build one column expression each.
    """
    log = load_warehouse_log(spark, folder)
    _, accepted = decisions_and_accepted(log)
    rows = stored_rows(accepted, log.landed_rows)

    reads = log.job_runs.select("run_id", "started_ts", F.explode("inputs").alias("i")).select(
        "run_id", "started_ts", "i.param", "i.db_name", "i.table_name", "i.predicate"
    )
    tables = log.table_defs.select("table_id", "db_name", "table_name")
    reads = reads.join(tables, ["db_name", "table_name"])

    predicates = [r[0] for r in reads.select("predicate").where(F.col("predicate").isNotNull()).distinct().collect()]
    predicates.sort()
    numbers = list(range(1, len(predicates) + 1))
    # Predicate counts are aggregated PREDICATES_PER_PASS at a time, so a large vocabulary of
    # filters takes several passes instead of one aggregate with thousands of columns.
    chunks = [numbers[i : i + PREDICATES_PER_PASS] for i in range(0, len(numbers), PREDICATES_PER_PASS)] or [[]]
    passes = []
    for k, chunk in enumerate(chunks):
        measures = {"n_0": F.count(F.lit(1))} if k == 0 else {}
        for i in chunk:
            measures[f"n_{i}"] = F.count_if(F.coalesce(_predicate_column(log.landed_rows, predicates[i - 1]), F.lit(False)))
        # Each group feeds both its additions and its removals: compute the groups once.
        passes.append(_count_changes(materialised(row_groups(accepted, rows, measures)), measures))
    events = passes[0]
    for more in passes[1:]:
        events = events.unionByName(more)
    events = events.select(
        "table_id", "p", "ts", "delta", F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("string").alias("param"),
    )

    index = spark.createDataFrame(
        [(t, i) for i, t in enumerate(predicates, start=1)], "predicate string, p int"
    )
    indexed = reads.join(index, "predicate", "left")
    probes = indexed.select(
        "table_id",
        F.explode(F.array_distinct(F.array(F.lit(0), F.coalesce(F.col("p"), F.lit(0))))).alias("p"),
        F.col("started_ts").alias("ts"),
        F.lit(0).cast("bigint").alias("delta"),
        F.lit(1).alias("kind"),
        "run_id",
        "param",
    )
    stood = (
        running_sum(events.unionByName(probes), ["table_id", "p"], ["ts", "kind"], "delta", hour_bucket(F.col("ts")), "n")
        .where(F.col("kind") == 1)
        .select("run_id", "param", "p", "n")
    )
    totals = stood.where(F.col("p") == 0).select("run_id", "param", F.col("n").alias("n_rows"))
    matches = stood.select("run_id", "param", F.col("p").alias("match_p"), F.col("n").alias("n_match"))
    result = indexed.select("run_id", "param", F.coalesce(F.col("p"), F.lit(0)).alias("match_p"))
    result = result.join(totals, ["run_id", "param"]).join(matches, ["run_id", "param", "match_p"])
    return result.select(
        "run_id",
        "param",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_match"), F.lit(0)).cast("bigint").alias("n_matching"),
    )


def partition_reload_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each partition of each table was reloaded by an accepted partition-only overwrite.

    Partitions rewritten again and again point at producers that resend whole
    days instead of the rows that changed. ``partition`` is the JSON list of
    the partition values as stored.
    """
    log = load_warehouse_log(spark, folder)
    _, accepted = decisions_and_accepted(log)
    reloads = accepted.where(F.col("mode") == "overwrite_partitions")
    touched = stored_rows(reloads, log.landed_rows).select("table_id", "request_id", "partition_key").distinct()
    return touched.groupBy("table_id", F.col("partition_key").alias("partition")).agg(
        F.count(F.lit(1)).alias("n_reloads")
    )


# ---------------------------------------------------------------------------
# Incremental replay

STATE_COLUMNS = ["table_id", *LANDED_COLUMNS]


def advance_tables(
    state: DataFrame,
    new: DataFrame,
    earlier: DataFrame,
    everything: DataFrame,
    landed_rows: DataFrame,
    table_defs: DataFrame,
) -> DataFrame:
    """New stored rows of every table that the accepted requests ``new`` touch.

    ``state`` holds the tables' stored rows (``STATE_COLUMNS``) after the
    accepted requests ``earlier``; ``everything`` is all accepted requests.
    For a table whose new requests all come after its earlier ones, the
    result is its stored rows minus rows of the new requests themselves (so
    applying the same requests twice is harmless), minus rows that the new
    full overwrites and partition reloads remove, plus the new requests'
    surviving rows. A table receiving a request older than one already
    applied is recomputed from ``everything`` instead.
    """
    previous = earlier.groupBy("table_id").agg(F.max(ORDER).alias("_previous"))
    first_new = new.groupBy("table_id").agg(F.min(ORDER).alias("_first"))
    late = first_new.join(previous, "table_id").where(F.col("_first") < F.col("_previous")).select("table_id")
    recomputed = final_rows(everything.join(late, "table_id", "left_semi"), landed_rows).select(*STATE_COLUMNS)

    in_order = new.join(late, "table_id", "left_anti")
    current = (
        state.join(in_order.select("table_id").distinct(), "table_id", "left_semi")
        .join(in_order.select("request_id"), "request_id", "left_anti")
    )
    parts = table_defs.select("table_id", F.col("partition_cols").alias("stored_partition_cols"))
    names = partition_column_names(new, list(LANDED_COLUMNS))
    keyed = current.join(parts, "table_id").withColumn("partition_key", partition_key(landed_rows.schema, names))
    overwritten = in_order.where(F.col("mode") == "overwrite").select("table_id").distinct()
    reloaded = (
        stored_rows(in_order.where(F.col("mode") == "overwrite_partitions"), landed_rows)
        .select("table_id", "partition_key")
        .distinct()
    )
    kept = (
        keyed.join(overwritten, "table_id", "left_anti")
        .join(reloaded, ["table_id", "partition_key"], "left_anti")
        .select(*STATE_COLUMNS)
    )
    added = final_rows(in_order, landed_rows).select(*STATE_COLUMNS)
    return kept.unionByName(added).unionByName(recomputed)


# Cut-off of the registered incremental replay: the log up to it is replayed in full,
# the rest applied incrementally.
INCREMENTAL_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.UTC)


def replay_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the save log in two steps: in full up to a cut-off, then only the later requests.

    This is how a daily job keeps the replayed tables current without
    reading the whole log again: the stored state of the first step is
    advanced with the requests logged after it, touching only the tables
    they name. The result equals a full replay.
    """
    log = load_warehouse_log(spark, folder)
    _, accepted = decisions_and_accepted(log)
    before = F.col("requested_ts") <= F.lit(INCREMENTAL_CUTOFF)
    earlier, new = accepted.where(before), accepted.where(~before)
    db = create_located_database(spark, "replay_incremental")
    save(_clustered(final_rows(earlier, log.landed_rows).select(*STATE_COLUMNS)), db, "state_at_cutoff")
    state = read_table(spark, db, "state_at_cutoff")
    changed = advance_tables(state, new, earlier, accepted, log.landed_rows, log.table_defs)
    untouched = state.join(new.select("table_id").distinct(), "table_id", "left_anti")
    save(_clustered(untouched.unionByName(changed)), db, "replayed_rows")
    return read_table(spark, db, "replayed_rows").select(*REPLAY_COLUMNS)
