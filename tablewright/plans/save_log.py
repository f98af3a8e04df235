"""Checking the save log: which logged save calls the write layer accepts, and why not.

Every check the writer applies before touching a table is restated here as
column expressions over the whole log, so the log can be audited, its refused
rows quarantined and its accepted requests replayed without running one write
per request. A request is checked once even when it was logged twice.

Checks, in order; the first that fails names the refusal:

``bad_name``
    database or table name holds anything but ASCII letters, digits, '_'.
``bad_mode``
    mode neither null (overwrite) nor overwrite, append, overwrite_partitions.
``bad_format``
    format neither null nor parquet.
``bad_file_count``
    requested file count below 1.
``no_database``
    no database of that name (case ignored), or it was dropped at or before
    the request.
``no_table``
    no table definition with that database and table name (case ignored).
``schema_mismatch``
    incoming and stored schema differ in names (case counted) or types at any
    depth; order, nullability and metadata are ignored.
``partition_mismatch``
    partitioning given and different, in order, from the stored one.
``unpartitioned_target``
    overwrite_partitions on a table without partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import is_identifier, utc_date
from tablewright.functions.schema_json import schema_diff_col, schema_fields_col, signatures
from tablewright.operators.writer import WRITE_MODES
from tablewright.plans.graph import ensure_checkpoint_dir
from tablewright.sources.warehouse_log import LANDED_COLUMNS, load_warehouse_log

REASONS = (
    "bad_name",
    "bad_mode",
    "bad_format",
    "bad_file_count",
    "no_database",
    "no_table",
    "schema_mismatch",
    "partition_mismatch",
    "unpartitioned_target",
)


def distinct_requests(save_requests: DataFrame) -> DataFrame:
    """One row per request_id; entries logged twice are identical copies."""
    return save_requests.dropDuplicates(["request_id"])


def _targets(table_defs: DataFrame) -> DataFrame:
    return table_defs.select(
        F.col("table_id"),
        F.lower("db_name").alias("_db_key"),
        F.lower("table_name").alias("_table_key"),
        F.col("schema_json").alias("stored_schema_json"),
        F.col("partition_cols").alias("stored_partition_cols"),
    )


def _keyed(requests: DataFrame) -> DataFrame:
    return requests.withColumn("_db_key", F.lower("db_name")).withColumn("_table_key", F.lower("table_name"))


def with_targets(requests: DataFrame, table_defs: DataFrame) -> DataFrame:
    """Attach the target definition found by database and table name, case ignored."""
    return _keyed(requests).join(_targets(table_defs), ["_db_key", "_table_key"], "left")


def _hashed_signatures(texts: DataFrame, column: str, name: str) -> DataFrame:
    """SHA-256 of each distinct schema text as ``_text_hash``, and of its signature as ``name``."""
    return signatures(texts, column).select(_text_hash(column), F.sha2("signature", 256).alias(name))


def _text_hash(column: str) -> Column:
    return F.unhex(F.sha2(column, 256)).alias("_text_hash")


def _reason(live_db: Column, same_schema: Column) -> Column:
    mode, fmt = F.col("write_mode"), F.col("write_format")
    requested_parts = F.col("partition_cols")
    stored_parts = F.col("stored_partition_cols")
    return (
        F.when(~(is_identifier(F.col("db_name")) & is_identifier(F.col("table_name"))), "bad_name")
        .when(mode.isNotNull() & ~mode.isin(*WRITE_MODES), "bad_mode")
        .when(fmt.isNotNull() & (fmt != "parquet"), "bad_format")
        .when(F.col("num_files").isNotNull() & (F.col("num_files") < 1), "bad_file_count")
        .when(~live_db, "no_database")
        .when(F.col("table_id").isNull(), "no_table")
        .when(~same_schema, "schema_mismatch")
        .when(requested_parts.isNotNull() & ~requested_parts.eqNullSafe(stored_parts), "partition_mismatch")
        .when((mode == "overwrite_partitions") & (F.size(stored_parts) == 0), "unpartitioned_target")
    )


def validate_requests(save_requests: DataFrame, table_defs: DataFrame, warehouse_dbs: DataFrame) -> DataFrame:
    """Every distinct request with its target and decision.

    Adds ``table_id``, ``stored_partition_cols``, ``accepted``, ``reason`` and
    ``mode`` (the effective write mode, null meaning overwrite) to the request
    columns; the schema texts are left out. Schemas are compared through
    canonical signatures computed once per distinct text. Every text is hashed
    where it is read, so that the request log is shuffled without it.
    """
    incoming = _hashed_signatures(save_requests, "incoming_schema_json", "_incoming_sig")
    hashed = save_requests.select("*", _text_hash("incoming_schema_json")).drop("incoming_schema_json")
    requests = distinct_requests(hashed.join(incoming, "_text_hash", "left").drop("_text_hash"))
    stored = _hashed_signatures(table_defs, "schema_json", "_stored_sig")
    targets = _targets(table_defs).select("*", _text_hash("stored_schema_json")).drop("stored_schema_json")
    requests = _keyed(requests).join(
        targets.join(stored, "_text_hash", "left").drop("_text_hash"), ["_db_key", "_table_key"], "left"
    )
    databases = warehouse_dbs.select(F.lower("db_name").alias("_db_key"), F.col("dropped_ts").alias("_dropped_ts"))
    databases = databases.withColumn("_db_found", F.lit(True))
    checked = requests.join(databases, "_db_key", "left")

    live_db = F.coalesce(F.col("_db_found"), F.lit(False)) & (
        F.col("_dropped_ts").isNull() | (F.col("_dropped_ts") > F.col("requested_ts"))
    )
    same_schema = F.coalesce(F.col("_incoming_sig") == F.col("_stored_sig"), F.lit(False))
    reason = _reason(live_db, same_schema)
    return (
        checked.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("mode", F.coalesce(F.col("write_mode"), F.lit("overwrite")))
        .drop("_db_key", "_table_key", "_db_found", "_dropped_ts", "_incoming_sig", "_stored_sig")
    )


def validate_save_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Decision for every logged save request: accepted or the first failing check."""
    log = load_warehouse_log(spark, folder)
    checked = validate_requests(log.save_requests, log.table_defs, log.warehouse_dbs)
    return checked.select("request_id", "table_id", "accepted", "reason")


def outcome(reason: Column) -> Column:
    return F.coalesce(reason, F.lit("accepted"))


def outcomes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily (UTC) counts of requests by validation outcome."""
    log = load_warehouse_log(spark, folder)
    checked = validate_requests(log.save_requests, log.table_defs, log.warehouse_dbs)
    return checked.groupBy(
        utc_date(F.col("requested_ts")).alias("request_date"), outcome(F.col("reason")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("n_requests"))


def refused_rows(checked: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Landed rows of refused requests, tagged with the reason; repeated rows kept."""
    refused = checked.where(~F.col("accepted")).select("request_id", "reason")
    return landed_rows.join(refused, "request_id").select("request_id", "row_seq", "entity_key", "reason")


def request_lag_days(spark: SparkSession, folder: str) -> DataFrame:
    """How many whole days the rows of accepted saves trail their request, per target table."""
    log = load_warehouse_log(spark, folder)
    checked = validate_requests(log.save_requests, log.table_defs, log.warehouse_dbs)
    accepted = checked.where("accepted").select("request_id", "table_id", "requested_ts")
    # Rows are counted per (request, day) before the join: the join then moves one row per
    # pair instead of every landed row.
    per_day = log.landed_rows.groupBy("request_id", "business_date").agg(F.count(F.lit(1)).alias("_n"))
    rows = per_day.join(accepted, "request_id")
    lag = F.datediff(utc_date(F.col("requested_ts")), F.col("business_date")).cast("int")
    return rows.groupBy("table_id", lag.alias("lag_days")).agg(F.sum("_n").alias("n_rows"))


def field_differences(log) -> DataFrame:
    """``request_id, path, kind, stored_type, incoming_type`` for every request with a target."""
    requests = with_targets(distinct_requests(log.save_requests), log.table_defs).where(
        F.col("table_id").isNotNull()
    )
    pairs = requests.select("stored_schema_json", "incoming_schema_json").distinct()
    diffs = pairs.withColumn("diff", schema_diff_col(F.col("stored_schema_json"), F.col("incoming_schema_json")))
    joined = requests.select("request_id", "stored_schema_json", "incoming_schema_json").join(
        diffs, ["stored_schema_json", "incoming_schema_json"]
    )
    return joined.select("request_id", F.explode("diff").alias("d")).select(
        "request_id", "d.path", "d.kind", "d.stored_type", "d.incoming_type"
    )


def schema_diff_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every field-level difference between a request's incoming schema and its target's."""
    return field_differences(load_warehouse_log(spark, folder))


def schema_drift_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per target table and week: requests received and how many carried each kind of schema drift.

    ``week_start`` is the Monday of the request's UTC date. A request counts
    once per kind however many fields differ.
    """
    log = load_warehouse_log(spark, folder)
    requests = with_targets(distinct_requests(log.save_requests), log.table_defs).where(
        F.col("table_id").isNotNull()
    )
    day = utc_date(F.col("requested_ts"))
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    kinds = field_differences(log).groupBy("request_id").agg(
        *[F.max(F.col("kind") == k).alias(f"_{k}") for k in ("missing", "extra", "type")]
    )
    flagged = requests.select("request_id", "table_id", monday.alias("week_start")).join(kinds, "request_id", "left")
    return flagged.groupBy("table_id", "week_start").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("_missing")).alias("n_missing"),
        F.count_if(F.col("_extra")).alias("n_extra"),
        F.count_if(F.col("_type")).alias("n_type"),
    )


def describe_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalog table and top-level column of its stored schema."""
    log = load_warehouse_log(spark, folder)
    defs = log.table_defs.select("table_id", "schema_json", "partition_cols")
    fields = defs.select("schema_json").distinct().withColumn("fields", schema_fields_col(F.col("schema_json")))
    exploded = defs.join(fields, "schema_json").select(
        "table_id", "partition_cols", F.explode("fields").alias("f")
    )
    return exploded.select(
        "table_id",
        "f.column_name",
        "f.position",
        "f.data_type",
        "f.nullable",
        F.array_contains("partition_cols", F.col("f.column_name")).alias("is_partition"),
    )


DUPLICATE_LOG_ENTRIES_SQL = """
SELECT request_id, count(*) AS n_entries FROM save_requests GROUP BY 1 HAVING count(*) > 1
"""


def duplicate_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids logged more than once, with their number of entries."""
    log = load_warehouse_log(spark, folder)
    counts = log.save_requests.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_entries"))
    return counts.where(F.col("n_entries") > 1)


DUPLICATE_LANDED_ROWS_SQL = """
SELECT request_id, row_seq, count(*) AS n_copies FROM landed_rows GROUP BY 1, 2 HAVING count(*) > 1
"""


def duplicate_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(request_id, row_seq) pairs delivered more than once, with their number of copies."""
    log = load_warehouse_log(spark, folder)
    counts = log.landed_rows.groupBy("request_id", "row_seq").agg(F.count(F.lit(1)).alias("n_copies"))
    return counts.where(F.col("n_copies") > 1)


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog table: accepted and refused saves and the time of the last accepted one.

    Tables nobody saved to appear with zero counts and a null time, which is
    how a stale or abandoned table shows up.
    """
    log = load_warehouse_log(spark, folder)
    checked = validate_requests(log.save_requests, log.table_defs, log.warehouse_dbs)
    per_table = checked.where(F.col("table_id").isNotNull()).groupBy("table_id").agg(
        F.count_if(F.col("accepted")).alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_refused"),
        F.max(F.when(F.col("accepted"), F.col("requested_ts"))).alias("last_accepted_ts"),
    )
    return log.table_defs.select("table_id").join(per_table, "table_id", "left").select(
        "table_id",
        F.coalesce(F.col("n_accepted"), F.lit(0)).alias("n_accepted"),
        F.coalesce(F.col("n_refused"), F.lit(0)).alias("n_refused"),
        "last_accepted_ts",
    )


# Settings two deliveries must share (compared exactly, nulls equal).
DELIVERY_SETTINGS = (
    "db_name", "table_name", "write_mode", "write_format", "partition_cols", "num_files", "incoming_schema_json",
)
ROW_CONTENT = tuple(c for c in LANDED_COLUMNS if c != "request_id")


def _row_hashes(landed_rows: DataFrame) -> DataFrame:
    """Two independent hashes of each row's content (request_id excluded; null positions included)."""
    content = [F.col(c) for c in ROW_CONTENT]
    nulls = F.array(*[c.isNull() for c in content])
    return landed_rows.select(
        "request_id",
        F.xxhash64(*content, nulls).cast("decimal(38,0)").alias("_h1"),
        F.hash(*content, nulls).cast("decimal(38,0)").alias("_h2"),
    )


def _row_digest_sums(landed_rows: DataFrame) -> DataFrame:
    """Per request, sums over the SHA-256 digests of its rows: they agree for equal multisets of rows only."""
    # JSON text would cut timestamps to milliseconds.
    content = [F.unix_micros(c).alias(c) if c == "event_ts" else F.col(c) for c in ROW_CONTENT]
    digests = landed_rows.select("request_id", F.sha2(F.to_json(F.struct(*content)), 256).alias("_digest"))
    parts = [F.conv(F.substring("_digest", start, 15), 16, 10).cast("decimal(38,0)") for start in (1, 16, 31, 46)]
    return digests.groupBy("request_id").agg(*[F.sum(part).alias(f"_d{i}") for i, part in enumerate(parts)])


def delivery_groups(save_requests: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """``request_id``, ``group`` and ``log_order`` for every request with rows, grouped by delivery.

    Requests fall into one group when their settings are equal and their rows
    are equal as multisets. Each request's rows are summarised by a multiset
    fingerprint (row count and the exact sums of two row hashes), which is
    built by partial aggregation, so no request's rows meet in one task. Every
    group of two or more requests is then verified exactly: each distinct row
    must occur equally often in every member. Members of a group that fails
    (a fingerprint collision) are regrouped by sums of their rows' SHA-256
    digests. ``group`` is a SHA-256 of the grouping key, so that the rows
    joined with it stay short; the settings, with their long schema texts, are
    hashed where they are read.
    """
    prints = _row_hashes(landed_rows).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2")
    )
    requests = distinct_requests(save_requests.select(
        "request_id",
        F.struct(F.col("requested_ts").alias("ts"), F.col("request_id").alias("id")).alias("log_order"),
        F.sha2(F.to_json(F.struct(*DELIVERY_SETTINGS)), 256).alias("_settings"),
    ))
    # Both sides have a row per request. The planner would judge them by their compressed files and broadcast them.
    ensure_checkpoint_dir(save_requests.sparkSession)
    members = requests.hint("merge").join(prints, "request_id").select(
        "request_id", "log_order", F.sha2(F.concat_ws(" ", "_settings", "_n", "_s1", "_s2"), 256).alias("group")
    ).checkpoint()
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > 1)
    shared = members.join(sizes, "group")

    # Exact check of shared groups: per (group, row content), the number of members holding
    # the row and how often each holds it must be the same for all members.
    content = [F.col(c) for c in ROW_CONTENT]
    rows = landed_rows.join(shared.select("request_id", "group", "_size"), "request_id")
    per_member = rows.groupBy("group", "_size", "request_id", *content).agg(F.count(F.lit(1)).alias("_k"))
    per_row = per_member.groupBy("group", "_size", *content).agg(
        F.count(F.lit(1)).alias("_holders"), F.min("_k").alias("_lo"), F.max("_k").alias("_hi")
    )
    broken = (
        per_row.where((F.col("_holders") != F.col("_size")) | (F.col("_lo") != F.col("_hi")))
        .select("group")
        .distinct()
    )
    fine = members.join(broken, "group", "left_anti")
    suspect = members.join(broken, "group", "left_semi")
    digests = _row_digest_sums(landed_rows.join(suspect.select("request_id"), "request_id"))
    regrouped = suspect.join(digests, "request_id").select(
        "request_id", "log_order", F.sha2(F.concat_ws(" ", "group", "_d0", "_d1", "_d2", "_d3"), 256).alias("group")
    )
    return fine.unionByName(regrouped)


def redelivered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that deliver again the same rows, with the same settings, as an earlier request.

    Each redelivering request is paired with the earliest request of its
    delivery group (log order: requested_ts, then request_id).
    """
    log = load_warehouse_log(spark, folder)
    groups = delivery_groups(log.save_requests, log.landed_rows)
    first = groups.groupBy("group").agg(F.min("log_order").alias("_first"))
    return (
        groups.join(first, "group")
        .where(F.col("log_order") > F.col("_first"))
        .select("request_id", F.col("_first.id").alias("original_request_id"))
    )
