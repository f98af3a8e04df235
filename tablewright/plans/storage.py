"""The warehouse file listing: where data lives, what it costs, and what nobody owns.

A file's database root is its database's ``location_uri`` or, when that is
null, the default ``file:/data/warehouse/<db_name>.db``. Below the root, the
first path segment is the table directory, the last the file name, and the
segments between (joined by '/' as written) the partition. Data files are
those whose name starts with neither '_' nor '.'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import is_data_file
from tablewright.plans.save_log import validate_requests
from tablewright.sources.warehouse_log import load_warehouse_log

DEFAULT_WAREHOUSE = "file:/data/warehouse"
SMALL_FILE_BYTES = 8 * 1024 * 1024


PLACED_FILES_SQL = """
WITH roots AS (
    SELECT db_name, coalesce(location_uri, 'file:/data/warehouse/' || db_name || '.db') AS root, dropped_ts
    FROM warehouse_dbs
),
placed AS (
    SELECT f.*, r.db_name IS NOT NULL AS known_db, r.dropped_ts IS NOT NULL AS dropped,
           coalesce(starts_with(f.file_path, r.root || '/'), false) AS under_root,
           CASE WHEN starts_with(f.file_path, r.root || '/')
                THEN string_split(substr(f.file_path, length(r.root) + 2), '/') END AS parts,
           left(string_split(f.file_path, '/')[-1], 1) NOT IN ('_', '.') AS is_data
    FROM storage_files f LEFT JOIN roots r USING (db_name)
)
SELECT *, parts[1] AS table_dir, array_to_string(parts[2:len(parts) - 1], '/') AS "partition" FROM placed
"""


def database_roots(warehouse_dbs: DataFrame) -> DataFrame:
    """``db_name``, ``root``, ``dropped``, ``is_scratch`` for every database."""
    default = F.concat(F.lit(DEFAULT_WAREHOUSE + "/"), F.col("db_name"), F.lit(".db"))
    return warehouse_dbs.select(
        "db_name",
        F.coalesce(F.col("location_uri"), default).alias("root"),
        F.col("dropped_ts").isNotNull().alias("dropped"),
        "is_scratch",
    )


def placed_files(storage_files: DataFrame, warehouse_dbs: DataFrame) -> DataFrame:
    """Every listed file with its database's root and, when under it, table_dir and partition.

    ``known_db`` is false for files whose database is not in the catalog;
    ``under_root`` is false when the path does not start with ``root + '/'``.
    """
    roots = database_roots(warehouse_dbs).withColumn("known_db", F.lit(True))
    files = storage_files.join(roots, "db_name", "left")
    prefix = F.concat(F.col("root"), F.lit("/"))
    under = F.coalesce(F.col("file_path").startswith(prefix), F.lit(False))
    rest = F.when(under, F.substring(F.col("file_path"), F.length(prefix) + 1, 1 << 30))
    parts = F.split(rest, "/")
    n = F.size(parts)
    return files.select(
        "file_path",
        "db_name",
        "size_bytes",
        "row_count",
        F.coalesce(F.col("known_db"), F.lit(False)).alias("known_db"),
        F.coalesce(F.col("dropped"), F.lit(False)).alias("dropped"),
        under.alias("under_root"),
        F.when(under, parts.getItem(0)).alias("table_dir"),
        F.when(under, F.array_join(F.slice(parts, 2, F.greatest(n - 2, F.lit(0))), "/")).alias("partition"),
        is_data_file(F.col("file_path")).alias("is_data"),
    )


def _data_files_under_root(log) -> DataFrame:
    placed = placed_files(log.storage_files, log.warehouse_dbs)
    return placed.where(F.col("under_root") & F.col("is_data"))


STORAGE_BY_PARTITION_SQL = f"""
WITH p AS ({PLACED_FILES_SQL})
SELECT db_name, table_dir, "partition", count(*) AS n_files, sum(size_bytes) AS total_bytes,
       sum(row_count) AS total_rows
FROM p WHERE under_root AND is_data GROUP BY 1, 2, 3
"""


def storage_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Data files, bytes and rows per database, table directory and partition."""
    files = _data_files_under_root(load_warehouse_log(spark, folder))
    return files.groupBy("db_name", "table_dir", "partition").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.sum("row_count").alias("total_rows"),
    )


ORPHAN_FILES_SQL = f"""
WITH p AS ({PLACED_FILES_SQL}),
t AS (
    SELECT p.file_path,
           CASE WHEN NOT p.known_db THEN 'unknown_database'
                WHEN p.dropped THEN 'dropped_database'
                WHEN NOT p.under_root THEN 'outside_root'
                WHEN NOT EXISTS (SELECT 1 FROM table_defs d
                                 WHERE d.db_name = p.db_name AND d.table_name = p.table_dir) THEN 'unknown_table'
           END AS reason
    FROM p
)
SELECT file_path, reason FROM t WHERE reason IS NOT NULL
"""


def orphan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files that belong to no live catalog table, with the first reason that applies."""
    log = load_warehouse_log(spark, folder)
    placed = placed_files(log.storage_files, log.warehouse_dbs)
    tables = log.table_defs.select("db_name", F.col("table_name").alias("table_dir"), F.lit(True).alias("_known"))
    tagged = placed.join(tables, ["db_name", "table_dir"], "left")
    reason = (
        F.when(~F.col("known_db"), "unknown_database")
        .when(F.col("dropped"), "dropped_database")
        .when(~F.col("under_root"), "outside_root")
        .when(F.col("_known").isNull(), "unknown_table")
    )
    return tagged.select("file_path", reason.alias("reason")).where(F.col("reason").isNotNull())


DATABASE_FOOTPRINT_SQL = """
SELECT db_name, count(*) AS n_files,
       count(*) FILTER (WHERE left(string_split(file_path, '/')[-1], 1) NOT IN ('_', '.')) AS n_data_files,
       sum(size_bytes) AS total_bytes
FROM storage_files GROUP BY 1
"""


def database_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files, data files and bytes per database."""
    files = load_warehouse_log(spark, folder).storage_files
    return files.groupBy("db_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(is_data_file(F.col("file_path"))).alias("n_data_files"),
        F.sum("size_bytes").alias("total_bytes"),
    )


COMPACTION_CANDIDATES_SQL = f"""
WITH p AS ({PLACED_FILES_SQL})
SELECT db_name, table_dir, "partition",
       count(*) FILTER (WHERE size_bytes < 8388608) AS n_small,
       coalesce(sum(size_bytes) FILTER (WHERE size_bytes < 8388608), 0) AS small_bytes,
       count(*) AS n_files
FROM p WHERE under_root AND is_data GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE size_bytes < 8388608) >= 2
"""


def compaction_candidates(spark: SparkSession, folder: str, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Partitions with at least two data files smaller than ``small_bytes``."""
    files = _data_files_under_root(load_warehouse_log(spark, folder))
    small = F.col("size_bytes") < F.lit(small_bytes)
    grouped = files.groupBy("db_name", "table_dir", "partition").agg(
        F.count_if(small).alias("n_small"),
        F.coalesce(F.sum(F.when(small, F.col("size_bytes"))), F.lit(0)).alias("small_bytes"),
        F.count(F.lit(1)).alias("n_files"),
    )
    return grouped.where(F.col("n_small") >= 2)


SCRATCH_LEFTOVERS_SQL = """
SELECT d.db_name, d.dropped_ts IS NOT NULL AS dropped, count(f.file_path) AS n_files,
       coalesce(sum(f.size_bytes), 0) AS total_bytes
FROM warehouse_dbs d LEFT JOIN storage_files f USING (db_name)
WHERE d.is_scratch
GROUP BY d.db_name, d.dropped_ts
"""


def scratch_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """Scratch databases, whether dropped, and the files they still hold."""
    log = load_warehouse_log(spark, folder)
    usage = log.storage_files.groupBy("db_name").agg(
        F.count(F.lit(1)).alias("_files"), F.sum("size_bytes").alias("_bytes")
    )
    scratch = log.warehouse_dbs.where(F.col("is_scratch"))
    return scratch.join(usage, "db_name", "left").select(
        "db_name",
        F.col("dropped_ts").isNotNull().alias("dropped"),
        F.coalesce(F.col("_files"), F.lit(0)).alias("n_files"),
        F.coalesce(F.col("_bytes"), F.lit(0)).alias("total_bytes"),
    )


CATALOG_STORAGE_COVERAGE_SQL = f"""
WITH p AS ({PLACED_FILES_SQL}),
f AS (SELECT db_name, table_dir, count(*) AS n, sum(size_bytes) AS b FROM p WHERE under_root AND is_data GROUP BY 1, 2)
SELECT d.table_id, coalesce(f.n, 0) AS n_data_files, coalesce(f.b, 0) AS total_bytes
FROM table_defs d LEFT JOIN f ON f.db_name = d.db_name AND f.table_dir = d.table_name
"""


def catalog_storage_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Data files and bytes on storage for every catalog table; zero when it has none."""
    log = load_warehouse_log(spark, folder)
    files = _data_files_under_root(log).groupBy("db_name", "table_dir").agg(
        F.count(F.lit(1)).alias("_files"), F.sum("size_bytes").alias("_bytes")
    )
    tables = log.table_defs.select("table_id", "db_name", F.col("table_name").alias("table_dir"))
    return tables.join(files, ["db_name", "table_dir"], "left").select(
        "table_id",
        F.coalesce(F.col("_files"), F.lit(0)).alias("n_data_files"),
        F.coalesce(F.col("_bytes"), F.lit(0)).alias("total_bytes"),
    )


IDLE_DAYS = 30


def retirement_candidates(spark: SparkSession, folder: str, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Catalog tables with no accepted save in the last ``idle_days`` days of the log, and their storage.

    ``idle_days`` is measured back from the latest logged request;
    ``days_idle`` is null for a table that never received an accepted save.
    ``n_data_files`` and ``total_bytes`` are what the file listing still holds
    for the table (0 when nothing), i.e. what dropping it would free.
    """
    log = load_warehouse_log(spark, folder)
    checked = validate_requests(log.save_requests, log.table_defs, log.warehouse_dbs)
    last = checked.where("accepted").groupBy("table_id").agg(F.max("requested_ts").alias("last_accepted_ts"))
    log_end = log.save_requests.agg(F.max("requested_ts")).scalar()
    files = _data_files_under_root(log).groupBy("db_name", "table_dir").agg(
        F.count(F.lit(1)).alias("_files"), F.sum("size_bytes").alias("_bytes")
    )
    tables = log.table_defs.select("table_id", "db_name", F.col("table_name").alias("table_dir"))
    joined = tables.join(last, "table_id", "left").join(files, ["db_name", "table_dir"], "left")
    idle = F.floor((F.unix_micros(log_end) - F.unix_micros(F.col("last_accepted_ts"))) / F.lit(86_400_000_000))
    return joined.where(
        F.col("last_accepted_ts").isNull() | (F.col("last_accepted_ts") < log_end - F.make_dt_interval(F.lit(idle_days)))
    ).select(
        "table_id",
        "last_accepted_ts",
        idle.cast("int").alias("days_idle"),
        F.coalesce(F.col("_files"), F.lit(0)).alias("n_data_files"),
        F.coalesce(F.col("_bytes"), F.lit(0)).alias("total_bytes"),
    )
