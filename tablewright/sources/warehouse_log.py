"""The batch layer's own bookkeeping, read as DataFrames.

A warehouse that runs declared transformations keeps six datasets about
itself: its databases (``warehouse_dbs``), table definitions (``table_defs``),
transformation runs (``job_runs``), the log of save calls those runs issue
(``save_requests``), the rows each save carries (``landed_rows``) and a
listing of the files under the database roots (``storage_files``). The jobs
in ``tablewright.plans`` audit, replay and summarise them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.reader import read_source

LOG_TABLES = ("warehouse_dbs", "table_defs", "job_runs", "save_requests", "landed_rows", "storage_files")

# Columns a save carries; every stored table schema has these names and types.
LANDED_COLUMNS = (
    "request_id",
    "row_seq",
    "entity_key",
    "business_date",
    "region_code",
    "event_ts",
    "amount",
    "quantity",
    "currency",
    "note",
    "attrs",
    "tags",
)


# Declared schemas of the two logs that arrive continuously.
LANDED_ROWS_SCHEMA = (
    "request_id bigint, row_seq int, entity_key string, business_date date, region_code string, "
    "event_ts timestamp, amount decimal(18,2), quantity bigint, currency string, note string, "
    "attrs struct<channel:string,priority:int>, tags array<string>"
)
SAVE_REQUESTS_SCHEMA = (
    "request_id bigint, run_id bigint, db_name string, table_name string, requested_ts timestamp, "
    "write_mode string, write_format string, partition_cols array<string>, num_files int, "
    "incoming_schema_json string"
)


@dataclass(frozen=True)
class WarehouseLog:
    warehouse_dbs: DataFrame
    table_defs: DataFrame
    job_runs: DataFrame
    save_requests: DataFrame
    landed_rows: DataFrame
    storage_files: DataFrame


def read_log_stream(
    spark: SparkSession, folder: str, name: str, schema: str, max_files_per_trigger: int = 64
) -> DataFrame:
    """A streaming read of ``<folder>/<name>.parquet`` (a file or a directory of files) with a declared schema.

    New files appearing under the dataset are picked up as they arrive.
    """
    base = folder.rstrip("/")
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, f"{base}/{name}.parquet"):
        # A stream source watches a directory: watch the folder for this one file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(f"{base}/{name}.parquet")


def _is_single_file(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is one file rather than a directory, through Hadoop's file system API."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    path = hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def load_warehouse_log(spark: SparkSession, folder: str) -> WarehouseLog:
    """Lazy reads of the six bookkeeping datasets stored as ``<folder>/<name>.parquet``."""
    return WarehouseLog(*(read_source(spark, folder, name) for name in LOG_TABLES))
