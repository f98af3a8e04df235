"""Batch ingest of the landing rows into one raw table partitioned by business date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.catalog import create_located_database
from tablewright.operators.writer import save
from tablewright.sources.reader import read_table
from tablewright.sources.warehouse_log import LANDED_COLUMNS, load_warehouse_log


def load_raw(rows: DataFrame, database: str, table: str = "raw_landed_rows") -> None:
    """Load rows into the raw table, replacing the business days they carry.

    The first load creates the table partitioned by ``business_date``; later
    loads are schema-checked against it and replace only the days present in
    the rows, so loading the same input twice leaves the table as one load did.
    Rows are rebalanced on the day first: late rows spread every input task
    over many days, and without it each task would write a small file per day.
    """
    save(rows, database, table, mode="overwrite_partitions", partition_cols=["business_date"], rebalance=True)


def ingest_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing rows twice into a fresh raw table and read it back: one copy of each row."""
    rows = load_warehouse_log(spark, folder).landed_rows
    db = create_located_database(spark, "ingest")
    load_raw(rows, db)
    load_raw(rows, db)
    return read_table(spark, db, "raw_landed_rows").select(*LANDED_COLUMNS)
