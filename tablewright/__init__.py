"""tablewright: table-to-table batch transformations on Spark.

Declare the tables a transformation reads and writes, express its logic with
ordinary DataFrames, and save results as schema-checked managed Parquet
tables. Planning and execution are left to Spark.
"""

from tablewright.operators.catalog import (
    create_database,
    create_located_database,
    database_exists,
    database_info,
    describe_table,
    drop_database,
    drop_table,
    partition_columns,
    scratch_database,
    show_create_table,
    storage_root,
    table_exists,
    table_info,
)
from tablewright.operators.contracts import (
    FieldDifference,
    PartitionMismatch,
    SchemaMismatch,
    schema_differences,
)
from tablewright.operators.transform import Input, Output, transformation
from tablewright.operators.writer import WRITE_MODES, SaveResult, save
from tablewright.sources.reader import read_source, read_table

__all__ = [
    "WRITE_MODES",
    "FieldDifference",
    "Input",
    "Output",
    "PartitionMismatch",
    "SaveResult",
    "SchemaMismatch",
    "create_database",
    "create_located_database",
    "database_exists",
    "database_info",
    "describe_table",
    "drop_database",
    "drop_table",
    "partition_columns",
    "read_source",
    "read_table",
    "save",
    "schema_differences",
    "scratch_database",
    "show_create_table",
    "storage_root",
    "table_exists",
    "table_info",
    "transformation",
]
