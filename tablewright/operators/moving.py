"""Moving a database to another storage root, with proof that nothing was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.catalog import create_database, database_info, drop_database, drop_table, partition_columns, table_names
from tablewright.operators.names import qualified
from tablewright.operators.writer import save

MOVED_TABLES = "table_name string, partition_cols array<string>, n_rows bigint, n_different bigint"


class CopyDiffers(RuntimeError):
    """A copied table doesn't hold the same rows as its original."""


def surplus_rows(left: DataFrame, right: DataFrame) -> int:
    """How many rows either side has more often than the other, repeats counted and nulls equal; one aggregation over both."""
    columns = left.columns
    both = left.withColumn("__side", F.lit(1)).unionByName(right.withColumn("__side", F.lit(-1)))
    surplus = both.groupBy(*columns).agg(F.abs(F.sum("__side")).alias("__surplus"))
    return surplus.agg(F.coalesce(F.sum("__surplus"), F.lit(0))).first()[0]


def move_database(spark: SparkSession, database: str, root: str, name: str) -> DataFrame:
    """Copy a database to ``<root>/<name>.db`` as ``name``, compare all rows, then drop the old one.

    Tables keep their names, schemas and partitioning, and the database its description. Returns one row per table: its
    partition columns, the rows read back from the new place, and how many differ. If any do, ``CopyDiffers``
    is raised and the old database stays as it was. A call that stopped midway can be repeated. Nothing
    else may write to either database meanwhile. Columns of map type can't be compared.
    """
    create_database(spark, name, description=database_info(spark, database).description, location=f"{root.rstrip('/')}/{name}.db")
    moved = []
    for table in table_names(spark, database):
        rows, parts = spark.table(qualified(database, table)), partition_columns(spark, database, table)
        save(rows, name, table, partition_cols=parts)
        copy = spark.table(qualified(name, table))
        moved.append((table, parts, copy.count(), surplus_rows(rows, copy)))
    if any(different for *_, different in moved):
        raise CopyDiffers(f"{name} differs from {database} in {', '.join(t for t, *_, different in moved if different)}; {database} was kept")
    for table, *_ in moved:
        drop_table(spark, database, table)
    drop_database(spark, database)
    return spark.createDataFrame(moved, MOVED_TABLES)
