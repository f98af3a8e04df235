"""Database and table lifecycle on the session catalog.

Everything here is a thin, validated layer over Spark's own catalog: the
library keeps no metadata store of its own. Names are checked and quoted
before they reach SQL text.
"""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.operators.names import check_identifier, qualified, quote, sql_string

# Spark setting a deployment may use to name the shared root under which jobs
# create their databases. Unset, the root is derived from spark.checkpoint.dir
# (the shared folder the cluster names for lineage cuts) or, failing that, the
# session's warehouse directory.
ROOT_SETTING = "spark.tablewright.root"
# Database property holding the description set through create_database.
DESCRIPTION_PROPERTY = "tablewright.description"


def storage_root(spark: SparkSession) -> str:
    """Shared filesystem root under which job databases get their own directory."""
    conf = spark.conf
    root = conf.get(ROOT_SETTING, None)
    if root:
        return root.rstrip("/")
    checkpoint = conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/tablewright-databases"
    return conf.get("spark.sql.warehouse.dir").rstrip("/")


def unique_name(prefix: str) -> str:
    """A fresh identifier such as ``prefix_3f9c0a1b2c4d``."""
    check_identifier(prefix, "prefix")
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def database_exists(spark: SparkSession, database: str) -> bool:
    return spark.catalog.databaseExists(check_identifier(database, "database"))


def create_database(
    spark: SparkSession,
    database: str,
    description: str | None = None,
    location: str | None = None,
) -> None:
    """Create a database, or update the description of an existing one.

    Idempotent: tables of an existing database are kept. ``location`` only
    applies when the database is created.
    """
    parts = [f"CREATE DATABASE IF NOT EXISTS {quote(database)}"]
    if description is not None:
        parts.append(f"COMMENT {sql_string(description)}")
    if location is not None:
        parts.append(f"LOCATION {sql_string(location)}")
    spark.sql(" ".join(parts))
    if description is not None:
        spark.sql(f"COMMENT ON DATABASE {quote(database)} IS {sql_string(description)}")
        # A Hive metastore ignores COMMENT ON DATABASE; a property is kept by every catalog.
        set_database_property(spark, database, DESCRIPTION_PROPERTY, description)


@dataclass(frozen=True)
class DatabaseInfo:
    name: str
    description: str | None
    location: str


def database_property(spark: SparkSession, database: str, key: str) -> str | None:
    """A property set through :func:`set_database_property`, or None."""
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED {quote(database)}").collect()
    properties = next((r[1] for r in rows if r[0] == "Properties"), "") or ""
    found = re.search(re.escape(key) + r",([0-9a-f]*)\)", properties)
    return bytes.fromhex(found.group(1)).decode("utf-8") if found else None


def set_database_property(spark: SparkSession, database: str, key: str, value: str) -> None:
    """Keep a text with the database, hex-encoded because DESCRIBE lists properties as unquoted (key,value) pairs."""
    encoded = value.encode("utf-8").hex()
    spark.sql(f"ALTER DATABASE {quote(database)} SET DBPROPERTIES ({sql_string(key)} = '{encoded}')")


def database_info(spark: SparkSession, database: str) -> DatabaseInfo | None:
    """Name, stored description and location of a database, or None if absent."""
    if not database_exists(spark, database):
        return None
    db = spark.catalog.getDatabase(database)
    description = database_property(spark, database, DESCRIPTION_PROPERTY)
    return DatabaseInfo(db.name, db.description if description is None else description, db.locationUri)


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop an empty database; absent is a no-op, remaining tables raise."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote(database)} RESTRICT")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    check_identifier(database, "database")
    check_identifier(table, "table")
    return spark.catalog.tableExists(qualified(database, table))


def table_names(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables of a database, in order."""
    return sorted(r["tableName"] for r in spark.sql(f"SHOW TABLES IN {quote(database)}").where("not isTemporary").collect())


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop a table with its managed data; a missing table raises."""
    spark.sql(f"DROP TABLE {qualified(database, table)}")


@dataclass(frozen=True)
class TableLayout:
    partition_cols: list[str]
    # A partitionOverwriteMode stored with the table ('static' or 'dynamic'); it overrides
    # the session setting for inserts into this table.
    stored_overwrite_mode: str | None


def table_layout(spark: SparkSession, database: str, table: str) -> TableLayout:
    """Partition columns and stored overwrite mode, from one ``DESCRIBE TABLE EXTENDED``.

    One catalog command, several times cheaper than listing column objects.
    """
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect()
    names = [r.col_name for r in rows]
    parts: list[str] = []
    if "# Partition Information" in names:
        for name in names[names.index("# Partition Information") + 1 :]:
            if not name:
                break
            if not name.startswith("#"):
                parts.append(name)
    properties = next((r.data_type for r in rows if r.col_name == "Storage Properties"), "") or ""
    found = re.search(r"partitionOverwriteMode=(static|dynamic)", properties, re.IGNORECASE)
    return TableLayout(parts, found.group(1).lower() if found else None)


def partition_columns(spark: SparkSession, database: str, table: str) -> list[str]:
    """Stored partition columns of a table, in partitioning order."""
    return table_layout(spark, database, table).partition_cols


_DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_partition", T.BooleanType()),
    ]
)


def describe_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """One row per column: name, Spark simple type name, partition flag."""
    schema = spark.table(qualified(database, table)).schema
    parts = set(partition_columns(spark, database, table))
    rows = [(f.name, f.dataType.simpleString(), f.name in parts) for f in schema]
    return spark.createDataFrame(rows, _DESCRIBE_SCHEMA)


def table_info(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The table's DDL as a one-row DataFrame (column ``createtab_stmt``); a missing table raises."""
    return spark.sql(f"SHOW CREATE TABLE {qualified(database, table)}")


def show_create_table(spark: SparkSession, database: str, table: str) -> str:
    """The table's DDL as Spark reports it."""
    return table_info(spark, database, table).first()[0]


def create_located_database(
    spark: SparkSession, prefix: str, root: str | None = None, description: str | None = None
) -> str:
    """Create a uniquely named database in its own new directory under ``root``.

    Each database gets a directory of its own because dropping a database with
    CASCADE removes its whole location.
    """
    name = unique_name(prefix)
    base = (root or storage_root(spark)).rstrip("/")
    create_database(spark, name, description=description, location=f"{base}/{name}.db")
    return name


@contextlib.contextmanager
def scratch_database(spark: SparkSession, prefix: str = "scratch", root: str | None = None) -> Iterator[str]:
    """A uniquely named database that is dropped with its tables on exit, also after an error.

    Only the database created here is ever dropped.
    """
    name = create_located_database(spark, prefix, root)
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {quote(name)} CASCADE")
