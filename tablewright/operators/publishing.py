"""Replacing whole tables by new ones built beside them.

Every new table is complete before the first old one is touched. The list of
tables to replace is then noted as a property of the database, and each is put
in place by renaming, which copies no data. A publication that stops
midway is finished by the next call with the same tables.

Between two renames a table is missing for a moment, so readers may have to try again.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.catalog import (
    database_property,
    drop_table,
    partition_columns,
    set_database_property,
    table_exists,
    unique_name,
)
from tablewright.operators.contracts import schema_differences
from tablewright.operators.names import qualified
from tablewright.operators.writer import save

OUTGOING = "_outgoing"  # appended to the name of a table that is being replaced
PROPERTY = "tablewright.publication."


@dataclass(frozen=True)
class NewTable:
    """Rows and partitioning of a table to publish."""

    rows: DataFrame
    partition_cols: Sequence[str] = ()


def _register_partitions(spark: SparkSession, database: str, table: str) -> None:
    """Point the partitions at the table's present folder; some catalogs keep the old one after a rename."""
    if partition_columns(spark, database, table):
        for action in ("DROP", "ADD"):  # DROP forgets partitions without a folder and deletes nothing
            spark.sql(f"MSCK REPAIR TABLE {qualified(database, table)} {action} PARTITIONS")
    spark.catalog.refreshTable(qualified(database, table))


def _rename(spark: SparkSession, database: str, table: str, name: str) -> None:
    spark.sql(f"ALTER TABLE {qualified(database, table)} RENAME TO {qualified(database, name)}")


def _put_in_place(spark: SparkSession, database: str, table: str, incoming: str) -> None:
    """Replace a table by its complete new version; continues wherever an earlier call stopped."""
    outgoing = table + OUTGOING
    if table_exists(spark, database, incoming):
        if table_exists(spark, database, table):
            if table_exists(spark, database, outgoing):
                drop_table(spark, database, outgoing)
            _rename(spark, database, table, outgoing)
        if table_exists(spark, database, outgoing):
            # While no table has the name: dropping partitions that still point at it would delete the new rows.
            _register_partitions(spark, database, outgoing)
        _rename(spark, database, incoming, table)
    _register_partitions(spark, database, table)
    if table_exists(spark, database, outgoing):
        drop_table(spark, database, outgoing)


def finish_publication(spark: SparkSession, database: str, tables: Collection[str], on_replaced: Callable[[str], None] | None = None) -> bool:
    """Put the tables of a noted publication in place; returns whether there was one."""
    key = PROPERTY + ".".join(sorted(tables))
    note = database_property(spark, database, key)
    if not note:
        return False
    for pair in note.split(","):
        table, incoming = pair.split(":")
        _put_in_place(spark, database, table, incoming)
        if on_replaced:
            on_replaced(table)
    set_database_property(spark, database, key, "")
    return True


def publish_tables(
    spark: SparkSession, database: str, tables: Mapping[str, NewTable], on_replaced: Callable[[str], None] | None = None
) -> None:
    """Create or replace all ``tables`` together; schema and partitioning may differ from those of the old ones.

    If computing any of them fails, no table has changed. If the call stops later, some tables may be new and others
    old until the same tables are published again: that call first finishes the stopped
    publication. ``on_replaced`` is told each table's name once it is in place. A killed process may leave
    tables named like ``orders_incoming_3f9c0a1b2c4d``, which nothing reads. Nothing else may write to the tables meanwhile.
    """
    finish_publication(spark, database, tables, on_replaced)
    key = PROPERTY + ".".join(sorted(tables))
    incoming = {table: unique_name(f"{table}_incoming") for table in sorted(tables)}
    try:
        for table, name in incoming.items():
            save(tables[table].rows, database, name, partition_cols=list(tables[table].partition_cols), rebalance=True)
        set_database_property(spark, database, key, ",".join(map(":".join, incoming.items())))
    except BaseException:
        if not database_property(spark, database, key):
            for name in incoming.values():
                if table_exists(spark, database, name):
                    drop_table(spark, database, name)
        raise
    finish_publication(spark, database, tables, on_replaced)


def _converted(stored: T.StructField, wanted: T.StructField) -> Column:
    """The column in its new type; a value that the new type cannot hold exactly stops the job."""
    old = F.col(f"`{stored.name}`")
    if stored.dataType == wanted.dataType:
        return old.alias(wanted.name)
    new = old.cast(wanted.dataType)
    message = F.concat(F.lit(f"{wanted.name} cannot hold "), F.coalesce(old.cast("string"), F.lit("null")))
    return F.when(new.cast(stored.dataType).eqNullSafe(old), new).otherwise(F.raise_error(message).cast(wanted.dataType)).alias(wanted.name)


def migrate_table(spark: SparkSession, database: str, table: str, schema: T.StructType | str, partition_cols: Sequence[str] = ()) -> bool:
    """Give a table another schema and partitioning under its old name; returns whether anything had to change.

    Columns keep their values, converted to their new types, and new columns are null. A column that the new schema
    lacks, or a value that its new type can't hold exactly, stops the migration before
    anything changes. A migration that stopped midway is finished by the next call.
    """
    wanted = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    finish_publication(spark, database, [table])
    rows = spark.table(qualified(database, table))
    if not schema_differences(rows.schema, wanted) and partition_columns(spark, database, table) == list(partition_cols):
        return False
    stored = {f.name: f for f in rows.schema}
    lost = [name for name in stored if name not in wanted.names]
    if lost:
        raise ValueError(f"the new schema of {database}.{table} lacks the stored columns {', '.join(lost)}")
    columns = [_converted(stored[f.name], f) if f.name in stored else F.lit(None).cast(f.dataType).alias(f.name) for f in wanted]
    publish_tables(spark, database, {table: NewTable(rows.select(*columns), partition_cols)})
    return True
