"""Self-checks of the write layer against the session's catalog.

A deployment can run these to confirm that the catalog and file system
behave as the writer expects: every write mode and edge case under both
session partition-overwrite settings, the schema contract on a nested
schema, partition values that need escaping, every storable type, and both
predicate forms. Each check takes the rows to write and returns a small
report or the table read back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.catalog import create_located_database, unique_name
from tablewright.operators.contracts import SchemaMismatch
from tablewright.operators.writer import OVERWRITE_SETTING, save
from tablewright.sources.reader import read_table

PRESETS = ("static", "dynamic")


def _contents_text(df: DataFrame, columns: Sequence[str]) -> Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return F.concat_ws(":", *parts)


def write_mode_matrix(
    spark: SparkSession,
    initial: DataFrame,
    scenarios: Mapping[str, tuple[str | None, DataFrame]],
    partition_cols: Sequence[str],
) -> DataFrame:
    """Table contents after each scenario, run once per session overwrite preset.

    Every scenario starts from a fresh table holding ``initial`` and saves its
    rows with its mode (an unknown mode is expected to be refused). Returns
    ``scenario, preset, contents, restored``: ``contents`` are the rows
    afterwards as ``'v1:v2'`` texts in ascending order, duplicates kept;
    ``restored`` tells whether the session setting equals the preset again.
    """
    db = create_located_database(spark, "write_mode_matrix")
    columns = initial.columns
    reports = []
    previous = spark.conf.get(OVERWRITE_SETTING, None)
    try:
        for preset in PRESETS:
            for scenario, (mode, rows) in scenarios.items():
                table = unique_name("t")
                save(initial, db, table, partition_cols=list(partition_cols))
                spark.conf.set(OVERWRITE_SETTING, preset)
                try:
                    save(rows, db, table, mode=mode)
                except ValueError:
                    pass
                restored = spark.conf.get(OVERWRITE_SETTING, "").lower() == preset
                contents = read_table(spark, db, table).select(_contents_text(initial, columns).alias("v"))
                reports.append(
                    contents.agg(F.sort_array(F.collect_list("v")).alias("contents")).select(
                        F.lit(scenario).alias("scenario"),
                        F.lit(preset).alias("preset"),
                        "contents",
                        F.lit(restored).alias("restored"),
                    )
                )
    finally:
        if previous is None:
            spark.conf.unset(OVERWRITE_SETTING)
        else:
            spark.conf.set(OVERWRITE_SETTING, previous)
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


def _row_texts(df: DataFrame) -> DataFrame:
    """Each row as JSON text (map entries sorted), so rows with maps can be compared as multisets."""
    columns = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, T.MapType):
            col = F.array_sort(F.map_entries(col))
        columns.append(col.alias(field.name))
    return df.select(F.to_json(F.struct(*columns)).alias("row"))


def _named_field(error: SchemaMismatch) -> str:
    """The top-level column a refusal names first: incoming-side differences before missing ones."""
    ordered = sorted(error.differences, key=lambda d: d.kind == "missing")
    return ordered[0].top_level


def schema_variant_matrix(spark: SparkSession, stored: DataFrame, variants: Mapping[str, DataFrame]) -> DataFrame:
    """Accept or refuse each variant of the stored rows, appended to a fresh copy of the table.

    Returns ``variant, accepted, aligned, field``: ``aligned`` is true when the
    table afterwards holds every stored row exactly twice (each value in its
    own column), null when refused; ``field`` is the top-level column named by
    a refusal.
    """
    db = create_located_database(spark, "schema_variants")
    rows = []
    for variant, incoming in variants.items():
        table = unique_name("t")
        save(stored, db, table)
        try:
            save(incoming, db, table, mode="append")
        except SchemaMismatch as error:
            rows.append((variant, False, None, _named_field(error)))
            continue
        back = _row_texts(read_table(spark, db, table).select(*stored.columns))
        expected = _row_texts(stored.unionByName(stored))
        same = back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()
        rows.append((variant, True, same, None))
    return spark.createDataFrame(rows, "variant string, accepted boolean, aligned boolean, field string")


def create_then_append(
    spark: SparkSession, rows: DataFrame, prefix: str, partition_cols: Sequence[str] | None = None
) -> DataFrame:
    """Create a table from ``rows``, append the same rows, and read the table back."""
    db = create_located_database(spark, prefix)
    save(rows, db, prefix, partition_cols=list(partition_cols) if partition_cols else None)
    save(rows, db, prefix, mode="append")
    return read_table(spark, db, prefix).select(*rows.columns)


def views_unchanged(spark: SparkSession, names: Sequence[str], action: Callable[[], DataFrame]) -> DataFrame:
    """Run ``action`` and check that the caller's temporary views ``names`` still hold the same rows."""
    before = {n: spark.table(n) for n in names if spark.catalog.tableExists(n)}
    result = action()
    for name, rows in before.items():
        after = spark.table(name)
        if after.columns != rows.columns or not (
            after.exceptAll(rows).isEmpty() and rows.exceptAll(after).isEmpty()
        ):
            raise AssertionError(f"temporary view {name} changed during the write")
    return result


def predicate_forms(spark: SparkSession, rows: DataFrame, text: str, column: Column) -> DataFrame:
    """Read a saved table with a SQL-text predicate, an equal Column predicate, then none.

    Returns ``form`` ('string', 'column', 'none') with the rows each read returned.
    """
    db = create_located_database(spark, "predicate_forms")
    save(rows, db, "rows")
    options: dict[str, object] = {}
    reads = [
        ("string", read_table(spark, db, "rows", predicate=text, options=options)),
        ("column", read_table(spark, db, "rows", predicate=column, options=options)),
        ("none", read_table(spark, db, "rows", options=options)),
    ]
    if options:
        raise AssertionError("a read modified the caller's options")
    result = None
    for form, df in reads:
        labelled = df.select(F.lit(form).alias("form"), *rows.columns)
        result = labelled if result is None else result.unionByName(labelled)
    return result
