"""Schema-checked saves into managed Parquet tables.

One call, :func:`save`, creates a table on first use and inserts into it
afterwards. Every check runs before any data of the target changes:

1. names, mode, format and file count are validated;
2. the database must exist (it is never created implicitly);
3. an absent table is created from the rows, with the requested partitioning;
4. an existing table must agree with the rows (see ``contracts``) and with the
   requested partitioning; the rows are then aligned to the stored column
   order by name, at every depth, and inserted.

Write modes:

* ``overwrite`` (also for ``None``): replace every row of the table; for a
  partitioned table, partitions absent from the rows disappear;
* ``append``: add the rows, keeping duplicates;
* ``overwrite_partitions``: replace only the partitions present in the rows,
  keep all others; refused for unpartitioned tables.

Partition replacement depends on Spark's session setting
``spark.sql.sources.partitionOverwriteMode``. The writer sets it explicitly
around every overwrite, under a lock, and restores the caller's value
afterwards, so the outcome never depends on how the session was configured.
"""

from __future__ import annotations

import contextlib
import threading
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.catalog import database_exists, table_exists, table_layout
from tablewright.operators.contracts import PartitionMismatch, SchemaMismatch, schema_differences
from tablewright.operators.names import check_identifier, qualified

WRITE_MODES = ("overwrite", "append", "overwrite_partitions")
WRITE_FORMATS = ("parquet",)
OVERWRITE_SETTING = "spark.sql.sources.partitionOverwriteMode"


class _SharedSetting:
    """A session setting held at one value while any write needs it.

    Writes that want the same value run side by side; one that wants another
    waits. The caller's own value returns when the last of them ends.
    """

    def __init__(self, key: str) -> None:
        self.key = key
        self.free = threading.Condition()
        self.holders, self.value, self.previous = 0, None, None

    @contextlib.contextmanager
    def held(self, spark: SparkSession, value: str) -> Iterator[None]:
        with self.free:
            self.free.wait_for(lambda: not self.holders or self.value == value)
            if not self.holders:
                self.previous, self.value = spark.conf.get(self.key, None), value
                spark.conf.set(self.key, value)
            self.holders += 1
        try:
            yield
        finally:
            with self.free:
                self.holders -= 1
                if not self.holders:
                    if self.previous is None:
                        spark.conf.unset(self.key)
                    else:
                        spark.conf.set(self.key, self.previous)
                    self.free.notify_all()


_overwrite_mode = _SharedSetting(OVERWRITE_SETTING)


@dataclass(frozen=True)
class SaveResult:
    table: str
    created: bool
    mode: str


def _normalise_partition_cols(partition_cols: str | Sequence[str] | None) -> list[str] | None:
    if partition_cols is None:
        return None
    if isinstance(partition_cols, str):
        return [partition_cols]
    return list(partition_cols)


def check_save_settings(
    mode: str | None, fmt: str | None, num_files: int | None, bound_files: bool | None
) -> tuple[str, bool]:
    """Validate write settings; returns the effective mode and whether files are bounded."""
    mode = "overwrite" if mode is None else mode
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {', '.join(WRITE_MODES)}")
    fmt = "parquet" if fmt is None else fmt
    if fmt not in WRITE_FORMATS:
        raise NotImplementedError(f"write format {fmt!r} is not supported; only parquet is")
    bounded = num_files is not None if bound_files is None else bool(bound_files)
    if bounded:
        if num_files is None:
            raise ValueError("a bounded file count needs num_files")
        if isinstance(num_files, bool) or not isinstance(num_files, int) or num_files < 1:
            raise ValueError(f"num_files must be a positive integer, got {num_files!r}")
    return mode, bounded


def _layout(
    df: DataFrame, partition_cols: list[str], num_files: int | None, narrow: bool, rebalance: bool
) -> DataFrame:
    """Shape the rows into output files.

    With a file count, the rows are repartitioned into that many tasks; with
    partition columns they are grouped by these, and a value with too many rows for
    one task is split. ``narrow`` uses ``coalesce`` instead,
    avoiding a shuffle at the price of narrowing the stage that computes the rows.
    Without a count and with ``rebalance``, a partitioned write is
    rebalanced on its partition columns so that adaptive execution sizes the
    files and splits hot partitions.
    """
    if num_files is not None:
        if narrow:
            return df.coalesce(num_files)
        return df.hint("rebalance", num_files, *partition_cols) if partition_cols else df.repartition(num_files)
    if partition_cols and rebalance:
        return df.hint("rebalance", *partition_cols)
    return df


def _insert_refreshing(df: DataFrame, name: str, overwrite: bool) -> None:
    """Insert; after a failed job, drop Spark's cached file listing of the table.

    A failed overwrite may already have removed files, and later reads must
    not look for them.
    """
    try:
        df.write.insertInto(name, overwrite=overwrite)
    except Exception:
        df.sparkSession.catalog.refreshTable(name)
        raise


def _insert(df: DataFrame, name: str, overwrite: bool, overwrite_setting: str | None) -> None:
    if overwrite_setting is None:
        _insert_refreshing(df, name, overwrite)
        return
    with _overwrite_mode.held(df.sparkSession, overwrite_setting):
        _insert_refreshing(df, name, overwrite)


class StagedCopyFailed(RuntimeError):
    """A staged overwrite wrote its rows but could not copy them into the target."""


def _staged_overwrite(
    rows: DataFrame, database: str, table: str, partition_cols: list[str], num_files: int | None
) -> None:
    spark = rows.sparkSession
    staging = qualified(database, f"_staging_{table}_{uuid.uuid4().hex[:12]}")
    try:
        writer = rows.write.format("parquet").option("compression", "snappy").mode("errorifexists")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.saveAsTable(staging)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    copy = spark.table(staging)
    if num_files is not None:
        copy = copy.coalesce(num_files)
    try:
        _insert(copy, qualified(database, table), overwrite=True,
                overwrite_setting="static" if partition_cols else None)
    except Exception as error:
        # The target may be empty by now, so the staging table is the only complete copy.
        raise StagedCopyFailed(
            f"copying into {qualified(database, table)} failed; all rows are kept in {staging}"
        ) from error
    spark.sql(f"DROP TABLE IF EXISTS {staging}")


def save(
    df: DataFrame,
    database: str,
    table: str,
    *,
    mode: str | None = "overwrite",
    format: str | None = "parquet",
    partition_cols: str | Sequence[str] | None = None,
    num_files: int | None = None,
    bound_files: bool | None = None,
    narrow: bool = False,
    rebalance: bool = False,
    staged: bool = False,
) -> SaveResult:
    """Create ``database.table`` from ``df`` or write ``df`` into it.

    ``partition_cols`` is used on creation; for an existing table it may be
    omitted (meaning "as stored") or must equal the stored list, in order.
    ``num_files`` bounds the number of output files; ``bound_files=True``
    without a count raises. ``rebalance=True`` shuffles a partitioned write
    on its partition columns first, so that adaptive execution sizes the
    files: worth its shuffle when the rows are spread over many partition
    values (otherwise every task writes a small file per value), not for a
    few low-cardinality values.

    ``staged=True`` protects a full overwrite against a failing job: Spark
    clears the target before an overwrite's job runs, so the rows are first
    written to a scratch table beside the target (where the computation that
    produces them may fail without harm), then copied over the target. The
    price is writing the rows twice. If the copy itself fails, the scratch table
    stays and ``StagedCopyFailed`` names it.
    """
    check_identifier(database, "database")
    check_identifier(table, "table")
    mode, bounded = check_save_settings(mode, format, num_files, bound_files)
    requested_parts = _normalise_partition_cols(partition_cols)
    if not database_exists(df.sparkSession, database):
        raise ValueError(f"database {database!r} does not exist; create it before writing")
    spark = df.sparkSession
    name = qualified(database, table)
    files = num_files if bounded else None

    if not table_exists(spark, database, table):
        parts = requested_parts or []
        if mode == "overwrite_partitions" and not parts:
            raise ValueError(
                f"overwrite_partitions needs partition columns; give partition_cols to create {database}.{table}"
            )
        writer = _layout(df, parts, files, narrow, rebalance).write.format("parquet")
        writer = writer.option("compression", "snappy").mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.saveAsTable(name)
        return SaveResult(f"{database}.{table}", True, mode)

    stored_schema = spark.table(name).schema
    differences = schema_differences(stored_schema, df.schema)
    if differences:
        raise SchemaMismatch(f"{database}.{table}", differences)
    layout = table_layout(spark, database, table)
    stored_parts = layout.partition_cols
    if requested_parts is not None and requested_parts != stored_parts:
        raise PartitionMismatch(
            f"table {database}.{table} is partitioned by {stored_parts}, not {requested_parts}"
        )
    if mode == "overwrite_partitions" and not stored_parts:
        raise ValueError(
            f"overwrite_partitions needs a partitioned table; {database}.{table} has no partitions"
        )
    wanted_setting = {"overwrite": "static", "overwrite_partitions": "dynamic"}.get(mode)
    if stored_parts and wanted_setting and layout.stored_overwrite_mode not in (None, wanted_setting):
        raise ValueError(
            f"table {database}.{table} stores partitionOverwriteMode={layout.stored_overwrite_mode}, "
            f"which would turn this {mode} into a {layout.stored_overwrite_mode} overwrite"
        )
    aligned = _layout(df.to(stored_schema), stored_parts, files, narrow, rebalance)
    if mode == "overwrite" and staged:
        _staged_overwrite(aligned, database, table, stored_parts, files)
    elif mode == "append":
        _insert(aligned, name, overwrite=False, overwrite_setting=None)
    elif mode == "overwrite":
        _insert(aligned, name, overwrite=True, overwrite_setting="static" if stored_parts else None)
    else:
        _insert(aligned, name, overwrite=True, overwrite_setting="dynamic")
    return SaveResult(f"{database}.{table}", False, mode)
