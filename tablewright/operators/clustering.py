"""Laying a table out along a space-filling curve, so that filters on several columns each skip files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.writer import save

RANK_BITS = 6
SAMPLED_ROWS = 20_000  # brought to the driver to find where each column's ranks begin


def _rank(column: Column, splits: Sequence[object]) -> Column:
    """How many of the ascending ``splits`` are not above the value, found by halving; a null ranks first."""
    if not splits:
        return F.lit(0)
    middle = len(splits) // 2
    upper = _rank(column, splits[middle + 1 :]) + middle + 1
    return F.when(column >= F.lit(splits[middle]), upper).otherwise(_rank(column, splits[:middle]))


def with_curve_position(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Adds the place of every row on a Morton curve over the ranks of its columns' values.

    The ranks split a sample of the rows, chosen by hash, into 2**RANK_BITS equal parts per column; their bits are interleaved.
    """
    sample = df.select(*columns).orderBy(F.xxhash64(*columns)).limit(SAMPLED_ROWS).collect()
    ranks = {}
    for column in columns:
        values = sorted(r[column] for r in sample if r[column] is not None)
        splits = sorted({values[len(values) * i // 2**RANK_BITS] for i in range(1, 2**RANK_BITS)}) if values else []
        ranks[f"__rank_{column}"] = _rank(F.col(column), splits)
    position = F.lit(0).cast("long")
    for place, rank in enumerate(ranks):
        for bit in range(RANK_BITS):
            value = F.shiftright(rank, bit).bitwiseAND(1).cast("long")
            position = position.bitwiseOR(F.shiftleft(value, bit * len(columns) + place))
    return df.withColumns(ranks).withColumn(name, position).drop(*ranks)


def save_clustered(df: DataFrame, database: str, table: str, columns: Sequence[str], num_files: int) -> None:
    """Replace a table's rows, written to ``num_files`` files that each cover a small part of every one of ``columns``.

    Parquet keeps the smallest and largest value of each file's columns, so a read with a filter on any of them opens
    only files that can match. Columns need an order that their Parquet statistics share: numbers, dates, text.
    """
    # The hash splits rows that share a place on the curve.
    keyed = with_curve_position(df, columns, "__place").withColumn("__tie", F.xxhash64(*columns, F.monotonically_increasing_id()))
    save(keyed.repartitionByRange(num_files, "__place", "__tie").drop("__place", "__tie"), database, table)
