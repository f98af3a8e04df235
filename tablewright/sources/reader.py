"""Reads of catalog tables, optionally through a predicate.

A read returns a plain, lazy DataFrame. The predicate is applied directly over
the table scan, so Spark pushes it into the Parquet reader and prunes
partition directories; the caller's options are never modified and a
predicate never carries over to a later read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.operators.names import qualified

Predicate = str | Column


def read_table(
    spark: SparkSession,
    database: str,
    table: str,
    predicate: Predicate | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """All rows of ``database.table``, or those where ``predicate`` is true.

    ``predicate`` may be SQL text or a Column; when given it wins over
    ``options['predicate']``. A missing table raises.
    """
    if predicate is None and options is not None:
        predicate = options.get("predicate")
    df = spark.table(qualified(database, table))
    if predicate is not None:
        df = df.where(predicate)
    return df


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
