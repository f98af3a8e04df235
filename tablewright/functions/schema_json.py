"""Column functions over stored Spark schema JSON documents.

Spark has no SQL function that parses its own schema JSON, so these are
small vectorised (Arrow-batched) pandas UDFs around the same comparison code
the writer uses. Callers apply them to the *distinct* schema texts of a
dataset and join the results back, so the Python work grows with the number
of schema variants, not with the number of rows.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.contracts import parse_schema_json, schema_differences, schema_signature

# Ship this module's UDF code with each task instead of importing it on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELD_SCHEMA = "array<struct<position:int,column_name:string,data_type:string,nullable:boolean>>"
DIFF_SCHEMA = "array<struct<path:string,kind:string,stored_type:string,incoming_type:string>>"


@F.pandas_udf(T.StringType())
def _signature(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else schema_signature(t))


def _fields(text: str | None) -> str | None:
    schema = parse_schema_json(text)
    if schema is None:
        return None
    return json.dumps(
        [
            {
                "position": i + 1,
                "column_name": f.name,
                "data_type": f.dataType.simpleString(),
                "nullable": f.nullable,
            }
            for i, f in enumerate(schema.fields)
        ]
    )


@F.pandas_udf(T.StringType())
def _fields_json(texts: pd.Series) -> pd.Series:
    return texts.map(_fields)


def _diff(stored_text: str | None, incoming_text: str | None) -> str | None:
    stored = parse_schema_json(stored_text)
    incoming = parse_schema_json(incoming_text)
    if stored is None or incoming is None:
        return None
    return json.dumps(
        [
            {"path": d.path, "kind": d.kind, "stored_type": d.stored_type, "incoming_type": d.incoming_type}
            for d in schema_differences(stored, incoming)
        ]
    )


@F.pandas_udf(T.StringType())
def _diff_json(stored: pd.Series, incoming: pd.Series) -> pd.Series:
    return pd.Series([_diff(s, i) for s, i in zip(stored, incoming, strict=True)], dtype=object)


def schema_signature_col(text: Column) -> Column:
    """Canonical type text: equal values mean the schemas agree (names and types at every depth)."""
    return _signature(text)


def schema_fields_col(text: Column) -> Column:
    """Top-level fields: position (1-based), column_name, data_type (simple string), nullable."""
    return F.from_json(_fields_json(text), FIELD_SCHEMA)


def schema_diff_col(stored: Column, incoming: Column) -> Column:
    """Field-level differences: path, kind (missing, extra, type), stored_type, incoming_type."""
    return F.from_json(_diff_json(stored, incoming), DIFF_SCHEMA)


def signatures(texts: DataFrame, column: str) -> DataFrame:
    """``(column, signature)`` for the distinct non-null values of ``texts[column]``."""
    distinct = texts.select(column).where(F.col(column).isNotNull()).distinct()
    return distinct.withColumn("signature", schema_signature_col(F.col(column)))
