"""Schema contract between a stored table and the rows sent to it.

Two schemas agree when they have the same field names (case counts) and the
same types at every depth. Field order, nullability, ``containsNull``,
``valueContainsNull`` and field metadata are ignored: Spark stores every
column as nullable, so counting nullability would refuse a rerun of a job
whose first run created the table. Decimal precision and scale both count.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FieldDifference:
    path: str
    kind: str  # 'missing' (stored only), 'extra' (incoming only), 'type', 'duplicate'
    stored_type: str | None
    incoming_type: str | None

    @property
    def top_level(self) -> str:
        return self.path.split(".", 1)[0]

    def describe(self) -> str:
        if self.kind == "missing":
            return f"{self.path}: missing from the incoming rows (stored as {self.stored_type})"
        if self.kind == "extra":
            return f"{self.path}: not in the stored table (incoming {self.incoming_type})"
        if self.kind == "duplicate":
            return f"{self.path}: named more than once"
        return f"{self.path}: stored as {self.stored_type}, incoming {self.incoming_type}"


def canonical_type(dt: T.DataType) -> str:
    """Type text that ignores field order, nullability and metadata at every depth."""
    if isinstance(dt, T.StructType):
        inner = ",".join(sorted(f"{f.name}:{canonical_type(f.dataType)}" for f in dt.fields))
        return f"struct<{inner}>"
    if isinstance(dt, T.ArrayType):
        return f"array<{canonical_type(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{canonical_type(dt.keyType)},{canonical_type(dt.valueType)}>"
    return dt.simpleString()


def _duplicates(struct: T.StructType, prefix: str) -> list[FieldDifference]:
    seen: set[str] = set()
    out = []
    for f in struct.fields:
        if f.name in seen:
            out.append(FieldDifference(prefix + f.name, "duplicate", None, None))
        seen.add(f.name)
    return out


def schema_differences(
    stored: T.StructType, incoming: T.StructType, prefix: str = ""
) -> list[FieldDifference]:
    """Every field-level difference, stored field order first, then incoming extras.

    Where both sides hold a struct, its fields are compared instead of the
    struct itself. Arrays and maps are compared as whole types.
    """
    out = _duplicates(stored, prefix) + _duplicates(incoming, prefix)
    stored_fields = {f.name: f for f in stored.fields}
    incoming_fields = {f.name: f for f in incoming.fields}
    for name, sf in stored_fields.items():
        path = prefix + name
        inf = incoming_fields.get(name)
        if inf is None:
            out.append(FieldDifference(path, "missing", sf.dataType.simpleString(), None))
        elif isinstance(sf.dataType, T.StructType) and isinstance(inf.dataType, T.StructType):
            out.extend(schema_differences(sf.dataType, inf.dataType, path + "."))
        elif canonical_type(sf.dataType) != canonical_type(inf.dataType):
            out.append(
                FieldDifference(path, "type", sf.dataType.simpleString(), inf.dataType.simpleString())
            )
    for name, inf in incoming_fields.items():
        if name not in stored_fields:
            out.append(FieldDifference(prefix + name, "extra", None, inf.dataType.simpleString()))
    return out


def parse_schema_json(text: str | None) -> T.StructType | None:
    """A StructType from Spark schema JSON, or None when the text is not one."""
    if text is None:
        return None
    try:
        parsed = T.StructType.fromJson(json.loads(text))
    except (ValueError, TypeError, KeyError, AttributeError):
        return None
    return parsed


def schema_signature(text: str | None) -> str | None:
    """Canonical type text of a schema JSON document; equal texts mean agreeing schemas."""
    schema = parse_schema_json(text)
    if schema is None:
        return None
    if _has_duplicates(schema):
        return "duplicate:" + text
    return canonical_type(schema)


def _has_duplicates(dt: T.DataType) -> bool:
    if isinstance(dt, T.StructType):
        names = [f.name for f in dt.fields]
        return len(names) != len(set(names)) or any(_has_duplicates(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_duplicates(dt.elementType)
    if isinstance(dt, T.MapType):
        return _has_duplicates(dt.keyType) or _has_duplicates(dt.valueType)
    return False


class SchemaMismatch(ValueError):
    """Raised when incoming rows do not fit a stored table; lists every differing field."""

    def __init__(self, table: str, differences: list[FieldDifference]):
        self.table = table
        self.differences = differences
        details = "; ".join(d.describe() for d in differences)
        super().__init__(f"schema of the rows does not match table {table}: {details}")

    @property
    def fields(self) -> list[str]:
        return sorted({d.top_level for d in self.differences})


class PartitionMismatch(ValueError):
    """Raised when a write names partition columns other than the stored ones."""
