"""Identifier rules for databases and tables.

Names are pasted into catalog commands, so they are validated before any
command is built and always quoted with backticks.
"""

from __future__ import annotations

import re

_IDENTIFIER = re.compile(r"[A-Za-z0-9_]+")


def check_identifier(name: str, what: str = "name") -> str:
    """Return ``name`` if it is made of ASCII letters, digits and underscores only."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"invalid {what} {name!r}: use ASCII letters, digits and '_' only")
    return name


def quote(name: str) -> str:
    """Backtick-quote one validated identifier."""
    return f"`{check_identifier(name)}`"


def qualified(database: str, table: str) -> str:
    """Quoted ``database.table`` reference for SQL text."""
    return f"{quote(database)}.{quote(table)}"


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
