"""Small column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, microseconds included, as double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def is_identifier(name: Column) -> Column:
    """True when the text holds only ASCII letters, digits and underscores (at least one)."""
    return F.coalesce(name.rlike(r"^[A-Za-z0-9_]+\z"), F.lit(False))


def normalised_status(status: Column) -> Column:
    """Run status trimmed of blanks and lower-cased; null stays null."""
    return F.lower(F.trim(status))


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def is_data_file(path: Column) -> Column:
    """Data files are those whose name starts with neither '_' nor '.'."""
    name = file_name(path)
    return ~(name.startswith("_") | name.startswith("."))
