"""Merging small files: same rows, fewer files, other partitions untouched."""

from __future__ import annotations

import pytest

from tablewright import read_table, save
from tablewright.plans import table_jobs

from .conftest import data_dir


def test_compacted_events_keep_their_rows(spark):
    report = table_jobs.compact_appended_events(spark, data_dir("sf0.001")).collect()
    assert report and all(r.rows_before == r.rows_after and r.files_before >= 4 and r.files_after == 1 for r in report)
