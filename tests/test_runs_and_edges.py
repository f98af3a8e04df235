"""Restart chains that close a circle, and the plan of lineage edges."""

from __future__ import annotations

from tablewright.plans.lineage import lineage_edges
from tablewright.plans.runs import restart_roots

from .conftest import data_dir


def test_restart_circles_end_without_a_root(spark):
    runs = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, 5), (5, 4), (6, None), (7, 6), (8, 7)], "run_id long, restart_of long")
    assert {tuple(r) for r in restart_roots(runs).collect()} == {(6, 6), (7, 6), (8, 6)}


def test_lineage_edges_scan_the_runs_once(spark):
    edges = lineage_edges(spark.read.parquet(f"{data_dir('sf0.001')}/job_runs.parquet"))
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
