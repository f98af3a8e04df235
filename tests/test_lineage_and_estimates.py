"""Lineage graph jobs against plain breadth-first search; estimates against exact values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tablewright.plans import estimates, lineage
from tablewright.plans.graph import shortest_paths

from . import bruteforce as bf
from .compare import diff_text, spark_rows
from .conftest import data_dir

DATASETS = ["odd", "sf0.01"]


def edges(runs, keep_self=False):
    out = set()
    for run in runs:
        for i in run["inputs"]:
            for o in run["outputs"]:
                src, dst = (i["db_name"], i["table_name"]), (o["db_name"], o["table_name"])
                if keep_self or src != dst:
                    out.add((src, dst))
    return out


def bfs(adj, start):
    """Shortest distances over paths of one or more edges."""
    dist = {}
    queue = deque([(start, 0)])
    while queue:
        node, d = queue.popleft()
        for nxt in adj.get(node, ()):
            if nxt not in dist:
                dist[nxt] = d + 1
                queue.append((nxt, d + 1))
    return dist


def adjacency(pairs, reverse=False):
    adj = defaultdict(set)
    for s, d in pairs:
        if reverse:
            s, d = d, s
        adj[s].add(d)
    return adj


@pytest.mark.parametrize("dataset", DATASETS)
def test_lineage_levels(spark, dataset):
    e = edges(bf.load(data_dir(dataset), "job_runs"))
    nodes = {n for pair in e for n in pair}
    sources = nodes - {d for _, d in e}
    adj = adjacency(e)
    level = {s: 0 for s in sources}
    for s in sources:
        for n, d in bfs(adj, s).items():
            if n not in sources:
                level[n] = min(level.get(n, d), d)
    want = Counter((db, t, level.get((db, t))) for db, t in nodes)
    got = spark_rows(lineage.lineage_levels(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)


def test_searching_a_graph_sends_none_of_it_to_the_driver(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(4)] + [(3, 1)], "src int, dst int")
    starts = spark.createDataFrame([(0, 1)], "start int, node int")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")  # any broadcast fails
    try:
        found = {(r.node, r.distance) for r in shortest_paths(edges, starts).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {(2, 1), (3, 2), (4, 3), (1, 3)}


def test_upstream_tables_are_found_without_a_broadcast(spark):
    table = "array<struct<db_name:string,table_name:string>>"
    steps = [(i, [("d", f"t{i}")], [("d", f"t{i + 1}")]) for i in range(3)]  # made-up runs in a chain
    runs = spark.createDataFrame(steps, f"run_id int, inputs {table}, outputs {table}")
    chosen = spark.createDataFrame([("d", "t3")], "db_name string, table_name string")
    node = F.struct("db_name", "table_name")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")  # any broadcast fails
    try:
        found = lineage.related_tables(runs, chosen.select(node.alias("start"), node.alias("node")), upstream=True)
        assert {(r.node.table_name, r.distance) for r in found.collect()} == {("t2", 1), ("t1", 2), ("t0", 3)}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("upstream", [True, False])
def test_related_tables(spark, dataset, upstream):
    e = edges(bf.load(data_dir(dataset), "job_runs"))
    adj = adjacency(e, reverse=upstream)
    chosen = lineage.UPSTREAM_TARGETS if upstream else lineage.DOWNSTREAM_SOURCES
    want = Counter()
    for start in chosen:
        for (db, t), d in bfs(adj, start).items():
            want[start + (db, t, d)] += 1
    job = lineage.upstream_tables if upstream else lineage.downstream_tables
    got = spark_rows(job(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)
    assert want


@pytest.mark.parametrize("dataset", DATASETS)
def test_lineage_components(spark, dataset):
    e = edges(bf.load(data_dir(dataset), "job_runs"), keep_self=True)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in e:
        parent[find(s)] = find(d)
    members = defaultdict(list)
    for n in {n for pair in e for n in pair}:
        members[find(n)].append(n)
    want = Counter()
    for group in members.values():
        label = min(f"{db}.{t}".encode() for db, t in group).decode()
        for db, t in group:
            want[(db, t, label)] += 1
    got = spark_rows(lineage.lineage_components(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_entities_per_day(spark, dataset):
    exact = defaultdict(set)
    for r in bf.load(data_dir(dataset), "landed_rows"):
        exact[r["business_date"]].add(r["entity_key"])
    got = {r.business_date: r.n_entities for r in estimates.approx_distinct_entities_per_day(
        spark, data_dir(dataset)).collect()}
    assert set(got) == set(exact)
    for day, keys in exact.items():
        assert abs(got[day] - len(keys)) <= 0.05 * len(keys), day


def within_rank(values, q, got):
    """The value has rank within 0.01*n of the exact rank ceil(q*n)."""
    n = len(values)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_amount_quantiles(spark, dataset):
    groups = defaultdict(list)
    for r in bf.load(data_dir(dataset), "landed_rows"):
        groups[r["region_code"]]
        if r["amount"] is not None:
            groups[r["region_code"]].append(float(r["amount"]))
    got = {r.region_code: r for r in estimates.approx_amount_quantiles(spark, data_dir(dataset)).collect()}
    assert set(got) == set(groups)
    for code, values in groups.items():
        values.sort()
        row = got[code]
        if not values:
            assert row.q50 is None and row.q90 is None and row.q99 is None
            continue
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert within_rank(values, q, v), (code, q, v)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_run_duration_quantiles(spark, dataset):
    groups = defaultdict(list)
    for r in bf.load(data_dir(dataset), "job_runs"):
        if r["ended_ts"] is not None:
            groups[r["transformation"]].append((r["ended_ts"] - r["started_ts"]).total_seconds())
    got = {r.transformation: r for r in estimates.approx_run_duration_quantiles(spark, data_dir(dataset)).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        values.sort()
        for q, v in ((0.5, got[name].p50), (0.95, got[name].p95)):
            assert within_rank(values, q, v), (name, q, v)
