"""Bucketed window helpers against direct per-key computation on random data."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablewright.functions.windows import next_marked, running_sum


def sample(seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"])
        rows.append((key, i, rng.randint(0, 40), rng.random() < 0.2, rng.randint(-5, 5)))
    rng.shuffle(rows)
    return rows


def test_next_marked_and_running_sum(spark):
    for seed in range(3):
        rows = sample(seed)
        df = spark.createDataFrame(rows, "k string, pos int, bucket int, marked boolean, v int")
        # Buckets must not decrease along the order: derive them from the position.
        df = df.withColumn("bucket", (F.col("pos") / 37).cast("int"))
        got_next = {r.pos: r.nxt for r in next_marked(df, ["k"], "pos", F.col("marked"), F.col("bucket"), "nxt").collect()}
        got_sum = {r.pos: r.s for r in running_sum(df, ["k"], ["pos"], "v", F.col("bucket"), "s").collect()}
        by_key = {}
        for k, pos, _, marked, v in rows:
            by_key.setdefault(k, []).append((pos, marked, v))
        for items in by_key.values():
            items.sort()
            total = 0
            for i, (pos, _, v) in enumerate(items):
                total += v
                later = [p for p, m, _ in items[i + 1 :] if m]
                assert got_next[pos] == (later[0] if later else None)
                assert got_sum[pos] == total


def test_connected_components_on_long_chains(spark):
    import random

    from tablewright.plans.graph import connected_components

    rng = random.Random(3)
    # A 300-node chain in shuffled order, a random sparse graph beside it, and isolated nodes.
    chain = list(range(300))
    rng.shuffle(chain)
    pairs = [(chain[i], chain[i + 1]) for i in range(len(chain) - 1)]
    pairs += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(150)]
    nodes = {n for p in pairs for n in p} | {5000, 5001}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(group) for group in members.values() for n in group}
    edges = spark.createDataFrame(pairs, "src int, dst int")
    node_df = spark.createDataFrame([(n,) for n in nodes], "node int")
    got = {r.node: r.component for r in connected_components(edges, node_df).collect()}
    assert got == want
