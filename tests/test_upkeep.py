"""Merges, migrations, erasures and joint publications: any order or repeat of deliveries, and a stop at every step."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright import create_located_database, database_exists, database_info, partition_columns, read_table, save, table_exists
from tablewright.operators import moving, publishing
from tablewright.operators.catalog import table_names
from tablewright.operators.clustering import save_clustered
from tablewright.operators.merging import  merge_latest, merge_periods
from tablewright.operators.publishing import NewTable, migrate_table, publish_tables
from tablewright.plans import lineage

from . import bruteforce as bf
from .conftest import data_dir


def rows_of(spark, db, table, *columns):
    return Counter(tuple(r) for r in read_table(spark, db, table).select(*columns or "*").collect())


def test_merged_table_holds_the_latest_rows_whatever_the_deliveries(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "A", "a ", *map(str, range(30))]), rng.randint(1, 5), i, rng.choice([None, "", "x"])) for i in range(200)]
    latest = {}
    for row in rows:
        latest[row[0]] = max(latest.get(row[0], row), row, key=lambda r: r[1:3])
    for order in range(3):
        rng.shuffle(rows)
        db = create_located_database(spark, "merge")
        for part in (rows[:90], rows[90:100], rows[100:], rows[20:60]):
            merge_latest(spark.createDataFrame(part, "k string, ts int, id int, v string"), db, "t", ["k"], ["ts", "id"], buckets=7 + order)
        assert rows_of(spark, db, "t", "k", "ts", "id", "v") == Counter(latest.values())


def test_periods_are_the_same_whatever_the_deliveries(spark):
    rng = random.Random(8)
    start = dt.datetime(2026, 1, 1)
    rows = [(rng.choice(["a", "A", "a ", ""]), start + dt.timedelta(minutes=20 * rng.randint(0, 40)), i, rng.choice([None, "", "x"])) for i in range(150)]
    latest = {(k, at): v for k, at, _, v in rows}  # later rows have greater ids
    want = []
    for key in {k for k, _ in latest}:
        periods = []
        for at in sorted(at for k, at in latest if k == key):
            value = latest[key, at]
            if periods and periods[-1][0] == value:
                periods[-1][2] += 1
            else:
                periods.append([value, at, 1])
        ends = [p[1] for p in periods[1:]] + [None]
        want += [(key, v, at, end, n) for (v, at, n), end in zip(periods, ends, strict=True)]
    for _ in range(2):
        rng.shuffle(rows)
        db = create_located_database(spark, "periods")
        for part in (rows[:70], rows[70:75], rows[75:], rows[30:60]):
            merge_periods(spark.createDataFrame(part, "k string, ts timestamp, id int, v string"), db, "t", "k", "v", "ts", ["id"], buckets=3)
        assert rows_of(spark, db, "t", "k", "v", "valid_from", "valid_to", "n_rows") == Counter(want)


STEPS = ["save", "set_database_property", "_rename", "_register_partitions", "drop_table"]


class Stop(Exception):
    pass


def stop_at(monkeypatch, step, call, after):
    """Make the ``call``-th use of a step fail, before or after its effect."""
    original, calls = getattr(publishing, step), []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == call and not after:
            raise Stop
        result = original(*args, **kwargs)
        if len(calls) == call:
            raise Stop
        return result

    monkeypatch.setattr(publishing, step, failing)


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(("step", "call"), [(s, c) for s in STEPS for c in (1, 2) if (s, c) not in {("save", 2), ("drop_table", 2)}])
def test_a_migration_stopped_anywhere_loses_no_row(spark, monkeypatch, step, call, after):
    db = create_located_database(spark, "migration")
    rows = [(1, "1.25", "a=/b"), (2, None, None), (2, None, None), (3, "7.00", "c")]
    save(spark.createDataFrame(rows, "id int, v string, p string").withColumn("v", F.col("v").cast("decimal(8,2)")), db, "t", partition_cols=["p"])
    schema = "id bigint, v decimal(10,3), added string, p string"
    with monkeypatch.context() as patched:
        stop_at(patched, step, call, after)
        with pytest.raises(Stop):
            migrate_table(spark, db, "t", schema, ["p"])
    migrate_table(spark, db, "t", schema, ["p"])
    assert Counter((r.id, r.v and f"{r.v:.2f}", r.p, r.added) for r in read_table(spark, db, "t").collect()) == Counter((*r, None) for r in rows)
    assert partition_columns(spark, db, "t") == ["p"] and table_names(spark, db) == ["t"]
    assert not migrate_table(spark, db, "t", schema, ["p"])


def test_a_migration_refuses_to_lose_columns_or_digits(spark):
    db = create_located_database(spark, "migration")
    save(spark.sql("SELECT 1 AS id, CAST(1.25 AS DECIMAL(8,2)) AS v"), db, "t")
    with pytest.raises(ValueError, match="lacks the stored columns v"):
        migrate_table(spark, db, "t", "id int")
    with pytest.raises(Exception, match="v cannot hold 1.25"):
        migrate_table(spark, db, "t", "id int, v decimal(8,1)")
    assert rows_of(spark, db, "t", "id", F.col("v").cast("string")) == Counter([(1, "1.25")])


def test_tables_published_together_change_together(spark):
    db = create_located_database(spark, "publication")

    def both(n):
        return {"a": NewTable(spark.range(n)), "b": NewTable(spark.range(n).withColumn("p", F.lit("x")), ["p"])}

    def counts():
        return [read_table(spark, db, t).count() for t in "ab"]

    publish_tables(spark, db, both(2))
    broken = both(3) | {"b": NewTable(spark.range(3).select(F.raise_error(F.lit("broken")).cast("string").alias("id")))}
    with pytest.raises(Exception, match="broken"):
        publish_tables(spark, db, broken)
    assert counts() == [2, 2]

    def stop(table):
        raise Stop

    with pytest.raises(Stop):
        publish_tables(spark, db, both(4), on_replaced=stop)
    assert counts() == [4, 2]
    assert publishing.finish_publication(spark, db, ["b", "a"])
    assert counts() == [4, 4] and table_names(spark, db) == ["a", "b"]


def test_outdated_tables_with_cycles_equal_times_and_unsaved_tables(spark):
    times = {"a": 5, "b": 3, "c": 9, "d": 9, "e": None, "f": 1, "g": None, "h": None}
    edges = [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("d", "e"), ("g", "h"), ("e", "f"), ("a", "a"), ("z", "b"), ("b", "z")]
    saves = spark.createDataFrame([(k, t and dt.datetime(2026, 1, t)) for k, t in times.items()], "node string, last_save_ts timestamp")
    lineage.ensure_checkpoint_dir(spark)
    found = lineage.tables_to_rebuild(spark.createDataFrame(edges, "src string, dst string"), saves).collect()
    assert {r.node: r.distance for r in found} == {"b": 0, "e": 0, "c": 1, "d": 2, "f": 1}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_outdated_tables_match_a_plain_search(spark, dataset):
    log = bf.read_log(data_dir(dataset))
    last = {}
    for d in bf.decide(log).values():
        if d.reason is None:
            last[d.table_id] = max(last.get(d.table_id, d.request["requested_ts"]), d.request["requested_ts"])
    ids = {(d["db_name"], d["table_name"]): i for i, d in log.defs_by_id.items()}
    feeds = defaultdict(set)
    for run in bf.load(data_dir(dataset), "job_runs"):
        for i in run["inputs"]:
            for o in run["outputs"]:
                a, b = ids.get((i["db_name"], i["table_name"])), ids.get((o["db_name"], o["table_name"]))
                if a is not None and b is not None and a != b:
                    feeds[a].add(b)
    distance = {b: 0 for a, fed in feeds.items() for b in fed if a in last and (b not in last or last[a] > last[b])}
    waiting = list(distance)
    for node in waiting:  # breadth first: the list grows while it is read
        for fed in feeds[node] - distance.keys():
            distance[fed] = distance[node] + 1
            waiting.append(fed)
    got = lineage.outdated_tables(spark, data_dir(dataset)).collect()
    assert {r.table_id: r.distance for r in got} == distance and len(got) == len(distance)


def test_a_database_moves_only_if_every_row_arrived(spark, monkeypatch, tmp_path):
    db = create_located_database(spark, "old", description="kept, with (odd) text")
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id int, p string")
    save(rows, db, "t", partition_cols=["p"])
    original = moving.save
    monkeypatch.setattr(moving, "save", lambda df, *a, **k: original(df.dropDuplicates(), *a, **k))
    with pytest.raises(moving.CopyDiffers, match="in t; "):
        moving.move_database(spark, db, str(tmp_path), "moved_db")
    assert table_exists(spark, db, "t")
    monkeypatch.undo()
    report = moving.move_database(spark, db, str(tmp_path), "moved_db").collect()
    assert [tuple(r) for r in report] == [("t", ["p"], 3, 0)]
    assert not database_exists(spark, db)
    assert database_info(spark, "moved_db").description == "kept, with (odd) text"
    assert str(tmp_path) in read_table(spark, "moved_db", "t").inputFiles()[0]


def test_a_clustered_table_needs_fewer_files_for_each_of_its_columns(spark):
    rows = spark.range(20_000).selectExpr("id", "id * 7919 % 1000 AS a", "date_add(DATE'2026-01-01', cast(id * 104729 % 300 AS int)) AS b",
                                          "nullif(format_string('k%05d', id * 15485863 % 5000), 'k00007') AS c")
    db = create_located_database(spark, "clustered")
    save_clustered(rows, db, "t", ["a", "b", "c"], num_files=64)
    stored = read_table(spark, db, "t")
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 20_000
    spans = stored.groupBy(F.input_file_name()).agg(*(f(c).alias(f.__name__ + c) for c in "abc" for f in (F.min, F.max))).collect()
    assert len(spans) == 64
    for column, value in (("a", 500), ("b", dt.date(2026, 5, 1)), ("c", "k02500")):
        assert sum(r["min" + column] <= value <= r["max" + column] for r in spans) <= 32
