"""Write modes, contracts, partition values, predicates and the transformation decorator."""

from __future__ import annotations

import contextlib
import io
import random
from collections import Counter

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tablewright.operators import writer
from tablewright import (
    Input,
    Output,
    PartitionMismatch,
    SchemaMismatch,
    create_database,
    create_located_database,
    database_exists,
    database_info,
    drop_database,
    drop_table,
    partition_columns,
    read_table,
    show_create_table,
    table_info,
    save,
    scratch_database,
    table_exists,
    transformation,
)
from tablewright.operators.writer import OVERWRITE_SETTING

START = [(1, "a"), (2, "b")]


def rows(spark, data):
    return spark.createDataFrame(data, "id int, p string")


def contents(spark, db, table):
    return sorted((r.id, r.p) for r in read_table(spark, db, table).collect())


@pytest.fixture()
def db(spark):
    return create_located_database(spark, "test")


CASES = [
    ("append", [(2, "b"), (3, "c")], [(1, "a"), (2, "b"), (2, "b"), (3, "c")]),
    ("overwrite", [(3, "b")], [(3, "b")]),
    ("overwrite_partitions", [(3, "b")], [(1, "a"), (3, "b")]),
    ("overwrite", [], []),
    ("overwrite_partitions", [], [(1, "a"), (2, "b")]),
    (None, [(3, "b")], [(3, "b")]),
]


@pytest.mark.parametrize("preset", ["static", "dynamic"])
@pytest.mark.parametrize("mode,incoming,expected", CASES)
def test_write_modes_ignore_session_setting(spark, db, preset, mode, incoming, expected):
    save(rows(spark, START), db, "t", partition_cols=["p"])
    spark.conf.set(OVERWRITE_SETTING, preset)
    try:
        save(rows(spark, incoming), db, "t", mode=mode)
        assert spark.conf.get(OVERWRITE_SETTING) == preset
    finally:
        spark.conf.unset(OVERWRITE_SETTING)
    assert contents(spark, db, "t") == sorted(expected)


@pytest.mark.parametrize(
    "settings,error",
    [
        ({"mode": "merge"}, ValueError),
        ({"mode": "Append"}, ValueError),
        ({"format": "csv"}, NotImplementedError),
        ({"format": "Parquet"}, NotImplementedError),
        ({"num_files": 0}, ValueError),
        ({"num_files": -3}, ValueError),
        ({"bound_files": True}, ValueError),
    ],
)
def test_refused_settings_leave_table_unchanged(spark, db, settings, error):
    save(rows(spark, START), db, "t", partition_cols=["p"])
    with pytest.raises(error):
        save(rows(spark, [(3, "b")]), db, "t", **settings)
    assert contents(spark, db, "t") == START


def test_overwrite_partitions_refused_on_unpartitioned_table(spark, db):
    save(rows(spark, START), db, "t")
    with pytest.raises(ValueError):
        save(rows(spark, [(3, "b")]), db, "t", mode="overwrite_partitions")
    assert contents(spark, db, "t") == START


def test_overwrite_partitions_cannot_create_an_unpartitioned_table(spark, db):
    with pytest.raises(ValueError):
        save(rows(spark, START), db, "fresh", mode="overwrite_partitions")
    assert not table_exists(spark, db, "fresh")
    save(rows(spark, START), db, "fresh", mode="overwrite_partitions", partition_cols=["p"])
    assert contents(spark, db, "fresh") == START


def test_missing_database_is_never_created(spark):
    with pytest.raises(ValueError):
        save(rows(spark, START), "no_such_database_here", "t")
    assert not database_exists(spark, "no_such_database_here")


def test_names_are_validated(spark, db):
    for bad in ("t;drop", "t ", "", "ta-ble"):
        with pytest.raises(ValueError):
            save(rows(spark, START), db, bad)


def test_partition_contract(spark, db):
    save(rows(spark, START), db, "t", partition_cols=["p"])
    with pytest.raises(PartitionMismatch):
        save(rows(spark, [(3, "c")]), db, "t", partition_cols=["id"])
    save(rows(spark, [(3, "c")]), db, "t", mode="append", partition_cols=["p"])
    save(rows(spark, [(4, "d")]), db, "t", mode="append")
    assert contents(spark, db, "t") == START + [(3, "c"), (4, "d")]


def test_reordered_columns_land_by_name(spark, db):
    save(rows(spark, START), db, "t")
    swapped = spark.createDataFrame([("c", 3)], "p string, id int")
    save(swapped, db, "t", mode="append")
    assert contents(spark, db, "t") == START + [(3, "c")]


def nested(spark):
    return spark.createDataFrame(
        [(1, 2, {"x": 3, "y": 4})], "a int, b int, s struct<x:int,y:int>"
    )


def test_schema_contract_names_each_field(spark, db):
    save(nested(spark), db, "t")
    with pytest.raises(SchemaMismatch) as info:
        save(nested(spark).drop("b").withColumn("c", F.lit(1)), db, "t", mode="append")
    assert info.value.fields == ["b", "c"]
    with pytest.raises(SchemaMismatch) as info:
        save(nested(spark).withColumn("s", F.struct(F.col("s.x").alias("x"))), db, "t", mode="append")
    assert [d.path for d in info.value.differences] == ["s.y"]
    with pytest.raises(SchemaMismatch):
        save(nested(spark).withColumn("a", F.col("a").cast("bigint")), db, "t", mode="append")
    # Nested order, nullability and comments are accepted.
    reordered = nested(spark).select(
        "b", F.coalesce("a", F.lit(0)).alias("a"), F.struct(F.col("s.y").alias("y"), F.col("s.x").alias("x")).alias("s")
    )
    save(reordered.withMetadata("a", {"comment": "k"}), db, "t", mode="append")
    back = sorted(tuple(r) for r in read_table(spark, db, "t").select("a", "b", "s.x", "s.y").collect())
    assert back == [(1, 2, 3, 4), (1, 2, 3, 4)]


def test_partition_values_and_views(spark, db):
    # Caller's views with the names an older writer used internally.
    spark.range(3).createOrReplaceTempView("df")
    spark.range(5).createOrReplaceTempView("df2")
    data = spark.createDataFrame(
        [(1, None, "x"), (2, "", "y"), (3, "a/b=c", "z"), (4, "007", "w")], "id int, p string, p_tmp string"
    )
    save(data, db, "t", partition_cols=["p"])
    save(data, db, "t", mode="append")
    back = sorted((r.id, r.p, r.p_tmp) for r in read_table(spark, db, "t").collect())
    expected = [(1, None, "x"), (2, None, "y"), (3, "a/b=c", "z"), (4, "007", "w")]
    assert back == sorted(expected * 2)
    assert spark.table("df").count() == 3 and spark.table("df2").count() == 5


def test_predicates_do_not_stick(spark, db):
    data = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, v int")
    save(data, db, "t")
    options = {"predicate": "v > 10"}
    assert [r.id for r in read_table(spark, db, "t", predicate="v > 10").collect()] == [2]
    assert [r.id for r in read_table(spark, db, "t", predicate=F.col("v") > 10).collect()] == [2]
    assert [r.id for r in read_table(spark, db, "t", options=options).collect()] == [2]
    assert options == {"predicate": "v > 10"}
    assert read_table(spark, db, "t").count() == 3


def test_filtered_scan_plan_prunes_and_pushes(spark, db):
    orders = spark.createDataFrame(
        [(1, "F", 200000.0, "x"), (2, "O", 5.0, "y")], "k bigint, status string, price double, note string"
    )
    save(orders, db, "orders", partition_cols=["status"])
    df = read_table(spark, db, "orders", predicate="status = 'F' AND price > 100000").select("k")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(status" in plan
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,100000.0)]" in plan
    assert "ReadSchema: struct<k:bigint,price:double>" in plan


def test_lifecycle(spark):
    db = create_located_database(spark, "life")
    assert not table_exists(spark, db, "t")
    save(rows(spark, START), db, "t", partition_cols=["p"])
    assert table_exists(spark, db, "t")
    assert partition_columns(spark, db, "t") == ["p"]
    with pytest.raises(Exception):
        drop_database(spark, db)
    assert database_exists(spark, db)
    create_database(spark, db, description="described")
    assert database_info(spark, db).description == "described"
    assert table_exists(spark, db, "t")
    drop_table(spark, db, "t")
    with pytest.raises(Exception):
        drop_table(spark, db, "t")
    drop_database(spark, db)
    drop_database(spark, db)
    assert not database_exists(spark, db)


def test_scratch_database_dropped_after_error(spark):
    seen = []
    with pytest.raises(RuntimeError):
        with scratch_database(spark) as scratch:
            seen.append(scratch)
            save(rows(spark, START), scratch, "t")
            raise RuntimeError("stage failed")
    assert not database_exists(spark, seen[0])


def test_transformation_binding(spark, db):
    save(rows(spark, START), db, "src")

    @transformation(src=Input(db, "src"), out=Output(db, "dst"), factor=2)
    def double_ids(src, out, factor, suffix="!"):
        df = src.read(spark=spark).select((F.col("id") * factor).cast("int").alias("id"), F.concat("p", F.lit(suffix)).alias("p"))
        out.write(df)
        return factor

    assert double_ids.__name__ == "double_ids"
    assert double_ids() == 2
    assert contents(spark, db, "dst") == [(2, "a!"), (4, "b!")]
    assert double_ids(factor=3, suffix="?") == 3
    assert contents(spark, db, "dst") == [(3, "a?"), (6, "b?")]

    @transformation(src=Input(db, "src"))
    def needs_output(src, out):
        return out

    with pytest.raises(KeyError):
        needs_output()


def test_bounded_files(spark, db):
    data = spark.range(1000).select(F.col("id").cast("int").alias("id"), (F.col("id") % 3).cast("string").alias("p"))
    save(data.repartition(8), db, "t", num_files=2)
    files = read_table(spark, db, "t").select(F.input_file_name().alias("f")).distinct().count()
    assert files == 2
    assert read_table(spark, db, "t").count() == 1000


def test_overwrite_failure_safety(spark):
    from tablewright.plans import table_jobs

    from .conftest import data_dir

    rows = {r.scenario: r for r in table_jobs.overwrite_failure_safety(spark, data_dir("sf0.001")).collect()}
    full, staged, partial = rows["full_overwrite"], rows["staged_full_overwrite"], rows["partition_overwrite"]
    assert full.rows_before == 1500 and full.rows_after == 0 and not full.unchanged
    assert staged.rows_before == 1500 and staged.rows_after == 1500 and staged.unchanged
    assert partial.rows_before == 1000 and partial.rows_after == 1000 and partial.unchanged


@pytest.mark.parametrize("partitioned", [False, True])
def test_staged_overwrite_replaces_rows_and_cleans_up(spark, db, partitioned):
    save(rows(spark, START), db, "t", partition_cols=["p"] if partitioned else None)
    save(rows(spark, [(3, "c"), (4, None)]), db, "t", mode="overwrite", staged=True, num_files=1)
    assert contents(spark, db, "t") == [(3, "c"), (4, None)]
    assert [t.name for t in spark.catalog.listTables(db) if not t.isTemporary] == ["t"]


def test_random_write_sequences_match_a_multiset_model(spark, db):
    rng = random.Random(7)
    for run in range(4):
        table = f"m{run}"
        model = Counter()
        partitioned = run % 2 == 0
        save(rows(spark, []), db, table, partition_cols=["p"] if partitioned else None)
        for _ in range(6):
            modes = ["append", "overwrite"] + (["overwrite_partitions"] if partitioned else [])
            mode = rng.choice(modes)
            batch = [(rng.randint(0, 3), rng.choice(["a", "b", "c", None])) for _ in range(rng.randint(0, 4))]
            save(rows(spark, batch), db, table, mode=mode)
            incoming = Counter(batch)
            if mode == "append":
                model += incoming
            elif mode == "overwrite":
                model = incoming
            else:
                touched = {p for _, p in batch}
                model = Counter({k: n for k, n in model.items() if k[1] not in touched}) + incoming
            got = Counter((r.id, r.p) for r in read_table(spark, db, table).collect())
            assert got == model, (run, mode, batch)


def test_output_write_accepts_partition_col_and_options(spark, db):
    out = Output(db, "via_options")
    out.write(rows(spark, START), "p")
    options = {"write_mode": "append"}
    out.write(rows(spark, [(3, "c")]), options=options)
    assert options == {"write_mode": "append"}
    assert contents(spark, db, "via_options") == START + [(3, "c")]
    assert partition_columns(spark, db, "via_options") == ["p"]
    out.write(rows(spark, [(4, "c")]), options={"write_mode": "overwrite_partitions"})
    assert contents(spark, db, "via_options") == START + [(4, "c")]
    with pytest.raises(ValueError):
        out.write(rows(spark, [(5, "c")]), options={"write_mode": "merge"})
    with pytest.raises(ValueError):
        out.write(rows(spark, [(5, "c")]), options={"unknown": 1})


def test_stored_overwrite_option_that_contradicts_the_mode_is_refused(spark, db):
    # A table created outside the writer with the option stored on it.
    rows(spark, START).write.option("partitionOverwriteMode", "dynamic").partitionBy("p").saveAsTable(f"{db}.opt")
    with pytest.raises(ValueError):
        save(rows(spark, [(3, "b")]), db, "opt", mode="overwrite")
    assert contents(spark, db, "opt") == START
    save(rows(spark, [(3, "b")]), db, "opt", mode="overwrite_partitions")
    assert contents(spark, db, "opt") == [(1, "a"), (3, "b")]
    save(rows(spark, [(4, "c")]), db, "opt", mode="append")
    assert partition_columns(spark, db, "opt") == ["p"]


def test_table_info_returns_the_ddl(spark, db):
    save(rows(spark, START), db, "ddl", partition_cols=["p"])
    info = table_info(spark, db, "ddl")
    assert info.count() == 1
    ddl = show_create_table(spark, db, "ddl")
    assert "PARTITIONED BY (p)" in ddl and "USING parquet" in ddl
    with pytest.raises(Exception):
        table_info(spark, db, "no_such_table")


def test_failed_copy_of_a_staged_overwrite_keeps_the_staging_table(spark, db, monkeypatch):
    save(rows(spark, [(1, "a"), (2, "b")]), db, "t")

    def clears_and_fails(df, name, overwrite, overwrite_setting):
        spark.sql(f"TRUNCATE TABLE {name}")
        raise OSError("disk full")

    monkeypatch.setattr(writer, "_insert", clears_and_fails)
    with pytest.raises(writer.StagedCopyFailed, match="_staging_t_") as failure:
        save(rows(spark, [(3, "c"), (4, None)]), db, "t", staged=True)
    kept = str(failure.value).rpartition(" ")[2]
    assert {tuple(r) for r in spark.table(kept).collect()} == {(3, "c"), (4, None)}
    assert spark.table(f"{db}.t").count() == 0


def test_overwrites_with_one_setting_run_side_by_side(spark):
    both_inside = threading.Barrier(2, timeout=20)

    def overwrite():
        with writer._overwrite_mode.held(spark, "dynamic"):
            both_inside.wait()

    before = spark.conf.get(writer.OVERWRITE_SETTING)
    with ThreadPoolExecutor(2) as pool:
        for task in [pool.submit(overwrite) for _ in range(2)]:
            task.result()
    assert spark.conf.get(writer.OVERWRITE_SETTING) == before
