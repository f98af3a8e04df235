"""Profiles, withdrawn saves and synchronised copies against replaying the save log one request at a time."""

from __future__ import annotations

from collections import Counter

import pytest

from tablewright import create_located_database, read_table, save
from tablewright.plans import contents, table_states
from tablewright.plans.replay import REPLAY_COLUMNS, decisions_and_accepted, final_rows
from tablewright.sources.warehouse_log import LANDED_COLUMNS, load_warehouse_log

from . import bruteforce as bf
from .compare import diff_text, norm, spark_rows
from .conftest import data_dir


def normal(rows):
    return Counter(tuple(map(norm, r)) for r in rows)


def replayed(log, decisions, instant=None):
    replayer = bf.Replayer(log, decisions)
    replayer.apply_until(instant)
    return replayer


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request):
    log = bf.read_log(data_dir(request.param))
    return data_dir(request.param), log, bf.decide(log)


def test_profiles_count_every_column_of_every_table(spark, case):
    folder, log, decisions = case
    state = replayed(log, decisions).state
    found = {(r.table_id, r.column_name): r for r in table_states.profile_tables(spark, folder).collect()}
    assert set(found) == {(d["table_id"], c) for d in log.defs for c in LANDED_COLUMNS}
    for (table, column), row in found.items():
        values = [r[column] for r in state.get(table, [])]
        assert (row.n_rows, row.n_nulls) == (len(values), sum(v is None for v in values))
        exact = len({repr(v) for v in values if v is not None})
        assert abs(row.n_distinct - exact) <= 0.05 * exact


def test_tables_are_as_if_failed_runs_had_saved_nothing(spark, case):
    folder, log, decisions = case
    failed = {r["run_id"] for r in log.runs if (r["status"] or "").strip(" ").lower() in ("failed", "killed")}
    kept = {k: d for k, d in decisions.items() if d.request["run_id"] not in failed}
    want = normal(bf.final_rows(replayed(log, kept)).elements())
    got = spark_rows(table_states.roll_back_failed_runs(spark, folder))
    assert got == want, diff_text(got, want)


def test_copies_follow_the_tables_by_their_changes(spark, case):
    folder, log, decisions = case
    old, new = (bf.final_rows(replayed(log, decisions, at)) for at in (table_states.LAST_UPDATE, table_states.NEW_UPDATE))
    want = normal((*r, "added", n) for r, n in (new - old).items()) + normal((*r, "removed", n) for r, n in (old - new).items())
    changes = table_states.sync_table_copies(spark, folder)
    got = spark_rows(changes)
    assert got == want, diff_text(got, want)
    warehouse = load_warehouse_log(spark, folder)
    _, accepted = decisions_and_accepted(warehouse)
    db = create_located_database(spark, "copies")
    save(table_states.contents_at(warehouse, accepted, table_states.LAST_UPDATE), db, "t", partition_cols=["table_id"])
    table_states.apply_changes(changes, db, "t")
    got = spark_rows(read_table(spark, db, "t").select(*REPLAY_COLUMNS))
    assert got == normal(new.elements()), diff_text(got, normal(new.elements()))
    same = table_states.changes_between(warehouse, accepted, table_states.NEW_UPDATE, table_states.NEW_UPDATE)
    assert same.count() == 0


def test_copies_of_all_tables_share_a_fixed_number_of_partitions(spark, monkeypatch):
    db = create_located_database(spark, "copies")
    monkeypatch.setattr(table_states, "create_located_database", lambda *_: db)
    monkeypatch.setattr(contents, "TABLE_GROUPS", 3)
    table_states.sync_table_copies(spark, data_dir("odd"))
    log = bf.read_log(data_dir("odd"))
    want = normal(bf.final_rows(replayed(log, bf.decide(log), table_states.NEW_UPDATE)).elements())
    copies = read_table(spark, db, "copies")
    got = spark_rows(copies.select(*REPLAY_COLUMNS))
    assert got == want, diff_text(got, want)
    assert copies.select("table_id").distinct().count() > 3
    assert spark.sql(f"SHOW PARTITIONS {db}.copies").count() <= 3


def test_tables_without_withdrawn_saves_keep_their_files_in_shared_partitions(spark, monkeypatch):
    monkeypatch.setattr(contents, "TABLE_GROUPS", 2)
    log = load_warehouse_log(spark, data_dir("odd"))
    _, accepted = decisions_and_accepted(log)
    failed = table_states.failed_run_requests(log)
    touched = {r[0] for r in table_states.tables_saved_to(accepted, failed).collect()}
    db = create_located_database(spark, "rollback")
    table_states.store_contents(log, accepted, failed, db, "t")

    def untouched_files():
        files = read_table(spark, db, "t").select("table_id", "_metadata.file_path").distinct().collect()
        return {tuple(r) for r in files if r.table_id not in touched}

    first = untouched_files()
    assert table_states.withdraw_requests(log, accepted, failed, db, "t") > 0
    assert untouched_files() == first
    assert len({table for table, _ in first}) > 2
    assert spark.sql(f"SHOW PARTITIONS {db}.t").count() <= 4
    # Withdrawing other requests moves their tables out of partitions that they shared.
    rest = accepted.join(failed, "request_id", "left_anti")
    late = rest.where("requested_ts >= '2026-05-01'").select("request_id")
    assert table_states.withdraw_requests(log, rest, late, db, "t") > 0
    want = spark_rows(final_rows(rest.join(late, "request_id", "left_anti"), log.landed_rows).select(*REPLAY_COLUMNS))
    got = spark_rows(read_table(spark, db, "t").select(*REPLAY_COLUMNS))
    assert got == want, diff_text(got, want)
