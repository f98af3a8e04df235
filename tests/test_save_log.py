"""Save-log jobs against a literal one-request-at-a-time replay of the same log."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest

from tablewright.plans import ingest, replay, save_log
from tablewright.sources.warehouse_log import LANDED_ROWS_SCHEMA, SAVE_REQUESTS_SCHEMA, load_warehouse_log
from tablewright.streaming import jobs as streams

from . import bruteforce as bf
from .compare import diff_text, norm, spark_rows
from .conftest import data_dir

DATASETS = ["odd", "sf0.01"]
_cache = {}


def oracle(dataset):
    if dataset not in _cache:
        log = bf.read_log(data_dir(dataset))
        decisions = bf.decide(log)
        replayer = bf.Replayer(log, decisions)
        replayer.apply_until()
        _cache[dataset] = (log, decisions, replayer)
    return _cache[dataset]


def counter(rows):
    return Counter(tuple(norm(v) for v in row) for row in rows)


@pytest.mark.parametrize("dataset", DATASETS)
def test_validate_save_requests(spark, dataset):
    _, decisions, _ = oracle(dataset)
    want = counter((rid, v.table_id, v.reason is None, v.reason) for rid, v in decisions.items())
    got = spark_rows(save_log.validate_save_requests(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)
    assert len({v.reason for v in decisions.values()}) >= 8


@pytest.mark.parametrize("dataset", DATASETS)
def test_outcomes_by_day(spark, dataset):
    _, decisions, _ = oracle(dataset)
    want = Counter()
    for v in decisions.values():
        day = v.request["requested_ts"].astimezone(dt.UTC).date()
        want[(day, v.reason or "accepted")] += 1
    want = counter((d, o, n) for (d, o), n in want.items())
    got = spark_rows(save_log.outcomes_by_day(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_quarantine_refused_rows(spark, dataset):
    log, decisions, _ = oracle(dataset)
    want = counter(
        (r["request_id"], r["row_seq"], r["entity_key"], decisions[r["request_id"]].reason)
        for r in log.landed
        if r["request_id"] in decisions and decisions[r["request_id"]].reason is not None
    )
    got = spark_rows(replay.quarantine_refused_rows(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_request_lag_days(spark, dataset):
    log, decisions, _ = oracle(dataset)
    want = Counter()
    for r in log.landed:
        v = decisions.get(r["request_id"])
        if v is not None and v.reason is None:
            lag = (v.request["requested_ts"].astimezone(dt.UTC).date() - r["business_date"]).days
            want[(v.table_id, lag)] += 1
    want = counter((t, lag, n) for (t, lag), n in want.items())
    got = spark_rows(save_log.request_lag_days(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_replay_save_requests(spark, dataset):
    _, _, replayer = oracle(dataset)
    want = counter(bf.final_rows(replayer).elements())
    got = spark_rows(replay.replay_save_requests(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)


def test_stream_replay_matches_batch_replay(spark):
    _, _, replayer = oracle("odd")
    want = counter(bf.final_rows(replayer).elements())
    got = spark_rows(streams.stream_replay_save_requests(spark, data_dir("odd")))
    assert got == want, diff_text(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_table_state_as_of(spark, dataset):
    log, decisions, _ = oracle(dataset)
    partial = bf.Replayer(log, decisions)
    partial.apply_until(replay.AS_OF_INSTANT)
    rows = partial.state[replay.AS_OF_TABLE_ID]
    want = counter(tuple(r[c] for c in bf.REPLAY_FIELDS) for r in rows)
    got = spark_rows(replay.table_state(
        replay.load_warehouse_log(spark, data_dir(dataset)), replay.AS_OF_TABLE_ID, replay.AS_OF_INSTANT
    ))
    assert got == want, diff_text(got, want)
    # After the last request the state equals the final replay of that table.
    last = max(v.request["requested_ts"] for v in decisions.values())
    final = replay.table_state(replay.load_warehouse_log(spark, data_dir(dataset)), replay.AS_OF_TABLE_ID, last)
    _, _, full = oracle(dataset)
    want = counter(tuple(r[c] for c in bf.REPLAY_FIELDS) for r in full.state[replay.AS_OF_TABLE_ID])
    assert spark_rows(final) == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_table_sizes_after_replay(spark, dataset):
    log, _, replayer = oracle(dataset)
    want = []
    for d in log.defs:
        tid, parts = d["table_id"], list(d["partition_cols"])
        rows = replayer.state.get(tid, [])
        n_parts = len({bf.pkey(r, parts) for r in rows}) if parts else None
        want.append((tid, len(rows), n_parts, replayer.last.get(tid)))
    got = spark_rows(replay.table_sizes_after_replay(spark, data_dir(dataset)))
    assert got == counter(want), diff_text(got, counter(want))


@pytest.mark.parametrize("dataset", DATASETS)
def test_reload_row_losses(spark, dataset):
    _, _, replayer = oracle(dataset)
    want = counter((rid, tid, removed, added) for rid, (tid, removed, added) in replayer.losses.items())
    got = spark_rows(replay.reload_row_losses(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)


ROW_FIELDS = ("row_seq", "entity_key", "business_date", "region_code", "event_ts", "amount", "quantity",
              "currency", "note", "attrs", "tags")


@pytest.mark.parametrize("dataset", DATASETS)
def test_replay_duplicate_rows(spark, dataset):
    _, _, replayer = oracle(dataset)
    want = []
    for tid, rows in replayer.state.items():
        if rows:
            distinct = len({norm(tuple(r[c] for c in ROW_FIELDS)) for r in rows})
            want.append((tid, len(rows), distinct, len(rows) - distinct))
    got = spark_rows(replay.replay_duplicate_rows(spark, data_dir(dataset)))
    assert got == counter(want), diff_text(got, counter(want))


@pytest.mark.parametrize("dataset", DATASETS)
def test_entity_daily_totals(spark, dataset):
    _, _, replayer = oracle(dataset)
    groups = defaultdict(list)
    for tid, rows in replayer.state.items():
        for r in rows:
            groups[(tid, r["entity_key"], r["business_date"])].append(r["amount"])
    want = []
    for key, amounts in groups.items():
        present = [a for a in amounts if a is not None]
        want.append(key + (len(amounts), sum(present) if present else None, len(amounts) - len(present)))
    # Sums of money are compared to the cent, not as rounded floats.
    got = Counter(tuple(row) for row in replay.entity_daily_totals(spark, data_dir(dataset)).collect())
    assert got == Counter(want), diff_text(got, Counter(want))


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_point_in_time_reads(spark, dataset):
    log = bf.read_log(data_dir(dataset))
    decisions = bf.decide(log)
    replayer = bf.Replayer(log, decisions)
    tables = {(d["db_name"], d["table_name"]): d["table_id"] for d in log.defs}
    con = duckdb.connect()
    want = []
    for run in sorted(log.runs, key=lambda r: r["started_ts"]):
        replayer.apply_until(run["started_ts"])
        for i in run["inputs"]:
            tid = tables.get((i["db_name"], i["table_name"]))
            if tid is None:
                continue
            rows = replayer.state.get(tid, [])
            n_matching = len(rows)
            if i["predicate"] is not None and rows:
                frame = pd.DataFrame([{k: v for k, v in r.items() if k not in ("attrs", "tags")} for r in rows])
                con.register("t", frame)
                n_matching = con.execute(f"SELECT count(*) FILTER (WHERE {i['predicate']}) FROM t").fetchall()[0][0]
                con.unregister("t")
            elif i["predicate"] is not None:
                n_matching = 0
            want.append((run["run_id"], i["param"], len(rows), n_matching))
    got = spark_rows(replay.point_in_time_reads(spark, data_dir(dataset)))
    assert got == counter(want), diff_text(got, counter(want))


@pytest.mark.parametrize("dataset", DATASETS)
def test_schema_diff_paths(spark, dataset):
    import json

    log = bf.read_log(data_dir(dataset))
    targets = {(d["db_name"].lower(), d["table_name"].lower()): d for d in log.defs}
    first = {}
    for r in log.requests:
        first.setdefault(r["request_id"], r)
    want = []
    for rid, r in first.items():
        target = targets.get((r["db_name"].lower(), r["table_name"].lower()))
        if target is None:
            continue
        stored = json.loads(target["schema_json"])["fields"]
        incoming = json.loads(r["incoming_schema_json"])["fields"]
        want.extend((rid,) + d for d in bf.field_diffs(stored, incoming))
    got = spark_rows(save_log.schema_diff_paths(spark, data_dir(dataset)))
    assert got == counter(want), diff_text(got, counter(want))
    assert {k for _, _, k, _, _ in want} == {"missing", "extra", "type"}


@pytest.mark.parametrize("dataset", DATASETS)
def test_describe_all_tables(spark, dataset):
    import json

    log = bf.read_log(data_dir(dataset))
    want = []
    for d in log.defs:
        for pos, f in enumerate(json.loads(d["schema_json"])["fields"], start=1):
            want.append((d["table_id"], f["name"], pos, bf.simple(f["type"]), f["nullable"],
                         f["name"] in d["partition_cols"]))
    got = spark_rows(save_log.describe_all_tables(spark, data_dir(dataset)))
    assert got == counter(want), diff_text(got, counter(want))


def test_ingest_landed_rows_is_idempotent(spark):
    log = bf.read_log(data_dir("odd"))
    want = counter(tuple(r.values()) for r in log.landed)
    got = spark_rows(ingest.ingest_landed_rows(spark, data_dir("odd")))
    assert got == want, diff_text(got, want)


def test_stream_ingest_survives_restart(spark):
    log = bf.read_log(data_dir("odd"))
    want = counter(tuple(r.values()) for r in log.landed)
    got = spark_rows(streams.stream_ingest_landed_rows(spark, data_dir("odd")))
    assert got == want, diff_text(got, want)


def test_stream_request_outcomes(spark):
    _, decisions, _ = oracle("odd")
    want = Counter(v.reason or "accepted" for v in decisions.values())
    got = {r.outcome: r.n_requests for r in streams.stream_request_outcomes(spark, data_dir("odd")).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_table_freshness(spark, dataset):
    log, decisions, _ = oracle(dataset)
    stats = {d["table_id"]: [0, 0, None] for d in log.defs}
    for v in decisions.values():
        if v.table_id is None:
            continue
        s = stats[v.table_id]
        if v.reason is None:
            s[0] += 1
            ts = v.request["requested_ts"]
            s[2] = ts if s[2] is None or ts > s[2] else s[2]
        else:
            s[1] += 1
    want = counter((tid, a, r, ts) for tid, (a, r, ts) in stats.items())
    got = spark_rows(save_log.table_freshness(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_partition_reload_counts(spark, dataset):
    import json

    log, decisions, _ = oracle(dataset)
    rows_by_request = defaultdict(list)
    for r in log.landed:
        rows_by_request[r["request_id"]].append(r)
    counts = Counter()
    for v in decisions.values():
        if v.reason is None and v.request["write_mode"] == "overwrite_partitions":
            parts = list(log.defs_by_id[v.table_id]["partition_cols"])
            keys = {bf.pkey(bf.stored(r, parts), parts) for r in rows_by_request[v.request["request_id"]]}
            for key in keys:
                counts[(v.table_id, key)] += 1
    want = Counter({(t, k, n): 1 for (t, k), n in counts.items()})
    got = Counter()
    for r in replay.partition_reload_counts(spark, data_dir(dataset)).collect():
        values = json.loads(r.partition)
        key = tuple(None if x is None else x for x in values)
        got[(r.table_id, key, r.n_reloads)] += 1
    # Dates come back as text inside the JSON partition key.
    want = Counter({(t, tuple(None if x is None else str(x) for x in k), n): c for (t, k, n), c in want.items()})
    assert got == want, diff_text(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_redelivered_requests(spark, dataset):
    log = bf.read_log(data_dir(dataset))
    first = {}
    for r in log.requests:
        first.setdefault(r["request_id"], r)
    rows = defaultdict(Counter)
    for r in log.landed:
        rows[r["request_id"]][norm(tuple(v for k, v in r.items() if k != "request_id"))] += 1
    settings = ("db_name", "table_name", "write_mode", "write_format", "partition_cols", "num_files",
                "incoming_schema_json")
    ordered = sorted(first.values(), key=lambda r: (r["requested_ts"], r["request_id"]))
    seen = []
    want = Counter()
    for b in ordered:
        if not rows[b["request_id"]]:
            continue
        key = tuple(norm(b[c]) for c in settings)
        for a_key, a_rows, a_id in seen:
            if a_key == key and a_rows == rows[b["request_id"]]:
                want[(b["request_id"], a_id)] += 1
                break
        seen.append((key, rows[b["request_id"]], b["request_id"]))
    got = spark_rows(save_log.redelivered_requests(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)
    assert want


def test_redelivered_requests_survive_fingerprint_collisions(spark, monkeypatch):
    from pyspark.sql import functions as F

    # Every row hashes to the same values, so all requests with equal settings and
    # row counts collide and must be told apart by the exact check.
    monkeypatch.setattr(
        save_log, "_row_hashes",
        lambda landed: landed.select("request_id", F.lit(0).cast("decimal(38,0)").alias("_h1"),
                                     F.lit(0).cast("decimal(38,0)").alias("_h2")),
    )
    honest = spark_rows(save_log.redelivered_requests(spark, data_dir("odd")))
    monkeypatch.undo()
    assert honest == spark_rows(save_log.redelivered_requests(spark, data_dir("odd")))


def test_colliding_deliveries_that_differ_by_a_microsecond_stay_apart(spark, monkeypatch):
    from pyspark.sql import functions as F

    zero = F.lit(0).cast("decimal(38,0)")
    monkeypatch.setattr(
        save_log, "_row_hashes", lambda landed: landed.select("request_id", zero.alias("_h1"), zero.alias("_h2"))
    )
    # Made-up deliveries: the second one's event is a microsecond later.
    at = {number: dt.datetime(2026, 1, 1, microsecond=int(number == 2)) for number in (1, 2, 3)}
    requests = [{"request_id": number, "db_name": "sales", "requested_ts": at[1]} for number in at]
    landed = [{"request_id": number, "row_seq": 1, "event_ts": at[number]} for number in at]
    groups = save_log.delivery_groups(
        spark.createDataFrame(requests, SAVE_REQUESTS_SCHEMA), spark.createDataFrame(landed, LANDED_ROWS_SCHEMA)
    )
    group = {r["request_id"]: r["group"] for r in groups.collect()}
    assert group[1] == group[3] != group[2]


def test_requests_with_long_schema_texts_are_not_broadcast(spark, tmp_path):
    from pyspark.sql import functions as F

    # Made-up requests: their texts take 40 MB in memory and next to nothing in the file.
    settings = [F.lit("sales").alias("db_name"), F.repeat(F.lit("long text "), 2000).alias("incoming_schema_json")]
    requests = spark.range(2000).select(F.col("id").alias("request_id"), F.timestamp_seconds("id").alias("requested_ts"), *settings)
    requests = spark.createDataFrame([], SAVE_REQUESTS_SCHEMA).unionByName(requests, allowMissingColumns=True)
    landed = spark.range(2000).select(F.col("id").alias("request_id"), (F.col("id") % 1000).cast("int").alias("row_seq"))
    landed = spark.createDataFrame([], LANDED_ROWS_SCHEMA).unionByName(landed, allowMissingColumns=True)
    requests.write.parquet(f"{tmp_path}/requests")
    landed.write.parquet(f"{tmp_path}/landed")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "20m")
    try:
        groups = save_log.delivery_groups(spark.read.parquet(f"{tmp_path}/requests"), spark.read.parquet(f"{tmp_path}/landed"))
        assert groups.select("group").distinct().count() == 1000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_point_in_time_reads_in_several_passes(spark, monkeypatch):
    one_pass = spark_rows(replay.point_in_time_reads(spark, data_dir("odd")))
    monkeypatch.setattr(replay, "PREDICATES_PER_PASS", 2)
    assert spark_rows(replay.point_in_time_reads(spark, data_dir("odd"))) == one_pass


@pytest.mark.parametrize("dataset", DATASETS)
def test_replay_incremental_equals_full_replay(spark, dataset):
    _, _, replayer = oracle(dataset)
    want = counter(bf.final_rows(replayer).elements())
    got = spark_rows(replay.replay_incremental(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_retirement_candidates(spark, dataset):
    from tablewright.plans import storage

    from .compare import duck

    log, decisions, _ = oracle(dataset)
    last = {}
    for v in decisions.values():
        if v.reason is None:
            ts = v.request["requested_ts"]
            last[v.table_id] = max(last.get(v.table_id, ts), ts)
    log_end = max(r["requested_ts"] for r in log.requests)
    coverage = {
        row[0]: (row[1], row[2]) for row in duck(data_dir(dataset)).execute(storage.CATALOG_STORAGE_COVERAGE_SQL).fetchall()
    }
    want = []
    for d in log.defs:
        ts = last.get(d["table_id"])
        if ts is None or ts < log_end - dt.timedelta(days=storage.IDLE_DAYS):
            idle = None if ts is None else int((log_end - ts).total_seconds() // 86400)
            want.append((d["table_id"], ts, idle) + coverage[d["table_id"]])
    got = spark_rows(storage.retirement_candidates(spark, data_dir(dataset)))
    assert got == counter(want), diff_text(got, counter(want))
    assert want


@pytest.mark.parametrize("dataset", DATASETS)
def test_schema_drift_by_table(spark, dataset):
    import json

    log = bf.read_log(data_dir(dataset))
    targets = {(d["db_name"].lower(), d["table_name"].lower()): d for d in log.defs}
    first = {}
    for r in log.requests:
        first.setdefault(r["request_id"], r)
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for r in first.values():
        target = targets.get((r["db_name"].lower(), r["table_name"].lower()))
        if target is None:
            continue
        day = r["requested_ts"].astimezone(dt.UTC).date()
        monday = day - dt.timedelta(days=day.weekday())
        kinds = {k for _, k, _, _ in bf.field_diffs(json.loads(target["schema_json"])["fields"],
                                                     json.loads(r["incoming_schema_json"])["fields"])}
        g = groups[(target["table_id"], monday)]
        g[0] += 1
        for i, k in enumerate(("missing", "extra", "type"), start=1):
            g[i] += k in kinds
    want = counter(key + tuple(v) for key, v in groups.items())
    got = spark_rows(save_log.schema_drift_by_table(spark, data_dir(dataset)))
    assert got == want, diff_text(got, want)


def test_requests_are_shuffled_without_their_schema_text(spark):
    log = load_warehouse_log(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        decided = save_log.validate_requests(log.save_requests, log.table_defs, log.warehouse_dbs)
        plan = spark._jvm.PythonSQLUtils.explainString(decided._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    carrying = [columns for columns in inputs if "request_id" in columns]
    assert carrying and not any("schema_json" in columns for columns in carrying)
