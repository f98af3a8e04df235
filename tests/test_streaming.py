"""Streaming ingest stopped after its first micro-batch and restarted from its checkpoint."""

from __future__ import annotations

import os
import tempfile
import time

from tablewright import create_located_database, read_table
from tablewright.sources.warehouse_log import LANDED_ROWS_SCHEMA, read_log_stream
from tablewright.streaming.jobs import ingest_stream

from .compare import spark_rows
from .conftest import data_dir


def test_ingest_restart_midway_loses_and_doubles_nothing(spark):
    source = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landed = spark.read.parquet(os.path.join(data_dir("odd"), "landed_rows.parquet"))
    landed.repartition(5).write.parquet(os.path.join(source, "landed_rows.parquet"))
    db = create_located_database(spark, "stream_restart")
    checkpoint = os.path.join(source, "_checkpoint")

    def stream():
        return spark.readStream.schema(LANDED_ROWS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
            os.path.join(source, "landed_rows.parquet")
        )

    first = ingest_stream(stream(), db, "raw", checkpoint, processing_time="5 seconds")
    deadline = time.time() + 120
    while first.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    partial = read_table(spark, db, "raw").count()
    assert 0 < partial < landed.count()

    second = ingest_stream(stream(), db, "raw", checkpoint)
    second.processAllAvailable()
    second.stop()
    assert spark_rows(read_table(spark, db, "raw").select(*landed.columns)) == spark_rows(landed)


def test_log_stream_reads_a_directory_dataset(spark):
    source = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landed = spark.read.parquet(os.path.join(data_dir("odd"), "landed_rows.parquet"))
    landed.repartition(3).write.parquet(os.path.join(source, "landed_rows.parquet"))
    query = (
        read_log_stream(spark, source, "landed_rows", LANDED_ROWS_SCHEMA)
        .writeStream.format("memory").queryName("landed_copy").start()
    )
    query.processAllAvailable()
    query.stop()
    assert spark.table("landed_copy").count() == landed.count()


def _split_log(spark, months_order):
    """A copy of the small log tables with save_requests split into one file per month."""
    from pyspark.sql import functions as F

    folder = tempfile.mkdtemp(prefix="run-log-", dir="/tmp")
    for name in ("warehouse_dbs", "table_defs", "landed_rows", "job_runs", "storage_files"):
        spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    requests = spark.read.parquet(os.path.join(data_dir("odd"), "save_requests.parquet"))
    month = F.month(F.col("requested_ts"))
    months = sorted(r[0] for r in requests.select(month).distinct().collect())
    for m in months_order(months):
        requests.where(month == m).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, "save_requests.parquet")
        )
        time.sleep(1.1)  # file modification times decide the order in which the stream reads them
    return folder, len(months)


def _expected_final_rows():
    from collections import Counter

    from . import bruteforce as bf
    from .compare import norm

    log = bf.read_log(data_dir("odd"))
    replayer = bf.Replayer(log, bf.decide(log))
    replayer.apply_until()
    return Counter(tuple(norm(v) for v in row) for row in bf.final_rows(replayer).elements())


def _current(spark, db):
    from tablewright.plans.replay import REPLAY_COLUMNS

    return spark_rows(read_table(spark, db, "current_rows").select(*REPLAY_COLUMNS))


def test_stream_replay_in_monthly_batches(spark):
    from tablewright.streaming.jobs import _replay_batch, replay_request_stream

    folder, n_files = _split_log(spark, lambda months: months)
    db = create_located_database(spark, "stream_months")
    replay_request_stream(spark, folder, db, os.path.join(folder, "_checkpoint"), max_files_per_trigger=1)
    batches = spark.table(f"{db}.checked_requests").select("batch_id").distinct().count()
    assert batches == n_files > 1
    want = _expected_final_rows()
    assert _current(spark, db) == want
    # Replaying the last micro-batch (as after a failure) changes nothing.
    last = spark.read.parquet(os.path.join(folder, "save_requests.parquet"))
    last_batch = last.where(last.request_id.isin(
        [r.request_id for r in spark.table(f"{db}.checked_requests").where(f"batch_id = {n_files - 1}").collect()]
    ))
    _replay_batch(spark, folder, db)(last_batch, n_files - 1)
    assert _current(spark, db) == want


def test_stream_replay_with_requests_arriving_late(spark):
    from tablewright.streaming.jobs import replay_request_stream

    folder, _ = _split_log(spark, lambda months: list(reversed(months)))
    db = create_located_database(spark, "stream_late")
    replay_request_stream(spark, folder, db, os.path.join(folder, "_checkpoint"), max_files_per_trigger=1)
    assert _current(spark, db) == _expected_final_rows()


def test_stream_replay_keeps_all_tables_in_a_fixed_number_of_partitions(spark, monkeypatch):
    from tablewright.plans import contents
    from tablewright.streaming.jobs import replay_request_stream

    monkeypatch.setattr(contents, "TABLE_GROUPS", 3)
    folder, _ = _split_log(spark, lambda months: months)
    db = create_located_database(spark, "stream_groups")
    replay_request_stream(spark, folder, db, os.path.join(folder, "_checkpoint"), max_files_per_trigger=2)
    assert _current(spark, db) == _expected_final_rows()
    assert read_table(spark, db, "current_rows").select("table_id").distinct().count() > 3
    assert spark.sql(f"SHOW PARTITIONS {db}.current_rows").count() <= 3
