"""Continuous versions of the ingest and save-log jobs, on Structured Streaming.

Progress is kept in checkpoint folders under the job's database directory, so
a stopped query restarts where it left off:

* the raw ingest appends through Spark's file sink, whose commit log lists
  exactly the files of committed batches, so a batch replayed after a failure
  never shows twice;
* the request outcomes and table replay use ``foreachBatch``: each batch's
  decisions go into the partition of its batch id (replaced if the batch is
  replayed), counts are recounted from the stored decisions, and the table
  replay removes a batch's own earlier output before applying it and replaces
  only the partitions that hold tables it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.catalog import create_located_database, database_info, table_exists
from tablewright.operators.names import qualified
from tablewright.operators.writer import save
from tablewright.plans.contents import GROUP, replace_tables, table_group
from tablewright.plans.replay import (
    REPLAY_COLUMNS,
    STATE_COLUMNS,
    accepted_requests,
    advance_tables,
    final_rows,
    materialised,
)
from tablewright.plans.save_log import outcome, validate_requests
from tablewright.sources.reader import read_table
from tablewright.sources.warehouse_log import (
    LANDED_COLUMNS,
    LANDED_ROWS_SCHEMA,
    SAVE_REQUESTS_SCHEMA,
    load_warehouse_log,
    read_log_stream,
)


def _checkpoint(spark: SparkSession, database: str, name: str) -> str:
    return database_info(spark, database).location.rstrip("/") + f"/_checkpoints/{name}"


def run_until_caught_up(stream_writer) -> None:
    """Start a query that processes everything available, then stops."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(rows: DataFrame, database: str, table: str, checkpoint: str, processing_time: str | None = None):
    """Append a stream of landing rows to a raw table partitioned by business date.

    Returns the started query; ``processing_time`` (such as ``"1 minute"``)
    spaces the micro-batches, otherwise each starts when the last one ends.
    """
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("business_date")
        .outputMode("append")
    )
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.toTable(qualified(database, table))


def stream_ingest_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing rows into a raw table; a restart from the checkpoint adds nothing twice."""
    db = create_located_database(spark, "stream_ingest")
    checkpoint = _checkpoint(spark, db, "raw_landed_rows")
    for _ in range(2):
        rows = read_log_stream(spark, folder, "landed_rows", LANDED_ROWS_SCHEMA)
        query = ingest_stream(rows, db, "raw_landed_rows", checkpoint)
        query.processAllAvailable()
        query.stop()
    return read_table(spark, db, "raw_landed_rows").select(*LANDED_COLUMNS)


def _check_batch(spark: SparkSession, folder: str, database: str):
    log = load_warehouse_log(spark, folder)

    def decide(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch, log.table_defs, log.warehouse_dbs)
        decisions = checked.select(
            "request_id", "table_id", "accepted", "reason", "mode", "requested_ts", "stored_partition_cols",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        save(decisions, database, "checked_requests", mode="overwrite_partitions", partition_cols=["batch_id"])

    return decide


def request_outcome_counts(checked: DataFrame) -> DataFrame:
    """Distinct requests per outcome; a request checked in two batches counts once."""
    return checked.groupBy(outcome(F.col("reason")).alias("outcome")).agg(
        F.count_distinct("request_id").alias("n_requests")
    )


def _count_batch(spark: SparkSession, folder: str, database: str):
    decide = _check_batch(spark, folder, database)

    def count(batch: DataFrame, batch_id: int) -> None:
        decide(batch, batch_id)
        # Recounting from the stored decisions makes a replayed batch harmless.
        counts = request_outcome_counts(read_table(spark, database, "checked_requests"))
        save(counts, database, "outcome_counts", mode="overwrite")

    return count


def check_request_stream(spark: SparkSession, folder: str, database: str, checkpoint: str) -> None:
    """Decide every request arriving on the save-log stream and keep the outcome counts current.

    Decisions go to ``checked_requests`` (one partition per micro-batch), the
    counts per outcome to ``outcome_counts``, refreshed after every batch.
    """
    requests = read_log_stream(spark, folder, "save_requests", SAVE_REQUESTS_SCHEMA)
    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _count_batch(spark, folder, database)
    )
    run_until_caught_up(writer)


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of requests by outcome, kept as the request log arrives.

    The query runs twice over the same checkpoint, as after a stop: the
    second run finds nothing new and the counts do not change.
    """
    db = create_located_database(spark, "stream_outcomes")
    checkpoint = _checkpoint(spark, db, "checked_requests")
    check_request_stream(spark, folder, db, checkpoint)
    check_request_stream(spark, folder, db, checkpoint)
    return read_table(spark, db, "outcome_counts")


def _replay_batch(spark: SparkSession, folder: str, database: str):
    log = load_warehouse_log(spark, folder)
    decide = _check_batch(spark, folder, database)
    current_table = qualified(database, "current_rows")

    def apply(batch: DataFrame, batch_id: int) -> None:
        decide(batch, batch_id)
        checked = read_table(spark, database, "checked_requests")
        earlier = checked.where(F.col("batch_id") < batch_id).dropDuplicates(["request_id"])
        # Requests logged again after an earlier batch applied them are not applied twice.
        fresh = checked.where(F.col("batch_id") == batch_id).dropDuplicates(["request_id"]).join(
            earlier.select("request_id"), "request_id", "left_anti"
        )
        new = materialised(accepted_requests(fresh))
        if not table_exists(spark, database, "current_rows"):
            rows = final_rows(new, log.landed_rows).select(*STATE_COLUMNS, table_group().alias(GROUP))
            save(rows, database, "current_rows", partition_cols=[GROUP], rebalance=True)
            return
        everything = accepted_requests(checked.dropDuplicates(["request_id"]))
        current = materialised(
            advance_tables(
                spark.table(current_table), new, accepted_requests(earlier), everything,
                log.landed_rows, log.table_defs,
            )
        )
        touched = new.select("table_id").distinct().withColumn(GROUP, table_group())
        replace_tables(current, touched, database, "current_rows")

    return apply


def replay_request_stream(
    spark: SparkSession, folder: str, database: str, checkpoint: str, max_files_per_trigger: int = 64
) -> None:
    """Apply every save request arriving on the stream to ``current_rows``, where groups of tables share a partition."""
    requests = read_log_stream(
        spark, folder, "save_requests", SAVE_REQUESTS_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _replay_batch(spark, folder, database)
    )
    run_until_caught_up(writer)


def stream_replay_save_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Keep every table's current rows up to date as save requests arrive on a stream.

    Each micro-batch is checked, then each table it touched is brought up to
    date: its stored rows, minus those the batch's overwrites and partition
    reloads remove, plus the batch's surviving rows. A table that receives a
    request older than one already applied is recomputed from its accepted
    history instead. The query runs twice over the same checkpoint, as after
    a stop; the second run finds nothing new.
    """
    db = create_located_database(spark, "stream_replay")
    checkpoint = _checkpoint(spark, db, "current_rows")
    for _ in range(2):
        replay_request_stream(spark, folder, db, checkpoint)
    return read_table(spark, db, "current_rows").select(*REPLAY_COLUMNS)
