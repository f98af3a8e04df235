"""Table lineage from the declared inputs and outputs of transformation runs.

Every run that declares inputs links each of them to each of its outputs.
Names are compared exactly. Tables are identified by ``(db_name, table_name)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.graph import connected_components, ensure_checkpoint_dir, shortest_paths
from tablewright.plans.save_log import validate_requests
from tablewright.sources.warehouse_log import load_warehouse_log

# Tables followed by the registered upstream and downstream queries.
UPSTREAM_TARGETS = (("mart_fin", "balances"), ("stage_fin", "daily_postings"))
DOWNSTREAM_SOURCES = (("raw_ledger", "postings"), ("raw_ops", "journal"))


def lineage_edges(job_runs: DataFrame) -> DataFrame:
    """``run_id, src_db, src_table, dst_db, dst_table`` for every declared input x output."""
    inputs = job_runs.select("run_id", "outputs", F.explode("inputs").alias("i"))
    return inputs.select("run_id", "i", F.explode("outputs").alias("o")).select(
        "run_id",
        F.col("i.db_name").alias("src_db"),
        F.col("i.table_name").alias("src_table"),
        F.col("o.db_name").alias("dst_db"),
        F.col("o.table_name").alias("dst_table"),
    )


def _node(db: str, table: str) -> Column:
    return F.struct(F.col(db).alias("db_name"), F.col(table).alias("table_name"))


def node_edges(job_runs: DataFrame, keep_self: bool = False) -> DataFrame:
    """Distinct ``src``, ``dst`` node structs; self-edges dropped unless ``keep_self``."""
    edges = lineage_edges(job_runs).select(
        _node("src_db", "src_table").alias("src"), _node("dst_db", "dst_table").alias("dst")
    )
    if not keep_self:
        edges = edges.where(F.col("src") != F.col("dst"))
    return edges.distinct()


LINEAGE_EDGES_SQL = """
WITH i AS (SELECT run_id, unnest(inputs) AS i FROM job_runs),
     o AS (SELECT run_id, unnest(outputs) AS o FROM job_runs)
SELECT i.i.db_name AS src_db, i.i.table_name AS src_table, o.o.db_name AS dst_db, o.o.table_name AS dst_table,
       count(DISTINCT i.run_id) AS n_runs
FROM i JOIN o USING (run_id)
GROUP BY ALL
"""


def table_lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lineage edges, self-edges included, with the number of runs declaring each."""
    edges = lineage_edges(load_warehouse_log(spark, folder).job_runs)
    return edges.groupBy("src_db", "src_table", "dst_db", "dst_table").agg(
        F.count_distinct("run_id").alias("n_runs")
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()


def lineage_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest distance of every table from a source table (one without incoming edges).

    Sources have level 0; tables reachable only around cycles have a null level.
    """
    edges = node_edges(load_warehouse_log(spark, folder).job_runs)
    nodes = _nodes(edges)
    sources = nodes.join(edges.select(F.col("dst").alias("node")), "node", "left_anti")
    starts = sources.select(F.lit(0).alias("start"), "node")
    reached = shortest_paths(edges, starts)
    best = reached.groupBy("node").agg(F.min("distance").alias("distance"))
    levels = nodes.join(best, "node", "left").join(
        sources.withColumn("is_source", F.lit(True)), "node", "left"
    )
    return levels.select(
        F.col("node.db_name").alias("db_name"),
        F.col("node.table_name").alias("table_name"),
        F.when(F.col("is_source"), F.lit(0)).otherwise(F.col("distance")).cast("int").alias("level"),
    )


def _chosen(spark: SparkSession, tables: tuple[tuple[str, str], ...]) -> DataFrame:
    rows = spark.createDataFrame(list(tables), "db_name string, table_name string")
    return rows.select(_node("db_name", "table_name").alias("start"), _node("db_name", "table_name").alias("node"))


def related_tables(job_runs: DataFrame, chosen: DataFrame, upstream: bool) -> DataFrame:
    """``start``, ``node``, ``distance``: tables feeding (upstream) or fed by each chosen table."""
    edges = node_edges(job_runs)
    if upstream:
        edges = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return shortest_paths(edges, chosen)


def upstream_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every table the chosen targets depend on, directly or through other stages."""
    log = load_warehouse_log(spark, folder)
    found = related_tables(log.job_runs, _chosen(spark, UPSTREAM_TARGETS), upstream=True)
    return found.select(
        F.col("start.db_name").alias("target_db"),
        F.col("start.table_name").alias("target_table"),
        F.col("node.db_name").alias("db_name"),
        F.col("node.table_name").alias("table_name"),
        F.col("distance").cast("int"),
    )


def downstream_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every table affected, directly or through later stages, when a chosen source changes."""
    log = load_warehouse_log(spark, folder)
    found = related_tables(log.job_runs, _chosen(spark, DOWNSTREAM_SOURCES), upstream=False)
    return found.select(
        F.col("start.db_name").alias("source_db"),
        F.col("start.table_name").alias("source_table"),
        F.col("node.db_name").alias("db_name"),
        F.col("node.table_name").alias("table_name"),
        F.col("distance").cast("int"),
    )


def lineage_components(spark: SparkSession, folder: str) -> DataFrame:
    """Independent table families: connected components of the undirected lineage graph."""
    edges = lineage_edges(load_warehouse_log(spark, folder).job_runs)
    keyed = edges.select(
        F.concat_ws(".", "src_db", "src_table").alias("src_key"),
        F.concat_ws(".", "dst_db", "dst_table").alias("dst_key"),
        "src_db", "src_table", "dst_db", "dst_table",
    )
    names = keyed.select(
        F.col("src_key").alias("key"), F.col("src_db").alias("db_name"), F.col("src_table").alias("table_name")
    ).unionByName(
        keyed.select(F.col("dst_key").alias("key"), F.col("dst_db").alias("db_name"), F.col("dst_table").alias("table_name"))
    ).distinct()
    # Label nodes by the text db_name || '.' || table_name, compared as binary strings.
    def label(key: str, db: str, table: str) -> Column:
        return F.struct(
            F.col(key).cast("binary").alias("k"), F.col(db).alias("db_name"), F.col(table).alias("table_name")
        )

    graph = keyed.select(
        label("src_key", "src_db", "src_table").alias("src"), label("dst_key", "dst_db", "dst_table").alias("dst")
    )
    nodes = names.select(label("key", "db_name", "table_name").alias("node"))
    labels = connected_components(graph, nodes)
    return labels.select(
        F.col("node.db_name").alias("db_name"),
        F.col("node.table_name").alias("table_name"),
        F.col("component.k").cast("string").alias("component"),
    )


SELF_OVERWRITE_RUNS_SQL = """
WITH i AS (SELECT run_id, unnest(inputs) AS i FROM job_runs),
     o AS (SELECT run_id, unnest(outputs) AS o FROM job_runs)
SELECT DISTINCT i.run_id, i.i.db_name AS db_name, i.i.table_name AS table_name
FROM i JOIN o ON i.run_id = o.run_id AND i.i.db_name = o.o.db_name AND i.i.table_name = o.o.table_name
"""


def self_overwrite_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs declaring the same table (exact names) as an input and an output."""
    edges = lineage_edges(load_warehouse_log(spark, folder).job_runs)
    same = edges.where((F.col("src_db") == F.col("dst_db")) & (F.col("src_table") == F.col("dst_table")))
    return same.select("run_id", F.col("src_db").alias("db_name"), F.col("src_table").alias("table_name")).distinct()


def tables_to_rebuild(edges: DataFrame, saves: DataFrame) -> DataFrame:
    """Tables that an input was saved after, and all tables fed by them: ``node``, ``last_save_ts``, ``distance``.

    ``edges`` has ``src`` and ``dst``; ``saves`` has every ``node`` that counts with its ``last_save_ts``, null if it was
    never saved. Distance 0 is a table with a later saved direct input; others have the fewest edges from
    any such table. The search starts from all of them at once and keeps one row per table.
    """
    fresh = saves.select(F.col("node").alias("src"), F.col("last_save_ts").alias("src_ts"))
    fed = saves.select(F.col("node").alias("dst"), F.col("last_save_ts").alias("dst_ts"))
    known = edges.where(F.col("src") != F.col("dst")).join(fresh, "src").join(fed, "dst").checkpoint()
    later = F.col("src_ts").isNotNull() & (F.col("dst_ts").isNull() | (F.col("src_ts") > F.col("dst_ts")))
    outdated = known.where(later).select(F.col("dst").alias("node")).distinct()
    downstream = shortest_paths(known, outdated.select(F.lit(0).alias("start"), "node")).select("node", "distance")
    nearest = outdated.withColumn("distance", F.lit(0)).unionByName(downstream).groupBy("node").agg(F.min("distance").alias("distance"))
    return saves.join(nearest, "node").select("node", "last_save_ts", "distance")


def outdated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog tables that must be rebuilt because a table they are built from was saved after them."""
    log = load_warehouse_log(spark, folder)
    ensure_checkpoint_dir(spark)
    checked = validate_requests(log.save_requests, log.table_defs, log.warehouse_dbs)
    last = checked.where("accepted").groupBy("table_id").agg(F.max("requested_ts").alias("last_save_ts"))
    defs = log.table_defs.select("table_id", _node("db_name", "table_name").alias("name"))
    saves = defs.join(last, "table_id", "left").select(F.col("table_id").alias("node"), "last_save_ts").checkpoint()
    named = node_edges(log.job_runs)
    edges = named.join(defs.select(F.col("name").alias("src"), F.col("table_id").alias("src_id")), "src").join(
        defs.select(F.col("name").alias("dst"), F.col("table_id").alias("dst_id")), "dst"
    )
    found = tables_to_rebuild(edges.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")), saves)
    return found.withColumnRenamed("node", "table_id")
