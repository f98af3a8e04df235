"""Iterative graph computations over DataFrames of edges.

Each step is a join of the current frontier with the edge list followed by
an anti-join against what is already known, so every step shuffles only the
frontier and the edges, never a whole group into one task. The number of
steps is the depth of the graph (pipeline depth for table lineage). The
growing state is checkpointed to the session's checkpoint directory after
each step so that lineage stays short and a lost executor only recomputes
the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    Taken from ``spark.checkpoint.dir``, the shared folder a cluster names for
    checkpoints. Only when that is unset does the library choose a folder of
    its own: ``_checkpoints`` under the session's warehouse directory, which
    is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shortest_paths(edges: DataFrame, starts: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Shortest directed distances from each start node.

    ``edges``: ``src``, ``dst`` (node keys of any comparable type).
    ``starts``: ``start``, ``node``; the search from ``start`` begins at
    ``node`` with distance 0. Returns ``start``, ``node``, ``distance`` for
    every node reachable by one or more edges; a start node appears only when
    it lies on a cycle. Joins are merge joins: both sides grow with the graph,
    and a broadcast would bring one of them to the driver in every step.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst").distinct().checkpoint()
    frontier = starts.select("start", "node").distinct()
    reached = None
    step = 0
    while max_steps is None or step < max_steps:
        step += 1
        nxt = (
            frontier.join(edges.hint("merge"), frontier["node"] == edges["src"])
            .select("start", F.col("dst").alias("node"))
            .distinct()
        )
        if reached is not None:
            nxt = nxt.join(reached.select("start", "node").hint("merge"), ["start", "node"], "left_anti")
        nxt = nxt.withColumn("distance", F.lit(step)).checkpoint()
        if nxt.isEmpty():
            break
        reached = nxt if reached is None else reached.unionByName(nxt).checkpoint()
        frontier = nxt.select("start", "node")
    if reached is None:
        schema = starts.select("start", "node").schema.add("distance", "int")
        return spark.createDataFrame([], schema)
    return reached


def _symmetric(pairs: DataFrame) -> DataFrame:
    """Both directions of every pair, without self-loops or repeats."""
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    smallest = smallest.select("src", F.least("src", "_m").alias("_m"))
    linked = edges.where(F.col("dst") > F.col("src")).join(smallest, "src")
    return _symmetric(linked.select(F.col("dst").alias("src"), F.col("_m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lower = edges.where(F.col("dst") < F.col("src"))
    smallest = lower.groupBy("src").agg(F.min("dst").alias("_m"))
    to_min = lower.join(smallest, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    itself = smallest.select("src", F.col("_m").alias("dst"))
    return _symmetric(to_min.unionByName(itself))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Undirected connected components: ``node`` with ``component``, the smallest node of its component.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) turn every component into a
    star around its smallest node in a logarithmic number of rounds, each of
    which shuffles only the current edge list. Isolated nodes are their own
    component.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    current = _symmetric(edges.select("src", "dst")).checkpoint()
    while True:
        stepped = _small_star(_large_star(current)).checkpoint()
        unchanged = stepped.exceptAll(current).isEmpty() and current.exceptAll(stepped).isEmpty()
        current = stepped
        if unchanged:
            break
    # In a star every node's smallest neighbour (or itself) is the centre.
    centre = current.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_centre"))
    labelled = nodes.select("node").distinct().join(centre, "node", "left")
    return labelled.select(
        "node", F.least(F.col("node"), F.coalesce(F.col("_centre"), F.col("node"))).alias("component")
    )
