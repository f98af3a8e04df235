"""Nearest neighbours by inner product through shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along several shifted
Hilbert curves, each range-partitioned by Spark. Rows close on a curve are close
in space, so every query compares itself with its neighbouring windows on each
curve, and the merged, exactly scored results give it a floor: the score its
k-th neighbour must reach. That is most of the answer where vectors cluster. In
high-dimensional data without clusters no ordering keeps neighbours together,
so the rest is settled exactly: all vectors are packed into blocks along the
first curve, and every block that could hold a score above a query's floor is
searched too. Only blocks whose centre and radius rule that out are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.plans.graph import ensure_checkpoint_dir

CURVES = 3
PROJECTED = 6  # dimensions of a curve
CURVE_BITS = 8  # per dimension
WINDOW_ROWS = 512
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 2048


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points (rows), by Skilling's transpose method."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(dims):
            high = x[i] >> bit & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


def _curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys on one curve: an own random projection of the directions, spread over the grid, and an own shift."""
    random = np.random.RandomState(curve)
    axes = random.standard_normal((vectors.shape[1], PROJECTED))
    spread = 1 / (1 + np.exp(-1.7 * (vectors @ axes) / np.linalg.norm(vectors, axis=1, keepdims=True)))
    cells = (spread * 0.75 + random.uniform(0, 0.25, PROJECTED)) * 2**CURVE_BITS
    return hilbert_keys(cells.astype(np.int64), CURVE_BITS)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _best(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, floors: np.ndarray | None = None) -> list[np.ndarray]:
    """The k best scores of each query, ties to the smaller id (``ids`` ascend), as (query id, id, score) columns."""
    found: list[tuple] = []
    for part in range(0, len(queries), 256):
        # einsum adds in one order for every pair, so copies of a vector tie exactly.
        scores = np.einsum("ij,kj->ik", queries[part : part + 256], vectors)
        scores[query_ids[part : part + 256, None] == ids[None, :]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if k < scores.shape[1] else np.full(len(scores), -np.inf)
        if floors is not None:
            least = np.maximum(least, floors[part : part + 256])
        for i, row in enumerate(scores):
            hits = np.flatnonzero((row >= least[i]) & (row > -np.inf))
            hits = hits[np.argsort(-row[hits], kind="stable")[:k]]
            found.append((np.full(len(hits), query_ids[part + i]), ids[hits], row[hits]))
    return [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in blocks of exactly ``rows``, the last one shorter."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            take = min(rows - sum(b.num_rows for b in waiting), batch.num_rows)
            waiting.append(batch.slice(0, take))
            batch = batch.slice(take)
            if sum(b.num_rows for b in waiting) == rows:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and query marks of a block, ids ascending."""
    ids, vectors, asks = (table.sort_by("id").column(name).combine_chunks() for name in ("id", "vector", "is_query"))
    return ids.to_numpy(), _matrix(vectors), asks.to_numpy(zero_copy_only=False)


def _window_search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Each query against its own window of the curve and the two beside it."""
    near: list[tuple] = []

    def searched(at: int) -> pa.RecordBatch:
        ids, vectors = (np.concatenate([w[i] for w in near]) for i in (0, 1))
        order = np.argsort(ids, kind="stable")
        own, own_vectors, asks = near[at]
        best = _best(own_vectors[asks], vectors[order], own[asks], ids[order], k)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query_id", "vec_id", "score"])

    for table in _blocks(batches, WINDOW_ROWS):
        near.append(_columns(table))
        if len(near) > 1:
            yield searched(len(near) - 2)
        near = near[-2:]
    if near:
        yield searched(len(near) - 1)


def _packed(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as one row each, with centre, radius and the lowest floor of their queries."""
    for table in _blocks(batches, rows):
        floors = table.sort_by("id").column("floor").to_numpy()
        ids, vectors, _ = _columns(table)
        centre = vectors.mean(axis=0)
        radius = float(np.linalg.norm(vectors - centre, axis=1).max()) * (1 + 1e-9) + 1e-12
        row = [ids.tobytes(), vectors.tobytes(), floors.tobytes(), centre.tolist(), radius, float(floors.min())]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["ids", "vectors", "floors", "centre", "radius", "lowest"])


def _k_best(results: list[list[np.ndarray]], k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The k best of several results for each query, and which of them are a query's k-th."""
    query_ids, ids, scores = columns = [np.concatenate(c) for c in zip(*results, strict=True)]
    order = np.lexsort((ids, -scores, query_ids))
    ordered = query_ids[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return [c[order[rank < k]] for c in columns], rank[rank < k] == k - 1


def _pair_search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Query blocks against vector blocks, rows of one query block in sequence.

    Only the k best of each query leave a sequence, and they raise its floor for
    the blocks that follow.
    """
    part, best = None, []
    for batch in batches:
        for pair in range(batch.num_rows):
            row = {name: batch.column(name)[pair].as_py() for name in batch.schema.names}
            if row["part"] != part:
                if best:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query_id", "vec_id", "score"])
                part, best = row["part"], []
                query_ids, floors = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["floors"], np.float64).copy()
                queries = np.frombuffer(row["queries"], np.float64).reshape(len(query_ids), -1)
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
            found = _best(queries, vectors, query_ids, ids, k, floors)
            best, last = _k_best([best, found] if best else [found], k)
            raised, at = best[2][last], np.searchsorted(best[0][last], query_ids)
            full = np.isin(query_ids, best[0][last])
            floors[full] = np.maximum(floors[full], raised[at[full]])
    if best:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that the condition ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` in double
    precision; ties go to the smaller id, and a query never finds its own id.
    Rows with a null id, a null, empty or zero vector, or one with null or
    non-finite components take no part, nor do vectors of another length than
    most. Equal ids stand for one vector only if their rows are equal.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    found = "query_id long, vec_id long, score double"
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.expr(is_query).alias("is_query")).where(
        "id is not null and exists(vector, x -> x != 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    ).distinct()
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").select("n").first()
    if length is None:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([_curve_keys(_matrix(batch.column("vector")), c) for c in range(CURVES)], axis=1)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), CURVES).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], [*batch.schema.names, "keys"])

    ordered = usable.where(F.size("vector") == length["n"]).mapInArrow(
        keyed, "id long, vector array<double>, is_query boolean, keys array<long>"
    ).checkpoint()

    def along(rows: DataFrame, curve: int) -> DataFrame:
        return rows.repartitionByRange(F.col("keys")[curve], "id").sortWithinPartitions(F.col("keys")[curve], "id")

    def ranked(results: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return results.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    windows = None
    for curve in range(CURVES):
        part = along(ordered, curve).drop("keys").mapInArrow(lambda batches: _window_search(batches, k), found)
        windows = part if windows is None else windows.unionByName(part)
    first = ranked(windows).checkpoint()

    # A query with fewer than k results so far has no floor.
    reached = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    no_floor = F.lit(float("-inf"))
    packed = "ids binary, vectors binary, floors binary, centre array<double>, radius double, lowest double"
    blocks = along(ordered, 0).drop("keys").withColumn("floor", no_floor).mapInArrow(lambda b: _packed(b, BLOCK_ROWS), packed)
    asking = ordered.where("is_query").join(reached, "id", "left").withColumn("floor", F.coalesce("floor", no_floor))
    queries = along(asking, 0).drop("keys").mapInArrow(lambda b: _packed(b, QUERY_BLOCK_ROWS), packed)
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint()
    numbers = Window.orderBy("part")  # over one row per query block
    queries = queries.withColumn("part", F.monotonically_increasing_id()).checkpoint()
    numbered = queries.select("part", "centre", "radius", "lowest").withColumn("asker", F.row_number().over(numbers)).checkpoint()
    # Largest possible inner product between members of two balls.
    bound = F.expr("""aggregate(zip_with(centre, asked, (a, b) -> a * b), 0D, (s, x) -> s + x)
        + radius * sqrt(aggregate(asked, 0D, (s, x) -> s + x * x))
        + reach * sqrt(aggregate(centre, 0D, (s, x) -> s + x * x)) + radius * reach""")
    pairs = (
        blocks.select("block", "centre", "radius", F.explode(F.sequence(F.lit(1), F.lit(max(1, numbered.count())))).alias("asker"))
        .join(numbered.select("asker", "part", F.col("centre").alias("asked"), F.col("radius").alias("reach"), "lowest"), "asker")
        .where(bound >= F.col("lowest"))
        .select("block", "part")
    )
    loaded = (
        pairs.join(blocks.select("block", "ids", "vectors"), "block")
        .join(queries.select("part", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "floors").hint("merge"), "part")
        .drop("block")  # the merge join leaves the rows of a query block together
    )
    rest = loaded.mapInArrow(lambda batches: _pair_search(batches, k), found)
    return ranked(rest.unionByName(first.drop("rank"))).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
