"""Approximate nearest neighbours by multi-probe hashing with p-stable projections.

A hash table cuts a few random projections into wide slots; a cell is one slot
of each.  A query visits the cells in the order of the estimated chance that a
neighbour lies there, until the chances add up to the wanted success, and the
candidates of all tables are ranked by their exact inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 2
PROJECTIONS = 5
SLOT = 2.0  # width of a slot, in standard deviations of a projection
SAMPLE = 4000  # vectors from which the usual neighbour distance is estimated
VECTORS_PER_TASK = 50_000
QUERIES_PER_TASK = 20_000
QUERIES_AT_ONCE = 128


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def usable(vector: str = "embedding"):
    """Vectors without NULL or non-finite components that are not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _inner_products(queries: np.ndarray, i: np.ndarray, vectors: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Of query ``i`` and vector ``j`` in turn, summed component by component, so that equal vectors have equal products."""
    total = np.zeros(len(i))
    for k in range(vectors.shape[1]):
        total += queries[i, k] * vectors[j, k]
    return total


class Hashes:
    """Random projections of vectors, lifted so that the largest inner product is the smallest distance."""

    def __init__(self, size: int, longest: float, reach: float, success: float):
        rng = np.random.default_rng(7)
        self.a = rng.standard_normal((TABLES, size + 1, PROJECTIONS))
        self.shift = rng.random((TABLES, PROJECTIONS))
        self.longest, self.reach, self.success = longest, reach, success

    def place(self, x: np.ndarray, table: int, query: bool) -> np.ndarray:
        """Positions on the projections in slots; the integer part names the slot."""
        length = np.linalg.norm(x, axis=1, keepdims=True)
        x = x / (length if query else self.longest)
        extra = np.zeros_like(length) if query else np.sqrt(np.maximum(0, 1 - (length / self.longest) ** 2))
        return np.hstack((x, extra)) @ self.a[table] / SLOT + self.shift[table]

    def visits(self, place: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether each query visits each cell: the likeliest ones until their chances reach the wanted success."""
        slot = np.floor(place)
        # A neighbour's position differs normally by the usual distance.
        edges = slot[:, :, None] + np.arange(-2, 4) - place[:, :, None]
        below = np.vectorize(math.erf)(edges * SLOT / self.reach / math.sqrt(2)) / 2
        each = np.diff(below, axis=2)
        chance = np.ones((len(place), 1))
        for k in range(PROJECTIONS):
            chance = (chance[:, :, None] * each[:, k, None, :]).reshape(len(place), -1)
        order = np.argsort(-chance, axis=1)
        reached = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
        enough = (reached < self.success * reached[:, -1:]).sum(axis=1, keepdims=True) + 1
        chosen = np.zeros(chance.shape, bool)
        np.put_along_axis(chosen, order, np.arange(chance.shape[1]) < enough, axis=1)
        step = np.zeros((len(place), len(cells)), np.int64)
        near = np.ones(step.shape, bool)
        for k in range(PROJECTIONS):
            away = (cells[None, :, k] - slot[:, None, k] + 2).astype(np.int64)
            near &= (away >= 0) & (away < 5)
            step = step * 5 + np.clip(away, 0, 4)
        return near & np.take_along_axis(chosen, step, axis=1)


class Cells:
    """The vectors of one part, ordered by their cell in one hash table."""

    def __init__(self, hashes: Hashes, table: int, x: np.ndarray):
        self.hashes, self.table = hashes, table
        slots = np.floor(hashes.place(x, table, False))
        self.slots, cell = np.unique(slots, axis=0, return_inverse=True)
        self.order = np.argsort(cell.ravel(), kind="stable")
        self.ends = np.cumsum(np.bincount(cell.ravel(), minlength=len(self.slots)))
        self.x = x[self.order]

    def compare(self, queries: np.ndarray, products: np.ndarray) -> None:
        """Enter each query's inner products with the vectors of the cells it visits."""
        visited = self.hashes.visits(self.hashes.place(queries, self.table, True), self.slots)
        start = 0
        for cell, end in enumerate(self.ends):
            who = np.flatnonzero(visited[:, cell])
            if len(who):
                products[who[:, None], self.order[start:end]] = queries[who] @ self.x[start:end].T
            start = end


def _fit(vectors: DataFrame, k: int, success: float) -> Hashes | None:
    """Hashes for the data; the usual distance of the k-th neighbour comes from a bounded sample."""
    size = F.max(F.size("vector"))
    longest = F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    width, longest, count = vectors.agg(size, longest, F.count("*")).first()
    if not count:
        return None
    share = min(1.0, SAMPLE / count)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").toPandas()
    x = np.array(sample["vector"].tolist(), np.float64).reshape(-1, width) if len(sample) else np.zeros((1, width))
    products = (x[:256] / np.maximum(1e-300, np.linalg.norm(x[:256], axis=1, keepdims=True))) @ x.T / longest
    # The k-th neighbour among all vectors is about the (k * share)-th in the sample; the first is the vector itself.
    place = min(products.shape[1] - 1, max(1, round(k * share)))
    nearest = -np.partition(-products, place, axis=1)[:, place]
    reach = float(np.sqrt(np.maximum(1e-6, 2 - 2 * np.median(nearest))))
    return Hashes(width, longest, reach, success)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, success: float = 0.8) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are not read.
    A query's own ``vec_id`` is no candidate.  ``rank`` counts from 1, nearest
    first, ties by ``vec_id``; a query with fewer candidates gets them all.
    Rows without ``vec_id``, with a NULL or zero vector, or with a NULL or
    non-finite component take no part; of rows that repeat a ``vec_id`` the
    nearest counts.  ``success`` is the chance of finding a neighbour aimed at
    in each table.

    The vectors are dealt out in parts of bounded size, each with its own cells,
    and every query goes once to each part.  A query that meets fewer than
    ``k`` vectors in the cells of a part is compared with the whole part.
    """
    def clean(table):
        fine = table.where("vec_id IS NOT NULL").where(usable())
        return fine.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))

    vectors, queries = clean(vectors), clean(queries)
    schema = "query_id bigint, vec_id bigint, score double"
    hashes = _fit(vectors, k, success)
    if hashes is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vector_parts = -(-vectors.count() // VECTORS_PER_TASK)
    query_parts = max(1, -(-queries.count() // QUERIES_PER_TASK))

    def dealt(table: DataFrame, query: bool) -> DataFrame:
        own, other = (query_parts, vector_parts) if query else (vector_parts, query_parts)
        mine = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        names = ("query_part", "vector_part") if query else ("vector_part", "query_part")
        return table.select("id", "vector", mine.alias(names[0]), every.alias(names[1]))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[], [], []]
        if left.num_rows and right.num_rows:
            ids, x = left.column("id").to_numpy(), _matrix(left.column("vector").combine_chunks())
            query_ids, q = right.column("id").to_numpy(), _matrix(right.column("vector").combine_chunks())
            tables = [Cells(hashes, table, x) for table in range(TABLES)]
            wanted = k * int(np.unique(ids, return_counts=True)[1].max())  # rows that repeat an id count once
            for start in range(0, len(q), QUERIES_AT_ONCE):
                block = q[start : start + QUERIES_AT_ONCE]
                rough = np.full((len(block), len(x)), -np.inf)
                for cells in tables:
                    cells.compare(block, rough)
                own = query_ids[start : start + QUERIES_AT_ONCE, None] == ids
                rough[own] = -np.inf
                place = min(len(ids), wanted) - 1
                last = -np.partition(-rough, place, axis=1)[:, place]
                few = np.flatnonzero(last == -np.inf)
                if len(few):
                    rough[few] = np.where(own[few], -np.inf, block[few] @ x.T)
                    last[few] = -np.partition(-rough[few], place, axis=1)[:, place]
                least = np.where(np.isfinite(last), last - 1e-9 * np.maximum(1.0, np.abs(last)), -np.inf)
                query, near = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
                score = _inner_products(block, query, x, near)
                best = np.lexsort((ids[near], -score, query))
                first = np.searchsorted(query, query)  # lexsort keeps the queries in order
                best = best[np.arange(len(query)) - first < wanted]
                out[0].append(query_ids[start + query[best]])
                out[1].append(ids[near[best]])
                out[2].append(score[best])
        arrays = [np.concatenate(o) if o else np.zeros(0) for o in out]
        return pa.table({"query_id": pa.array(arrays[0], pa.int64()), "vec_id": pa.array(arrays[1], pa.int64()), "score": pa.array(arrays[2], pa.float64())})

    keys = ("vector_part", "query_part")
    found = dealt(vectors, False).groupBy(*keys).cogroup(dealt(queries, True).groupBy(*keys)).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
