"""Exact search for the vectors with the largest inner products, by branch and bound.

Vectors are laid out by dimension. For each query the products are summed block
of dimensions by block; after each block a bound on what the other dimensions
can still add drops every candidate that can no longer reach the best ``k``, and
the survivors are packed together for the next block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS_AT_ONCE = 16
QUERIES_AT_ONCE = 4096
#: Whole components up to this size keep every product sum within 64 bits.
LARGEST = 1 << 26


def whole_vectors(df: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` with components floor(scale * x). Unusable vectors are left out."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) * scale <= LARGEST))
    return (df.where(usable & (F.size(vector) > 0) & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector")))


class _Best:
    """The best ``k`` of one query so far, smaller ids first among equals."""

    __slots__ = ("ids", "scores")

    def __init__(self):
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
        ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
        best = np.lexsort((ids, -scores))[:k]
        self.ids, self.scores = ids[best], scores[best]


def search(query: np.ndarray, own_id: int, ids: np.ndarray, columns: np.ndarray, rest_norms: np.ndarray, best: _Best, k: int) -> None:
    """Add to ``best`` the rows that belong there. ``columns`` is (dimensions, rows); ``rest_norms`` holds
    the length of what follows each block, (blocks, rows)."""
    alive = np.flatnonzero(ids != own_id)
    sums = np.zeros(len(alive), np.int64)
    for block, at in enumerate(range(0, len(query), DIMENSIONS_AT_ONCE)):
        part = columns[at:at + DIMENSIONS_AT_ONCE]
        sums += query[at:at + DIMENSIONS_AT_ONCE] @ (part if len(alive) == part.shape[1] else part[:, alive])
        left = query[at + DIMENSIONS_AT_ONCE:].astype(float)
        if not len(left):
            break
        slack = math.sqrt(left @ left) * rest_norms[block][alive] * (1 + 1e-9) + 1
        low = best.scores[-1] if len(best.scores) == k else None
        if len(alive) > k:  # the k-th best of what the candidates have for certain
            certain = np.partition(sums - slack, len(alive) - k)[len(alive) - k]
            low = certain if low is None else max(low, certain)
        if low is not None:
            keep = sums + slack >= low
            alive, sums = alive[keep], sums[keep]
    best.add(ids[alive], sums, k)


def top_products(df: DataFrame, queries: str, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
                 scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that the SQL condition ``queries`` picks.

    Returns ``query_id, rank, vec_id, score``: ranks from 1, equal scores by
    smaller id, fewer than ``k`` rows if there are no more. Components are whole
    numbers, floor(scale * x), so scores are exact. A query never finds rows of its
    own id; repeated rows are each found. Null vectors, empty ones, those with a
    null or non-finite component or one beyond ``LARGEST``, and rows without an id
    take no part. Only vectors of the query's length are compared with it.

    Queries go out in blocks of about ``QUERIES_AT_ONCE`` rows, each to one pass
    over the table; every task returns at most ``k`` rows for a query.
    """
    spark = df.sparkSession
    wanted = whole_vectors(df.where(queries), id_column, vector_column, scale)
    rows = whole_vectors(df, id_column, vector_column, scale)
    blocks = max(1, math.ceil(wanted.count() / QUERIES_AT_ONCE))
    found = None
    for block in range(blocks):
        held = spark.sparkContext.broadcast([(r.id, np.array(r.vector, np.int64)) for r in
                                             wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()])
        part = rows.mapInArrow(_search_task(held, k), "query_id long, vec_id long, score long")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def _search_task(held, k: int):
    def run(batches):
        queries = held.value
        best = [_Best() for _ in queries]
        for batch in batches:
            ids = batch.column("id").to_numpy()
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            values = vectors.flatten().to_numpy()
            starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                columns = np.ascontiguousarray(values[starts[own][:, None] + np.arange(size)].T)
                squares = columns.astype(float) ** 2
                norms = np.array([np.sqrt(squares[at:].sum(axis=0)) for at in range(DIMENSIONS_AT_ONCE, size, DIMENSIONS_AT_ONCE)])
                for (query_id, query), kept in zip(queries, best, strict=True):
                    if len(query) == size:
                        search(query, query_id, ids[own], columns, norms, kept, k)
        for (query_id, _), kept in zip(queries, best, strict=True):
            if len(kept.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kept.ids), query_id)), pa.array(kept.ids), pa.array(kept.scores)],
                                                 names=["query_id", "vec_id", "score"])
    return run
