"""Exact nearest neighbours by a block matrix join.

Queries and candidates are cut into blocks, and each task multiplies one pair
of blocks.  Vectors are first compared as 8-bit integers; the rounding error of
each vector bounds how far such a product can be off, so only pairs that may
still be among the nearest are computed again from the original numbers and
pushed onto the query's heap.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048
TILE = 1024


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: of each query the ``k`` candidates with
    the largest inner product, from rank 1; ties go to the smaller vec_id.

    Both tables have ``vec_id`` and ``embedding``.  A candidate with the
    query's own vec_id is left out, as are vectors that are null, empty, all
    zero or hold null or non-finite numbers, and pairs of different length.  A
    query with fewer candidates returns them all.
    """
    queries, candidates = _usable(queries), _usable(candidates)
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    candidate_blocks = max(1, math.ceil(candidates.count() / CANDIDATE_BLOCK))
    # Each block goes once to every block of the other side.
    left = (queries.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)))
            .withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1)))))
    right = (candidates.withColumn("c", F.pmod(F.xxhash64("vec_id"), F.lit(candidate_blocks)).cast("int"))
             .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    cell = ["dimension", "q", "c"]
    found = (left.withColumn("q", F.col("q").cast("int")).groupBy(*cell).cogroup(right.groupBy(*cell))
             .applyInArrow(lambda a, b: _block(a, b, k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    numbers = F.col("embedding")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(numbers.isNotNull() & finite & F.exists(numbers, lambda x: x != 0))
            .select("vec_id", numbers.cast("array<double>").alias("embedding"), F.size(numbers).alias("dimension")))


def _block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of one block of candidates for each query of another block."""
    query_ids, query_vectors = _matrix(queries)
    ids, vectors = _matrix(candidates)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    if len(ids) and len(query_ids):
        coarse_queries, coarse = _Coarse(query_vectors), _Coarse(vectors)
        worst = np.full(len(query_ids), -np.inf)
        for first in range(0, len(ids), TILE):
            tile = slice(first, first + TILE)
            near, off = coarse_queries.products(coarse, tile)
            own = query_ids[:, None] == ids[None, tile]
            lowest = np.where(own, -np.inf, near - off)
            floor = np.partition(lowest, -k, axis=1)[:, -k] if lowest.shape[1] >= k else np.full(len(query_ids), -np.inf)
            row, column = np.nonzero((near + off >= np.maximum(floor, worst)[:, None]) & ~own)
            for begin in range(0, len(row), 1 << 16):
                rows, columns = row[begin:begin + (1 << 16)], column[begin:begin + (1 << 16)] + first
                scores = np.einsum("ij,ij->i", query_vectors[rows], vectors[columns])
                for at, score, vec_id in zip(rows.tolist(), scores.tolist(), ids[columns].tolist()):
                    heap = heaps[at]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -vec_id))
                    elif (score, -vec_id) > heap[0]:
                        heapq.heapreplace(heap, (score, -vec_id))
            worst = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    rows = [(query_id, -vec_id, score) for query_id, heap in zip(query_ids.tolist(), heaps) for score, vec_id in heap]
    columns = list(zip(*rows)) if rows else [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def _matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.combine_chunks()
    ids = block.column("vec_id").to_numpy()
    numbers = block.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, numbers.reshape(len(ids), -1) if len(ids) else np.empty((0, 0))


class _Coarse:
    """Vectors as 8-bit integers with a scale each, and what bounds their error.

    The integers are kept as 32-bit floats, which hold sums of their products
    exactly up to 1000 dimensions and are multiplied by the fast matrix routines.
    """

    def __init__(self, vectors: np.ndarray):
        scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
        whole = np.rint(vectors / scale)
        self.whole, self.scale = whole.astype(np.float32), scale[:, 0]
        self.error = np.linalg.norm(vectors - whole * scale, axis=1)
        self.norm = np.linalg.norm(vectors, axis=1)

    def products(self, other: _Coarse, tile: slice) -> tuple[np.ndarray, np.ndarray]:
        """Approximate products with a tile of ``other``, and how far each may be off."""
        near = (self.whole @ other.whole[tile].T) * self.scale[:, None] * other.scale[None, tile]
        off = (np.outer(self.error, other.norm[tile]) + np.outer(self.norm + self.error, other.error[tile])
               + 1e-6 * np.outer(self.norm, other.norm[tile]))  # rounding of the floats themselves
        return near, off
