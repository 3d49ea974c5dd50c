"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves a sample of the vectors again and again along random directions.
Every vector is filed under its leaf in each tree.  A query visits leaves of all
trees in the order of one priority queue: how far it lies from the other side of
the splits on the way.  Candidates in the visited leaves are ranked by their exact
inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors that the trees are fitted on at most; the driver holds them.
MAX_SAMPLE = 20_000
TREES = 4
DEPTH = 6
# Leaves a query visits, as a share of the leaves of one tree.  Vectors without
# clusters need this many for a recall above 0.9; clustered ones need far fewer.
VISITED = 1.6
# Vectors of a leaf that one task compares at a time.
BLOCK_ROWS = 20_000


class Forest:
    def __init__(self, sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 0):
        self.trees, self.depth = trees, depth
        self.directions = np.random.default_rng(seed).standard_normal((trees, 2**depth - 1, sample.shape[1]))
        self.splits = np.zeros((trees, 2**depth - 1))
        for directions, splits in zip(self.directions, self.splits, strict=True):
            held = {0: sample}
            for node in range(2**depth - 1):
                own = held.pop(node)
                along = own @ directions[node]
                splits[node] = np.median(along) if len(own) else 0.0
                held[2 * node + 1], held[2 * node + 2] = own[along <= splits[node]], own[along > splits[node]]
        # Different vectors that each leaf holds at least.
        self.sizes = np.bincount(self.leaves(np.unique(sample, axis=0)).ravel(), minlength=trees * 2**depth)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over the forest."""
        inner = 2**self.depth - 1
        found = np.empty((self.trees, len(vectors)), np.int32)
        for tree in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                right = np.einsum("nd,nd->n", vectors, self.directions[tree][node]) > self.splits[tree][node]
                node = 2 * node + 1 + right
            found[tree] = node - inner + tree * (inner + 1)
        return found

    def search(self, query: np.ndarray, visits: int, k: int) -> list[int]:
        """The ``visits`` leaves of the forest that are nearest to a query, and more
        until those of one tree hold ``k`` vectors besides the query or none is left."""
        inner = 2**self.depth - 1
        margins = self.directions @ query - self.splits
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        found, held = [], [0] * self.trees
        while queue and (len(found) < visits or max(held) <= k):
            far, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree, node]
                near = 2 * node + 1 + int(margin > 0)
                heapq.heappush(queue, (far + margin * margin, tree, 4 * node + 3 - near))
                node = near
            found.append(node - inner + tree * (inner + 1))
            held[tree] += self.sizes[found[-1]]
        return found


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    found = []
    for a in range(0, len(queries), 256):
        rough = queries[a : a + 256] @ vectors.T
        rough[query_ids[a : a + 256, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -np.inf)
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        row, column = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
        # The product of a pair is summed in one order everywhere, so equal vectors tie.
        exact = (queries[a + row] * vectors[column]).sum(axis=1)
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < k
        found.append((query_ids[a + row[keep]], ids[column[keep]], exact[keep]))
    return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, visited: float = VISITED) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query.

    ``vectors`` has vec_id and embedding; rows for which ``is_query`` holds ask for
    all other rows.  Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller vec_id.  Vectors that are null, zero, of another length than most,
    or hold null or non-finite components take no part, nor do rows without vec_id.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("v"), is_query.alias("asks"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("v", lambda x: x != 0))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("v") == length["n"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_SAMPLE).select("v").toPandas()["v"]
    forest = Forest(np.array(sample.tolist()))
    blocks = max(1, round(length["count"] / 2**forest.depth / BLOCK_ROWS))
    visits = max(1, round(visited * 2**forest.depth))

    def batch_of(leaf: np.ndarray, block: np.ndarray, ids: np.ndarray, held: list[bytes]) -> pa.RecordBatch:
        columns = [pa.array(leaf, pa.int32()), pa.array(block, pa.int32()), pa.array(ids, pa.int64()), pa.array(held, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["leaf", "block", "id", "v"])

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column("vec_id").to_numpy(zero_copy_only=False), batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held = read(batch)
            packed = [v.tobytes() for v in held]
            for leaf in forest.leaves(held):
                yield batch_of(leaf, ids % blocks, ids, packed)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held = read(batch)
            for query, v in zip(ids.tolist(), held, strict=True):
                leaf = np.repeat(forest.search(v, visits, k), blocks)
                yield batch_of(leaf, np.tile(np.arange(blocks), len(leaf) // blocks), np.full(len(leaf), query), [v.tobytes()] * len(leaf))

    def compare(queries: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and held.num_rows:
            (q, q_ids), (v, ids) = ((np.frombuffer(b"".join(t["v"].to_pylist())).reshape(t.num_rows, -1), t["id"].to_numpy()) for t in (queries, held))
            found = _best(q, q_ids, v, ids, k)
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    # Of equal vectors only the k + 1 with the smallest ids can be among the k nearest of a query.
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    candidates = rows.select("vec_id", "v").withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    kind = "leaf int, block int, id long, v binary"
    filed, asked = candidates.mapInArrow(file, kind), rows.where("asks").select("vec_id", "v").mapInArrow(ask, kind)
    found = asked.groupBy("leaf", "block").cogroup(filed.groupBy("leaf", "block")).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
