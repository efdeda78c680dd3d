"""Approximate nearest neighbours from a forest of random-projection trees.

The trees are fitted on a bounded sample: each node splits at the median of the
projections on the line between two random vectors.  Every vector is then put into one
leaf of each tree.  A query walks all trees through one priority queue, always going on at
the node whose split lies closest, until it has visited enough leaves; there its
exact distances decide.  A candidate that it meets in several trees is compared in the first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Forest:
    """Complete binary trees; the children of node ``k`` are ``2k + 1`` and ``2k + 2``."""

    depth: int
    lines: np.ndarray  # tree, node, dimension
    splits: np.ndarray  # tree, node

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, leaf_rows: int) -> Forest:
        depth = max(0, int(np.log2(max(len(sample), 1) / leaf_rows)))
        nodes, random = 2**depth - 1, np.random.default_rng(3)
        lines, splits = np.zeros((trees, nodes, sample.shape[1]), np.float32), np.zeros((trees, nodes), np.float32)
        for tree in range(trees):
            held = {0: np.arange(len(sample))}
            for node in range(nodes):
                rows = held.pop(node)
                if len(rows) > 1:
                    a, b = sample[random.choice(rows, 2, replace=False)]
                    lines[tree, node] = (a - b) / max(np.linalg.norm(a - b), 1e-12)
                side = sample[rows] @ lines[tree, node]
                splits[tree, node] = np.median(side) if len(rows) else 0
                right = side > splits[tree, node]
                held[2 * node + 1], held[2 * node + 2] = rows[~right], rows[right]
        return cls(depth, lines, splits)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree: (tree, vector)."""
        out = np.zeros((len(self.lines), len(vectors)), np.int64)
        for tree, node in enumerate(out):
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", vectors, self.lines[tree, node]) > self.splits[tree, node]
                node[:] = 2 * node + 1 + right
        return out

    def numbers(self, leaves: np.ndarray) -> np.ndarray:
        """Leaves counted from 0."""
        return leaves - (2**self.depth - 1)

    def marks(self, found: list[tuple[int, int]]) -> np.ndarray:
        """Which leaves were found: (tree, leaf number)."""
        out = np.zeros((len(self.lines), 2**self.depth), bool)
        trees, leaves = np.array(found).T
        out[trees, self.numbers(leaves)] = True
        return out

    def search(self, query: np.ndarray, visits: int) -> list[tuple[int, int]]:
        """(tree, leaf) of the most promising leaves of all trees."""
        gaps = self.lines @ query - self.splits
        queue, found = [(0.0, tree, 0) for tree in range(len(self.lines))], []
        while queue and len(found) < visits:
            worst, tree, node = heapq.heappop(queue)
            for _ in range(self.depth - (node + 1).bit_length() + 1):
                gap = float(gaps[tree, node])
                near = 2 * node + 1 + (gap > 0)
                heapq.heappush(queue, (max(worst, abs(gap)), tree, 4 * node + 3 - near))
                node = near
            found.append((tree, node))
        return found


def first_met(tree: int, leaves: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which members of a leaf of ``tree`` a query has not met in an earlier tree.

    ``leaves`` are the members' leaf numbers (member, tree), ``marks`` the query's leaves (tree, leaf number).
    """
    return ~marks[np.arange(tree), leaves[:, :tree]].any(axis=1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 12, visits: int = 184, leaf_rows: int = 100,
            sample_rows: int = 50_000, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query, but not itself: (query_id, rank, vec_id, score).

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    Vectors that are null, zero, or of another length than most, or that hold null or
    non-finite numbers take no part, nor do rows without an id.  ``sample_rows`` bounds what
    the trees are fitted on, and the members and the queries that meet in one task; all vectors are indexed.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & ~F.exists("vector", bad))
    given = whole(vectors)
    common = given.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    length, total = common["length"], common["count"]
    given, asked = given.where(F.size("vector") == length), whole(queries).where(F.size("vector") == length)
    place = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) / float(1 << 30)
    sample = given.where(place < sample_rows / total).orderBy("id").toPandas()["vector"]
    forest = Forest.fit(np.array(sample.tolist(), np.float32).reshape(-1, length), trees, leaf_rows)
    # Leaves of a table larger than the sample are split into blocks of about the sample's size.
    blocks = -(-total // sample_rows)
    # Queries are split likewise, and each share of them meets all members.
    shares = max(1, -(-asked.count() // sample_rows))

    # Of equal vectors, only the first ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    different = given.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "vector")

    def rows(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("vector").flatten().to_numpy().reshape(-1, length)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for low in range(0, whole_batch.num_rows, 1000):
                batch = whole_batch.slice(low, 1000)
                ids, leaves = batch.column("id").to_numpy(), forest.leaves(rows(batch).astype(np.float32))
                places = pa.array([row.tobytes() for row in forest.numbers(leaves).T.astype(np.int32)], pa.binary())
                for tree, leaf in enumerate(leaves):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), tree)), pa.array(leaf), pa.array(ids % blocks), batch.column("id"), batch.column("vector"), places], names)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, query in enumerate(rows(batch)):
                leaves = forest.search(query.astype(np.float32), visits)
                found, places = np.array(leaves).repeat(blocks, axis=0), np.packbits(forest.marks(leaves)).tobytes()
                at = pa.array(np.full(len(found), i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(np.arange(len(found)) % blocks),
                     batch.column("id").take(at), batch.column("vector").take(at), pa.array([places] * len(found), pa.binary())], names)

    names, leaf_key = ["tree", "leaf", "block", "id", "vector", "places"], ["tree", "leaf", "block", "share"]
    placed = "tree long, leaf long, block long, id long, vector array<double>, places binary"

    def score(members: pa.Table, visitors: pa.Table) -> pa.Table:
        out = [np.empty((0,), np.int64), np.empty((0,), np.int64), np.empty((0,), np.float64)]
        if len(members) and len(visitors):
            held, ids = members["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length), members["id"].to_numpy()
            leaves = np.frombuffer(b"".join(members["places"].to_pylist()), np.int32).reshape(len(ids), -1)
            tree, parts = members["tree"][0].as_py(), []
            asking = visitors["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length)
            for query, own, places in zip(asking, visitors["id"].to_numpy(), visitors["places"], strict=True):
                marks = np.unpackbits(np.frombuffer(places.as_py(), np.uint8), count=trees * 2**forest.depth).reshape(trees, -1).astype(bool)
                new = np.flatnonzero(first_met(tree, leaves, marks) & (ids != own))
                distance = np.sqrt(((held[new] - query)**2).sum(axis=1))
                best = np.lexsort((ids[new], distance))[:k]
                parts.append((np.full(len(best), own), ids[new][best], distance[best]))
            out = [np.concatenate(p) for p in zip(*parts, strict=True)]
        return pa.table(out, names=["query_id", "vec_id", "score"])

    members = different.mapInArrow(index, placed).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    visitors = asked.mapInArrow(visit, placed).withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int"))
    found = (members.groupBy(*leaf_key).cogroup(visitors.groupBy(*leaf_key)).applyInArrow(score, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
