"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors are spread over shards of bounded size.  In each, they are scaled into
the unit ball and lifted onto a sphere, where the largest inner product is the
smallest distance, and a vantage-point tree halves them by their distance to a
chosen vector, again and again.  By the triangle inequality a half cannot hold
a nearer vector if the query is too far from it; ``relax`` multiplies that gap,
so that more halves are skipped.  1 gives the exact result; more loses
neighbours, nearly all of them where a few vectors are much longer than the rest.

Queries travel in blocks: a block descends a tree together, and each node and
leaf costs one matrix product for the queries that still need it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 512
LEAF = 64


def usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    fine = F.forall(vector, lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


class Tree:
    """A balanced tree over the rows of ``vectors``: node i covers a range of
    the reordered rows, its children 2i + 1 and 2i + 2 that range's halves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF, seed: int = 5) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        scaled = self.vectors / np.linalg.norm(self.vectors, axis=1).max()
        lift = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        self.sphere, self.leaf = np.column_stack([scaled, lift]), leaf
        self.lengths = np.linalg.norm(scaled, axis=1)
        self.nodes: dict[int, tuple[np.ndarray, float, float]] = {}
        random, order, todo = np.random.default_rng(seed), np.arange(len(ids)), [(0, 0, len(ids))]
        while todo:
            node, low, high = todo.pop()
            if high - low <= leaf:
                continue
            rows, middle = order[low:high], (low + high) // 2
            vantage = self.sphere[rows[random.integers(len(rows))]]
            away = np.linalg.norm(self.sphere[rows] - vantage, axis=1)
            nearer = np.argpartition(away, middle - low)
            order[low:high], away = rows[nearer], away[nearer]
            self.nodes[node] = vantage, away[:middle - low].max(), away[middle - low:].min()
            todo += [(2 * node + 1, low, middle), (2 * node + 2, middle, high)]
        self.ids, self.vectors, self.sphere, self.lengths = self.ids[order], self.vectors[order], self.sphere[order], self.lengths[order]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query rows, ids and scores of up to ``k`` vectors for each query,
        never the query's own."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        unit = np.column_stack([unit, np.zeros(len(unit))])
        best, found = np.full((len(unit), k), -np.inf), np.full((len(unit), k), -1)
        home = np.full(len(unit), -1)

        def look(node: int, low: int, high: int, rows: np.ndarray) -> None:
            # Rounded, so that equal vectors tie whatever their place in the product;
            # by each vector's own length, so that short ones keep their digits.
            lengths = self.lengths[low:high]
            scores = np.round(unit[rows] @ self.sphere[low:high].T / lengths, 12) * lengths
            scores[query_ids[rows][:, None] == self.ids[None, low:high]] = -np.inf
            better = (scores >= best[rows, -1:]).any(axis=1) & (home[rows] != node)
            rows, scores = rows[better], scores[better]
            places = np.hstack([found[rows], np.broadcast_to(np.arange(low, high), scores.shape)])
            scores = np.hstack([best[rows], scores])
            first = np.lexsort((np.where(places < 0, np.iinfo(np.int64).max, self.ids[places]), -scores), axis=1)[:, :k]
            best[rows], found[rows] = np.take_along_axis(scores, first, 1), np.take_along_axis(places, first, 1)

        def descend(node: int, low: int, high: int, rows: np.ndarray, nearest_only: bool) -> None:
            if not len(rows):
                return
            if node not in self.nodes:
                look(node, low, high, rows)
                if nearest_only:
                    home[rows] = node
                return
            vantage, inner, outer = self.nodes[node]
            away, middle = np.sqrt(np.maximum(0, np.linalg.norm(unit[rows], axis=1) ** 2 + vantage @ vantage - 2 * unit[rows] @ vantage)), (low + high) // 2
            if nearest_only:
                inside = away - inner < outer - away
                outside = ~inside
            else:
                reach = np.sqrt(np.maximum(0, 2 - 2 * best[rows, -1])) + 1e-6
                inside, outside = relax * (away - inner) <= reach, relax * (outer - away) <= reach
            descend(2 * node + 1, low, middle, rows[inside], nearest_only)
            descend(2 * node + 2, middle, high, rows[outside], nearest_only)

        every = np.arange(len(unit))
        for nearest_only in (True, False):
            descend(0, 0, len(self.ids), every, nearest_only)
        rows, at = np.nonzero((found >= 0) & (best > -np.inf))
        places = found[rows, at]
        return rows, self.ids[places], (queries[rows] * self.vectors[places]).sum(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner
    product) of the ``k`` nearest ``vectors`` found for each query, all if there
    are fewer; ties go to the smaller id.  Keys are integers; a query never
    finds the vector with its own key.  Vectors that are null, zero or not
    finite take no part; all others must have one length."""
    rows = vectors.where(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"))
    asked = queries.where(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"))
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, SHARD_ROWS), (asked, QUERY_ROWS)))

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tree = Tree(table["id"].to_numpy(), _matrix(table["x"].combine_chunks()))
        return pa.table({"shard": table["shard"][:1], "tree": pa.array([pickle.dumps(tree.__dict__)], pa.binary())})

    def pack(table: pa.Table) -> pa.Table:
        both = table["id"].to_numpy(), _matrix(table["x"].combine_chunks())
        return pa.table({"block": table["block"][:1], "queries": pa.array([pickle.dumps(both)], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, queries in zip(batch.column(0), batch.column(1), strict=True):
                tree = Tree.__new__(Tree)
                tree.__dict__.update(pickle.loads(packed.as_py()))
                ids, x = pickle.loads(queries.as_py())
                of, found, scores = tree.search(ids, x, k, relax)
                yield pa.RecordBatch.from_arrays([pa.array(ids[of]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])

    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    trees = rows.withColumn("shard", part(shards)).groupBy("shard").applyInArrow(build, "shard int, tree binary")
    packed = asked.withColumn("block", part(blocks)).groupBy("block").applyInArrow(pack, "block int, queries binary")
    meetings = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(trees, "shard").select("tree", "queries")
    found = meetings.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
