"""Nearest vectors by inner product, through vantage-point trees.

Vectors are dealt out to shards of bounded size, and each shard has a tree:
a node is a vector and a radius that halves the node's vectors. A search goes
into the half where the query lies and then into the other, unless the triangle
inequality shows that nothing there is near enough. That bound is multiplied
by a factor: with 1 the search is exact, larger factors skip more.

Inner products become distances by one more coordinate, which gives all vectors
the same length. Queries are searched in blocks, each against every shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import ship_package

#: Vectors of a shard and queries of a block, on average.
SHARD, BLOCK, LEAF = 20_000, 4_000, 512


class VantageTree:
    """Tree over the rows of ``vectors``, of which none is longer than ``longest``."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors, self.longest = vectors, longest
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self.points = np.column_stack([vectors, rest])
        self.root = self._grow(np.arange(len(vectors)), np.random.default_rng(1))

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        centre = int(random.choice(rows))
        away = np.sqrt(np.maximum(((self.points[rows] - self.points[centre]) ** 2).sum(axis=1), 0))
        radius = float(np.median(away))
        near = away <= radius
        if near.all():
            near = np.arange(len(rows)) < len(rows) // 2
        return centre, radius, self._grow(rows[near], random), self._grow(rows[~near], random), float(away[near].max()), float(away[~near].min())

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of about the ``k`` largest for each query; -1 where there are fewer."""
        self.rows = np.full((len(queries), k), -1)
        self.best = np.full((len(queries), k), -np.inf)
        self.queries, self.k, self.factor = queries, k, factor
        self.reach = (queries**2).sum(axis=1) + self.longest**2
        self._visit(self.root, np.arange(len(queries)))
        return self.rows, self.best

    def _visit(self, node: tuple, who: np.ndarray) -> None:
        if not len(who):
            return
        if len(node) == 1:
            found = self.queries[who] @ self.vectors[node[0]].T
            better = (found > self.best[who].min(axis=1)[:, None]).any(axis=1)
            who, found = who[better], found[better]
            scores = np.concatenate([self.best[who], found], axis=1)
            rows = np.concatenate([self.rows[who], np.broadcast_to(node[0], found.shape)], axis=1)
            top = np.argpartition(-scores, self.k - 1, axis=1)[:, : self.k]
            self.best[who], self.rows[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(rows, top, 1)
            return
        centre, radius, near, far, near_end, far_start = node
        away = np.sqrt(np.maximum(self.reach[who] - 2 * self.queries[who] @ self.vectors[centre], 0))
        inside = away <= radius
        self._visit(near, who[inside])
        self._visit(far, who[~inside])
        for side, those, gap in ((far, inside, far_start - away), (near, ~inside, away - near_end)):
            some, gap = who[those], gap[those]
            worst = np.sqrt(np.maximum(self.reach[some] - 2 * self.best[some].min(axis=1), 0))
            self._visit(side, some[gap * self.factor <= worst])


def _usable(df: DataFrame) -> DataFrame:
    """Rows with a vector of finite components that are not all zero."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(whole & F.exists("vector", lambda x: x != 0))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, factor: float = 1.5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both inputs have columns id and vector (array of numbers). NULL and zero
    vectors and those with NULL or non-finite components take no part, nor
    does a vector with the query's own id. All vectors must have one length.
    Ties go to the smaller id. Returns query_id, rank (from 1), id, score;
    of rows that repeat an id and a vector, one counts.
    """
    ship_package(queries.sparkSession)
    queries, vectors = (
        _usable(df.select(F.col("id").cast("long"), F.col("vector").cast("array<double>"))).distinct() for df in (queries, vectors)
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = vectors.agg(F.count("id"), F.max(length)).first()
    shards, blocks = count // SHARD + 1, queries.count() // BLOCK + 1
    longest = longest or 0.0

    def search(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        ask, have = asked.column("id").to_numpy(), held.column("id").to_numpy()
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(ask) and len(have):
            q, x = (np.array(t.column("vector").combine_chunks().flatten()).reshape(len(t), -1) for t in (asked, held))
            # Equal vectors are one point of the tree; of its ids, the k + 1 smallest can be among the results.
            order = np.lexsort((have, *x.T))
            have, x = have[order], x[order]
            new = np.append(True, (x[1:] != x[:-1]).any(axis=1))
            starts = np.flatnonzero(new)
            sizes = np.minimum(np.diff(np.append(starts, len(x))), k + 1)
            rows, _ = VantageTree(x[starts], longest).search(q, k + 1, factor)
            at, rows = np.repeat(np.arange(len(q)), rows.shape[1]), rows.ravel()
            at, rows = at[rows >= 0], rows[rows >= 0]
            each = sizes[rows]
            within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            at, rows = np.repeat(at, each), np.repeat(starts[rows], each) + within
            # Summed in one order, so that equal vectors have equal scores.
            scores = np.concatenate([np.add.reduce((q[at[s : s + 65536]] * x[rows[s : s + 65536]]).T) for s in range(0, len(at), 65536)])
            other = ask[at] != have[rows]
            at, rows, scores = at[other], rows[other], scores[other]
            order = np.lexsort((have[rows], -scores, at))
            at, rows, scores = at[order], rows[order], scores[order]
            first = np.arange(len(at)) - np.searchsorted(at, at) < k
            out = [ask[at[first]], have[rows[first]], scores[first]]
        return pa.table(out, names=["query_id", "id", "score"])

    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    held = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = [F.col("shard").cast("long"), F.col("block").cast("long")]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
