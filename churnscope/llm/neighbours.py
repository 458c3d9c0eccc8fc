"""Nearest neighbours by random projection to a few dimensions and a kd-tree.

Vectors are projected with normally distributed weights, so a squared projected
distance is the squared true distance times a chi-square variable. A kd-tree
holds the projections. A query takes leaves in the order of their projected
distance and computes the true distances of their vectors. It stops once a
vector nearer than the best found would, with high probability, have been seen
already, and no leaf is left that may hold copies of the last one found.

Vectors are dealt to shards of bounded size, each with a tree of its own, and
queries come in blocks. The best of all shards are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8
LEAF_SIZE = 64
SHARD_ROWS = 25_000
QUERY_ROWS = 5_000
# How sure the stopping test is that no nearer vector is left.
CERTAINTY = 0.95


def chi_square(x: float, freedom: int) -> float:
    """Distribution function of chi-square for an even number of degrees of freedom."""
    half, term, total = x / 2, 1.0, 1.0
    for i in range(1, freedom // 2):
        term *= half / i
        total += term
    return 1 - exp(-half) * total if half < 700 else 1.0


class KdTree:
    """Leaves of a kd-tree over projected vectors: their rows and bounding boxes."""

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self.points = points
        self.leaves, pending = [], [np.arange(len(points))]
        while pending:
            rows = pending.pop()
            if len(rows) <= leaf_size:
                self.leaves.append(rows)
                continue
            widest = np.ptp(points[rows], axis=0).argmax()
            middle = len(rows) // 2
            order = np.argpartition(points[rows, widest], middle)
            pending += [rows[order[:middle]], rows[order[middle:]]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a projected point to each leaf's box."""
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (outside**2).sum(axis=1)


def search(
    tree: KdTree, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, point: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances and rows of the ``count`` vectors nearest to ``query``, but for the one with its id.

    Each look at the stopping test takes twice as many leaves as the last.
    Equal vectors have one projected point, so all leaves as near as that of
    the last vector found are read, and ties go to the smallest ids.
    """
    distance = tree.distances(point)
    # Projections of equal vectors may differ by rounding.
    rounding = 1e-9 * np.sqrt((query**2).sum())
    order = np.argsort(distance)
    best, rows, start, take = np.zeros(0), np.zeros(0, np.int64), 0, 4
    while start < len(order):
        seen = np.concatenate([tree.leaves[i] for i in order[start : start + take]])
        seen = seen[ids[seen] != own]
        best = np.concatenate([best, ((vectors[seen] - query) ** 2).sum(axis=1)])
        rows = np.concatenate([rows, seen])
        nearest = np.lexsort((ids[rows], best))[:count]
        best, rows = best[nearest], rows[nearest]
        start, take = start + take, take * 2
        if start < len(order) and len(best) == count:
            left = distance[order[start]]
            if np.sqrt(left) <= np.linalg.norm(tree.points[rows[-1]] - point) + rounding:
                continue
            if best[-1] == 0 or chi_square(left / best[-1], point.shape[0]) >= CERTAINTY:
                break
    return best, rows


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or all zero, and every component finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    count: int = 10,
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
    seed: int = 0,
) -> DataFrame:
    """The ``count`` nearest vectors found for each query, by Euclidean distance.

    ``vectors`` needs ``vec_id`` and ``embedding`` (all of one length); the
    rows for which ``is_query`` holds are the queries, searched against every
    row with another id. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score`` (the true distance), nearest first and ties by ``vec_id``.

    Vectors that are null, all zero, or hold null or non-finite components
    take no part, nor do rows without an id. Fewer candidates than ``count``
    are all returned. Repeated rows count once. An empty table gives an empty
    result.
    """
    rows = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
        .filter(F.col("vec_id").isNotNull() & usable("embedding"))
        .dropDuplicates(["vec_id", "embedding"])
    )
    sizes = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asking"), F.max(F.size("embedding"))).first()
    shards, blocks = sizes[0] // shard_rows + 1, sizes[1] // query_rows + 1
    weights = np.random.default_rng(seed).normal(size=(sizes[2] or 1, PROJECTED))

    def deal(parts: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    stored = rows.select("vec_id", "embedding", deal(shards, 1).alias("shard"), every(blocks).alias("block"))
    asked = rows.filter("asks").select("vec_id", "embedding", deal(blocks, 2).alias("block"), every(shards).alias("shard"))

    def find(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            held, ids = np.stack(left["embedding"].to_numpy()), left["vec_id"].to_numpy()
            tree = KdTree(held @ weights)
            queries = np.stack(right["embedding"].to_numpy())
            for own, query, point in zip(right["vec_id"], queries, queries @ weights):
                best, found = search(tree, held, ids, query, own, point, count)
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids[found], "score": np.sqrt(best)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        find, "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
