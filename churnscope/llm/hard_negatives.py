"""Hard negatives for contrastive training: vectors of another label that score close to a positive.

The score of two vectors is the inner product of their components, rounded down
to whole numbers after scaling, so it is exact in any order of adding.

Anchors are searched in blocks. A block's anchors form a minimum spanning tree.
A candidate's score at a child differs from that at its parent by at most the
length of their edge times the candidate's norm. Such bounds are passed down the
tree, and only candidates whose bounds overlap the window of scores that an
anchor looks for are scored there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import storage

SCALE = 256
# Negatives score from 30 to 90 percent of their positive.
LOW_PERCENT, HIGH_PERCENT = 30, 90
ANCHOR_ROWS = 4_000
SHARD_ROWS = 50_000
# Candidates that a task takes down the tree at a time.
CHUNK = 1_024


@dataclass
class AnchorTree:
    """Anchors in an order in which parents come first; the first one is the root and its own parent."""

    order: np.ndarray
    parent: np.ndarray
    edge: np.ndarray

    @classmethod
    def spanning(cls, vectors: np.ndarray) -> "AnchorTree":
        """Minimum spanning tree by Euclidean distance, grown from the first vector."""
        count = len(vectors)
        squares = (vectors**2).sum(axis=1)
        nearest, near = np.full(count, np.inf), np.zeros(count, np.int64)
        outside, order, now = np.ones(count, bool), [0], 0
        edge = np.zeros(count)
        while len(order) < count:
            outside[now] = False
            distance = np.maximum(squares + squares[now] - 2 * (vectors @ vectors[now]), 0)
            closer = outside & (distance < nearest)
            nearest[closer], near[closer] = distance[closer], now
            now = int(np.where(outside, nearest, np.inf).argmin())
            edge[now] = np.sqrt(nearest[now])
            order.append(now)
        return cls(np.array(order), near, edge)


def best_of_window(
    found: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest of the scores found so far and new ones, ties by id."""
    scores, ids = np.concatenate([found[0], scores]), np.concatenate([found[1], ids])
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def window_search(
    anchors: np.ndarray, labels: np.ndarray, positives: list[np.ndarray],
    candidates: np.ndarray, candidate_labels: np.ndarray, ids: np.ndarray,
    count: int, low_percent: int, high_percent: int,
) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each anchor and score of a positive, the best scores and ids of candidates inside its window."""
    tree = AnchorTree.spanning(anchors)
    none = np.zeros(0), np.zeros(0, np.int64)
    found = [[none] * len(p) for p in positives]
    # Lowest and highest score that any window of an anchor admits.
    floor = np.array([low_percent * p.min() / 100 if len(p) else np.inf for p in positives])
    ceiling = np.array([high_percent * p.max() / 100 if len(p) else -np.inf for p in positives])
    for start in range(0, len(candidates), CHUNK):
        part = slice(start, start + CHUNK)
        vectors, named, numbers = candidates[part], candidate_labels[part], ids[part]
        norms = np.sqrt((vectors**2).sum(axis=1))
        low, high = np.full((2, len(anchors), len(vectors)), 0.0)
        for anchor in tree.order:
            above = tree.parent[anchor]
            if anchor == tree.order[0]:
                low[anchor], high[anchor] = -np.inf, np.inf
            else:
                # A little wider than exact, for rounding.
                reach = tree.edge[anchor] * norms * (1 + 1e-9) + 1e-3
                low[anchor], high[anchor] = low[above] - reach, high[above] + reach
            near = np.flatnonzero((high[anchor] >= floor[anchor]) & (low[anchor] <= ceiling[anchor]))
            if not len(near):
                continue
            scores = vectors[near] @ anchors[anchor]
            low[anchor, near] = high[anchor, near] = scores
            other = named[near] != labels[anchor]
            scores, others = scores[other], numbers[near[other]]
            for i, positive in enumerate(positives[anchor]):
                inside = (low_percent * positive <= 100 * scores) & (100 * scores <= high_percent * positive)
                if len(found[anchor][i][0]) == count:
                    inside &= scores >= found[anchor][i][0][-1]
                if inside.any():
                    found[anchor][i] = best_of_window(found[anchor][i], scores[inside], others[inside], count)
            if positives[anchor].size and all(len(f[0]) == count for f in found[anchor]):
                floor[anchor] = min(f[0][-1] for f in found[anchor])
    return found


def scaled(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """``vec_id``, ``label``, whole-numbered ``vector`` and ``asks`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select("vec_id", F.col("label").cast("long").alias("label"), rounded.alias("vector"), is_anchor.alias("asks"))
        .dropDuplicates(["vec_id", "label", "vector"])
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
    scale: int = SCALE,
    anchor_rows: int = ANCHOR_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring negatives inside the positive's window.

    ``vectors`` needs ``vec_id``, ``embedding`` (all of one length) and
    ``label``; other columns are ignored. Anchors are the rows for which
    ``is_anchor`` holds. An anchor's positives are the ``positives`` other rows of
    its label with the highest scores. A negative has another label and scores
    from ``low_percent`` to ``high_percent`` of the positive. Ties go to the
    smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or a label take no part, nor do vectors that are null or
    hold null or non-finite components. Repeated rows count once. Fewer rows than
    asked for are all returned. An empty table gives an empty result. Scores are
    exact below 2**53.

    Each block of ``anchor_rows`` anchors meets each shard of ``shard_rows``
    vectors in a task of its own, and only the best of each leave it.
    """
    folder = storage.new_run_dir(vectors.sparkSession, "hard_negatives")
    rows = storage.write_table(scaled(vectors, is_anchor, scale), f"{folder}/vectors")
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = total // shard_rows + 1, asking // anchor_rows + 1

    def deal(column: str, parts: int, salt: int) -> Column:
        return F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    stored = rows.select("vec_id", "label", "vector", deal("vec_id", shards, 1).alias("shard"), every(blocks).alias("block"))
    stored = stored.groupBy("shard", "block")
    anchors = rows.filter("asks").select(F.col("vec_id").alias("anchor_id"), "label", "vector", deal("vec_id", blocks, 2).alias("block"))

    def find_positives(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []})]
        by_label = dict(tuple(held.groupby("label")))
        for label, group in asked.groupby("label"):
            if label in by_label:
                ids = by_label[label]["vec_id"].to_numpy()
                matrix = np.stack(by_label[label]["vector"].to_numpy())
                for anchor, vector in zip(group["anchor_id"], group["vector"]):
                    scores, others = matrix @ vector, ids != anchor
                    best, found = best_of_window((np.zeros(0), np.zeros(0, np.int64)), scores[others], ids[others], positives)
                    out.append(pd.DataFrame({"anchor_id": anchor, "positive_id": found, "positive_score": best}))
        return pd.concat(out)

    def find_negatives(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []})]
        if len(held) and len(asked):
            found = window_search(
                np.stack(asked["vector"].to_numpy()), asked["label"].to_numpy(), [np.asarray(s, float) for s in asked["scores"]],
                np.stack(held["vector"].to_numpy()), held["label"].to_numpy(), held["vec_id"].to_numpy(),
                negatives, low_percent, high_percent,
            )
            for anchor, names, values, windows in zip(asked["anchor_id"], asked["names"], asked["scores"], found):
                for positive, value, (scores, ids) in zip(names, values, windows):
                    out.append(pd.DataFrame({
                        "anchor_id": anchor, "positive_id": positive, "positive_score": value,
                        "negative_id": ids, "negative_score": scores}))
        return pd.concat(out)

    positive = "anchor_id bigint, positive_id bigint, positive_score bigint"
    asked = anchors.withColumn("shard", every(shards)).groupBy("shard", "block")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        stored.cogroup(asked).applyInPandas(find_positives, positive)
        .withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= positives)
        .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("best"))
        .select("anchor_id", F.col("best.positive_id").alias("names"), F.col("best.positive_score").alias("scores"))
    )
    chosen = storage.write_table(anchors.join(chosen, "anchor_id"), f"{folder}/positives")
    found = stored.cogroup(chosen.withColumn("shard", every(shards)).groupBy("shard", "block")).applyInPandas(
        find_negatives, f"{positive}, negative_id bigint, negative_score bigint"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
