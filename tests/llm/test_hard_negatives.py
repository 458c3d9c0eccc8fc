"""Hard negatives against scores of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import random
from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, shard string, block string"


def made_up_vectors(seed: int) -> list[tuple]:
    """Vectors near a few directions, equal ones among them, and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(400):
        near = rng.choice(centres)
        rows.append((i, [float(np.float32(x + rng.gauss(0, 0.3))) for x in near], rng.randrange(3), "own", "own"))
    rows += [(400 + i, rows[10][1], i % 3, None, None) for i in range(40)]
    rows += [(500, None, 1, "", ""), (510, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "", ""), (520, [inf] * 6, 1, "", ""),
             (530, [nan] * 6, 2, "", ""), (540, rows[0][1], None, "", ""), (None, rows[0][1], 1, "", ""), (550, [0.0] * 6, 0, "", "")]
    return rows + [rows[20], rows[21]]


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    used = {
        r[0]: ([floor(256 * x) for x in r[1]], r[2]) for r in rows
        if r[0] is not None and r[2] is not None and r[1] and all(x is not None and abs(x) < inf for x in r[1])
    }
    out = set()
    for anchor, (vector, label) in used.items():
        if anchor % 10:
            continue
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (v, _) in used.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if used[i][1] == label][:5]:
            inside = [i for i in order if used[i][1] != label and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            out |= {(anchor, positive, k + 1, i, scores[positive], scores[i]) for k, i in enumerate(inside[:10])}
    return out


@pytest.mark.parametrize("anchor_rows, shard_rows", [(4_000, 50_000), (12, 90)])
def test_negatives_match_all_pairs(spark, anchor_rows, shard_rows):
    rows = made_up_vectors(6)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, anchor_rows=anchor_rows, shard_rows=shard_rows)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows)


def test_empty_table(spark):
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0)
    assert found.count() == 0


def test_spanning_tree_is_as_short_as_any():
    points = np.random.default_rng(1).normal(size=(40, 3))
    tree = hard_negatives.AnchorTree.spanning(points)
    assert sorted(tree.order) == list(range(40))
    seen = {0}
    for i in tree.order[1:]:
        assert tree.parent[i] in seen and np.isclose(tree.edge[i], np.linalg.norm(points[i] - points[tree.parent[i]]))
        seen.add(i)
    # Joining the nearest parts first gives the least length.
    part, length = list(range(40)), 0.0
    for d, a, b in sorted((np.linalg.norm(points[a] - points[b]), a, b) for a in range(40) for b in range(a)):
        if part[a] != part[b]:
            length += d
            part = [part[a] if p == part[b] else p for p in part]
    assert np.isclose(tree.edge.sum(), length)
