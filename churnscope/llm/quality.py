"""Document quality from boosted trees over document statistics.

The trees see how a text is built, not what it says: word and line lengths,
repetition, and shares of character kinds. Training works on histograms: every
statistic is cut into bins once, and a split only compares sums per bin. The
finished trees are complete binary trees in plain arrays, so all rows and trees
of a batch are walked at once.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnscope.llm.labelled import labelled_rows
from churnscope.llm.text import filled

# Labelled documents of each class that the trees learn from.
PER_CLASS = 10_000
THRESHOLD = 0.7
TREES = 80
DEPTH = 4
BINS = 64
RATE = 0.2
# Rows' worth of doubt about a leaf's value.
LEAF_PRIOR = 2.0

LOWER, UPPER, DIGITS = (x.encode() for x in (string.ascii_lowercase, string.ascii_uppercase, string.digits))
SENTENCE_MARKS = b".,;:?'\"-()"
SYMBOLS = bytes(c for c in string.punctuation.encode() if c not in SENTENCE_MARKS)
NOT_ASCII = bytes(range(128, 256))


def statistics(text: str) -> list[float]:
    """Numbers that describe how a text is built; all are defined for an empty text."""
    data = text.encode("utf-8", "surrogatepass")
    size = max(1, len(data))
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    count, line_count = max(1, len(words)), max(1, len(lines))
    repeats = Counter(words)
    return [
        np.log1p(len(words)),
        len(data) / count,
        max(map(len, words), default=0),
        len(repeats) / count**0.8,
        max(repeats.values(), default=0) / count,
        sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / line_count,
        np.log1p(len(data) / line_count),
        *(1 - len(data.translate(None, kind)) / size for kind in (LOWER, UPPER, DIGITS, SENTENCE_MARKS, SYMBOLS, NOT_ASCII)),
    ]


@dataclass(frozen=True)
class Trees:
    """Complete trees of equal depth: node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``.

    ``feature`` and ``above`` have a row per tree and a column per inner node;
    a value above ``above`` goes right. ``leaf`` has a column per leaf.
    """

    base: float
    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(int(np.log2(self.leaf.shape[1]))) if len(trees) else ():
            value = rows[np.arange(len(rows))[:, None], self.feature[trees, node]]
            node = 2 * node + 1 + (value > self.above[trees, node])
        return self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(rows)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosted trees for log loss; without both classes, a constant score."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    if len(np.unique(labels)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    bins = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)], axis=1)
    features = rows.shape[1]
    margin = np.full(len(rows), base)
    all_features, all_above, all_leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        feature, above = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * features + np.arange(features)) * BINS + bins).ravel()
            shape = (width, features, BINS)
            slopes = np.bincount(cell, np.repeat(slope, features), width * features * BINS).reshape(shape).cumsum(axis=2)
            curves = np.bincount(cell, np.repeat(curve, features), width * features * BINS).reshape(shape).cumsum(axis=2)
            total_slope, total_curve = slopes[:, :, -1:], curves[:, :, -1:]
            gain = (
                slopes**2 / (curves + LEAF_PRIOR)
                + (total_slope - slopes) ** 2 / (total_curve - curves + LEAF_PRIOR)
                - total_slope**2 / (total_curve + LEAF_PRIOR)
            )[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-6
            chosen, bin_ = np.divmod(best, BINS - 1)
            feature[first : first + width] = chosen
            above[first : first + width] = np.where(split, cuts[chosen, bin_], np.inf)
            at = node - first
            node = 2 * node + 1 + ((bins[np.arange(len(rows)), chosen[at]] > bin_[at]) & split[at])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + LEAF_PRIOR)
        margin += value[leaf]
        all_features.append(feature), all_above.append(above), all_leaves.append(value)
    return Trees(base, np.array(all_features), np.array(all_above), np.array(all_leaves))


def labelled_statistics(documents: DataFrame, labels: DataFrame, per_class: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of the training documents. The texts themselves stay in the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([statistics(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], ["statistics", "label"])

    rows = labelled_rows(documents, labels, "quality", per_class).mapInArrow(run, "statistics array<double>, label int").toArrow()
    found = np.array(rows.column("statistics").to_pylist(), np.float64).reshape(len(rows), len(statistics("")))
    return found, np.array(rows.column("label").to_pylist(), np.float64)


def score_documents(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) and ``predicted`` (0 or 1) to all documents.

    ``documents`` needs ``doc_id`` and ``text``; all columns but the text are
    returned, and columns named ``score`` or ``predicted`` are replaced.
    ``labels`` has ``doc_id`` and ``quality``. The trees learn from at most
    ``per_class`` labelled documents of each class; where a class has none,
    all documents get the same score. Null texts count as empty, which are
    scored like any other. Repeated rows are scored each, and an empty table
    gives an empty result.
    """
    trees = fit(*labelled_statistics(documents, labels, per_class))
    others = [c for c in documents.columns if c not in ("text", "score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column(0)], np.float64)
            scores = trees.score(rows) if len(rows) else np.zeros(0)
            columns = batch.columns[1:] + [pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*others, "score", "predicted"])

    rows = documents.select(filled("text").alias("text"), *others)
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[1:])
    return rows.mapInArrow(run, f"{kinds}score double, predicted int")
