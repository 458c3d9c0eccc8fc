"""Training rows for document classifiers: a bounded sample of labelled texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text import filled


def hash_fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def labelled_rows(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, longest: int | None = None
) -> DataFrame:
    """``text`` and 0/1 ``label`` of at most ``per_class`` labelled ids for each class, in a fixed order.

    ``labels`` has ``doc_id`` and the ``label`` column. Ids without a label
    are left out, and of several labels of an id the larger one counts. The
    sample is taken in the order of a hash of the id, so it is the same in
    every run. Of several texts of an id the first by code point counts. Texts
    of more than ``longest`` characters, if given, are not learned from.
    """
    known = (
        labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    chosen = reduce(
        DataFrame.unionByName,
        [known.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)],
    )
    # Two limits bound the sample's ids, so they can go to every task.
    texts = documents.select("doc_id", filled("text").alias("text"))
    if longest is not None:
        texts = texts.filter(F.length("text") <= longest)
    return (
        texts.join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .select("text", "label")
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, longest: int
) -> tuple[list[str], list[int]]:
    """The texts and labels of :func:`labelled_rows`: at most ``2 * per_class * longest`` characters."""
    rows = labelled_rows(documents, labels, label, per_class, longest).toArrow()
    return rows.column("text").to_pylist(), rows.column("label").to_pylist()
