"""Mix sources to target weights, measured in words.

Each source gets a share of the total by its weight, but never more than a
fixed number of passes over its own documents; what a small source cannot use
goes to the others. A source gives whole passes first. The last, partial pass
takes documents in random order up to the exact budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.running import hash_range, totals_before
from churnscope.llm.text import filled, word_count

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources take the weights in turn, ordered by code point, null last. The
    targets add up to the total size. They are ``weight * level``, cut at
    ``max_passes`` times the source's size, for the one level that fills the
    total: with sources ordered by cut-off, it is the first level that its own
    source's cut-off allows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("number", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (turn + 1).cast("int"))
    )
    weighted = weighted.withColumn("most", F.col("source_size") * max_passes).withColumn(
        "cut_off", F.col("most") / F.col("weight")
    )
    all_rows = Window.partitionBy()
    by_cut_off = Window.orderBy("cut_off", "number").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(by_cut_off), F.lit(0))
    sharing = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(by_cut_off), F.lit(0))
    levels = weighted.withColumn("step", left / sharing)
    level = F.max(F.when(F.col("step") <= F.col("cut_off"), F.col("step"))).over(all_rows)
    return levels.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * level)).drop(
        "weight", "most", "cut_off", "step"
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 0
) -> DataFrame:
    """Add what the mix takes of each document.

    ``documents`` needs ``doc_id``, ``source`` and ``size`` (words). Returned
    are all its columns with ``source_size``, ``target`` (double, the
    source's) and ``taken`` (long: words taken, repeats counted), which
    replace columns of these names. ``taken`` is ``size`` times the whole
    passes, plus the document's part of the last pass. That pass cuts one
    document per source, where the budget ends.

    Null is a source of its own. Documents without words take part with 0.
    The order is a hash of id and size, so reruns agree, and repeated rows may
    swap places without changing the result. An empty table gives an empty
    result.
    """
    # The struct keeps the documents' own columns apart from those made here, whatever their names.
    rows = documents.select("doc_id", "source", "size", F.struct(*documents.columns).alias("document"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    targets = source_targets(sizes, weights, max_passes).withColumnRenamed("source", "of_source")
    keyed = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("range", hash_range(F.col("key"), F.col("source_rows")))
        .withColumn("upper", F.shiftrightunsigned("key", 32))
    )
    placed = totals_before(keyed, "number", "range", ["upper", "key", "doc_id"], "size", "before")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - passes * F.col("source_size") - F.col("before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    own = [F.col("document")[c].alias(c) for c in documents.columns if c not in ("source_size", "target", "taken")]
    return placed.select(*own, "source_size", "target", taken.cast("long").alias("taken"))


def draw_mixture(documents: DataFrame, **settings: int) -> DataFrame:
    """The mix as documents: each row once for every pass that takes it.

    ``documents`` needs ``doc_id``, ``source`` and ``text``. A row that the
    last pass takes in part ends after its last taken word, and its
    ``n_chars``, if there is such a column, is counted anew. Columns are those
    of ``documents``. Rows that the mix does not take are left out; those
    without words stay once.
    """
    sized = documents.select(
        "doc_id", "source", word_count("text").alias("size"), F.struct(*documents.columns).alias("document")
    )
    mixed = mix_sources(sized, **settings)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    part = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    # One entry for each copy: the words it ends after, or 0 for a whole one.
    copies = F.concat(
        F.array_repeat(F.lit(0), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>"))
    )
    rows = mixed.select("document", F.explode(copies).alias("words"))
    text = F.col("document.text")
    pieces = F.regexp_extract_all(filled(text), F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    cut = F.when(F.col("words") > 0, F.array_join(F.slice(pieces, 1, F.col("words")), "")).otherwise(text)
    rows = rows.withColumn("cut", cut)
    changed = {"text": F.col("cut")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("words") > 0, F.length("cut").cast("long")).otherwise(F.col("document.n_chars"))
    return rows.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in documents.columns])
