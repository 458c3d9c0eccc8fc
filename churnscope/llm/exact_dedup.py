"""Exact duplicates: one group per distinct text, found by content hash.

Texts are grouped by the MD5 hash of their normalised bytes. Groups with
several rows are then compared byte by byte, so two different texts that share
a hash still end in different groups.

Only texts whose hash repeats are moved for that, once per task that holds them,
and groups with a large share of all rows are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope import storage
from churnscope.llm.text import fold_case, pick_rows, row_key

# Bits of the filter for repeated hashes. As a broadcast table it takes at most 8 MB.
FILTER_BITS = 2**26
# A group with more than this part of all rows is joined by broadcast; there are always fewer such groups.
COMMON_GROUPS = 1000


def content_hash(body: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.md5(body.cast("binary"))


def maybe_among(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows whose ``hash`` is among ``hashes``, and a few others, found without an exchange of the rows.

    The others are rows whose hash falls on the same bit as one of ``hashes``.
    """
    place = F.pmod(F.xxhash64("hash"), F.lit(FILTER_BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = hashes.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("bucket", bucket)
        .join(F.broadcast(bitmap), "bucket")
        .filter(F.getbit(byte, (bit % 8).cast("int")) == 1)
        .drop("bucket", "bits")
    )


def with_groups(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """Join each row with its group; the rows of very large groups stay where they are."""
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    is_common = F.col("group_size") * COMMON_GROUPS > total
    common = F.broadcast(groups.filter(is_common))
    others = rows.join(common.select(*key), key, "left_anti").join(groups.filter(~is_common), key)
    return rows.join(common, key).unionByName(others)


def duplicate_groups(
    documents: DataFrame,
    keep: str = "smallest",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document with its group of equal texts.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Columns returned: ``doc_id``, ``row_key`` (of the id and the text as it
    stands), ``keep_id`` (the ``smallest`` or ``largest`` id of the group),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text.

    Null texts count as empty. Rows that repeat an id and its text are members
    of their group like any other, and one of them is kept. A null id is
    smaller than any other. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    folder = storage.new_run_dir(documents.sparkSession, "content_hashes")
    bodies = documents.select("doc_id", row_key().alias("row_key"), fold_case("text").alias("body")).select(
        "*",
        hash_of(F.col("body")).alias("hash"),
        F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"),
        # Tells rows apart that repeat an id and its text.
        F.monotonically_increasing_id().alias("row"),
    )
    hashed = storage.write_table(bodies.drop("body"), f"{folder}/short")
    key = ["hash"]
    repeated = hashed.groupBy("hash").count().filter("count > 1")
    texts = maybe_among(bodies.select("hash", "body"), repeated).distinct()
    if not texts.groupBy("hash").count().filter("count > 1").isEmpty():
        # Some texts share a hash: group by the bytes as well.
        hashed = storage.write_table(bodies, f"{folder}/full")
        key = ["hash", "body"]
    groups = hashed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("group_size"), best(F.struct("doc_id", "row")).alias("best")
    )
    groups = storage.write_table(groups, f"{folder}/groups")
    return with_groups(hashed, groups, key).select(
        "doc_id",
        "row_key",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def drop_duplicate_texts(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns kept."""
    return pick_rows(documents, duplicate_groups(documents, keep).filter("kept").select("row_key"))
