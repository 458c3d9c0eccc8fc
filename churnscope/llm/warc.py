"""Check replicas of WARC archives against each other with Merkle trees.

Every record is hashed. Records in one stretch of a file are hashed together in
the order of their offsets, stretches in larger stretches, and so on up to one
root for the whole archive. Replicas with equal roots are equal. Otherwise only
branches that differ are followed down to the damaged records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import storage
from churnscope.llm.text import filled

RECORDS_PER_FILE = 1000
# Sizes of the stretches of a file that get a node each.
BLOCK_BYTES, REGION_BYTES = 1 << 16, 1 << 22
# Columns that name a node of each level, from the root's children down to the records.
LEVELS = [
    ["shelf"],
    ["shelf", "box"],
    ["shelf", "box", "file"],
    ["shelf", "box", "file", "region"],
    ["shelf", "box", "file", "region", "block"],
    ["shelf", "box", "file", "region", "block", "offset"],
]


def page_records(pages: DataFrame, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Web pages as WARC 1.1 resource records, laid out in files.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Returns ``file``, ``offset`` and ``record`` (bytes). Nulls count as
    empty, repeated rows are records of their own, and an empty table gives an
    empty result.
    """
    files = pages.count() // records_per_file + 1
    body = filled("html")
    name = F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), "url").cast("binary"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:md5:"), name,
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(filled("url"), r"[\r\n]", " "),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"),
        F.format_string("pages-%08d.warc", F.pmod(F.xxhash64("page_id", "url"), F.lit(files))).alias("file"),
        name.alias("name"),
    )
    # Files hold a bounded number of records, unless one page is repeated more often than that.
    earlier = Window.partitionBy("file").orderBy("name", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(earlier), F.lit(0)).alias("offset")
    return records.select("file", offset, "record")


def _digest(parts: Column) -> Column:
    return F.sha2(parts.cast("binary"), 256)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The Merkle tree of ``file``, ``offset`` and ``record``: a stored table for each level, the root first.

    Each row has the columns that name its node, and ``hash``; the root has
    only that. Files are spread by their names' hash over up to 256 shelves of
    256 boxes. Null records are hashed as empty ones. Records at the same
    offset of a file are hashed together.
    """
    folder = storage.new_run_dir(records.sparkSession, "hash_tree")
    shelf = F.crc32(F.col("file").cast("binary"))
    content = F.coalesce("record", F.lit("").cast("binary"))
    leaves = (
        records.select(
            F.pmod(shelf, F.lit(256)).alias("shelf"),
            F.pmod(F.shiftright(shelf, 8), F.lit(256)).alias("box"),
            "file",
            F.floor(F.col("offset") / REGION_BYTES).alias("region"),
            F.floor(F.col("offset") / BLOCK_BYTES).alias("block"),
            "offset",
            F.concat(F.octet_length(content).cast("string"), F.lit(":"), F.sha2(content, 256)).alias("hash"),
        )
        .groupBy(*LEVELS[-1])
        .agg(F.array_join(F.array_sort(F.collect_list("hash")), " ").alias("hash"))
    )
    tree = [storage.write_table(leaves, f"{folder}/level-{len(LEVELS)}")]
    for depth in reversed(range(len(LEVELS))):
        above, name = LEVELS[depth - 1] if depth else [], LEVELS[depth][-1]
        ordered = F.array_sort(F.collect_list(F.struct(name, "hash")))
        joined = F.array_join(F.transform(ordered, lambda x: F.concat_ws("=", x[name].cast("string"), x["hash"])), "\n")
        nodes = tree[0].groupBy(*above).agg(_digest(joined).alias("hash"))
        tree.insert(0, storage.write_table(nodes, f"{folder}/level-{depth}"))
    return tree


def compare_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas, found from the roots down.

    Both need ``file``, ``offset`` and ``record``. Returns ``file``,
    ``offset``, ``state`` (``changed``, ``missing`` from the second replica or
    ``added`` there), and ``first_hash`` and ``second_hash``: a record's length
    and SHA-256. Equal replicas, empty ones among them, give an empty result.
    Rows without a file or an offset name no record and are left out.
    """
    trees = [hash_tree(r.filter("file is not null and offset is not null")) for r in (first, second)]
    differing, folder = None, storage.new_run_dir(first.sparkSession, "replica_differences")
    for names, left, right in zip([[], *LEVELS], *trees):
        if not names:
            if left.first() == right.first():
                return _differences(trees[0][-1].limit(0), trees[1][-1].limit(0), LEVELS[-1])
            continue
        if differing is not None:
            left, right = (x.join(differing, names[:-1], "left_semi") for x in (left, right))
        # Stored, so that each level reads the last one's few rows and not all levels above.
        found = storage.write_table(_differences(left, right, names), f"{folder}/{names[-1]}")
        differing = found.select(*names)
    return found.select("file", "offset", "state", "first_hash", "second_hash")


def _differences(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
    """Nodes of one level that are not the same in both trees."""
    both = left.withColumnRenamed("hash", "first_hash").join(
        right.withColumnRenamed("hash", "second_hash"), names, "full"
    )
    state = (
        F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "added").otherwise("changed")
    )
    return both.filter(~F.col("first_hash").eqNullSafe(F.col("second_hash"))).withColumn("state", state)
