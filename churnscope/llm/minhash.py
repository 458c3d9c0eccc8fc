"""Near duplicates by MinHash: documents that share most of their shingles are linked.

A signature has one value for each coordinate, and two documents agree on a
coordinate as often as their shingle sets overlap. Documents are posted under
each pair of a coordinate and its value. Two documents are candidates if they
agree on ``MATCHES`` coordinates, so a document stays out if fewer of its pairs
occur elsewhere, and only its rarest ones are needed: of those, two candidates
share at least one.

The documents under a pair are first compared with one of them, the head. Those
that match it skip the rest, so a large group of copies costs one comparison
each. The others are compared among themselves. Candidates form families, and
links are confirmed on the full shingle sets inside each family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope import storage
from churnscope.llm.components import connected_components
from churnscope.llm.text import filled, row_key

SHINGLE_WORDS = 2
SIMILARITY_PERCENT = 80
COORDINATES = 64
# At a similarity of 0.8, a pair agrees on fewer coordinates about once in 50 million.
MATCHES = 32
# Shingles that one side of a comparison of full sets holds in memory.
BLOCK_SHINGLES = 2_000_000

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Odd multipliers, one for each coordinate.
FACTORS = np.random.default_rng(12).integers(1 << 62, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted XXH64 hashes of the text's distinct shingles; a text shorter than a shingle is one."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    size = min(size, len(words))
    shingles = set(map(b" ".join, zip(*(words[i:] for i in range(size))))) if words else ()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(shingles))
    hashes.sort()
    return hashes


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingles on each coordinate; its last bits hold the coordinate's number."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 8192):
        block = shingles[start : start + 8192, None]
        np.minimum(least, ((block ^ (block >> np.uint64(29))) * FACTORS).min(axis=0), out=least)
    return (least & ~np.uint64(COORDINATES - 1)) | np.arange(COORDINATES, dtype=np.uint64)


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``signature`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, values = [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), shingle_words)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_hexdigest(shingles.tobytes()))
                values.append(signature(shingles).view(np.int64))
            flat = pa.array(np.concatenate(values)) if values else pa.array([], pa.int64())
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * COORDINATES)
            columns = [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(keys, pa.string()),
                       pa.ListArray.from_arrays(offsets, flat)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_shingles", "set_key", "signature"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", row_key().alias("row_key"), filled("text").alias("text")).mapInArrow(
        run, f"doc_id {kind}, row_key string, n_shingles bigint, set_key string, signature array<bigint>"
    )


def merge(smallest: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of rows ``a`` and ``b``; ``smallest`` maps each row to its set's smallest row."""
    while True:
        left, right = smallest[a], smallest[b]
        if np.array_equal(left, right):
            return
        np.minimum.at(smallest, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(smallest, up := smallest[smallest]):
            smallest[:] = up


def _spanning(nodes: np.ndarray, smallest: np.ndarray) -> pd.DataFrame:
    """A link from each row to its set's smallest one."""
    moved = smallest != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[smallest[moved]]})


def matching_rows(values: np.ndarray, matches: int) -> np.ndarray:
    """For each signature, the first row that it is connected to over pairs with ``matches`` equal coordinates."""
    smallest, left = np.arange(len(values)), np.arange(len(values))
    while len(left):
        start, left = left[0], left[1:]
        frontier = [start]
        while frontier and len(left):
            equal = (values[left] == values[frontier.pop()]).sum(axis=1) >= matches
            smallest[left[equal]] = start
            frontier.extend(left[equal])
            left = left[~equal]
    return smallest


def _compare_lists(matches: int):
    """A task over rows sorted by ``at``: links that connect the candidates under each value."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            open_ = rows["at"].to_numpy() == rows["at"].iloc[-1] if len(rows) else np.zeros(0, bool)
            rest = rows[open_]
            yield from links(rows[~open_])
        if rest is not None:
            yield from links(rest)

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, members in rows.groupby("at", sort=False):
            if len(members) > 1:
                found = matching_rows(np.stack(members["signature"].to_numpy()), matches)
                yield _spanning(members["node"].to_numpy(), found)

    return run


def candidate_links(sets: DataFrame, matches: int = MATCHES) -> DataFrame:
    """Links ``a``, ``b`` that connect the nodes whose signatures agree on ``matches`` coordinates.

    ``sets`` has ``node`` and ``signature``, one row for each distinct set.
    """
    folder = storage.new_run_dir(sets.sparkSession, "minhash_candidates")
    posted = sets.select("node", F.explode("signature").alias("at"))
    shared = posted.groupBy("at").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    rarest = Window.partitionBy("node").orderBy("size", "at")
    counted = posted.join(shared, "at").select(
        "node", "at", F.row_number().over(rarest).alias("rank"), F.count(F.lit(1)).over(Window.partitionBy("node")).alias("shared")
    )
    prefix = storage.write_table(
        counted.filter(F.col("rank") <= F.col("shared") - (matches - 1)).select("node", "at"), f"{folder}/prefix"
    )
    # Each value has a head of its own, so that two documents missed under one value meet under another.
    heads = prefix.groupBy("at").agg(F.min(F.struct(F.xxhash64("node", "at"), "node")).alias("head"), F.count(F.lit(1)).alias("size"))
    headed = prefix.join(heads.filter("size > 1").select("at", F.col("head.node").alias("head")), "at")
    values = sets.select("node", "signature")
    compared = (
        headed.filter("node <> head").select("node", "head").distinct()
        .join(values, "node")
        .join(values.select(F.col("node").alias("head"), F.col("signature").alias("other")), "head")
    )
    same = F.size(F.filter(F.zip_with("signature", "other", lambda x, y: x == y), lambda equal: equal))
    matched = storage.write_table(compared.filter(same >= matches).select("node", "head"), f"{folder}/matched")
    left = headed.filter("node <> head").join(matched, ["node", "head"], "left_anti").select("at", "node")
    several = left.groupBy("at").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select("at")
    others = (
        left.join(several, "at", "left_semi").join(values, "node").select("at", "node", "signature")
        .repartition("at").sortWithinPartitions("at").mapInPandas(_compare_lists(matches), "a bigint, b bigint")
    )
    return matched.selectExpr("node as a", "head as b").unionByName(others)


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each shingle set, the first row that it is connected to over pairs that share ``percent`` of their union.

    Each set's hashes are looked up among those of the sets not reached yet.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    smallest, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    stale = 0
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start] = False
        frontier = [start]
        while frontier and waiting.any():
            row = frontier.pop()
            low, high = np.searchsorted(hashes, sets[row]), np.searchsorted(hashes, sets[row], side="right")
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owners[at], minlength=len(sets))
            near = waiting & (common > 0) & (100 * common >= percent * (sizes[row] + sizes - common))
            found = np.flatnonzero(near)
            smallest[found] = start
            waiting[found] = False
            frontier.extend(found)
            stale += sizes[row] + sizes[found].sum()
            if 2 * stale > len(hashes):
                keep = waiting[owners]
                hashes, owners, stale = hashes[keep], owners[keep], 0
    return smallest


def confirmed_links(members: DataFrame, percent: int = SIMILARITY_PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links ``a``, ``b`` that connect what the pairs inside each family connect that are similar enough.

    ``members`` has ``family``, ``node``, ``n_shingles`` and ``shingles`` (the set's hashes
    as bytes). A family of up to ``block_shingles`` is compared as a whole. A
    larger one is dealt to blocks of about that size, and every two blocks meet.
    """
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = members.join(blocks, "family").select("family", F.explode(every).alias("pair"), "node", "shingles")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = linked_rows([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        return _spanning(rows["node"].to_numpy(), found)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            keys = rows["key"].to_numpy()
            open_ = keys == keys[-1] if len(keys) else np.zeros(0, bool)
            rest = rows[open_]
            for _, group in rows[~open_].groupby("key", sort=False):
                yield compare(group)
        if rest is not None and len(rest):
            yield compare(rest)

    # The key names a family and two of its blocks; one that two such names share only costs time.
    keyed = dealt.select(F.xxhash64("family", "pair.low", "pair.high").alias("key"), "node", "shingles")
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(run, "a bigint, b bigint")


def _shingles_of(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``row_key`` and ``shingles`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingle_set(t.as_py(), shingle_words).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["row_key", "shingles"])

    return documents.mapInArrow(run, "row_key string, shingles binary")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    matches: int = MATCHES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per document with its group of near duplicates.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if their distinct shingles have ``percent`` of their
    union in common. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that can be reached over links, its own included) and
    ``kept`` (whether that is its own).

    Texts with fewer words than a shingle are one shingle. Null texts and texts
    without words have no shingles and are linked with nothing. Repeated rows
    share their component; an id with several texts has a row for each. Null ids
    are passed over when the smallest is chosen. An empty table gives an empty
    result. ``matches`` suits 80 percent; a lower one needs fewer.
    """
    spark = documents.sparkSession
    folder = storage.new_run_dir(spark, "minhash")
    marked = storage.write_table(signatures(documents, shingle_words), f"{folder}/signatures")
    worded = marked.filter("n_shingles > 0")
    sets = storage.write_table(
        worded.groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"),
            F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
        ).withColumn("node", F.monotonically_increasing_id()),
        f"{folder}/sets",
    )
    families = connected_components(candidate_links(sets.select("node", "signature"), matches))
    wanted = families.join(sets, "node").select(F.col("root").alias("family"), "node", "n_shingles", "row_key")
    texts = (
        documents.select(row_key().alias("row_key"), filled("text").alias("text"))
        .join(wanted.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    )
    members = storage.write_table(
        wanted.join(_shingles_of(texts, shingle_words), "row_key").drop("row_key"), f"{folder}/members"
    )
    linked = connected_components(confirmed_links(members, percent, block_shingles)).join(sets, "node")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    groups = linked.join(smallest, "root").select("set_key", "smallest_id")
    first = sets.join(groups, "set_key", "left").select("set_key", F.coalesce("smallest_id", "first_id").alias("first_id"))
    # Documents without words are no one's duplicates.
    component = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    return (
        marked.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
