"""Near duplicates by SimHash: fingerprints that differ in few bits are linked.

Of any cut of their bits into blocks, fingerprints within ``radius`` bits differ
in ``radius`` blocks at most. So each fingerprint goes to one shard for every
choice of the other blocks, and a shard holds those that agree on all blocks
chosen. A shard's fingerprints form a BK-tree, whose children are keyed by their
Hamming distance to the parent. A search follows only the edges within the radius
of the distance to the node. A task builds and searches the trees of many shards
at once.

Where many fingerprints lie close together, a shard may hold more than
``TREE_SIZE``. Its fingerprints are cut into more blocks, which leave so few bits
free that no shard can be large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope import storage
from churnscope.llm.components import connected_components
from churnscope.llm.text import filled, pick_rows, row_key

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
# Shards above this size are dealt anew by more blocks.
TREE_SIZE = 4096
# Bits that then differ within a shard, so that it holds 2048 fingerprints at most.
FREE_BITS = 11
# Fingerprints that a task searches at a time.
SEARCH_ROWS = 200_000

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as an unsigned 64-bit number; 0 for a text without words.

    A bit is set if over half the shingles' XXH64 hashes have it. A text
    shorter than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65_536):
        block = hashes[start : start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``row_key`` and ``bits`` (the fingerprint as a signed long) of every document.

    Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(bits.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "bits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", row_key().alias("row_key"), filled("text").alias("text")).mapInArrow(
        run, f"doc_id {kind}, row_key string, bits bigint"
    )


class TreeForest:
    """The BK-trees of several shards over one array of fingerprints.

    ``shards`` numbers each fingerprint's shard, in ascending order.
    ``roots[i]`` is the root of the tree that holds fingerprint ``i``. Edges
    are sorted by parent and distance.
    """

    def __init__(self, bits: np.ndarray, shards: np.ndarray):
        self.bits = bits
        _, first, group = np.unique(shards, return_index=True, return_inverse=True)
        self.roots = first[group]
        edges, children = [], []
        rows, parents = np.arange(len(bits)), self.roots
        while len(rows):
            below = rows != parents
            rows, parents = rows[below], parents[below]
            edge = parents * 65 + np.bitwise_count(bits[rows] ^ bits[parents])
            keys, first, group = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            children.append(rows[first])
            parents = rows[first][group]
        keys = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(keys)
        self.edges = keys[order]
        self.children = np.concatenate(children)[order] if children else np.zeros(0, np.int64)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, found) of distinct rows within ``radius`` bits, for queries given by row."""
        found, nodes = [], self.roots[queries]
        while len(queries):
            distance = np.bitwise_count(self.bits[queries] ^ self.bits[nodes]).astype(np.int64)
            near = (distance <= radius) & (queries != nodes)
            found.append((queries[near], nodes[near]))
            low = np.searchsorted(self.edges, nodes * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, nodes * 65 + np.minimum(distance + radius, 64), side="right")
            count = high - low
            queries = np.repeat(queries, count)
            inside = np.arange(len(queries)) - np.repeat(np.cumsum(count) - count, count)
            nodes = self.children[np.repeat(low, count) + inside]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (queries, nodes)


def join_sets(smallest: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of rows ``a[i]`` and ``b[i]``; ``smallest`` maps each row to its set's smallest row."""
    while True:
        left, right = smallest[a], smallest[b]
        apart = left != right
        if not apart.any():
            return smallest
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(smallest, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(smallest, up := smallest[smallest]):
            smallest = up


def shard_links(bits: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs within ``radius`` connect in each shard: one for each row but the first."""
    forest = TreeForest(bits, shards)
    smallest = np.arange(len(bits))
    sizes = np.bincount(forest.roots, minlength=len(bits))[forest.roots]
    # A search visits at most its own tree, so blocks are cut by the sum of tree sizes.
    blocks = np.cumsum(sizes) // (TREE_SIZE * 512)
    for block in np.split(np.arange(len(bits)), np.flatnonzero(np.diff(blocks)) + 1):
        smallest = join_sets(smallest, *forest.search(block, radius))
    linked = smallest != np.arange(len(bits))
    return bits[smallest[linked]], bits[linked]


def _search_shards(radius: int, tree_size: int):
    """A task over rows sorted by shard: links found by trees, and the rows of shards too large for one."""

    def rows(a: np.ndarray, b: np.ndarray, large: bool) -> pa.RecordBatch:
        values = [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(np.full(len(a), large))]
        return pa.RecordBatch.from_arrays(values, ["a", "b", "large"])

    def closed(shards: np.ndarray, bits: np.ndarray, crowded: int | None) -> Iterator[pa.RecordBatch]:
        _, group, count = np.unique(shards, return_inverse=True, return_counts=True)
        large = count[group] > tree_size
        if crowded is not None:
            large |= shards == crowded
        if large.any():
            yield rows(bits[large], bits[large], True)
        yield rows(*shard_links(bits[~large], shards[~large], radius), False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        crowded = None  # the last shard found too large, of which more rows may follow
        for batch in batches:
            shards = np.concatenate([shards, batch.column(0).to_numpy()])
            bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
            if len(shards) < SEARCH_ROWS:
                continue
            # The rows may start with the rest of the crowded shard and end in another large one.
            before, unfinished = crowded, shards == shards[-1]
            if unfinished.sum() > tree_size:
                crowded, unfinished = shards[-1], np.zeros(len(shards), bool)
            yield from closed(shards[~unfinished], bits[~unfinished], before)
            shards, bits = shards[unfinished], bits[unfinished]
        yield from closed(shards, bits, crowded)

    return run


def block_masks(blocks: int, radius: int) -> list[int]:
    """For every choice of all but ``radius`` blocks of the 64 bits, a mask of the chosen ones as a signed long."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(bits, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _tree_links(distinct: DataFrame, radius: int, blocks: int, tree_size: int) -> DataFrame:
    """Links found by the trees of all shards, and as ``large`` rows the fingerprints of those above ``tree_size``."""
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in block_masks(blocks, radius)])).alias("mask")
    # Two choices of blocks that share a hash only share a shard.
    dealt = (
        distinct.select("bits", masks)
        .select(F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("mask"))).alias("shard"), "bits")
        .repartition("shard")
        .sortWithinPartitions("shard", "bits")
    )
    return storage.write_table(
        dealt.mapInArrow(_search_shards(radius, tree_size), "a bigint, b bigint, large boolean"),
        storage.new_run_dir(distinct.sparkSession, "simhash_links"),
    )


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``bits`` as all pairs within ``radius`` would.

    A shard gives fewer links than it has rows. ``radius`` is 3 at most: beyond,
    a fingerprint would have to go to thousands of shards.
    """
    if not 0 <= radius <= 3:
        raise ValueError(f"radius must be from 0 to 3, not {radius}")
    found = _tree_links(distinct, radius, 2 * radius + 1, tree_size)
    links = found.filter("not large").select("a", "b")
    crowded = found.filter("large").select(F.col("a").alias("bits")).distinct()
    if radius and not crowded.isEmpty():
        blocks = -(-64 * radius // FREE_BITS)
        links = links.unionByName(_tree_links(crowded, radius, blocks, np.iinfo(np.int64).max).select("a", "b"))
    return links


def _grouped(documents: DataFrame, shingle_words: int, radius: int, tree_size: int) -> DataFrame:
    """The fingerprints of all documents with their ``component_id``."""
    marked = storage.write_table(
        fingerprints(documents, shingle_words), storage.new_run_dir(documents.sparkSession, "simhash_fingerprints")
    )
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(fingerprint_links(distinct.select("bits"), radius, tree_size))
    linked = members.join(distinct, members["node"] == distinct["bits"]).select("bits", "root", "first_id")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    linked = linked.join(smallest, "root").select("bits", "root", "smallest_id")
    groups = distinct.join(linked, "bits", "left").select(
        "bits",
        F.coalesce("root", "bits").alias("component"),
        F.coalesce("smallest_id", "first_id").alias("component_id"),
    )
    return marked.join(groups, "bits")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, tree_size: int = TREE_SIZE
) -> DataFrame:
    """One row per document with its group of near duplicates.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``: the smallest ``doc_id`` that can be reached over links,
    its own included.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows share their component; an id with several texts has a row
    for each. Null ids are passed over when the smallest is chosen. An empty
    table gives an empty result.
    """
    return _grouped(documents, shingle_words, radius, tree_size).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, tree_size: int = TREE_SIZE
) -> DataFrame:
    """The documents with one left of each group of near duplicates: that with the smallest id, null last.

    All columns are kept. Where an id has several texts of one group, or
    repeated rows, one of them stays.
    """
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("best")
    kept = _grouped(documents, shingle_words, radius, tree_size).groupBy("component").agg(best)
    return pick_rows(documents, kept.select("best.row_key"))
