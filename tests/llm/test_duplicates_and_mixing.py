"""Exact and near duplicates, the source mixture and sequence packing, against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnscope.llm import exact_dedup, mixing, packing, simhash
from churnscope.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, hash string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents(seed: int = 1) -> list[tuple]:
    """Texts with copies, near copies, odd white space, nulls, repeated rows and a long one."""
    rng = random.Random(seed)
    words = ["lamp", "River", "STONE", "été", "Ünder", "cloud\tleaf", "a  b", "12", "don't", "naïve\n", "x" * 30]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40, 90]))) for _ in range(60)]
    texts += [None, "", " ", "\x1c", texts[0].upper(), texts[3], texts[3] + " end", "<|endoftext|> lamp", "tail \n  x "]
    texts.append(" ".join(rng.choices(words, k=4000)))
    sources = ["web", "books", "code", None, "only empty"]
    rows = [(i, t, sources[i % 4], len(t or ""), "own") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "null id", "web", 7, None), (7, "second text", None, 11, None)]
    return rows + [(900, None, "only empty", None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("weak_hash", [False, True])
@pytest.mark.parametrize("keep, common_groups", [("smallest", 1000), ("largest", 1000), ("largest", 20), ("smallest", 1)])
def test_exact_duplicates_match_grouping_by_text(documents, keep, common_groups, weak_hash, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COMMON_GROUPS", common_groups)
    hash_of = (lambda body: F.length(body).cast("string")) if weak_hash else exact_dedup.content_hash
    found = exact_dedup.duplicate_groups(documents, keep, hash_of).collect()
    groups = defaultdict(list)
    for row in made_up_documents():
        groups[folded(row[1])].append(row[0])
    best = {t: (min if keep == "smallest" else max)(ids, key=lambda i: -1 if i is None else i) for t, ids in groups.items()}
    expected = Counter(
        (i, best[t], len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    )
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = Counter(r.text_sha256 for r in found if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_filter_keeps_all_repeated_hashes_and_few_others(spark):
    rows = spark.range(20_000).select(F.md5(F.col("id").cast("string").cast("binary")).alias("hash"), "id")
    left = {r.id for r in exact_dedup.maybe_among(rows, rows.filter("id % 50 = 0").select("hash")).collect()}
    assert left >= set(range(0, 20_000, 50)) and len(left) <= 410
    assert exact_dedup.maybe_among(rows, rows.limit(0)).count() == 0


def test_dropping_duplicates_keeps_one_whole_row_per_text(documents, empty):
    left = exact_dedup.drop_duplicate_texts(documents)
    assert left.columns == documents.columns
    rows = left.collect()
    assert sorted(folded(r.text) for r in rows) == sorted({folded(r[1]) for r in made_up_documents()})
    assert exact_dedup.drop_duplicate_texts(empty).count() == 0


def plain_fingerprint(text: str | None, size: int) -> int:
    words = WORD.findall(folded(text))
    if not words:
        return 0
    size = min(size, len(words))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), seed=42) for i in range(len(words) - size + 1)
    ]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits: list[int], radius: int) -> list[int]:
    """For each fingerprint, the position of the first one that it is linked to."""
    root = list(range(len(bits)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(bits)), 2):
        if (bits[i] ^ bits[j]).bit_count() <= radius:
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(bits))]


def test_simhash_groups_match_all_pairs(documents, empty):
    rows = made_up_documents()
    bits = [plain_fingerprint(r[1], 3) for r in rows]
    roots = plain_components(bits, 2)
    smallest = defaultdict(list)
    for row, root in zip(rows, roots):
        smallest[root].append(row[0])
    expected = Counter(
        (r[0], f"{b:016x}", min((i for i in smallest[root] if i is not None), default=None))
        for r, b, root in zip(rows, bits, roots)
    )
    assert Counter(map(tuple, simhash.near_duplicates(documents).collect())) == expected
    left = simhash.drop_near_duplicates(documents)
    assert left.columns == documents.columns and left.count() == len(set(roots))
    assert simhash.near_duplicates(empty).count() == 0


def plain_groups(bits: set[int], radius: int) -> set[frozenset[int]]:
    """The groups of two or more fingerprints that all pairs within the radius connect."""
    bits, groups = sorted(bits), defaultdict(set)
    for b, root in zip(bits, plain_components(bits, radius)):
        groups[root].add(b)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def linked_groups(spark, bits: set[int], radius: int, tree_size: int) -> set[frozenset[int]]:
    """The groups that the links found by shards connect."""
    table = spark.createDataFrame([(int(np.uint64(b).astype(np.int64)),) for b in sorted(bits)], "bits bigint")
    groups = defaultdict(set)
    for r in connected_components(simhash.fingerprint_links(table, radius, tree_size)).collect():
        groups[r.root].add(r.node % 2**64)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("tree_size", [4096, 3])
def test_links_connect_as_all_pairs_do(spark, radius, tree_size):
    rng = random.Random(radius)
    bits = {rng.getrandbits(64) for _ in range(150)} | {0, 1, 3, 1 << 63, (1 << 64) - 1}
    for start in list(bits)[:12]:
        for _ in range(25):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(8)
            bits.add(start)
    assert linked_groups(spark, bits, radius, tree_size) == plain_groups(bits, radius)


def test_large_shards_cut_by_full_buffers_lose_no_links(spark, monkeypatch):
    """Neighbours here share the lowest band only, and one task meets all shards a few rows at a time."""
    rng = random.Random(3)
    bits = set()
    for shard in range(40):
        for _ in range(rng.randint(2, 12)):
            start = rng.getrandbits(43) << 21 | shard
            bits |= {start, start ^ 1 << rng.randrange(21, 42) ^ 1 << rng.randrange(43, 64)}
    monkeypatch.setattr(simhash, "SEARCH_ROWS", 16)
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert linked_groups(spark, bits, 2, 3) == plain_groups(bits, 2)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        share = sum(weight[s] for s in names if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / share for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


def test_mixture_meets_every_target_exactly(documents, empty):
    sized = documents.withColumn("size", F.regexp_count("text", F.lit(WORD.pattern)).cast("long")).na.fill(0, ["size"])
    rows = mixing.mix_sources(sized).collect()
    sizes = Counter()
    for r in made_up_documents():
        sizes[r[2]] += len(WORD.findall(r[1] or ""))
    targets = plain_targets(dict(sizes))
    taken = Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert len(rows) == len(made_up_documents())
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in targets)
    drawn = mixing.draw_mixture(documents)
    assert drawn.columns == documents.columns
    words = Counter()
    for r in drawn.collect():
        words[r.source] += len(WORD.findall(r.text or ""))
        assert r.n_chars is None or r.n_chars == len(r.text or "")
    assert +words == +taken
    assert mixing.draw_mixture(empty).count() == 0


def test_pieces_cover_documents_and_fill_sequences(documents, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    packed = packing.pack_documents(documents, with_ids=True).cache()
    expected = Counter()
    for row in made_up_documents():
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 1024 or 1024 if len(ids) > 1024 else len(ids)
        for piece, start in enumerate([0, *range(first, len(ids), 1024)]):
            part = ids[start : first if not piece else start + 1024]
            expected[row[0], piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    rows = packed.collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(x[1] for x in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 1024
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 1024) + 1
    whole = {r.sequence_id: len(r.ids) for r in packing.sequences(packed).collect()}
    assert whole == {s: sum(p[1] for p in parts) for s, parts in by_sequence.items()}
    assert packing.pack_documents(empty).count() == 0


def test_fullest_combination_matches_trying_all():
    rng = random.Random(5)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        room = rng.randint(1, 60)
        best = max(
            (s for n in range(len(lengths) + 1) for c in combinations(lengths, n) if (s := sum(c)) <= room), default=0
        )
        chosen = packing.fullest(Counter(lengths), room)
        assert sum(k * v for k, v in chosen.items()) == best
        assert all(v <= lengths.count(k) for k, v in chosen.items())


def test_plan_uses_every_piece_once_and_is_tight():
    rng = random.Random(7)
    counts = Counter(min(1024, int(rng.lognormvariate(5, 1)) + 1) for _ in range(50_000))
    plan = packing.plan_fillings(dict(counts), 1024)
    used = Counter()
    for filling in plan:
        assert sum(k * v for k, v in filling.lengths) <= 1024
        for length, times in filling.lengths:
            used[length] += times * filling.repeats
    assert used == counts
    least = -(-sum(k * v for k, v in counts.items()) // 1024)
    assert sum(f.repeats for f in plan) <= least * 1.001 + 1
