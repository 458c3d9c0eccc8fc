"""MinHash near duplicates against all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from churnscope.llm import minhash

SCHEMA = "doc_id bigint, text string, n_shingles string, family string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents(seed: int) -> list[tuple]:
    """Groups of near copies of many degrees, a passage that many texts share, and odd rows."""
    rng = random.Random(seed)
    words = [a + b + c for a in ("ba", "lo", "Mi", "é") for b in ("ter", "an", "ki") for c in ("s", "ru", "dam", "x")]
    passage = rng.choices(words, k=60)
    texts = []
    for length in (5, 30, 80, 200):
        base = rng.choices(words, k=length)
        for _ in range(40):
            copy = [rng.choice(words) if rng.random() < rng.choice([0.01, 0.04, 0.08]) else w for w in base]
            texts.append(" ".join(copy))
    texts += [" ".join(passage + rng.choices(words, k=rng.randint(5, 60))) for _ in range(60)]
    texts += [" ".join(rng.choices(words, k=30)) for _ in range(40)]
    texts += [None, "", " \n", "one", "ONE", "one two", "One  two", "\x1c", "a b a b a b a", "a b a", texts[3].upper()]
    texts.append(" ".join(rng.choices(words, k=9000)))
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[0], (None, texts[3], None, None), (7, "second text of an id", None, None)]


def plain_set(text: str | None) -> frozenset:
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(zip(found, found[1:])) if len(found) > 1 else frozenset(found)


def plain_components(rows: list[tuple]) -> dict:
    sets = [plain_set(r[1]) for r in rows]
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and root[a] != root[b]:
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    return {
        (r[0], len(s)): min((o[0] for o, k in zip(rows, root) if k == own and o[0] is not None), default=None)
        for r, s, own in zip(rows, sets, root)
    }


@pytest.mark.parametrize("block_shingles", [minhash.BLOCK_SHINGLES, 2_000])
def test_groups_match_all_pairs(spark, block_shingles):
    rows = made_up_documents(4)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = minhash.near_duplicates(documents, block_shingles=block_shingles).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles): r.component_id for r in found} == plain_components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lists_of_signatures_are_connected_over_all_their_pairs():
    rng = np.random.default_rng(2)
    values = rng.integers(3, size=(60, 12))
    root = np.arange(60)
    for a, b in combinations(range(60), 2):
        if (values[a] == values[b]).sum() >= 7:
            root[root == root[b]] = root[a]
    first = {r: np.flatnonzero(root == r)[0] for r in root}
    assert minhash.matching_rows(values, 7).tolist() == [first[r] for r in root]
