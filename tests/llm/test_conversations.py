"""Conversation repair against a search through all edits. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from churnscope.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, edit string"


def every_repair(turns):
    """Cost, letters and repaired turns of all edits of a short conversation, the best first.

    A turn is (role, text, fault).
    """
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    found = []
    for gaps in product(inserts, repeat=len(turns) + 1):
        for edits in product(["K", "Ru", "Ra", "D"], repeat=len(turns)):
            if any(f in ("blank", "duplicate") and e != "D" for (_, _, f), e in zip(turns, edits)):
                continue
            cost, letters, out = 0, "", []
            for k, gap in enumerate(gaps):
                cost, letters = cost + 3 * len(gap), letters + "I" * len(gap)
                out += [(role, "") for role in gap]
                if k < len(turns):
                    (role, text, fault), edit = turns[k], edits[k]
                    letters += edit[0]
                    cost += {"K": 0, "R": 3, "D": 4}[edit[0]] + 3 * (fault == "truncated" and edit != "D")
                    if edit != "D":
                        out.append(({"K": role, "Ru": "user", "Ra": "assistant"}[edit], text))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                found.append((cost, letters, out))
    return min(found)


def plain_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\r\x0b\f")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def made_up_conversations(seed: int):
    rng = random.Random(seed)
    rows = []
    for conv in range(60):
        number = 0
        for _ in range(rng.randint(1, 3)):
            number += rng.choice([1, 1, 1, 3])
            role = rng.choice(["user", "assistant", "system", "tool", None])
            text = rng.choice(["Hello there.", "Is it late?", "cut off", " \n", None, "", "Fine! ", "x" * 40 + "."])
            rows += [(conv, number, role, text, "own", "own")] * rng.choice([1, 1, 1, 2])
    return rows + [(None, 1, "user", "No id.", None, None), (900, None, "user", "No number.", None, None)]


def test_edits_match_a_search_through_all_of_them(spark):
    rows = made_up_conversations(3)
    groups = defaultdict(list)
    for conv, number, role, text, *_ in rows:
        groups[conv].append((number, role or " ", " " if text is None else text))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    listed = spark.createDataFrame([(c,) for c in [*groups, 901]], "conv_id bigint")
    got = {r.conv_id: r for r in conversations.repair_digests(turns, listed).collect()}
    assert set(got) == {*groups, 901}
    for conv, members in groups.items():
        members.sort(key=lambda t: t[0] or 0)
        if len(members) > 3:
            continue
        marked = plain_faults([t[1:] for t in members])
        cost, audit, out = every_repair(marked)
        row = got[conv]
        assert (row.cost, row.audit) == (cost, audit), members
        lines = "\n".join(f"{role}:{text}" for role, text in out)
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        faults = [f for *_, f in marked]
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        numbers = {t[0] for t in members if t[0] is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[0] for role, *_ in marked]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    nothing = got[901]
    assert (nothing.cost, nothing.audit, nothing.repaired_sha256) == (0, "", hashlib.sha256().hexdigest())


def best_by_sorting(turns):
    """Cost and letters from whole lists of edits, each compared in full."""
    best = {"": (0, "")}
    for initial, deleted, truncated in turns:
        reached = {}
        for before, letters, after, price in conversations.MOVES[initial, deleted, truncated]:
            if before in best:
                found = (best[before][0] + price, best[before][1] + letters)
                reached[after] = min(reached.get(after, found), found)
        best = reached
    closing = {"": "", "a": "", "u": "I", "s": "II"}
    return min((cost + 3 * len(closing[last]), letters + closing[last]) for last, (cost, letters) in best.items())


@pytest.mark.parametrize("weak_hash", [False, True])
def test_long_conversations_match_lists_compared_in_full(monkeypatch, weak_hash):
    if weak_hash:
        # Nearly all hashes are equal, so lists are told apart by their letters.
        monkeypatch.setattr(conversations, "HASH_PRIME", 3)
    rng = random.Random(5)
    for length in (1, 2, 7, 60, 400):
        for kinds in ("sua", "a", "u", "uu" + "a", ("",), ("", "u")):
            turns = [(rng.choice(kinds), rng.random() < 0.1, rng.random() < 0.2) for _ in range(length)]
            assert conversations.cheapest_edits(turns) == best_by_sorting(turns)


def test_repaired_turns_keep_their_texts(spark):
    rows = [(1, 0, "assistant", "Early.", "", ""), (1, 1, "user", "Why?", "", ""), (1, 2, "user", "Why?", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    plan = conversations.plan_repairs(turns)
    left = conversations.repaired_turns(turns, plan).orderBy("place").collect()
    assert [(r.role, r.text, r.edit) for r in left] == [
        ("user", "", "I"), ("assistant", "Early.", "K"), ("user", "Why?", "K"), ("assistant", "", "I")
    ]
    assert conversations.plan_repairs(turns.limit(0)).count() == 0
