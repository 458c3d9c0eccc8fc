"""Repair the structure of conversations with as few and as cheap edits as possible.

A sound conversation is empty, or has pairs of a user and an assistant turn,
after one system turn at most. Each turn can be kept, given another role or
deleted, and empty turns can be inserted. A dynamic program goes through a
conversation once and keeps the best list of edits for each role that the last
turn kept may have. The lists share their beginnings as linked nodes, so a turn
adds a few nodes whatever came before it. Lists of equal cost are compared at the
first edit in which they differ, found through hashes of their beginnings.

The program sees a turn's role and faults, not its text, which is joined to the
edits afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope import storage
from churnscope.llm.text import WORD_PATTERN

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

# What the turns kept so far end with ("" for none), and the role initials that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
# Inserted turns that end a conversation properly.
CLOSING = {"": 0, "a": 0, "u": 1, "s": 2}

HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class EditLists:
    """Lists of edits as a tree: a node is its parent's list with one more letter.

    Besides its parent, a node knows one farther ancestor. How far depends on
    the depth alone, and any ancestor is reached in a logarithmic number of steps.
    """

    def __init__(self) -> None:
        self.letter, self.parent, self.far, self.depth, self.hash = [""], [0], [0], [0], [0]
        self.children: dict[tuple[int, str], int] = {}

    def extend(self, node: int, letters: str) -> int:
        """The node of the list with ``letters`` added; equal lists made in one step are one node."""
        for letter in letters:
            child = self.children.get((node, letter))
            if child is None:
                child = self.children[node, letter] = len(self.letter)
                far = self.far[node]
                even = self.depth[node] - self.depth[far] == self.depth[far] - self.depth[self.far[far]]
                self.letter.append(letter)
                self.parent.append(node)
                self.far.append(self.far[far] if even else node)
                self.depth.append(self.depth[node] + 1)
                self.hash.append((self.hash[node] * HASH_BASE + ord(letter)) % HASH_PRIME)
            node = child
        return node

    def next_step(self) -> None:
        """Forget which children exist: only nodes made from now on are extended."""
        self.children.clear()

    def start(self, node: int, depth: int) -> int:
        """The node of the list's first ``depth`` letters."""
        while self.depth[node] > depth:
            node = self.far[node] if self.depth[self.far[node]] >= depth else self.parent[node]
        return node

    def spell(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return "".join(reversed(letters))

    def less(self, a: int, b: int) -> bool:
        """Whether the list of ``a`` comes before that of ``b`` in ASCII order."""
        common = min(self.depth[a], self.depth[b])
        x, y = self.start(a, common), self.start(b, common)
        if x == y:
            return self.depth[a] < self.depth[b]
        if self.hash[x] == self.hash[y]:
            return self.spell(a) < self.spell(b)
        while self.hash[self.parent[x]] != self.hash[self.parent[y]]:
            far = self.hash[self.far[x]] != self.hash[self.far[y]]
            x, y = (self.far[x], self.far[y]) if far else (self.parent[x], self.parent[y])
        if self.parent[x] != self.parent[y]:
            # Equal lists are one node, so only their hashes agree here.
            return self.spell(a) < self.spell(b)
        return self.letter[x] < self.letter[y]


def _moves(initial: str, deleted: bool, truncated: bool) -> list[tuple[str, str, str, int]]:
    """Ways past a turn: last role before, letters (inserts first), last role after, cost."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for first in FOLLOWS:
        last = first
        for inserts in range(3):
            if inserts:
                last = FOLLOWS[last][-1]
            cost, letters = inserts * INSERT_COST, INSERT * inserts
            ways = [(DELETE, last, DELETE_COST)]
            if not deleted:
                extra = TRUNCATED_COST * truncated
                ways += [(KEEP, initial, extra)] * (initial in FOLLOWS[last] and initial != "")
                ways += [(REROLE, FOLLOWS[last][-1], REROLE_COST + extra)]
            for letter, after, price in ways:
                found = (cost + price, letters + letter)
                best[first, after] = min(best.get((first, after), found), found)
    return [(before, letters, after, cost) for (before, after), (cost, letters) in best.items()]


MOVES = {
    (initial, deleted, truncated): _moves(initial, deleted, truncated)
    for initial in ("s", "u", "a", "") for deleted in (False, True) for truncated in (False, True)
}


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the first in ASCII order if several are.

    A turn is its role's initial, whether it must go, and whether it is cut off.
    """
    lists = EditLists()
    best = {"": (0, 0)}
    for initial, deleted, truncated in turns:
        reached: dict[str, tuple[int, int]] = {}
        for before, letters, after, price in MOVES[initial if initial in ("s", "u", "a") else "", deleted, truncated]:
            if before not in best:
                continue
            cost, node = best[before]
            cost += price
            if after in reached and reached[after][0] < cost:
                continue
            node = lists.extend(node, letters)
            if after not in reached or cost < reached[after][0] or lists.less(node, reached[after][1]):
                reached[after] = cost, node
        best = reached
        lists.next_step()
    ends = [(cost + INSERT_COST * CLOSING[last], lists.extend(node, INSERT * CLOSING[last])) for last, (cost, node) in best.items()]
    cost, node = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or other_cost == cost and lists.less(other, node):
            cost, node = other_cost, other
    return cost, lists.spell(node)


# One row for each edit, and for each conversation a last one with its figures.
PLAN_FIELDS = [
    ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("turn_key", pa.string()), ("fault", pa.string()),
    ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
    ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
]
PLAN_COLUMNS = ("place bigint, edit string, role string, turn_key string, fault string, gaps bigint, blank bigint, "
                "duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


@dataclass
class Conversation:
    """The turns of one conversation, in order and without their texts."""

    conv_id: object
    roles: list[str] = field(default_factory=list)
    faults: list[str | None] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    numbers: list[int] = field(default_factory=list)

    def plan(self) -> Iterator[tuple]:
        """A row for each edit, then the conversation's figures."""
        initials = [role[:1] for role in self.roles]
        cost, audit = cheapest_edits(
            [(i, fault in ("blank", "duplicate"), fault == "truncated") for i, fault in zip(initials, self.faults)]
        )
        row, last = 0, ""
        for place, edit in enumerate(audit):
            if edit == INSERT:
                last = FOLLOWS[last][-1]
                yield (self.conv_id, place, edit, ROLES[last], None, None, *[None] * len(FIGURES))
                continue
            role = self.roles[row]
            if edit != DELETE:
                last = initials[row] if edit == KEEP else FOLLOWS[last][-1]
                role = role if edit == KEEP else ROLES[last]
            yield (self.conv_id, place, edit, role, self.keys[row], self.faults[row], *[None] * len(FIGURES))
            row += 1
        numbers = self.numbers
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:]))
        counts = [self.faults.count(f) for f in ("blank", "duplicate", "truncated")]
        yield (self.conv_id, None, None, None, None, None, gaps, *counts, illegal, cost, audit)


def _plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plans of the conversations of a task, whose turns come one after another."""
    current: Conversation | None = None
    out: list[tuple] = []
    names = ["conv_id", *[name for name, _ in PLAN_FIELDS]]
    kind = None

    def packed() -> pa.RecordBatch:
        columns = list(zip(*out))
        types = [kind, *[t for _, t in PLAN_FIELDS]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        kind = batch.schema.field(0).type
        for conv_id, number, role, fault, key in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    out.extend(current.plan())
                current = Conversation(conv_id)
            current.roles.append(role)
            current.faults.append(fault)
            current.keys.append(key)
            if number is not None:
                current.numbers.append(number)
        if len(out) > 20_000:
            yield packed()
            out = []
    if current is not None:
        out.extend(current.plan())
    if out:
        yield packed()


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, with a key that equal role and text of a conversation share."""
    filled = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    name = F.concat_ws("\n", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), "role", "text")
    return filled.withColumn("turn_key", F.md5(name.cast("binary")))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The edits that make each conversation sound, written to the shared work folder.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are taken by ``turn``, null first, and at the same number
    by role and a hash of the text. A null role or text counts as one space.

    A turn's fault is the first that holds: ``blank`` (no character but white
    space), ``duplicate`` (role and text came earlier), ``truncated`` (the last
    character that isn't white space doesn't end a sentence). Blank and duplicate
    turns are deleted.

    Returns a row for each edit: ``conv_id``, ``place`` (from 0), ``edit`` (K, R,
    D or I), the ``role`` it leads to, ``turn_key`` and ``fault`` of its turn.
    One more row for each conversation, with a null ``place``, has its ``gaps``
    in the turn numbers, counts of each fault, ``illegal`` neighbours, ``cost``
    and the edits' letters as ``audit``. An empty table gives an empty result.

    A task holds one conversation's roles, faults and keys at a time.
    """
    blank = ~F.col("text").rlike(WORD_PATTERN)
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    short = _keyed(turns).select("conv_id", "turn", "role", "turn_key", blank.alias("blank"), ended.alias("ended"))
    earlier = Window.partitionBy("turn_key").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("ended"), "truncated")
    )
    ordered = (
        short.withColumn("copy", F.row_number().over(earlier))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "turn_key", "copy")
        .select("conv_id", F.col("turn").cast("long"), "role", fault.alias("fault"), "turn_key")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    planned = ordered.mapInArrow(_plan_batches, f"conv_id {kind}, {PLAN_COLUMNS}")
    return storage.write_table(planned, storage.new_run_dir(turns.sparkSession, "conversation_repairs"))


def repair_figures(plan: DataFrame) -> DataFrame:
    """One row per conversation of a plan: ``gaps``, counts of faults, ``illegal``, ``cost`` and ``audit``."""
    return plan.filter("place is null").select("conv_id", *FIGURES)


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id``, ``place``, ``role``, ``text`` and the ``edit`` that each turn had.

    ``plan`` is what :func:`plan_repairs` returned for ``turns``. Places of deleted turns stay free.
    """
    texts = _keyed(turns).groupBy("turn_key").agg(F.first("text").alias("text"))
    left = plan.filter("place is not null").filter(F.col("edit") != DELETE)
    kept = left.filter(F.col("edit") != INSERT).join(texts, "turn_key").select("conv_id", "place", "role", "text", "edit")
    added = left.filter(F.col("edit") == INSERT).select("conv_id", "place", "role", F.lit("").alias("text"), "edit")
    return kept.unionByName(added)


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each conversation of a task, whose turns come one after another."""
    open_id, digest, kind = None, None, None

    def packed(done: list[tuple]) -> pa.RecordBatch:
        ids, hashes = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes)], ["conv_id", "repaired_sha256"])

    for batch in batches:
        kind, done = batch.schema.field(0).type, []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is not None and open_id == conv_id:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((open_id, digest.hexdigest()))
                open_id, digest = conv_id, hashlib.sha256()
            digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
        if done:
            yield packed(done)
    if digest is not None:
        yield packed([(open_id, digest.hexdigest())])


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Figures of each conversation's repair, and a hash of the repaired text.

    ``conversations`` lists the ``conv_id`` to report on; those without a turn in
    ``turns`` have zeros, no edits and the hash of nothing. The hash is SHA-256
    over ``role:text`` of the repaired turns, one to a line. Texts are hashed as
    they come by, so a long conversation takes no more memory than a short one.
    """
    plan = plan_repairs(turns)
    hashed = (
        repaired_turns(turns, plan)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .select("conv_id", "role", "text")
        .mapInArrow(_hash_batches, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    )
    asked = conversations.select("conv_id").distinct()
    figures, hashed = repair_figures(plan).alias("figures"), hashed.alias("hashed")
    joined = asked.join(figures, asked["conv_id"].eqNullSafe(F.col("figures.conv_id")), "left").join(
        hashed, asked["conv_id"].eqNullSafe(F.col("hashed.conv_id")), "left"
    )
    counts = [F.coalesce(f"figures.{c}", F.lit(0)).cast("long").alias(c) for c in FIGURES[:-1]]
    nothing = hashlib.sha256().hexdigest()
    return joined.select(
        asked["conv_id"], *counts, F.coalesce("figures.audit", F.lit("")).alias("audit"),
        F.coalesce("hashed.repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
    )
