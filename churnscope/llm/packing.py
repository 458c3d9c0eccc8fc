"""Pack tokenised documents into fixed-length sequences with minimum bin slack.

A document longer than a sequence is cut into full-length pieces, of which the
first may be shorter. How pieces fill sequences depends on their lengths only.
So Spark counts the pieces of each length, a plan is made for that short table,
and each piece finds its place in the plan by its number among those of its
length. The plan has at most a few thousand rows, whatever the corpus size.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope import storage
from churnscope.llm.running import hash_range, totals_before
from churnscope.llm.text import filled

SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

# Unicode white space, as the tokenizer's split pattern has it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A tokenizer with a byte-level split pattern never joins a character with white space after it.
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACE_BEFORE_SPACE = re.compile(f"[{SPACE}] ")
# Chunks whose ids a Python process remembers. Longer ones, as in text without
# spaces, seldom occur again, so the memory is bounded to about 300 MB.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 32


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class ChunkIds(dict):
    """Ids of text chunks as little-endian 32-bit numbers, each chunk encoded once."""

    def __init__(self, tokenizer: Tokenizer, prefix: str = ""):
        self.split, self.model, self.prefix = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model, prefix
        self.marks = {mark: pack("<I", tokenizer.token_to_id(mark)) for mark in ",."}

    def __missing__(self, chunk: str) -> bytes:
        if chunk[-1:] in self.marks and chunk[-2:-1].isalpha():
            # A letter and a mark after it are never in one token.
            return self[chunk[:-1]] + self.marks[chunk[-1]]
        if len(self) >= REMEMBERED:
            self.clear()
        if chunk.isalpha() and chunk.isascii():
            # One word. The tokenizer's byte-level alphabet writes a blank as the letter below.
            pieces = ["\u0120" + chunk if self.prefix else chunk]
        else:
            pieces = [piece for piece, _ in self.split(self.prefix + chunk)]
        ids = [t.id for piece in pieces for t in self.model.tokenize(piece)]
        packed = pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = packed
        return packed


class Encoder:
    """Encodes texts to the ids that ``tokenizer.encode(text, add_special_tokens=False)`` gives.

    Most words of a corpus occur again and again, so looking up chunks of text
    costs a fraction of encoding whole texts. Texts that hold one of the
    tokenizer's added tokens are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunks = ChunkIds(self.tokenizer)
        self.after_space = ChunkIds(self.tokenizer, " ")

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        if any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if SPACE_BEFORE_SPACE.search(text):
            return b"".join(map(self.chunks.__getitem__, CHUNKS.findall(text)))
        first, *others = text.split(" ")
        return (self.chunks[first] if first else b"") + b"".join(map(self.after_space.__getitem__, others))


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> Encoder:
    """The Python process's encoder, whose remembered chunks serve all its tasks."""
    return Encoder(tokenizer_json)


def tokenised_pieces(
    documents: DataFrame,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    sequence_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """The documents' tokens, cut into pieces of at most ``sequence_tokens``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` and, if asked for, ``ids``. Each
    document ends with ``end_id``, so an empty or null text is one token long.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], "<u4").tobytes()
    full = 4 * sequence_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_json)
        for batch in batches:
            documents, pieces, ids = [], [], []
            for row, text in enumerate(batch.column(1)):
                packed = encoder.encode(text.as_py()) + end
                stops = range(len(packed) % full or full, len(packed) + 1, full)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - full) if piece else 0
                    part = packed[start:stop]
                    documents.append(row)
                    pieces.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<u4").astype(np.int32))
            numbers = np.array(pieces, np.int64).reshape(-1, 4)
            columns = [batch.column(0).take(pa.array(documents, pa.int64())), pa.array(numbers[:, 0].astype(np.int32))]
            columns += [pa.array(numbers[:, i]) for i in (1, 2, 3)]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return documents.select("doc_id", filled("text").alias("text")).mapInArrow(
        run, schema + ", ids array<int>" * with_ids
    )


@dataclass(frozen=True)
class Filling:
    """``repeats`` sequences that hold the same lengths: pairs of a length and how often it occurs."""

    lengths: tuple[tuple[int, int], ...]
    repeats: int


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum up to ``room``.

    Bit ``s`` of ``reached`` tells whether some lengths add up to ``s``. Long
    ones come first, so that short ones are left for later sequences.
    """
    reached, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << (length * times) & mask
            left, times = left - times, times * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def plan_fillings(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fill sequences one after another until no length is left.

    Each takes the longest piece left and the combination of others that
    leaves the least slack. While the same pieces are there again, the next
    sequences are filled in the same way, which is one row of the plan.
    """
    counts, plan = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        others = counts | {longest: counts[longest] - 1}
        chosen = fullest({k: v for k, v in others.items() if v}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(counts[length] // times for length, times in chosen.items())
        plan.append(Filling(tuple(sorted(chosen.items(), reverse=True)), repeats))
        for length, times in chosen.items():
            counts[length] -= times * repeats
            if not counts[length]:
                del counts[length]
    return plan


def places(plan: list[Filling]) -> dict[int, np.ndarray]:
    """For each length, rows (first piece number, times per sequence, first sequence, offset), by piece number."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for filling in plan:
        offset = 0
        for length, times in filling.lengths:
            rows.setdefault(length, []).append((used.get(length, 0), times, sequence, offset))
            used[length] = used.get(length, 0) + times * filling.repeats
            offset += length * times
        sequence += filling.repeats
    return {length: np.array(x, np.int64) for length, x in rows.items()}


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``sequence_tokens``.

    Other columns are kept. Sequences are gapless from offset 0. ``pieces`` is
    read several times and should be a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.selectExpr("*", "0L as sequence_id", "0L as offset")
    by_length = places(plan_fillings(counts, sequence_tokens))
    sizes = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])
    keyed = pieces.withColumn("_key", F.xxhash64("doc_id", "piece", "ids_crc32"))
    keyed = keyed.withColumns({"_range": hash_range(F.col("_key"), sizes[F.col("length")]), "_one": F.lit(1)})
    numbered = totals_before(
        keyed.withColumn("_upper", F.shiftrightunsigned("_key", 32)),
        "length", "_range", ["_upper", "_key"], "_one", "_number",
    ).select(*pieces.columns, "_number")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            numbers = batch.column("_number").to_numpy()
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows = lengths == length
                plan = by_length[length]
                first, times, start, place = plan[np.searchsorted(plan[:, 0], numbers[rows], side="right") - 1].T
                filled_before, slot = np.divmod(numbers[rows] - first, times)
                sequence[rows], offset[rows] = start + filled_before, place + slot * length
            columns = batch.columns[:-1] + [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1] + ["sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(run, f"{kinds}, sequence_id bigint, offset bigint")


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    sequence_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise the documents and place every piece in a sequence.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Columns: those of :func:`tokenised_pieces`, ``sequence_id`` and
    ``offset``. Null and empty texts are one token long and packed like any
    other; repeated rows are packed each; an empty table gives an empty
    result.
    """
    pieces = tokenised_pieces(documents, tokenizer, end_id, sequence_tokens, with_ids)
    folder = storage.new_run_dir(documents.sparkSession, "token_pieces")
    return pack_pieces(storage.write_table(pieces, folder), sequence_tokens)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces' ``ids``, joined to one row per sequence: ``sequence_id``, ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
