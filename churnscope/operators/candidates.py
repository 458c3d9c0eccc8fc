"""Find the few rows that a step needs without an exchange of all rows.

A filter of bounded size tells which rows may have one of the wanted keys. It
never misses such a row, but lets some others pass, so the step that follows
has to be exact. The fuller the filter, the more others pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the filter. As a broadcast table it has at most one row for 64 of them.
FILTER_BITS = 2**25


def with_candidates(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column, name: str) -> DataFrame:
    """Add ``name``: true for every row whose ``key`` is a ``wanted_key`` of ``wanted``, and for a few others.

    Keys are 64-bit hashes. A null key is no candidate.
    """
    def place(hashed: Column) -> tuple[Column, Column]:
        at = F.pmod(hashed, F.lit(FILTER_BITS))
        return F.shiftright(at, 6), (at % 64).cast("int")

    word, bit = place(wanted_key)
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    words = wanted.groupBy(word.alias("_word")).agg(bits.alias("_bits"))
    word, bit = place(key)
    found = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left").select(*rows.columns, found.alias(name))
