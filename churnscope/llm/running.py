"""Running totals over groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one range of a group's order holds on average.
ROWS_PER_RANGE = 5_000


def hash_range(key: Column, rows: Column) -> Column:
    """Number of the range that a 64-bit hash ``key`` falls in, for a group of ``rows`` rows.

    Ranges split the hash's upper 32 bits evenly, so their order is the order
    of ``key >>> 32`` and each holds about ``ROWS_PER_RANGE`` rows.
    """
    ranges = F.floor(rows / ROWS_PER_RANGE).cast("long") + 1
    return F.shiftright(F.shiftrightunsigned(key, 32) * ranges, 32)


def totals_before(rows: DataFrame, group: str, ranges: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier in the row's group.

    ``ranges`` numbers consecutive ranges of the order inside each group.
    Their sums are added up first, one small row per range; then only the rows
    of one range meet in a task. Neither ``group`` nor ``ranges`` may be null.
    """
    earlier = Window.partitionBy(group).orderBy(ranges).rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        rows.groupBy(group, ranges)
        .agg(F.sum(value).alias("_sum"))
        .select(group, ranges, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    )
    inside = Window.partitionBy(group, ranges).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(bases, [group, ranges])
        .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_base")
    )
