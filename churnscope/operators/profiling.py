"""Profiling and data-quality checks of a raw event table.

Every profile is one scan: all columns are measured by one ``agg`` whose
result is a single row, then unpivoted to one row per column. Repeated
rows count; nothing is de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from churnscope.config import DEFAULT_SPAN, MS_PER_HOUR, PAGE_PLAY, LogSpan
from churnscope.operators.cleaning import count_copies


def _unpivot_struct(values: dict[str, Column]) -> Column:
    """Array of per-column structs, exploded into rows by the caller."""
    return F.array(*[F.struct(F.lit(name).alias("column_name"), v) for name, v in values.items()])


def column_profile(ev: DataFrame) -> DataFrame:
    """Name, 1-based position, SQL type, non-null count and row count of each column."""
    counts = ev.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in ev.columns])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("non_null"))
        for i, f in enumerate(ev.schema.fields)
    ])
    return counts.select(F.explode(entries).alias("e"), "_rows").select(
        "e.column_name", "e.position", "e.data_type", "e.non_null", F.col("_rows").alias("rows")
    )


def null_counts(ev: DataFrame) -> DataFrame:
    """Nulls (NaN counts for floating columns), exact empty strings, and their sum."""
    aggs = []
    for f in ev.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        empty = (c == F.lit("")) if isinstance(f.dataType, StringType) else F.lit(False)
        aggs += [F.count(F.when(missing, 1)).alias(f"{f.name}__n"), F.count(F.when(empty, 1)).alias(f"{f.name}__e")]
    row = ev.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"{f.name}__n").alias("nulls"),
                 F.col(f"{f.name}__e").alias("empty_strings"))
        for f in ev.schema.fields
    ])
    return row.select(F.explode(entries).alias("e")).select(
        "e.column_name", "e.nulls", "e.empty_strings", (F.col("e.nulls") + F.col("e.empty_strings")).alias("missing")
    )


NUMERIC_COLUMNS = ["session_id", "item_in_session", "ts", "status", "registration", "length"]


def summary_stats(ev: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric columns."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = ev.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns
    ])
    return row.select(F.explode(entries).alias("e")).select("e.*")


CATEGORICAL_COLUMNS = ["auth", "level", "page", "method", "status", "gender"]


def value_counts(ev: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Occurrences of each value (null included) of each column, with its share of rows.

    One explode to (column, value) pairs and one grouped count: a single
    shuffle for all columns, with partial counts combined map-side.
    """
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    counted = ev.select(F.explode(entries).alias("e")).groupBy("e.column_name", "e.value").agg(
        F.count(F.lit(1)).alias("n")
    )
    rows = ev.agg(F.count(F.lit(1)).alias("_rows"))
    # One-row total joined on a constant key; broadcast is safe at one row.
    return counted.withColumn("_k", F.lit(1)).join(F.broadcast(rows.withColumn("_k", F.lit(1))), "_k").select(
        "column_name", "value", "n", (F.col("n") / F.col("_rows")).alias("share")
    )


def distinct_counts(ev: DataFrame, scope: str) -> DataFrame:
    """Rows, users, sessions, artists, songs and plays of one table, as one row."""
    return ev.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id"))).alias("users"),
        F.count_distinct(F.col("user_id"), F.col("session_id")).alias("sessions"),
        F.count_distinct("artist").alias("artists"),
        F.count_distinct("song").alias("songs"),
        F.count(F.when(F.col("page") == PAGE_PLAY, 1)).alias("plays"),
    ).select(F.lit(scope).alias("scope"), "*")


def cleaning_impact(ev: DataFrame, columns: tuple[str, ...] = ("auth", "page")) -> DataFrame:
    """Rows per value before and after dropping rows without a signed-in user."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    kept = F.col("first_name").isNotNull().cast("int")
    per_value = ev.select(F.explode(entries).alias("e"), kept.alias("kept")).groupBy("e.column_name", "e.value").agg(
        F.count(F.lit(1)).alias("before"), F.sum("kept").cast("bigint").alias("after")
    )
    return per_value.select(
        "column_name", "value", "before", "after", (F.col("before") - F.col("after")).alias("dropped"),
        (F.col("after") == 0).alias("vanishes"),
    )


QUALITY_RULES = [
    "guest_with_profile", "signed_in_without_profile", "play_without_song", "song_outside_play",
    "ts_outside_span", "late_arrival", "repeated_copy", "unknown_level", "registered_after_event",
]


def event_log_quality_checks(ev: DataFrame, span: LogSpan = DEFAULT_SPAN,
                             late_after_ms: int = MS_PER_HOUR) -> DataFrame:
    """Rows breaking each data rule; all nine rules always present.

    Row-level rules are counted in one scan. For repeated copies, only rows whose
    hash occurs more than once are moved and compared in all event fields.
    """
    song_cols = [F.col("artist"), F.col("song"), F.col("length")]
    any_null = song_cols[0].isNull() | song_cols[1].isNull() | song_cols[2].isNull()
    any_set = song_cols[0].isNotNull() | song_cols[1].isNotNull() | song_cols[2].isNotNull()
    play = F.col("page") == PAGE_PLAY
    lateness_us = F.unix_micros("received_at") - F.col("ts") * 1000
    rules = {
        "guest_with_profile": (F.col("user_id") == "") & F.col("first_name").isNotNull(),
        "signed_in_without_profile": (F.col("user_id") != "") & F.col("first_name").isNull(),
        "play_without_song": play & any_null,
        "song_outside_play": ~play & any_set,
        "ts_outside_span": (F.col("ts") < span.start_ms) | (F.col("ts") >= span.end_ms),
        "late_arrival": lateness_us > late_after_ms * 1000,
        "unknown_level": ~F.coalesce(F.col("level").isin("free", "paid"), F.lit(False)),
        "registered_after_event": F.col("registration") > F.col("ts"),
    }
    row_checks = ev.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules.items()])
    copies = count_copies(ev).withColumnRenamed("copies", "repeated_copy")
    both = row_checks.withColumn("_k", F.lit(1)).join(copies.withColumn("_k", F.lit(1)), "_k")
    entries = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
                        for r in QUALITY_RULES])
    return both.select(F.explode(entries).alias("e")).select("e.rule", "e.violations")
