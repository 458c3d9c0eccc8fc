"""Session and daily activity summaries.

A session is ``(user_id, session_id)``: the same session id under two users
is two sessions. Both summaries are single grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import PAGE_PLAY, SECONDS_PER_HOUR
from churnscope.functions.calendar import utc_date


def session_summary(clean: DataFrame) -> DataFrame:
    """Start, end, duration, events, plays, hours, distinct pages and start level per session."""
    play = F.col("page") == PAGE_PLAY
    return clean.groupBy("user_id", "session_id").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(play, 1)).alias("plays"),
        F.coalesce(F.sum(F.when(play & F.col("length").isNotNull(), F.col("length") / SECONDS_PER_HOUR)),
                   F.lit(0.0)).alias("hours"),
        F.count_distinct("page").alias("distinct_pages"),
        # Level of the first row: smallest ts, then item_in_session, then 'free' before 'paid'.
        F.min_by("level", F.struct("ts", "item_in_session", "level")).alias("start_level"),
    ).select(
        "user_id", "session_id", "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"),
        "events", "plays", "hours", "distinct_pages", "start_level",
    )


def daily_active_users(clean: DataFrame) -> DataFrame:
    """Active users, paying users, plays, events and new users per UTC day.

    Distinct users per day come from one pre-aggregation to (day, user), so
    the shuffle carries one row per active user and day.
    """
    per_user_day = clean.groupBy(utc_date(F.col("ts")).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == PAGE_PLAY, 1)).alias("plays"),
        F.max((F.col("level") == "paid").cast("int")).alias("paid"),
    )
    first_day = clean.groupBy("user_id").agg(utc_date(F.min("ts")).alias("day"))
    new_users = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new_users"))
    daily = per_user_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count(F.when(F.col("paid") == 1, 1)).alias("paid_users"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum("events").cast("bigint").alias("events"),
    )
    return daily.join(new_users, "day", "left").select(
        "day", "active_users", "paid_users", "plays", "events",
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
    )


def approx_daily_listeners(clean: DataFrame, signed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct listeners per day and overall from mergeable HLL sketches.

    One sketch per day is built from signed-in plays; the whole-log figure
    unions the daily sketches instead of rescanning events. Small counts
    stay exact (the sketch keeps exact coupons until it fills). Plays are
    exact counts over the clean log.
    """
    listens = signed.filter(F.col("page") == PAGE_PLAY).select(utc_date(F.col("ts")).alias("day"), "user_id")
    # The sketch ignores empty strings, so every id is prefixed to keep '' a listener like any other.
    key = F.concat(F.lit("u:"), F.col("user_id"))
    daily_sketch = listens.groupBy("day").agg(F.hll_sketch_agg(key, lg_config_k).alias("sketch"))
    daily_plays = clean.filter(F.col("page") == PAGE_PLAY).groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    per_day = daily_sketch.join(daily_plays, "day", "full")
    overall = per_day.agg(
        F.hll_union_agg("sketch").alias("sketch"), F.sum("plays").alias("plays")
    ).select(F.lit(None).cast("date").alias("day"), "sketch", "plays")
    both = per_day.select("day", "sketch", "plays").unionByName(overall)
    return both.select(
        "day",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("listeners_approx"),
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
    )
