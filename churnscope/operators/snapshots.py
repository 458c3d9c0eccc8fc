"""First and last event per user, as profile snapshots.

Both are one ``min_by`` / ``max_by`` aggregate per user with a total order
as the key, so the pick never depends on file order or partitioning, and
duplicates of an event cannot change it (no de-duplication shuffle needed).
These aggregates hold text, for which Spark sorts their input. So only events at
a user's first or last ``ts``, and a few others, reach them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators.candidates import with_candidates

SNAPSHOT_COLUMNS = ["ts", "session_id", "page", "level", "gender", "location", "user_agent", "registration"]


def first_order() -> Column:
    """Earliest by ts, then smaller page, item_in_session, session_id, earlier received_at."""
    return F.struct("ts", "page", "item_in_session", "session_id", F.unix_micros("received_at"))


def last_order() -> Column:
    """Latest by ts, then larger page, item_in_session, session_id; earlier received_at wins."""
    return F.struct("ts", "page", "item_in_session", "session_id", -F.unix_micros("received_at"))


def with_ends(ev: DataFrame) -> DataFrame:
    """Add ``at_end``: true for all events at their user's first or last ``ts``, and for a few others."""
    ends = ev.groupBy("user_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    moment = F.xxhash64("user_id", "ts")
    marked = with_candidates(ev, moment, ends.select("user_id", F.explode(F.array("first", "last")).alias("ts")), moment, "at_end")
    return marked.withColumn("at_end", F.col("at_end") | F.col("ts").isNull())


def _snapshot(ev: DataFrame, pick, order: Column) -> DataFrame:
    row = F.struct(*SNAPSHOT_COLUMNS)
    return with_ends(ev).filter("at_end").groupBy("user_id").agg(pick(row, order).alias("r")).select("user_id", *[F.col(f"r.{c}").alias(c) for c in SNAPSHOT_COLUMNS])


def first_event_per_user(ev: DataFrame) -> DataFrame:
    return _snapshot(ev, F.min_by, first_order())


def last_event_per_user(ev: DataFrame) -> DataFrame:
    return _snapshot(ev, F.max_by, last_order())


def first_and_last_aggregates() -> list[Column]:
    """Aggregates giving ``first`` and ``last`` snapshot structs inside ``groupBy(user_id)``."""
    row = F.struct(*SNAPSHOT_COLUMNS)
    return [F.min_by(row, first_order()).alias("first"), F.max_by(row, last_order()).alias("last")]
