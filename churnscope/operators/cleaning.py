"""The clean log: signed-in events, each held once.

A row without a first name has no signed-in user (a guest or a logged-out
visit) and is dropped. Rows equal in all 18 event fields are copies of one
event, re-sent or stored twice; they collapse to one row that keeps the
earliest ``received_at``.

Scale: copies are a small share of rows, so only rows whose hash occurs more
than once are moved to be compared; the rest stay where they are. Both steps
are dealt by all 18 fields, so even an account holding a third of the rows
spreads evenly over the reducers.
Every per-user report afterwards groups by ``user_id`` with partial
aggregation, so a hot user never arrives whole at one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import EVENT_COLUMNS, EVENT_FIELDS
from churnscope.operators.candidates import with_candidates


def signed_in(ev: DataFrame) -> DataFrame:
    """Rows with a signed-in user: a non-null first name."""
    return ev.filter(F.col("first_name").isNotNull())


def collapse_copies(ev: DataFrame) -> DataFrame:
    """One row per distinct event (nulls equal), with the earliest ``received_at``."""
    copies, once = _maybe_copied(ev)
    first = copies.groupBy(*EVENT_FIELDS).agg(F.min("received_at").alias("received_at"))
    return once.select(*EVENT_COLUMNS).unionByName(first.select(*EVENT_COLUMNS))


def count_copies(ev: DataFrame) -> DataFrame:
    """One row with ``copies``: how many rows repeat an event that another row holds."""
    copies, _ = _maybe_copied(ev)
    return copies.groupBy(*EVENT_FIELDS).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("copies"))


def _maybe_copied(ev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows that have copies and a few others, dealt by event; and the remaining rows, where they are.

    Hashes are counted after their exchange: hardly any repeat, so counting
    before it as well would be a full pass for almost no reduction. ``length + 0.0``
    turns -0.0 into 0.0, as grouping treats them as equal.
    """
    ev = ev.withColumn("length", F.col("length") + F.lit(0.0))
    event = F.xxhash64(*EVENT_FIELDS)
    repeated = ev.select(event.alias("_event")).repartition("_event").groupBy("_event").count().filter("count > 1")
    marked = with_candidates(ev, event, repeated, F.col("_event"), "_copied")
    return marked.filter("_copied").drop("_copied").repartition(*EVENT_FIELDS), marked.filter("not _copied").drop("_copied")


def clean_log(ev: DataFrame) -> DataFrame:
    """Signed-in events of the log, once each; the base of every later step."""
    return collapse_copies(signed_in(ev))
