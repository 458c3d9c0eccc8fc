"""How users move through the service: sessions, plan periods, retention and survival.

One account may hold a large part of the log. So events are first reduced
within short stretches of each user's time, and only those few rows per
stretch are put in order per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import MS_PER_DAY, MS_PER_HOUR, PAGE_CANCEL, PAGE_PLAY
from churnscope.functions.calendar import utc_date, week_start
from churnscope.operators.candidates import with_candidates
from churnscope.operators.cleaning import collapse_copies

SESSION_GAP_MS = 1_800_000


def gap_sessions(clean: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions split where a user pauses for more than ``gap_ms``, compared with the logged session ids.

    Events of one stretch of ``gap_ms`` always share a session, so only the
    stretches' first and last times are needed to find the pauses.
    """
    parts = clean.groupBy("user_id", F.floor(F.col("ts") / gap_ms).alias("stretch"), "session_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events")
    )
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    stretches = (
        parts.groupBy("user_id", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("previous", F.lag("last").over(in_order))
    )
    starts = F.when(F.col("previous").isNull() | (F.col("first") - F.col("previous") > gap_ms), F.col("first"))
    started = stretches.select("user_id", "stretch", F.last(starts, ignorenulls=True).over(in_order).alias("start_ts"))
    shared = (
        parts.join(started, ["user_id", "stretch"])
        .groupBy("user_id", "start_ts", "session_id")
        .agg(F.max("last").alias("last"), F.sum("events").alias("events"))
        .withColumn("logged_events", F.sum("events").over(Window.partitionBy("user_id", "session_id")))
    )
    return shared.groupBy("user_id", "start_ts").agg(
        F.max("last").alias("end_ts"),
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("logged_sessions"),
        ((F.count(F.lit(1)) == 1) & F.every(F.col("events") == F.col("logged_events"))).alias("matches_logged"),
    )


def _numbered_runs(rows: DataFrame, value: str, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the number, from 1, of the run of equal ``value`` that a row lies in."""
    in_order = Window.partitionBy(*keys).orderBy(*order)
    changed = (~F.lag(value).over(in_order).eqNullSafe(F.col(value))).cast("int")
    # The sum covers rows that tie in the order, which all have one value.
    return rows.withColumn("_changed", changed).withColumn(name, F.sum("_changed").over(in_order)).drop("_changed")


def subscription_periods(clean: DataFrame) -> DataFrame:
    """Each user's plan history: one row per run of events on the same level.

    Events are ordered by ts, item in session and level. Runs are found
    within each hour first, and then joined across hours.
    """
    events = clean.select(
        "user_id", F.floor(F.col("ts") / MS_PER_HOUR).alias("hour"), "ts", "item_in_session", "level",
        (F.col("page") == PAGE_PLAY).cast("bigint").alias("plays"),
    )
    runs = (
        _numbered_runs(events, "level", ["user_id", "hour"], ["ts", "item_in_session", "level"], "run")
        .groupBy("user_id", "hour", "run", "level")
        .agg(F.min("ts").alias("start_ts"), F.count(F.lit(1)).alias("events"), F.sum("plays").alias("plays"))
    )
    periods = (
        _numbered_runs(runs, "level", ["user_id"], ["hour", "run"], "period")
        .groupBy("user_id", "period", "level")
        .agg(F.min("start_ts").alias("start_ts"), F.sum("events").alias("events"), F.sum("plays").alias("plays"))
    )
    following = F.lead("start_ts").over(Window.partitionBy("user_id").orderBy("period"))
    return periods.select(
        "user_id", F.col("period").cast("int").alias("period"), "level", "start_ts", following.alias("end_ts"),
        "events", "plays",
    )


def signup_retention(signed: DataFrame) -> DataFrame:
    """Users of each sign-up week who are active, and paying, in each week from then on.

    Copies of events change nothing here, so they may stay in ``signed``. A
    user's last event of a week tells whether one came after registration.
    """
    weeks = signed.groupBy("user_id", week_start(utc_date(F.col("ts"))).alias("week")).agg(
        F.max("ts").alias("last_ts"),
        F.max(F.when(F.col("level") == "paid", F.col("ts"))).alias("last_paid_ts"),
        F.min("registration").alias("registration"),
    )
    weeks = (
        weeks.withColumn("registration", F.min("registration").over(Window.partitionBy("user_id")))
        .filter("registration is not null")
        .withColumn("signup_week", week_start(utc_date(F.col("registration"))))
    )
    signups = weeks.groupBy("signup_week").agg(F.count_distinct("user_id").alias("signup_users"))
    week_number = (F.datediff("week", "signup_week") / 7).cast("int").alias("week_number")
    active = weeks.filter("last_ts >= registration").groupBy("signup_week", week_number).agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("last_paid_ts") >= F.col("registration")).alias("paid_users"),
    )
    return active.join(signups, "signup_week").select(
        "signup_week", "week_number", "signup_users", "active_users", "paid_users",
        (F.col("active_users") / F.col("signup_users")).alias("retention"),
    )


def survival_curve(signed: DataFrame) -> DataFrame:
    """Churn risk and share of surviving customers by days since registration (Nelson-Aalen estimate).

    Users count from their first event's day on. Those who have not cancelled
    count up to their last event's day. Copies of events change nothing here.
    """
    registered = signed.groupBy("user_id").agg(F.min("registration").alias("registered")).filter("registered is not null")
    day = F.floor((F.col("ts") - F.col("registered")) / MS_PER_DAY)
    users = (
        signed.select("user_id", "ts", "page")
        .join(registered, "user_id")
        .filter("ts >= registered")
        .groupBy("user_id")
        .agg(
            F.min(day).alias("entry"),
            F.max(day).alias("last"),
            F.min(F.when(F.col("page") == PAGE_CANCEL, day)).alias("cancelled"),
        )
    )
    steps = F.array(
        F.struct(F.col("entry").alias("day"), F.lit(1).alias("entered"), F.lit(0).alias("left"), F.lit(0).alias("churned")),
        F.struct(
            F.coalesce("cancelled", "last").alias("day"), F.lit(0).alias("entered"), F.lit(1).alias("left"),
            F.col("cancelled").isNotNull().cast("int").alias("churned"),
        ),
    )
    days = users.select(F.inline(steps)).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("entered", "left", "churned")]
    )
    # From here on there is one row per day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum("entered").over(so_far) - F.sum("left").over(so_far) + F.col("left")
    hazard = F.sum(F.col("churned") / F.col("at_risk")).over(so_far)
    return (
        days.withColumn("at_risk", at_risk)
        .filter("churned > 0")
        .select("day", "at_risk", "churned", hazard.alias("cumulative_hazard"))
        .withColumn("survival", F.exp(-F.col("cumulative_hazard")))
    )


def arrival_volumes(log: DataFrame) -> DataFrame:
    """Rows that arrived on each UTC date, beside the median of earlier dates with the same weekday."""
    arrived = log.groupBy(utc_date(F.unix_millis("received_at")).alias("day")).agg(F.count(F.lit(1)).alias("arrived"))
    # From here on there is one row per day.
    span = arrived.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(arrived, "day", "left")
    earlier = Window.partitionBy("weekday_number").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    count = F.size("earlier")
    middle = [F.get("earlier", F.floor(place / 2).cast("int")) for place in (count - 1, count)]
    return (
        days.select("day", F.coalesce("arrived", F.lit(0)).cast("bigint").alias("arrived"))
        .withColumns({"weekday": F.date_format("day", "EEE"), "weekday_number": F.weekday("day") + 1})
        .withColumn("earlier", F.array_sort(F.collect_list("arrived").over(earlier)))
        .withColumn("typical_rows", F.when(count > 0, (middle[0] + middle[1]) / 2))
        .withColumn("ratio", F.when(F.col("typical_rows") > 0, F.col("arrived") / F.col("typical_rows")))
        .drop("earlier")
    )


def pre_churn_activity(signed: DataFrame, days: int = 28) -> DataFrame:
    """Activity on each of the last ``days`` days before users cancel, beside users who stay.

    A leaver's days count back from their first cancellation, those of others from
    the end of the log. ``users`` had been seen by then. ``plays``, ``thumbs_down``,
    ``adverts`` and ``help`` are events of that day per such user, active or not.
    Copies of events in ``signed`` are removed only where events are counted.
    """
    pages = {"plays": PAGE_PLAY, "thumbs_down": "Thumbs Down", "adverts": "Roll Advert", "help": "Help"}
    cancelled = F.min(F.when(F.col("page") == PAGE_CANCEL, F.col("ts")))
    log_end = F.lit(signed.agg(F.max("ts")).first()[0]).cast("bigint")
    ends = signed.groupBy("user_id").agg(F.min("ts").alias("first_ts"), cancelled.alias("cancelled")).select(
        "user_id", "first_ts", F.col("cancelled").isNotNull().cast("int").alias("churn"),
        F.coalesce("cancelled", log_end).alias("end_ts"))
    known = F.least(F.floor((F.col("end_ts") - F.col("first_ts")) / MS_PER_DAY), F.lit(days - 1)).cast("int")
    users = ends.select("churn", F.explode(F.sequence(F.lit(0), known)).alias("days_before")).groupBy("churn", "days_before").agg(
        F.count(F.lit(1)).alias("users"))
    # Events are counted per user and day first, so that the join moves one small row for each. Days of users who
    # stay end with the log. Those of leavers are not known before the join, so their events keep their own time.
    user = F.xxhash64("user_id")
    leavers = signed.filter(F.col("page") == PAGE_CANCEL).select("user_id")
    marked = with_candidates(collapse_copies(signed), user, leavers, user, "_leaver")
    day_end = log_end - F.floor((log_end - F.col("ts")) / MS_PER_DAY) * MS_PER_DAY
    moment = F.when(F.col("_leaver"), F.col("ts")).otherwise(day_end).alias("ts")
    before = F.floor((F.col("end_ts") - F.col("ts")) / MS_PER_DAY).cast("int")
    counts = marked.groupBy("user_id", moment).agg(*[F.count_if(F.col("page") == page).alias(name) for name, page in pages.items()])
    daily = (
        counts.join(ends, "user_id").filter("ts <= end_ts").withColumn("days_before", before).filter(F.col("days_before") < days)
        .groupBy("churn", "days_before", "user_id").agg(*[F.sum(name).alias(name) for name in pages])
        .groupBy("churn", "days_before").agg(F.count(F.lit(1)).alias("active_users"), *[F.sum(name).alias(name) for name in pages])
    )
    return users.join(daily, ["churn", "days_before"], "left").select(
        "churn", "days_before", "users", F.coalesce("active_users", F.lit(0)).alias("active_users"),
        *[(F.coalesce(name, F.lit(0)) / F.col("users")).alias(name) for name in pages])
