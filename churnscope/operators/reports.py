"""Exploration reports: how churned and downgraded users differ from the rest.

Each report is the table behind one chart of the analysis. Event-grain
reports count clean events; user-grain reports count users once from a
per-user snapshot. Reports that split events by a user's label first reduce
events to per-(user, value) counts and only then join the per-user labels,
so the join moves one small row per user and value instead of every event,
and a hot account adds no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import MS_PER_DAY, PAGE_CANCEL, PAGE_PLAY, PLAN_CHANGE_PAGES, SECONDS_PER_HOUR
from churnscope.functions import calendar, devices, locations
from churnscope.operators.box import box_summary
from churnscope.operators.features import listening_hours_expr, tenure_days_expr
from churnscope.operators.labels import finish_labels, label_aggregates, labels_per_user
from churnscope.operators.snapshots import first_and_last_aggregates, with_ends
from churnscope.operators.songs import with_share

TARGETS = ("churn", "downgrade")


def _dimension_entries(dims: list[str]) -> Column:
    """Array of (dimension, value, sort_key) structs for one event."""
    day = calendar.utc_date(F.col("ts"))
    hour = calendar.utc_hour(F.col("ts"))
    platform = devices.platform_text(F.col("user_agent"))
    exprs = {
        "month": (calendar.year_month(day), F.lit(None).cast("int")),
        "date": (calendar.iso_date(day), F.lit(None).cast("int")),
        "weekday": (calendar.weekday_name(day), calendar.weekday_monday1(day)),
        "hour": (hour.cast("string"), hour),
        "os_family": (devices.os_family_by_rules(platform), F.lit(None).cast("int")),
        "os_version": (devices.os_by_rules(platform), F.lit(None).cast("int")),
        "state": (locations.state_last_part(F.col("location")), F.lit(None).cast("int")),
        "page": (F.col("page"), F.lit(None).cast("int")),
    }
    return F.array(*[
        F.struct(F.lit(d).alias("dimension"), exprs[d][0].alias("value"), exprs[d][1].alias("sort_key"))
        for d in dims
    ])


ACTIVITY_DIMENSIONS = ["month", "date", "weekday", "hour", "os_family", "os_version", "state", "page"]
LABEL_DIMENSIONS = ["month", "hour", "weekday", "state", "page"]


def activity_by_dimension(clean: DataFrame) -> DataFrame:
    """Clean events counted by each dimension value; one scan, one shuffle."""
    exploded = clean.select(F.explode(_dimension_entries(ACTIVITY_DIMENSIONS)).alias("d"))
    return exploded.groupBy("d.dimension", "d.value", "d.sort_key").agg(
        F.count(F.lit(1)).alias("events")
    )


def _per_user_labels(ev: DataFrame) -> DataFrame:
    return labels_per_user(ev).select(
        "user_id", F.col("churn").cast("int").alias("churn"), F.col("downgrade").cast("int").alias("downgrade"),
        "end_level",
    )


def _stack_targets(df: DataFrame) -> DataFrame:
    """Rows per target: adds target and label columns from churn and downgrade."""
    return df.select(
        "*",
        F.explode(F.array(*[
            F.struct(F.lit(t).alias("target"), F.col(t).alias("label")) for t in TARGETS
        ])).alias("_t"),
    ).select("*", F.col("_t.target").alias("target"), F.col("_t.label").alias("label")).drop("_t")


def activity_by_label(clean: DataFrame) -> DataFrame:
    """Clean events by month, hour, weekday, state and page, split by each label."""
    per_user_value = (
        clean.select("user_id", F.explode(_dimension_entries(LABEL_DIMENSIONS)).alias("d"))
        .groupBy("user_id", "d.dimension", "d.value").agg(F.count(F.lit(1)).alias("events"))
    )
    labelled = per_user_value.join(_per_user_labels(clean).drop("end_level"), "user_id")
    return _stack_targets(labelled).groupBy("target", "dimension", "value", "label").agg(
        F.sum("events").cast("bigint").alias("events")
    )


def _user_snapshot_table(signed: DataFrame) -> DataFrame:
    """Per user: labels plus first and last event snapshots, in one aggregate."""
    # Labels and snapshots look at no other events than these.
    telling = with_ends(signed).filter(F.col("at_end") | F.col("page").isin(PAGE_CANCEL, *PLAN_CHANGE_PAGES))
    per_user = telling.groupBy("user_id").agg(*label_aggregates(), *first_and_last_aggregates())
    return finish_labels(per_user)


def users_by_attribute(signed: DataFrame) -> DataFrame:
    """Users by gender, churn, first level, last level, end level and downgrade."""
    users = _user_snapshot_table(signed)
    attrs = [
        ("gender", F.col("first.gender")),
        ("churn", F.col("churn").cast("int").cast("string")),
        ("first_level", F.col("first.level")),
        ("last_level", F.col("last.level")),
        ("end_level", F.col("end_level")),
        ("downgrade", F.col("downgrade").cast("int").cast("string")),
    ]
    entries = F.array(*[F.struct(F.lit(a).alias("attribute"), v.alias("value")) for a, v in attrs])
    return users.select(F.explode(entries).alias("a")).groupBy("a.attribute", "a.value").agg(
        F.count(F.lit(1)).alias("users")
    )


def users_by_label(signed: DataFrame) -> DataFrame:
    """Users by OS family and version, gender, first level and end level, per label."""
    users = _user_snapshot_table(signed)
    platform = devices.platform_text(F.col("first.user_agent"))
    attrs = [
        ("os_family", devices.os_family_by_rules(platform)),
        ("os_version", devices.os_by_rules(platform)),
        ("gender", F.col("first.gender")),
        ("first_level", F.col("first.level")),
        ("end_level", F.col("end_level")),
    ]
    entries = F.array(*[F.struct(F.lit(a).alias("attribute"), v.alias("value")) for a, v in attrs])
    flat = users.select(
        F.col("churn").cast("int").alias("churn"), F.col("downgrade").cast("int").alias("downgrade"),
        F.explode(entries).alias("a"),
    ).select("churn", "downgrade", "a.attribute", "a.value")
    return _stack_targets(flat).groupBy("target", "attribute", "value", "label").agg(
        F.count(F.lit(1)).alias("users")
    )


def label_overlap(signed: DataFrame) -> DataFrame:
    """Users by churn x downgrade, by gender and by first level."""
    users = _user_snapshot_table(signed)
    entries = F.array(
        F.struct(F.lit("gender").alias("attribute"), F.col("first.gender").alias("value")),
        F.struct(F.lit("first_level").alias("attribute"), F.col("first.level").alias("value")),
    )
    return users.select(
        F.col("churn").cast("int").alias("churn"), F.col("downgrade").cast("int").alias("downgrade"),
        F.explode(entries).alias("a"),
    ).groupBy("a.attribute", "a.value", "churn", "downgrade").agg(F.count(F.lit(1)).alias("users"))


def label_balance(clean: DataFrame) -> DataFrame:
    """Users and events per class of each target, with the prevalence of class 1."""
    per_user = finish_labels(
        clean.groupBy("user_id").agg(*label_aggregates(), F.count(F.lit(1)).alias("events"))
    ).select(F.col("churn").cast("int").alias("churn"), F.col("downgrade").cast("int").alias("downgrade"), "events")
    stacked = _stack_targets(per_user)
    # Both classes of both targets, present even when a class is empty.
    per_class = stacked.groupBy("target").agg(*[
        agg for lab in (0, 1) for agg in (
            F.count(F.when(F.col("label") == lab, 1)).alias(f"u{lab}"),
            F.coalesce(F.sum(F.when(F.col("label") == lab, F.col("events"))), F.lit(0)).cast("bigint").alias(f"e{lab}"),
        )
    ])
    spark = clean.sparkSession
    targets = spark.createDataFrame([(t,) for t in TARGETS], "target string")
    full = targets.join(per_class, "target", "left").fillna(0, subset=["u0", "u1", "e0", "e1"])
    prevalence = F.when(F.col("u0") + F.col("u1") > 0, F.col("u1") / (F.col("u0") + F.col("u1")))
    return full.select(
        "target", prevalence.alias("prevalence"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("label"), F.col("u0").alias("users"), F.col("e0").alias("events")),
            F.struct(F.lit(1).alias("label"), F.col("u1").alias("users"), F.col("e1").alias("events")),
        )).alias("c"),
    ).select("target", "c.label", F.col("c.users").cast("bigint").alias("users"),
             F.col("c.events").cast("bigint").alias("events"), "prevalence")


def churner_level_activity(clean: DataFrame) -> DataFrame:
    """Events of churned users by level at the time of each event, with shares.

    The log is read once: who churned is told from its counts per user and level.
    """
    per_user_level = clean.filter("user_id is not null").groupBy("user_id", "level").agg(
        F.count(F.lit(1)).alias("events"), F.bool_or(F.col("page") == PAGE_CANCEL).alias("cancelled"))
    churned = F.bool_or("cancelled").over(Window.partitionBy("user_id"))
    per_level = per_user_level.withColumn("churned", churned).filter("churned").groupBy("level").agg(
        F.sum("events").cast("bigint").alias("events")
    )
    return with_share(per_level, "events")


def listening_by_label(clean: DataFrame) -> DataFrame:
    """Box summaries of listening hours per user, by class of churn and of downgrade."""
    play = (F.col("page") == PAGE_PLAY) & F.col("length").isNotNull()
    per_user = finish_labels(clean.groupBy("user_id").agg(
        *label_aggregates(),
        F.sum(F.when(play, F.col("length") / SECONDS_PER_HOUR)).alias("hours"),
    )).where(F.col("hours").isNotNull())
    stacked = _stack_targets(per_user.select(
        F.col("churn").cast("int").alias("churn"), F.col("downgrade").cast("int").alias("downgrade"), "hours"))
    box = box_summary(stacked, "hours", ["target", "label"], with_mean=True)
    return box.select("target", "label", "n", "mean", "min", "q1", "median", "q3", "max",
                      "whisker_low", "whisker_high", "n_outliers")


def lifetime_by_label(signed: DataFrame) -> DataFrame:
    """Box summaries of days from registration to last event, by class of each target."""
    per_user = finish_labels(signed.groupBy("user_id").agg(
        *label_aggregates(), tenure_days_expr().alias("lifetime"),
    ))
    stacked = _stack_targets(per_user.select(
        F.col("churn").cast("int").alias("churn"), F.col("downgrade").cast("int").alias("downgrade"), "lifetime"))
    box = box_summary(stacked, "lifetime", ["target", "label"], with_mean=True)
    return box.select("target", "label", "n", "mean", "min", "q1", "median", "q3", "max",
                      "whisker_low", "whisker_high", "n_outliers")


def churn_cohort_summary(clean: DataFrame) -> DataFrame:
    """Users, mean listening hours and mean tenure days per churn class."""
    per_user = clean.groupBy("user_id").agg(
        F.max((F.col("page") == PAGE_CANCEL).cast("int")).alias("churn"),
        listening_hours_expr().alias("hours"),
        tenure_days_expr().alias("tenure_days"),
    )
    return per_user.groupBy("churn").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("hours").alias("avg_hours"),
        F.avg("tenure_days").alias("avg_tenure_days"),
    )
