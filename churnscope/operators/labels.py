"""User labels: churn, downgrade, plan trajectory and end level.

- churn: the user has a 'Cancellation Confirmation' event.
- last plan change: the latest 'Submit Upgrade' or 'Submit Downgrade' by
  ``ts``; on a tie the upgrade counts as later.
- downgrade (revenue churn): the last plan change is a downgrade. It is
  independent of churn.
- end level, ``observed``: 'free' after a downgrade, 'paid' after an
  upgrade, else the level of the user's latest event (ties to the larger
  page, then the larger level). ``downgrade_only``: 'free' exactly for
  downgraded users.

Everything is a ``groupBy(user_id)`` of declarative aggregates (``max``,
``max_by``, conditional counts), which Spark combines map-side, so a user
with a third of all events costs no more than any other. Where labels are all
that is asked for, events are first reduced to the latest of each user, page
and level by a hash aggregate, as ``max_by`` over text has to sort its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.config import (
    PAGE_CANCEL,
    PAGE_SUBMIT_DOWNGRADE,
    PAGE_SUBMIT_UPGRADE,
    PLAN_CHANGE_PAGES,
)
from churnscope.operators.candidates import with_candidates


def _is(page: str) -> Column:
    return F.col("page") == F.lit(page)


def _plan_change_order() -> Column:
    """Order of plan changes: by ts, an upgrade later than a downgrade at the same ts."""
    return F.struct(F.col("ts"), (F.col("page") == PAGE_SUBMIT_UPGRADE).cast("int"))


def _plan_change_rows() -> Column:
    return F.col("page").isin(*PLAN_CHANGE_PAGES)


def label_aggregates() -> list[Column]:
    """Per-user aggregate columns behind every label; use inside ``groupBy(user_id)``."""
    change = _plan_change_rows()
    return [
        F.max(_is(PAGE_CANCEL).cast("int")).alias("churn"),
        F.max_by(F.when(change, F.col("page")), F.when(change, _plan_change_order())).alias("last_change"),
        F.max_by(F.col("level"), F.struct("ts", "page", "level")).alias("last_level"),
    ]


def finish_labels(per_user: DataFrame) -> DataFrame:
    """Turn ``label_aggregates`` output into the label columns."""
    down = F.col("last_change") == F.lit(PAGE_SUBMIT_DOWNGRADE)
    up = F.col("last_change") == F.lit(PAGE_SUBMIT_UPGRADE)
    return per_user.select(
        "*",
        F.coalesce(down.cast("int"), F.lit(0)).alias("downgrade"),
        F.when(down, F.lit("free")).when(up, F.lit("paid")).otherwise(F.col("last_level")).alias("end_level"),
        F.when(down, F.lit("free")).otherwise(F.lit("paid")).alias("end_level_downgrade_only"),
    )


def labels_per_user(clean: DataFrame) -> DataFrame:
    """All label columns of every user, from the latest event of each page and level."""
    latest = clean.groupBy("user_id", "page", "level").agg(F.max("ts").alias("ts"))
    return finish_labels(latest.groupBy("user_id").agg(*label_aggregates()))


def user_labels(clean: DataFrame) -> DataFrame:
    """One row per user: churn, downgrade, last_change, end_level (both modes)."""
    return labels_per_user(clean).select(
        "user_id",
        F.col("churn").cast("int").alias("churn"),
        F.col("downgrade").cast("int").alias("downgrade"),
        "last_change",
        "end_level",
        "end_level_downgrade_only",
    )


def end_level_modes(clean: DataFrame) -> DataFrame:
    """Both end-level definitions beside the last observed level."""
    return labels_per_user(clean).select(
        "user_id",
        "last_level",
        "last_change",
        F.col("end_level").alias("observed"),
        F.col("end_level_downgrade_only").alias("downgrade_only"),
        (F.col("end_level") == F.col("end_level_downgrade_only")).alias("agree"),
    )


def last_plan_change(clean: DataFrame) -> DataFrame:
    """Latest plan change per user with its ts and level, and the number of changes."""
    changes = clean.filter(_plan_change_rows())
    order = _plan_change_order()
    return changes.groupBy("user_id").agg(
        F.max_by("page", order).alias("page"),
        F.max("ts").alias("ts"),
        # Copies of the chosen row share its level; the largest breaks no tie.
        F.max_by("level", F.struct(order, F.col("level"))).alias("level"),
        F.count(F.lit(1)).alias("n_changes"),
    )


def plan_trajectory(clean: DataFrame) -> DataFrame:
    """none, up_only, down_only, both_up or both_down for every user."""
    change = _plan_change_rows()
    per_user = clean.groupBy("user_id").agg(
        F.count(F.when(_is(PAGE_SUBMIT_UPGRADE), 1)).alias("upgrades"),
        F.count(F.when(_is(PAGE_SUBMIT_DOWNGRADE), 1)).alias("downgrades"),
        F.max_by(F.when(change, F.col("page")), F.when(change, _plan_change_order())).alias("last_change"),
    )
    up, down = F.col("upgrades") > 0, F.col("downgrades") > 0
    trajectory = (
        F.when(~up & ~down, F.lit("none"))
        .when(up & ~down, F.lit("up_only"))
        .when(~up & down, F.lit("down_only"))
        .when(F.col("last_change") == PAGE_SUBMIT_UPGRADE, F.lit("both_up"))
        .otherwise(F.lit("both_down"))
    )
    return per_user.select("user_id", "upgrades", "downgrades", trajectory.alias("trajectory"))


def users_with_page(clean: DataFrame) -> DataFrame:
    """Distinct (page, user) pairs with first and last ts and the visit count."""
    return clean.groupBy("page", "user_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("visits"),
    )


def users_with_event(clean: DataFrame, page: str) -> DataFrame:
    """One-column cohort: distinct users who ever visited ``page``."""
    return clean.filter(_is(page)).select("user_id").distinct()


def plan_change_cohorts(clean: DataFrame) -> DataFrame:
    """Cohorts by set algebra over upgrade (U) and downgrade (D) users.

    both = U intersect D, up_only = U except D, down_only = D except U,
    net_down = down_only union (both whose last change is a downgrade),
    net_up = up_only union the rest of both.
    """
    upgraded = users_with_event(clean, PAGE_SUBMIT_UPGRADE)
    downgraded = users_with_event(clean, PAGE_SUBMIT_DOWNGRADE)
    both = upgraded.intersect(downgraded)
    up_only = upgraded.subtract(downgraded)
    down_only = downgraded.subtract(upgraded)
    last = last_plan_change(clean).select("user_id", F.col("page").alias("last_change"))
    both_last = both.join(last, "user_id", "left")
    both_down = both_last.filter(F.col("last_change") == PAGE_SUBMIT_DOWNGRADE).select("user_id")
    both_up = both_last.filter(F.col("last_change") == PAGE_SUBMIT_UPGRADE).select("user_id")

    def tag(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("cohort"), "user_id")

    return (
        tag(both, "both")
        .unionByName(tag(up_only, "up_only"))
        .unionByName(tag(down_only, "down_only"))
        .unionByName(tag(down_only.unionByName(both_down), "net_down"))
        .unionByName(tag(up_only.unionByName(both_up), "net_up"))
    )


def cohort_events(ev: DataFrame, cohort: DataFrame) -> DataFrame:
    """Events of users in ``cohort``; only these, and a few others, are moved for the join."""
    near = _maybe_of(ev, cohort).filter("_near").drop("_near")
    return near.join(_users(cohort), "user_id").drop("_member")


def cohort_labels(ev: DataFrame, cohort: DataFrame) -> DataFrame:
    """Labels of users in ``cohort``, made before the join, so that it moves one row per user and no events."""
    near = _maybe_of(ev, cohort).filter("_near").drop("_near")
    return user_labels(near).join(_users(cohort), "user_id").drop("_member")


def non_cohort_events(ev: DataFrame, cohort: DataFrame) -> DataFrame:
    """Events of users outside ``cohort``; most of them stay where they are."""
    marked = _maybe_of(ev, cohort)
    near, far = marked.filter("_near").drop("_near"), marked.filter("not _near").drop("_near")
    outside = near.join(_users(cohort), "user_id", "left").filter("_member is null").drop("_member")
    return outside.unionByName(far)


def _users(cohort: DataFrame) -> DataFrame:
    """Each user of ``cohort`` once, for plain joins: Spark would do a semi or anti join before the steps below it."""
    return cohort.select("user_id").distinct().withColumn("_member", F.lit(True))


def _maybe_of(ev: DataFrame, cohort: DataFrame) -> DataFrame:
    """Add ``_near``: true for all events of users in ``cohort``, and for a few others."""
    user = F.xxhash64("user_id")
    return with_candidates(ev, user, cohort, user, "_near")


def attach_labels(ev: DataFrame, labels: DataFrame) -> DataFrame:
    """Put churn, downgrade and end_level of each row's user on every row."""
    return ev.join(labels.select("user_id", "churn", "downgrade", "end_level"), "user_id", "left")
