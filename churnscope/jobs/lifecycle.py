"""Jobs on sessions, plan periods, retention, survival and arrivals over the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.jobs.events import clean_log, signed_in_events
from churnscope.operators import history, lifecycle
from churnscope.plans.movement import ActiveUsers
from churnscope.sources.tables import read_activity_log
from churnscope.storage import kept_dir


def session_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.gap_sessions(clean_log(spark, data_dir))


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.subscription_periods(clean_log(spark, data_dir))


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.signup_retention(signed_in_events(spark, data_dir))


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.survival_curve(signed_in_events(spark, data_dir))


def arrival_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.arrival_volumes(read_activity_log(spark, data_dir))


def event_plan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event beside the plan that the user's last plan change put them on."""
    return history.plan_at_events(clean_log(spark, data_dir))


def plan_change_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who get to each step on the way to an upgrade, and from a downgrade to leaving."""
    return history.funnel(signed_in_events(spark, data_dir))


def pre_churn_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.pre_churn_activity(signed_in_events(spark, data_dir))


def active_user_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users kept, won and lost from one four-week window to the next, for each date.

    Summaries of each date are kept for the data folder, so a later call reads new arrivals only.
    """
    active = ActiveUsers(spark, kept_dir(spark, "active_user_movement", data_dir))
    active.update(signed_in_events(spark, data_dir))
    return active.movement()
