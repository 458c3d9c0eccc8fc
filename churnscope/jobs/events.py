"""Jobs over the activity log: cleaning, labels, cohorts and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import cleaning, enrich, labels, snapshots
from churnscope.sources.tables import read_activity_log, read_event_log
from churnscope.storage import new_run_dir, write_table


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log: signed-in events once each (see ``operators.cleaning``)."""
    return cleaning.clean_log(read_activity_log(spark, data_dir))


def signed_in_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed-in rows, copies included: enough for max, min and latest-row steps."""
    return cleaning.signed_in(read_activity_log(spark, data_dir))


def load_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Every event of the newline-delimited JSON files under ``path``, as it stands.

    One row per line with the event's 18 fields; absent keys give null. A line that
    isn't an event ends the job, so that none is lost unseen. To set such lines
    aside instead, deliver them through ``jobs.deliveries``.
    """
    return read_event_log(spark, path, strict=True).drop("received_at")


def clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean log as a table under the shared work folder and return it."""
    return write_table(clean_log(spark, data_dir), new_run_dir(spark, "clean_event_log"))


def enrich_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched clean log, partitioned by event date, and return it."""
    out = enrich.enrich(clean_log(spark, data_dir))
    return write_table(out, new_run_dir(spark, "enrich_event_log"), partition_by=["event_date"])


def user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    # Labels use only existence and latest-row picks, which copies cannot
    # change, so they skip the de-duplication shuffle.
    return labels.user_labels(signed_in_events(spark, data_dir))


def end_level_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.end_level_modes(signed_in_events(spark, data_dir))


def last_plan_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.last_plan_change(clean_log(spark, data_dir))


def plan_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.plan_trajectory(clean_log(spark, data_dir))


def users_with_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.users_with_page(clean_log(spark, data_dir))


def plan_change_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.plan_change_cohorts(signed_in_events(spark, data_dir))


def churned_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    cancelled = labels.users_with_event(signed_in_events(spark, data_dir), "Cancellation Confirmation")
    return labels.cohort_events(clean_log(spark, data_dir), cancelled)


def retained_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    cancelled = labels.users_with_event(signed_in_events(spark, data_dir), "Cancellation Confirmation")
    return labels.non_cohort_events(clean_log(spark, data_dir), cancelled)


def first_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.first_event_per_user(signed_in_events(spark, data_dir))


def last_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.last_event_per_user(signed_in_events(spark, data_dir))


def device_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.device_attributes(read_activity_log(spark, data_dir))


def os_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.os_by_rules(read_activity_log(spark, data_dir))


def location_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.location_state(read_activity_log(spark, data_dir))
