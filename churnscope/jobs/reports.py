"""Jobs for the exploration reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.jobs.events import clean_log, signed_in_events
from churnscope.operators import reports


def churn_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How churned users differ: users, mean listening hours and tenure per class."""
    return reports.churn_cohort_summary(clean_log(spark, data_dir))


def activity_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_by_dimension(clean_log(spark, data_dir))


def activity_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_by_label(clean_log(spark, data_dir))


def users_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.users_by_attribute(signed_in_events(spark, data_dir))


def users_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.users_by_label(signed_in_events(spark, data_dir))


def label_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_overlap(signed_in_events(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_balance(clean_log(spark, data_dir))


def churner_level_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churner_level_activity(clean_log(spark, data_dir))


def listening_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.listening_by_label(clean_log(spark, data_dir))


def lifetime_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lifetime_by_label(signed_in_events(spark, data_dir))
