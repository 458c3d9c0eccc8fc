"""Jobs for song, session, daily and profiling reports over the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.jobs.events import clean_log, signed_in_events
from churnscope.operators import cleaning, features, profiling, sessions, songs
from churnscope.sources.tables import read_activity_log


def song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs.song_play_counts(clean_log(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs.top_songs(clean_log(spark, data_dir), k=750)


def song_play_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs.song_play_distribution(clean_log(spark, data_dir))


def song_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs.song_length_distribution(clean_log(spark, data_dir))


def approx_song_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs.approx_song_length_quantiles(clean_log(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs.approx_top_songs(clean_log(spark, data_dir), k=100)


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, dislikes and playlist adds credited to the song that was playing."""
    return songs.song_feedback(clean_log(spark, data_dir))


def session_listening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.session_listening_hours(clean_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(clean_log(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.daily_active_users(clean_log(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.approx_daily_listeners(clean_log(spark, data_dir), signed_in_events(spark, data_dir))


def page_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.page_count_pivot(clean_log(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(read_activity_log(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(read_activity_log(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_stats(read_activity_log(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(read_activity_log(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_activity_log(spark, data_dir)
    return profiling.distinct_counts(raw, "raw").unionByName(
        profiling.distinct_counts(cleaning.clean_log(raw), "clean")
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cleaning_impact(read_activity_log(spark, data_dir))


def event_log_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.event_log_quality_checks(read_activity_log(spark, data_dir))
