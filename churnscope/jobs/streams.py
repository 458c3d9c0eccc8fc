"""Streaming jobs: each runs its stream over a table folder until it has
read everything available, then returns the stored result.

A job keeps its output and checkpoints in one folder per data folder, so a
second call resumes and reads only what has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.plans.store import hadoop_fs
from churnscope.sources.tables import table_path
from churnscope.storage import kept_dir
from churnscope.streaming import ingest, live


def stream_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """A file-stream source for a table: its folder, or a glob matching its single file."""
    path = table_path(data_dir, name)
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest(spark, stream_source(spark, data_dir, "log_lines"), kept_dir(spark, "stream_ingest_events", data_dir))


def streaming_hourly_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.hourly_page_counts(spark, stream_source(spark, data_dir, "activity_log"),
                                   kept_dir(spark, "streaming_hourly_page_counts", data_dir))


def streaming_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.cancellations(spark, stream_source(spark, data_dir, "activity_log"),
                              kept_dir(spark, "streaming_cancellations", data_dir))


def streaming_session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.session_hours(spark, stream_source(spark, data_dir, "activity_log"),
                              kept_dir(spark, "streaming_session_hours", data_dir))
