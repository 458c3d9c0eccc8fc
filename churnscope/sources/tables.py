"""Read the named Parquet tables of a data folder with their declared schemas.

A data folder holds one ``<name>.parquet`` per table. Reading with the
declared schema skips inference, and Parquet lets Catalyst push filters and
column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def read_importance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "importance_scores")


def read_event_log(spark: SparkSession, path: str, schema=None, strict: bool = False) -> DataFrame:
    """Read a newline-delimited JSON event log into the activity log's columns.

    Field names in the files are camelCase (``userId``, ``sessionId``...) and
    are renamed to snake_case. The declared event schema is used unless
    another ``schema`` is given, so nothing is inferred by scanning the
    files. ``received_at`` is not part of a JSON event and comes back null.
    A line that can't be read gives a row of nulls, or an error if ``strict``.
    """
    from churnscope.sources.deliveries import JSON_EVENT_SCHEMA, rename_json_fields

    raw = spark.read.schema(schema or JSON_EVENT_SCHEMA).json(path, mode="FAILFAST" if strict else "PERMISSIVE")
    return rename_json_fields(raw)
