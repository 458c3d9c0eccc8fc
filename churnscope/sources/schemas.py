"""Declared schemas of every input table; nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACTIVITY_LOG_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("session_id", LongType()),
    StructField("item_in_session", IntegerType()),
    StructField("ts", LongType()),
    StructField("received_at", TimestampType()),
    StructField("auth", StringType()),
    StructField("level", StringType()),
    StructField("page", StringType()),
    StructField("method", StringType()),
    StructField("status", IntegerType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("gender", StringType()),
    StructField("location", StringType()),
    StructField("user_agent", StringType()),
    StructField("registration", LongType()),
    StructField("artist", StringType()),
    StructField("song", StringType()),
    StructField("length", DoubleType()),
])

LOG_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("received_at", TimestampType()),
])

MODEL_RUNS_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("target", StringType()),
    StructField("algorithm", StringType()),
    StructField("split", StringType()),
    StructField("feature_count", IntegerType()),
    StructField("max_depth", IntegerType()),
    StructField("max_bins", IntegerType()),
    StructField("finished_at", TimestampType()),
])

MODEL_SCORES_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("user_id", StringType()),
    StructField("label", DoubleType()),
    StructField("raw_score", DoubleType()),
    StructField("probability", DoubleType()),
    StructField("prediction", DoubleType()),
])

IMPORTANCE_SCORES_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("feature", StringType()),
    StructField("score", DoubleType()),
])

TABLE_SCHEMAS = {
    "activity_log": ACTIVITY_LOG_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "importance_scores": IMPORTANCE_SCORES_SCHEMA,
}
