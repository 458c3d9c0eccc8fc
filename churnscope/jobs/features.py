"""Jobs that build per-user features, training sets and splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import DRIFT_BASELINE
from churnscope.jobs.events import clean_log, signed_in_events
from churnscope.operators import drift, features, importance, splits
from churnscope.plans import training
from churnscope.sources.tables import read_importance_scores, read_model_runs
from churnscope.storage import new_run_dir, write_table


def training_data(spark: SparkSession, data_dir: str) -> training.TrainingData:
    """Profile the clean log once, written to a fresh folder of the shared work area."""
    return training.prepare(clean_log(spark, data_dir), new_run_dir(spark, "user_profile"))


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one feature row per user."""
    profile = features.user_profile(clean_log(spark, data_dir))
    return write_table(features.user_feature_table(profile), new_run_dir(spark, "user_feature_table"))


def categorical_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training_data(spark, data_dir)
    return features.categorical_one_hot(data.profile, data.vocab)


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature slots of both training sets in their fixed order."""
    data = training_data(spark, data_dir)
    rows = [(t, i, name) for t in features.TARGETS for i, name in enumerate(data.slots(t))]
    return spark.createDataFrame(rows, "target string, slot int, feature string")


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training_data(spark, data_dir)
    return features.robust_scaled_features(features.user_feature_table(data.profile), data.quartiles)


def _training_set(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    data = training_data(spark, data_dir)
    long = data.long(target)
    out = new_run_dir(spark, f"{target}_training_set")
    # The slot order is recorded beside the rows it describes.
    slots = spark.createDataFrame(list(enumerate(data.slots(target))), "slot int, feature string")
    slots.coalesce(1).write.parquet(f"{out}/feature_slots")
    return write_table(long, f"{out}/rows")


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training_set(spark, data_dir, "churn")


def downgrade_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training_set(spark, data_dir, "downgrade")


def user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.user_split(signed_in_events(spark, data_dir).select("user_id"))


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.nested_split(signed_in_events(spark, data_dir).select("user_id"))


def feature_drift(spark: SparkSession, data_dir: str, baseline: dt.date = DRIFT_BASELINE) -> DataFrame:
    """How far users' weekly behaviour has moved since the ``baseline`` week, given by its Monday."""
    return drift.feature_drift(clean_log(spark, data_dir), baseline)


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes class priors and feature log probabilities over churn training users."""
    data = training_data(spark, data_dir)
    train_users = splits.user_split(data.profile.select("user_id")).where(F.col("split") == "train")
    long = data.long("churn").join(train_users.select("user_id"), "user_id", "left_semi")
    return training.naive_bayes_parameters(long, data.slots("churn"))


def reduced_training_set(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Training rows of a run's target cut to the features that run selected.

    Without ``run_id``, each target's gbt run with the smallest run id and
    importance rows is used.
    """
    runs = read_model_runs(spark, data_dir)
    imp = read_importance_scores(spark, data_dir)
    with_imp = runs.join(imp.select("run_id").distinct(), "run_id", "left_semi")
    if run_id is not None:
        chosen = with_imp.where(F.col("run_id") == run_id)
    else:
        chosen = with_imp.where(F.col("algorithm") == "gbt").groupBy("target").agg(F.min("run_id").alias("run_id"))
    chosen_rows = chosen.select("run_id", "target").collect()
    selected = importance.select_features(imp.join(chosen.select("run_id"), "run_id", "left_semi"))
    data = training_data(spark, data_dir)
    parts = []
    for r in chosen_rows:
        if r["target"] not in features.TARGETS:
            continue
        names = selected.where(F.col("run_id") == r["run_id"]).select("feature")
        long = data.long(r["target"]).join(names, "feature", "left_semi")
        parts.append(long.select(F.lit(r["target"]).alias("target"), "user_id", "feature", "value", "label"))
    if not parts:
        return spark.createDataFrame([], "target string, user_id string, feature string, value double, label double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
