"""Jobs over stored model runs, scores and importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.operators import importance, metrics
from churnscope.sources.tables import read_importance_scores, read_model_runs, read_model_scores


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    both = metrics.roc_pr_by_run(read_model_scores(spark, data_dir))
    return both.select("run_id", F.col("n").alias("n_users"), "n_positive", "roc_auc_score", "roc_auc_hard")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    both = metrics.roc_pr_by_run(read_model_scores(spark, data_dir))
    return both.select("run_id", F.col("n").alias("n_users"), "n_positive", "pr_auc_score", "pr_auc_hard")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_metrics(read_model_scores(spark, data_dir), ["run_id"])


def binned_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = metrics.binned_curve_areas(read_model_scores(spark, data_dir), ["run_id"], "label", "raw_score")
    return areas.select("run_id", F.col("roc_auc").alias("roc_auc_approx"), F.col("pr_auc").alias("pr_auc_approx"))


def retention_offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers that an offer to the riskiest 10%, 20% and so on of a run's users would reach."""
    runs = read_model_runs(spark, data_dir).select("run_id", "target")
    reach = metrics.offer_reach(read_model_scores(spark, data_dir), list(range(10, 101, 10)))
    return reach.join(runs, "run_id").select(
        "run_id", "target", "percent", "contacted", "reached", "precision", "recall", "lift")


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.area_intervals(read_model_scores(spark, data_dir))


def cumulative_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance.cumulative_importance(read_importance_scores(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance.select_features(read_importance_scores(spark, data_dir))


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best run per target, split and algorithm by PR AUC, with its settings and metrics."""
    scores = read_model_scores(spark, data_dir)
    runs = read_model_runs(spark, data_dir)
    areas = metrics.curve_areas(scores, ["run_id"], "label", "raw_score")
    f1 = metrics.confusion_metrics(scores, ["run_id"]).select("run_id", "weighted_f1")
    per_run = runs.join(areas, "run_id").join(f1, "run_id")
    cell = ["target", "split", "algorithm"]
    order = Window.partitionBy(*cell).orderBy(
        F.desc_nulls_last("pr_auc"), F.desc_nulls_last("roc_auc"), F.asc("run_id"))
    ranked = per_run.select(
        "*", F.row_number().over(order).alias("_rank"), F.count(F.lit(1)).over(Window.partitionBy(*cell)).alias("runs")
    )
    return ranked.where(F.col("_rank") == 1).select(
        *cell, F.col("runs").cast("bigint").alias("runs"), F.col("run_id").alias("best_run_id"),
        "max_depth", "max_bins", "feature_count",
        F.col("pr_auc").alias("pr_auc_score"), F.col("roc_auc").alias("roc_auc_score"), "weighted_f1",
    )
