"""Model jobs: single fits, model selection, tuning, holdout tests,
importances, reduced models, the whole study and scoring with a saved model.

Every job builds on ``plans.study.Study``, which writes the user profile
and each tuned model once per input snapshot and reuses them afterwards.
Only model parameters and metrics ever reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import features, importance, metrics
from churnscope.plans import modeling
from churnscope.plans.study import Study


def _fit_on_train(spark: SparkSession, data_dir: str, algorithm: str, **params):
    study = Study(spark, data_dir)
    train = study.train("churn")
    return study, modeling.fit(algorithm, train, **params)


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of an unregularised logistic regression for churn, plus the intercept.

    All are 0 where the training users hold one class only.
    """
    study, model = _fit_on_train(spark, data_dir, "logistic_regression")
    slots = study.training_data().slots("churn")
    if isinstance(model, float):
        return spark.createDataFrame([(n, 0.0) for n in [*slots, "(intercept)"]], "feature string, coefficient double")
    rows = [(n, float(c)) for n, c in zip(slots, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (depth 4, 16 bins) for churn, scored on validation users."""
    study, model = _fit_on_train(spark, data_dir, "gbt", max_depth=4, max_bins=16)
    return modeling.score(model, study.split_rows("churn", "validation"), "gbt").select(
        "user_id", "label", "raw_score", "probability", "prediction")


def linear_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    study, model = _fit_on_train(spark, data_dir, "linear_svm")
    return modeling.score(model, study.split_rows("churn", "validation"), "linear_svm").select(
        "user_id", "label", "raw_score", "prediction")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    study, model = _fit_on_train(spark, data_dir, "random_forest", max_depth=5, max_bins=32)
    return modeling.score(model, study.split_rows("churn", "validation"), "random_forest").select(
        "user_id", "label", "probability", "prediction")


def cross_validated_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold PR AUC of each algorithm over churn training users, plus the mean (fold -1)."""
    rows = []
    for algorithm, (_, folds) in Study(spark, data_dir).families("churn").items():
        areas = [v for v in folds if v is not None]
        rows += [(algorithm, k, v) for k, v in enumerate(folds)]
        rows.append((algorithm, -1, sum(areas) / len(areas) if areas else None))
    return spark.createDataFrame(rows, "algorithm string, fold int, fold_pr_auc double")


def _model_selection(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Each family cross-validated and refitted on train, then compared on validation users."""
    study = Study(spark, data_dir)
    valid = study.split_rows(target, "validation")
    parts = []
    for algo, (model, _) in study.families(target).items():
        parts.append(modeling.score(model, valid, algo).withColumn("algorithm", F.lit(algo)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    conf = metrics.confusion_metrics(scored, ["algorithm"])
    hard = metrics.curve_areas(scored, ["algorithm"], "label", "prediction")
    out = conf.join(hard.select("algorithm", "n_positive", "pr_auc", "roc_auc"), "algorithm", "left")
    return out.select(
        "algorithm", F.col("n").alias("n_users"), F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"),
        "tp", "fp", "fn", "tn", "pr_auc", "roc_auc", "accuracy", "weighted_f1",
    )


def churn_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_selection(spark, data_dir, "churn")


def downgrade_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_selection(spark, data_dir, "downgrade")


def _tuning(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    tuned = Study(spark, data_dir).tuned(target)
    best = (tuned.best["max_depth"], tuned.best["max_bins"])
    rows = [(g["max_depth"], g["max_bins"], g["avg_pr_auc"], (g["max_depth"], g["max_bins"]) == best)
            for g in tuned.grid]
    return spark.createDataFrame(rows, "max_depth int, max_bins int, avg_pr_auc double, is_best boolean")


def churn_gbt_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuning(spark, data_dir, "churn")


def downgrade_gbt_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuning(spark, data_dir, "downgrade")


def _holdout(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    return metrics.holdout_report(Study(spark, data_dir).test_scores(target))


def churn_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout(spark, data_dir, "churn")


def downgrade_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout(spark, data_dir, "downgrade")


def _importance(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    pairs = Study(spark, data_dir).importances(target)
    imp = spark.createDataFrame(pairs, "feature string, score double")
    return importance.rank_importances(imp)


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _importance(spark, data_dir, "churn")


def downgrade_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _importance(spark, data_dir, "downgrade")


def _full_and_reduced(study: Study, target: str) -> DataFrame:
    parts = []
    for name, reduced in (("full", False), ("reduced", True)):
        tuned = study.tuned(target, reduced)
        report = metrics.holdout_report(study.test_scores(target, reduced))
        parts.append(report.select(
            F.lit(name).alias("model"), F.lit(len(tuned.slots)).alias("n_features"),
            "n_users", "n_positive", F.col("roc_auc_score").alias("roc_auc"),
            F.col("pr_auc_score").alias("pr_auc"), "accuracy", "weighted_f1"))
    return parts[0].unionByName(parts[1])


def reduced_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full_and_reduced(Study(spark, data_dir), "churn")


def reduced_downgrade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full_and_reduced(Study(spark, data_dir), "downgrade")


def churn_downgrade_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both targets, full and reduced models, from the raw log; finished steps are reused."""
    study = Study(spark, data_dir)
    study.labels()
    study.feature_table()
    parts = []
    for target in features.TARGETS:
        rows = _full_and_reduced(study, target).select(
            F.lit(target).alias("target"), "model", "n_features", F.col("n_users").alias("n_test_users"),
            F.col("n_positive").alias("n_test_positive"), "roc_auc", "pr_auc", "weighted_f1")
        parts.append(rows)
    return parts[0].unionByName(parts[1])


def score_users_with_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Churn risk of every current user from a saved tuned model.

    Features are rebuilt with the vocabulary and quartiles saved with the
    model: unseen devices or states give all-zero indicators and no new
    column. Without ``model_path``, the study's tuned churn model is used.
    """
    study = Study(spark, data_dir)
    return study.saved_model("churn", model_path).score(features.user_profile(study.clean_log()))
