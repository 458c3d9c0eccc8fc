"""Jobs that follow, explain, calibrate and test churn scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.config import BACKTEST_DATES, NUMERIC_FEATURES
from churnscope.operators import features, history
from churnscope.plans import backtest
from churnscope.plans.study import Study


def churn_risk_by_week(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Churn risk of the users active in each week, from what was known at its end, and its change since their last row.

    The saved model scores every week; it is not fitted anew.
    """
    study = Study(spark, data_dir)
    weekly = history.weekly_profiles(study.clean_log())
    keyed = weekly.withColumn("user_id", F.struct("user_id", "week_start", "events"))
    scored = study.saved_model("churn", model_path).score(keyed).select("user_id.*", "probability", "prediction")
    before = F.lag("probability").over(Window.partitionBy("user_id").orderBy("week_start"))
    return scored.select("week_start", "user_id", "events", "probability", "prediction",
                         (F.col("probability") - before).alias("change"))


def churn_forecast_backtest(spark: SparkSession, data_dir: str, test_dates: list[dt.date] = BACKTEST_DATES) -> DataFrame:
    """Whether cancellations of the two weeks after each date could be told from the events before it."""
    return backtest.backtest(Study(spark, data_dir).clean_log(), test_dates)


def churn_risk_reasons(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How much each kind of behaviour adds to a remaining customer's churn risk.

    The saved model scores each customer as they are and with one feature at a
    time set to its typical value, the smallest with half of all users at or below it.
    """
    study = Study(spark, data_dir)
    profile = study.training_data().profile
    middle = features.discrete_quantiles(profile, NUMERIC_FEATURES, [0.5])
    typical = {name: middle[name, 0.5] for name in NUMERIC_FEATURES}
    # Each customer as they are (feature null), then once for each feature.
    variants = F.array(
        F.struct(F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("value"),
                 *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]),
        *[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"),
                   *[(F.lit(typical[c]) if c == name else F.col(c)).cast("double").alias(c) for c in NUMERIC_FEATURES])
          for name in NUMERIC_FEATURES])
    customers = profile.filter("churn = 0")
    rest = [c for c in profile.columns if c not in NUMERIC_FEATURES]
    keyed = customers.select(*rest, F.inline(variants)).withColumn("user_id", F.struct("user_id", "feature", "value"))
    scored = study.saved_model("churn", model_path).score(keyed).select("user_id.*", "probability")
    user = Window.partitionBy("user_id")
    own = F.max(F.when(F.col("feature").isNull(), F.col("probability"))).over(user)
    effects = scored.select("user_id", "feature", "value", own.alias("probability"), (own - F.col("probability")).alias("effect"))
    usual = F.coalesce(*[F.when(F.col("feature") == name, F.lit(typical[name])) for name in NUMERIC_FEATURES])
    return effects.filter("feature is not null").select(
        "user_id", "feature", "value", usual.cast("double").alias("typical"), "probability", "effect",
        F.row_number().over(user.orderBy(F.desc("effect"), "feature")).alias("rank"))


def calibrated_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of churn for validation and test users that match how often such users leave.

    The calibration is kept beside the tuned model, with its error on test users.
    """
    return Study(spark, data_dir).calibrated("churn").select("user_id", "split", "label", "raw_score", "probability")
