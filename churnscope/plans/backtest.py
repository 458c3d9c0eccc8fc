"""Test forecasts of churn on the past: learn from one date, judge on a later one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import MS_PER_DAY, PAGE_CANCEL
from churnscope.operators import features
from churnscope.operators.metrics import curve_areas
from churnscope.plans import modeling
from churnscope.plans.training import vocabulary_from_profile
from churnscope.storage import new_run_dir, write_table

HORIZON_DAYS = 14
RESULT = ("test_date date, train_users bigint, train_positive bigint, test_users bigint, test_positive bigint, "
          "roc_auc double, pr_auc double")


def snapshot(clean: DataFrame, date: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """Profiles of the customers at the start of ``date`` (UTC), from earlier events only.

    ``churn`` is 1 for those who cancel within the next ``days`` days. Customers who
    cancelled earlier are left out.
    """
    start = (date - dt.date(1970, 1, 1)).days * MS_PER_DAY
    then = F.col("ts").between(start, start + days * MS_PER_DAY - 1)
    leavers = clean.filter(then & (F.col("page") == PAGE_CANCEL)).select("user_id").distinct().withColumn("leaves", F.lit(1))
    here = features.user_profile(clean.filter(F.col("ts") < start)).filter("churn = 0").drop("churn")
    return here.join(leavers, "user_id", "left").withColumn("churn", F.coalesce("leaves", F.lit(0))).drop("leaves")


def backtest(clean: DataFrame, test_dates: list[dt.date], days: int = HORIZON_DAYS) -> DataFrame:
    """One row per test date: users and leavers learned from and judged on, and the areas under both curves.

    Boosted trees learn from the snapshot ``days`` days before the test date, so
    all they are told had happened by then. The test snapshot is scored with the
    vocabulary and scaling of that earlier one. Areas are null if the test users
    hold one class only.
    """
    spark, folder = clean.sparkSession, new_run_dir(clean.sparkSession, "churn_backtest")
    lag = dt.timedelta(days=days)
    profiles = {d: write_table(snapshot(clean, d, days), f"{folder}/{d}") for d in sorted({*test_dates, *(d - lag for d in test_dates)})}
    rows = []
    for date in test_dates:
        train, test = profiles[date - lag], profiles[date]
        vocab = vocabulary_from_profile(train)
        quartiles = features.fit_quartiles(features.user_feature_table(train))
        slots = features.feature_slots(vocab, "churn")

        def assembled(profile: DataFrame) -> DataFrame:
            return modeling.assemble(features.training_wide(profile, vocab, quartiles, "churn"), slots)

        # Trees depend on the order of their rows, which must not depend on later events.
        parts = train.count() // 500_000 + 1
        ordered = assembled(train).repartition(parts, "user_id").sortWithinPartitions("user_id")
        learned = write_table(ordered, f"{folder}/rows-{date}")
        model = modeling.fit("gbt", learned, max_depth=4, max_bins=16)
        scored = modeling.score(model, assembled(test), "gbt").withColumn("all", F.lit(1))
        areas = curve_areas(scored, ["all"], "label", "raw_score").first()
        train_users, train_positive = learned.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
        one_class = areas is None or areas["roc_auc"] is None
        test_users, test_positive = (0, 0) if areas is None else (areas["n"], areas["n_positive"])
        rows.append((date, train_users, train_positive, test_users, test_positive,
                     None if one_class else areas["roc_auc"], None if one_class else areas["pr_auc"]))
    return spark.createDataFrame(rows, RESULT)
