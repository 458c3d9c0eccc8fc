"""Model jobs: laws that hold whatever the optimiser does, and a planted signal.

The planted-signal users are made up for the test: the label is 1 exactly
when tenure is in the lowest quarter, so a tree model must find tenure.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from churnscope.jobs import features as feature_jobs
from churnscope.jobs import models
from churnscope.operators import metrics
from churnscope.plans import modeling
from tests.conftest import data_dir

SCALE = "sf0.01"


def test_planted_signal_is_learned(spark):
    rng = random.Random(3)
    slots = ["tenure_days", "thumbs_up", "noise"]
    rows = []
    for i in range(400):
        tenure = rng.uniform(0, 200)
        rows.append((f"u{i}", tenure, float(rng.randint(0, 30)), rng.random(), i % 3))
    cut = sorted(r[1] for r in rows)[100]
    rows = [(u, t, a, b, f, 1.0 if t < cut else 0.0, "train" if f != 2 else "test") for u, t, a, b, f in rows]
    wide = spark.createDataFrame(rows, "user_id string, tenure_days double, thumbs_up double, noise double, "
                                       "fold int, label double, split string")
    data = modeling.assemble(wide, slots)
    tuned = modeling.tune_gbt(data.where("split = 'train'"), slots, grid=[(4, 16)])
    scored = modeling.score(tuned.model, data.where("split = 'test'"), "gbt")
    roc = metrics.curve_areas(scored.withColumn("g", F.lit(1)), ["g"], "label", "raw_score").collect()[0]["roc_auc"]
    assert roc > 0.9
    imp = dict(modeling.importances(tuned.model, slots))
    assert max(imp, key=imp.get) == "tenure_days"
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)


def test_one_class_in_the_training_rows(spark):
    """The only positive user is in fold 0, so the models tested there have seen none."""
    wide = spark.createDataFrame([(f"u{i}", float(i), float(i == 0), i % 3) for i in range(12)],
                                 "user_id string, x double, label double, fold int")
    data = modeling.assemble(wide, ["x"])
    for result in modeling.cross_validate(data, [(a, None, None) for a in modeling.ALGORITHMS]):
        assert result.fold_pr_auc == [pytest.approx(0.25), None, None], result.algorithm


def test_label_is_never_a_feature(spark):
    df = spark.createDataFrame([("u", 1.0, 0.0)], "user_id string, x double, label double")
    with pytest.raises(ValueError):
        modeling.assemble(df, ["x", "label"])


@pytest.fixture(scope="module")
def slots(spark):
    rows = feature_jobs.feature_vocabulary(spark, data_dir(SCALE)).collect()
    return {t: [r["feature"] for r in sorted(rows, key=lambda r: r["slot"]) if r["target"] == t]
            for t in ("churn", "downgrade")}


@pytest.mark.parametrize("target", ["churn", "downgrade"])
def test_tuning_grid(spark, target):
    job = models.churn_gbt_tuning if target == "churn" else models.downgrade_gbt_tuning
    rows = job(spark, data_dir(SCALE)).collect()
    assert sorted((r["max_depth"], r["max_bins"]) for r in rows) == [(4, 16), (4, 32), (5, 16), (5, 32)]
    assert sum(r["is_best"] for r in rows) == 1
    assert all(r["avg_pr_auc"] is None or 0 <= r["avg_pr_auc"] <= 1 for r in rows)


@pytest.mark.parametrize("target", ["churn", "downgrade"])
def test_holdout_laws(spark, target):
    job = models.churn_holdout_evaluation if target == "churn" else models.downgrade_holdout_evaluation
    r = job(spark, data_dir(SCALE)).collect()[0]
    split = feature_jobs.user_split(spark, data_dir(SCALE)).where("split = 'test'").count()
    assert r["n_users"] == split == r["tp"] + r["fp"] + r["fn"] + r["tn"]
    assert r["weighted_recall"] == pytest.approx(r["accuracy"])
    for k in ("roc_auc_score", "pr_auc_score", "roc_auc_hard", "pr_auc_hard", "accuracy", "weighted_f1"):
        assert r[k] is None or 0 <= r[k] <= 1


@pytest.mark.parametrize("target", ["churn", "downgrade"])
def test_importance_names_and_sum(spark, slots, target):
    job = models.churn_feature_importance if target == "churn" else models.downgrade_feature_importance
    rows = job(spark, data_dir(SCALE)).collect()
    assert sorted(r["feature"] for r in rows) == sorted(slots[target])
    assert sum(r["score"] for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert "label" not in {r["feature"] for r in rows} and "user_id" not in {r["feature"] for r in rows}
    if target == "downgrade":
        assert "end_level" not in {r["feature"] for r in rows}


@pytest.mark.parametrize("target", ["churn", "downgrade"])
def test_reduced_model(spark, slots, target):
    job = models.reduced_churn_model if target == "churn" else models.reduced_downgrade_model
    rows = {r["model"]: r for r in job(spark, data_dir(SCALE)).collect()}
    assert set(rows) == {"full", "reduced"}
    assert rows["full"]["n_features"] == len(slots[target])
    assert 1 <= rows["reduced"]["n_features"] <= rows["full"]["n_features"]
    assert rows["full"]["n_users"] == rows["reduced"]["n_users"]


def test_study_matches_parts(spark):
    rows = {(r["target"], r["model"]): r for r in models.churn_downgrade_study(spark, data_dir(SCALE)).collect()}
    assert set(rows) == {(t, m) for t in ("churn", "downgrade") for m in ("full", "reduced")}
    part = {r["model"]: r for r in models.reduced_churn_model(spark, data_dir(SCALE)).collect()}
    assert rows[("churn", "full")]["pr_auc"] == part["full"]["pr_auc"]
    assert rows[("churn", "reduced")]["n_features"] == part["reduced"]["n_features"]


def test_single_fits(spark, slots):
    coef = models.logistic_regression_fit(spark, data_dir(SCALE)).collect()
    assert sorted(r["feature"] for r in coef) == sorted(slots["churn"] + ["(intercept)"])
    assert all(math.isfinite(r["coefficient"]) for r in coef)
    valid = feature_jobs.user_split(spark, data_dir(SCALE)).where("split = 'validation'").count()
    gbt = models.gbt_fit(spark, data_dir(SCALE)).collect()
    assert len(gbt) == valid and all(0 <= r["probability"] <= 1 for r in gbt)
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1.0) for r in gbt)
    by_score = sorted(gbt, key=lambda r: r["raw_score"])
    assert all(a["probability"] <= b["probability"] for a, b in zip(by_score, by_score[1:]))
    svm = models.linear_svm_fit(spark, data_dir(SCALE)).collect()
    assert all((r["raw_score"] > 0) == (r["prediction"] == 1.0) for r in svm)
    rf = models.random_forest_fit(spark, data_dir(SCALE)).collect()
    assert len(rf) == valid and all(0 <= r["probability"] <= 1 for r in rf)


def test_cross_validation(spark):
    cv = models.cross_validated_pr_auc(spark, data_dir(SCALE)).collect()
    assert {r["algorithm"] for r in cv} == set(modeling.ALGORITHMS)
    assert sorted({r["fold"] for r in cv}) == [-1, 0, 1, 2]
    assert all(r["fold_pr_auc"] is None or 0 <= r["fold_pr_auc"] <= 1 for r in cv)


@pytest.mark.parametrize("job", [models.churn_model_selection, models.downgrade_model_selection])
def test_model_selection(spark, job):
    sel = job(spark, data_dir(SCALE)).collect()
    assert {r["algorithm"] for r in sel} == set(modeling.ALGORITHMS)
    for r in sel:
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_users"]
        if r["tp"] + r["fp"] == 0 and r["n_positive"] > 0:
            assert r["pr_auc"] == pytest.approx(r["n_positive"] / r["n_users"])


def test_scoring_with_saved_model(spark):
    rows = models.score_users_with_model(spark, data_dir(SCALE)).collect()
    users = feature_jobs.user_split(spark, data_dir(SCALE)).count()
    assert len(rows) == users
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in rows)
