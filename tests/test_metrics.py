"""Curve areas and confusion metrics against worked examples and brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnscope.operators import metrics

# (tp, fp, fn, tn, PR AUC of hard predictions, weighted F1), for 42 users each.
CONFUSION_CASES = [
    (2, 9, 8, 23, 0.2043, 0.6017), (7, 6, 3, 26, 0.4934, 0.7944), (1, 9, 9, 23, 0.1621, 0.5714),
    (0, 0, 10, 32, 0.2381, 0.6590), (0, 3, 10, 29, 0.1191, 0.6224), (0, 4, 4, 34, 0.0476, 0.8095),
    (1, 4, 3, 34, 0.1607, 0.8415), (0, 2, 4, 36, 0.0476, 0.8352),
]


def _rows(case_id, tp, fp, fn, tn):
    return ([(case_id, 1.0, 1.0)] * tp + [(case_id, 0.0, 1.0)] * fp + [(case_id, 1.0, 0.0)] * fn
            + [(case_id, 0.0, 0.0)] * tn)


def test_hard_prediction_goldens(spark):
    rows = [r for i, c in enumerate(CONFUSION_CASES) for r in _rows(i, *c[:4])]
    df = spark.createDataFrame(rows, "run_id int, label double, prediction double")
    conf = {r["run_id"]: r for r in metrics.confusion_metrics(df, ["run_id"]).collect()}
    areas = {r["run_id"]: r for r in metrics.curve_areas(df, ["run_id"], "label", "prediction").collect()}
    for i, (tp, fp, fn, tn, pr, f1) in enumerate(CONFUSION_CASES):
        assert (conf[i]["tp"], conf[i]["fp"], conf[i]["fn"], conf[i]["tn"]) == (tp, fp, fn, tn)
        assert conf[i]["weighted_f1"] == pytest.approx(f1, abs=1.1e-4)
        assert areas[i]["pr_auc"] == pytest.approx(pr, abs=1.1e-4)
        assert conf[i]["weighted_recall"] == pytest.approx(conf[i]["accuracy"])


def test_tied_scores_example(spark):
    pairs = [(1, .9), (0, .8), (1, .8), (1, .4), (0, .3), (0, .1)]
    df = spark.createDataFrame([(0, float(a), b) for a, b in pairs], "g int, label double, s double")
    r = metrics.curve_areas(df, ["g"], "label", "s").collect()[0]
    assert r["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert r["pr_auc"] == pytest.approx(0.847222, abs=1e-6)


def _brute_roc(pairs):
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_equals_pairwise_probability(spark):
    rng = random.Random(7)
    pairs = [(rng.random() < 0.3, round(rng.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame([(0, float(l), s) for l, s in pairs], "g int, label double, s double")
    r = metrics.curve_areas(df, ["g"], "label", "s").collect()[0]
    assert r["roc_auc"] == pytest.approx(_brute_roc([(int(l), s) for l, s in pairs]), abs=1e-9)


def test_single_class_gives_null_areas(spark):
    df = spark.createDataFrame([(0, 0.0, 0.3), (0, 0.0, 0.6)], "g int, label double, s double")
    r = metrics.curve_areas(df, ["g"], "label", "s").collect()[0]
    assert r["roc_auc"] is None and r["pr_auc"] is None
    conf = metrics.confusion_metrics(df.withColumn("prediction", F.lit(0.0)), ["g"]).collect()[0]
    assert conf["weighted_f1"] == pytest.approx(1.0)


def test_binned_areas(spark):
    rng = random.Random(11)
    few = [(0, float(rng.random() < 0.4), float(rng.randint(0, 50))) for _ in range(2000)]
    many = [(1, float(l), rng.random() + (0.3 if l else 0.0)) for l in (rng.random() < 0.3 for _ in range(20000))]
    df = spark.createDataFrame(few + many, "g int, label double, s double")
    exact = {r["g"]: r for r in metrics.curve_areas(df, ["g"], "label", "s").collect()}
    binned = {r["g"]: r for r in metrics.binned_curve_areas(df, ["g"], "label", "s").collect()}
    assert binned[0]["roc_auc"] == pytest.approx(exact[0]["roc_auc"], abs=1e-12)
    assert binned[0]["pr_auc"] == pytest.approx(exact[0]["pr_auc"], abs=1e-12)
    assert abs(binned[1]["roc_auc"] - exact[1]["roc_auc"]) < 0.01
    assert abs(binned[1]["pr_auc"] - exact[1]["pr_auc"]) < 0.01


def test_binned_areas_with_rare_positives(spark):
    """20 positives among 20,000 scores, half of them above all others."""
    rng = random.Random(5)
    rows = [(0, float(i < 20), rng.random() + (1.0 if i < 10 else 0.0)) for i in range(20000)]
    df = spark.createDataFrame(rows, "g int, label double, s double")
    exact = metrics.curve_areas(df, ["g"], "label", "s").first()
    binned = metrics.binned_curve_areas(df, ["g"], "label", "s").first()
    assert exact["roc_auc"] == pytest.approx(_brute_roc([(int(l), s) for _, l, s in rows]), abs=1e-9)
    assert 0.5 <= exact["pr_auc"] < 0.6
    assert binned["roc_auc"] == pytest.approx(exact["roc_auc"], abs=0.01)
    assert binned["pr_auc"] == pytest.approx(exact["pr_auc"], abs=0.01)
