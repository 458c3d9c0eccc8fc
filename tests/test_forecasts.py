"""Offer reach, intervals, calibration, one-class fits and stored settings. All scores and events are made up."""

from __future__ import annotations

import datetime as dt
import random
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.jobs import forecasts, models
from churnscope.operators import metrics
from churnscope.plans import modeling, study
from churnscope.plans.movement import ActiveUsers
from churnscope.sources.schemas import MODEL_SCORES_SCHEMA
from tests.events import T0, event, frame

DAY = 86_400_000


def made_up_scores(seed: int) -> list[tuple]:
    """Runs with many ties, with one score only, without a positive, and with ids that share their start."""
    rng = random.Random(seed)
    rows = []
    for run, scores, share in ((1, range(900), 0.3), (2, [1.5], 0.4), (3, [-2.0, 0.0, 0.25], 0.2), (4, range(9), 0), (-5, [0.1, 0.2], 1)):
        for i in range(rng.choice([7, 300, 701])):
            label = float(rng.random() < share)
            rows.append((run, f"100000{rng.randrange(10**9)}-{i}", label, float(rng.choice(scores)), None, label))
    return rows


@pytest.mark.parametrize("ranges", [256, 4])
def test_offer_reach_equals_a_sorted_list(spark, monkeypatch, ranges):
    monkeypatch.setattr(metrics, "SCORE_RANGES", ranges)
    rows = made_up_scores(1)
    percents = [1, 10, 50, 100]
    got = {(r["run_id"], r["percent"]): r for r in metrics.offer_reach(
        spark.createDataFrame(rows, MODEL_SCORES_SCHEMA).repartition(5), percents).collect()}
    for run in {r[0] for r in rows}:
        order = sorted((-r[3], r[1].encode(), r[2]) for r in rows if r[0] == run)
        positives = sum(r[2] for r in order)
        for percent in percents:
            contacted = ceil(percent * len(order) / 100)
            reached = sum(r[2] for r in order[:contacted])
            r = got[run, percent]
            assert (r["contacted"], r["reached"]) == (contacted, reached)
            assert r["recall"] == (pytest.approx(reached / positives) if positives else None)
            assert r["lift"] == (pytest.approx(reached / contacted / (positives / len(order))) if positives else None)


def test_intervals_match_resampling_user_by_user(spark):
    rows = [r for r in made_up_scores(2) if r[0] in (1, 3)] + [(4, "a", 0.0, 1.0, None, 0.0)]
    scores = spark.createDataFrame(rows, MODEL_SCORES_SCHEMA)
    got = {r["run_id"]: r for r in metrics.area_intervals(scores).collect()}
    again = {r["run_id"]: r for r in metrics.area_intervals(scores.repartition(7)).collect()}
    assert got == again and got[4]["roc_auc_low"] is None and got[4]["pr_auc_high"] is None
    rng = np.random.default_rng(3)
    for run in (1, 3):
        label = np.array([r[2] for r in rows if r[0] == run])
        score = np.array([r[3] for r in rows if r[0] == run])
        areas = []
        for _ in range(2000):
            weight = rng.poisson(1, len(label))
            up, down = weight * label, weight * (1 - label)
            if up.sum() and down.sum():
                above = (score[:, None] > score).astype(float) + 0.5 * (score[:, None] == score)
                areas.append(up @ above @ down / up.sum() / down.sum())
        low, high = np.quantile(areas, [0.025, 0.975])
        spread = high - low
        assert abs(got[run]["roc_auc_low"] - low) < 0.15 * spread and abs(got[run]["roc_auc_high"] - high) < 0.15 * spread


def made_up_log(leavers: int, users: int = 40) -> list[tuple]:
    rng = random.Random(6)
    rows = []
    for user in range(users):
        rows += [event(user, 24 * d + rng.random(), d, "NextSong", "free", rng.randrange(100, 300), item=d) for d in range(user % 7 + 1)]
        if user < leavers:
            rows.append(event(user, 24 * 9, 9, "Cancellation Confirmation", "free"))
    return rows


def test_training_users_of_one_class_give_defined_models(spark, tmp_path):
    frame(spark, made_up_log(0)).write.parquet(f"{tmp_path}/activity_log.parquet")
    weights = models.logistic_regression_fit(spark, str(tmp_path)).collect()
    assert {r["coefficient"] for r in weights} == {0.0} and "(intercept)" in {r["feature"] for r in weights}
    for fit in (models.linear_svm_fit, models.random_forest_fit, models.gbt_fit):
        rows = fit(spark, str(tmp_path)).collect()
        assert rows and {r["prediction"] for r in rows} == {0.0}


def test_stored_steps_belong_to_their_settings(spark, tmp_path, monkeypatch):
    frame(spark, made_up_log(9)).write.parquet(f"{tmp_path}/activity_log.parquet")
    first = study.Study(spark, str(tmp_path)).store.root
    assert study.Study(spark, str(tmp_path)).store.root == first
    monkeypatch.setattr(modeling, "GBT_GRID", [(2, 8)])
    assert study.Study(spark, str(tmp_path)).store.root != first


def test_calibrated_and_explained_risks_keep_their_laws(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(modeling, "GBT_GRID", [(2, 8)])
    frame(spark, made_up_log(15)).write.parquet(f"{tmp_path}/activity_log.parquet")
    data = str(tmp_path)
    rows = sorted(forecasts.calibrated_churn_risk(spark, data).collect(), key=lambda r: r["raw_score"])
    known = [r for r in rows if r["split"] == "validation"]
    assert np.mean([r["probability"] for r in known]) == pytest.approx(np.mean([r["label"] for r in known]))
    assert all(a["probability"] <= b["probability"] + 1e-12 for a, b in zip(rows, rows[1:]))
    error = study.Study(spark, data).calibration_error("churn").first()
    assert error["users"] == len(rows) - len(known) and 0 <= error["calibration_error"] <= 1
    current = {r["user_id"]: r["probability"] for r in models.score_users_with_model(spark, data).collect()}
    weekly = forecasts.churn_risk_by_week(spark, data).collect()
    latest = {r["user_id"]: r["probability"] for r in sorted(weekly, key=lambda r: r["week_start"])}
    assert latest == pytest.approx(current)
    reasons = forecasts.churn_risk_reasons(spark, data).collect()
    assert {r["user_id"] for r in reasons} == {str(u) for u in range(15, 40)} and len(reasons) == 25 * 6
    for r in reasons:
        assert r["probability"] == pytest.approx(current[r["user_id"]])
        assert r["value"] != r["typical"] or r["effect"] == 0


def test_active_users_add_new_arrivals_only(spark, tmp_path):
    rows = [event(u, 24 * d, d, "Home", "free") for u, days in ((1, (0, 30)), (2, (0,)), (3, (30,))) for d in days]
    active = ActiveUsers(spark, f"{tmp_path}/active")
    early = [r for r in rows if r[3] < T0 + DAY]
    active.update(frame(spark, early))
    active.update(frame(spark, early))
    # Only what came later is read again: a user missing from the older rows stays counted.
    late = event(4, 0, 1, "Home", "free", received_delay_h=24 * 31)
    active.update(frame(spark, [r for r in rows if r not in early] + [late]))
    got = {r["day"]: tuple(r)[1:] for r in active.movement().collect()}
    assert got == {dt.date(2024, 1, 1): (3, 0, 3, 0), dt.date(2024, 1, 31): (2, 1, 1, 2)}
    assert active.summaries.read().select(F.count("day")).first()[0] == 3
