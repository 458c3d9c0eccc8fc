"""Labels, trajectories, end levels and per-user features on a hand-built log."""

from __future__ import annotations

import pytest

from churnscope.operators import cleaning, features, labels, reports
from tests.events import event, frame, golden_rows

EXPECTED = {
    # user: churn, trajectory, downgrade, end level observed, end level downgrade-only, hours, tenure days
    "1": (1, "none", 0, "free", "paid", 2.0, 2.0),
    "2": (0, "down_only", 1, "free", "free", 0.25, 1.0),
    "3": (0, "both_down", 1, "free", "free", 2.0, 0.5),
    "4": (0, "both_up", 0, "paid", "paid", 0.5, 0.25),
    "5": (0, "up_only", 0, "paid", "paid", 0.0, 3.0),
    "6": (1, "down_only", 1, "free", "free", 1.0, 1.0),
}


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_log(frame(spark, golden_rows()))


def test_labels(clean):
    got = {r["user_id"]: r for r in labels.user_labels(clean).collect()}
    assert set(got) == set(EXPECTED)
    for user, (churn, _, down, observed, down_only, _, _) in EXPECTED.items():
        r = got[user]
        assert (r["churn"], r["downgrade"], r["end_level"], r["end_level_downgrade_only"]) == (
            churn, down, observed, down_only), user


def test_trajectory(clean):
    got = {r["user_id"]: r["trajectory"] for r in labels.plan_trajectory(clean).collect()}
    assert got == {u: e[1] for u, e in EXPECTED.items()}


def test_downgrade_matches_trajectory(clean):
    traj = {r["user_id"]: r["trajectory"] for r in labels.plan_trajectory(clean).collect()}
    down = {r["user_id"]: r["downgrade"] for r in labels.user_labels(clean).collect()}
    for user, t in traj.items():
        assert down[user] == (1 if t in ("down_only", "both_down") else 0)


def test_hours_and_tenure(clean):
    got = {r["user_id"]: r for r in features.user_feature_table(features.user_profile(clean)).collect()}
    for user, e in EXPECTED.items():
        assert got[user]["listening_hours"] == pytest.approx(e[5])
        assert got[user]["tenure_days"] == pytest.approx(e[6])
    assert got["1"]["thumbs_up"] == 1 and got["4"]["thumbs_down"] == 1 and got["3"]["add_friend"] == 1


def test_cohort_summary(clean):
    rows = {r["churn"]: r for r in reports.churn_cohort_summary(clean).collect()}
    assert rows[1]["n_users"] == 2 and rows[0]["n_users"] == 4
    assert rows[1]["avg_hours"] == pytest.approx((2.0 + 1.0) / 2)
    assert rows[0]["avg_tenure_days"] == pytest.approx((1.0 + 0.5 + 0.25 + 3.0) / 4)


def test_plan_change_cohorts_partition_changers(clean):
    rows = labels.plan_change_cohorts(clean).collect()
    cohorts = {}
    for r in rows:
        cohorts.setdefault(r["cohort"], set()).add(r["user_id"])
    assert cohorts["both"] == {"3", "4"}
    assert cohorts["net_down"] == {"2", "3", "6"}
    assert cohorts["net_up"] == {"4", "5"}
    assert not cohorts["net_down"] & cohorts["net_up"]


def test_timestamp_tie_counts_upgrade_as_later(spark):
    rows = [event(7, 5, 1, "Submit Downgrade", "paid"), event(7, 5, 1, "Submit Upgrade", "free", item=1)]
    got = labels.user_labels(cleaning.clean_log(frame(spark, rows))).collect()[0]
    assert got["last_change"] == "Submit Upgrade" and got["downgrade"] == 0 and got["end_level"] == "paid"


def test_copies_collapse_and_keep_earliest_arrival(spark):
    first = event(8, 1, 1, "NextSong", "free", 600)
    late_copy = event(8, 1, 1, "NextSong", "free", 600, received_delay_h=30)
    clean = cleaning.clean_log(frame(spark, [late_copy, first, first]))
    rows = clean.collect()
    assert len(rows) == 1 and rows[0]["received_at"] == first[4]


def test_empty_and_guest_only_logs(spark):
    only_guests = frame(spark, [event("g", 1, 1, "Home", "free", first_name=None)])
    assert cleaning.clean_log(only_guests).count() == 0
    assert labels.user_labels(cleaning.clean_log(only_guests)).count() == 0
    empty = frame(spark, [])
    assert reports.churn_cohort_summary(cleaning.clean_log(empty)).count() == 0
