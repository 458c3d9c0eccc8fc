"""Physical plans: no Python evaluation in the relational jobs, filters reach the scan."""

from __future__ import annotations

import pytest

from churnscope.jobs import activity, events, features, reports, scores
from tests.conftest import data_dir

NATIVE_JOBS = [
    reports.churn_cohort_summary, reports.activity_by_dimension, reports.activity_by_label,
    reports.listening_by_label, reports.users_by_label, events.user_labels, events.first_event_per_user,
    activity.session_summary, activity.daily_active_users, activity.event_log_quality_checks,
    activity.song_play_distribution, scores.roc_auc, scores.model_comparison_report, features.user_split,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_signed_in_filter_is_pushed_to_the_scan(spark):
    plan = _plan(reports.churn_cohort_summary(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(first_name)]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(events.device_attributes(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<user_agent:string>" in plan


def test_copies_collapse_in_one_exchange(spark):
    plan = _plan(events.clean_log(spark, data_dir("sf0.01")))
    # Whole events go through one exchange, which only possible copies reach. Hashes, and the filter made of
    # them, have three small ones in each of both branches.
    events_moved = plan.split("Exchange hashpartitioning(user_id")[1:]
    assert len(events_moved) == 1 and "getbit" in events_moved[0]
    assert plan.count("Exchange") == 1 + 2 * 3


def test_labels_hash_events_before_any_sort(spark):
    plan = _plan(events.user_labels(spark, data_dir("sf0.01")))
    scan_side = plan[plan.rindex("Aggregate(") - len("Hash") :]
    assert scan_side.startswith("HashAggregate(")
