"""What the event jobs move between tasks, and what they sort (all rows are made up)."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from churnscope.jobs import lifecycle as jobs
from churnscope.jobs import reports as report_jobs
from churnscope.operators import cleaning, features, labels, profiling, reports, snapshots
from churnscope.plans.event_table import EventTable
from tests.conftest import data_dir
from tests.events import event, frame
from tests.test_plans import _plan

EVENTS = [event(user, hour, hour // 24, "NextSong", "free", 100 + hour) for user in range(5) for hour in range(0, 240, 5)]


@pytest.fixture
def unjoined(spark):
    """Small tables are exchanged as large ones are."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_events_without_copies_stay_in_their_partition(spark):
    late = event(1, 5, 0, "NextSong", "free", 105, received_delay_h=3)
    dealt = frame(spark, [*EVENTS, late]).repartition(3, "session_id")
    place = F.spark_partition_id().alias("place")
    before = {(r.user_id, r.ts): r.place for r in dealt.select("user_id", "ts", place).collect()}
    after = cleaning.collapse_copies(dealt).select("user_id", "ts", place).collect()
    moved = [(r.user_id, r.ts) for r in after if before[r.user_id, r.ts] != r.place]
    assert len(after) == len(EVENTS) and moved in ([], [("1", late[3])])


def test_profiles_add_up_events_before_any_sort(spark):
    plan = _plan(features.user_profile(frame(spark, EVENTS)))
    assert plan[plan.rindex("Aggregate(") - len("Hash"):].startswith("HashAggregate(")


def test_copies_are_counted_among_few_events(spark):
    checks = profiling.event_log_quality_checks(frame(spark, [*EVENTS, EVENTS[0], EVENTS[0], EVENTS[7]]))
    whole = _plan(checks).split("Exchange hashpartitioning(user_id")[1:]
    assert len(whole) == 1 and "getbit" in whole[0]
    assert {r.rule: r.violations for r in checks.collect()}["repeated_copy"] == 3


def test_an_empty_event_table_is_not_joined(spark):
    stored = EventTable(spark, tempfile.mkdtemp(prefix="events-")).read()
    assert "Join" not in _plan(frame(spark, EVENTS).join(stored, "user_id", "left"))


@pytest.mark.parametrize("job", [snapshots.first_event_per_user, snapshots.last_event_per_user, reports.label_overlap],
                         ids=lambda job: job.__name__)
def test_only_telling_events_are_sorted(spark, job):
    plan = _plan(job(frame(spark, EVENTS)))
    assert "getbit" in plan[plan.rindex("Sort ["):]


@pytest.mark.parametrize("pick", [labels.cohort_events, labels.non_cohort_events], ids=lambda pick: pick.__name__)
def test_events_of_other_users_stay_where_they_are(spark, unjoined, pick):
    log = frame(spark, EVENTS)
    picked = pick(log, frame(spark, [e for e in EVENTS if e[0] == "1"]))
    assert "getbit" in _plan(picked).split("Exchange hashpartitioning(user_id")[1]
    users = {"1"} if pick is labels.cohort_events else {"0", "2", "3", "4"}
    assert {r.user_id for r in picked.select("user_id").collect()} == users
    assert picked.count() == len(EVENTS) // 5 * len(users)


def test_labels_of_a_cohort_are_made_before_users_are_joined(spark, unjoined):
    log = frame(spark, EVENTS)
    made = labels.cohort_labels(log, frame(spark, [e for e in EVENTS if e[0] == "1"]))
    assert "max_by(" in _plan(made).split("SortMergeJoin")[1].split("Exchange")[0]
    assert [r.user_id for r in made.collect()] == ["1"]


@pytest.mark.parametrize("job, times", [
    (jobs.pre_churn_activity, 1),
    # Its shares refer to the same counts a second time, which Spark makes once.
    (report_jobs.churner_level_activity, 2),
], ids=["pre_churn_activity", "churner_level_activity"])
def test_copies_are_removed_once_in_a_report(spark, job, times):
    whole_events = re.findall(r"Exchange hashpartitioning\(user_id#\d+, session_id", _plan(job(spark, data_dir("sf0.01"))))
    assert len(whole_events) == times
