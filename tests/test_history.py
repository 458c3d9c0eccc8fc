"""Features, plans and steps as of an earlier time, against plain loops and the log cut at that time.

All events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from churnscope.config import NUMERIC_FEATURES
from churnscope.operators import drift, features, history
from churnscope.plans import backtest
from tests.events import HOUR, T0, event, frame, golden_rows

PAGES = ["NextSong", "Home", "Roll Advert", "Upgrade", "Submit Upgrade", "Downgrade", "Submit Downgrade", "Cancel", "Thumbs Up"]
WEEK = 7 * 24


def made_up_log(seed: int, users: int = 6, events: int = 60, hours: int = 5 * WEEK):
    """Visits at whole hours, so that many share a time; devices and states change."""
    rng = random.Random(seed)
    rows = []
    for user in range(1, users + 1):
        for i in range(events):
            page = rng.choice(PAGES)
            rows.append(event(user, rng.randrange(hours), i, page, rng.choice(["free", "paid"]),
                              rng.randrange(100, 400) if page == "NextSong" else None, item=i,
                              agent_platform=rng.choice(["X11; Linux", "iPhone; CPU", "Windows NT 6.1; WOW64"]),
                              location=rng.choice(["Fresno, CA", "Reno, NV"]), registration=T0 - rng.choice([1, 2]) * HOUR))
    return rows


def test_weekly_profiles_equal_the_profile_of_the_log_cut_there(spark):
    clean = frame(spark, made_up_log(1)).cache()
    weekly = history.weekly_profiles(clean).collect()
    compared = ["listening_hours", *NUMERIC_FEATURES[1:], "gender", "end_level"]
    for week in sorted({r["week_start"] for r in weekly}):
        end = (week - dt.date(1970, 1, 1)).days * 24 * HOUR + WEEK * HOUR
        cut = {r["user_id"]: r for r in features.user_profile(clean.filter(clean["ts"] < end)).collect()}
        for row in (r for r in weekly if r["week_start"] == week):
            whole = cut[row["user_id"]]
            assert [row[c] for c in compared] == pytest.approx([whole[c] for c in compared])
            assert set(row["os_versions"]) == set(whole["os_versions"]) and set(row["states"]) == set(whole["states"])


def test_plan_at_events_equals_a_lookup(spark):
    rows = made_up_log(2, hours=60)
    got = history.plan_at_events(frame(spark, rows).repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        changes = [(e[3], e[7] == "Submit Upgrade") for e in rows
                   if e[0] == r["user_id"] and e[3] < r["ts"] and e[7] in ("Submit Upgrade", "Submit Downgrade")]
        since, upgrade = max(changes, default=(None, None))
        plan = None if upgrade is None else "paid" if upgrade else "free"
        assert (r["plan"], r["plan_since"]) == (plan, since)
        assert r["agrees"] == (None if plan is None else r["level"] == plan)


def test_funnel_equals_a_search_through_all_visits(spark):
    rows = made_up_log(3, users=25, events=12, hours=40 * 24)
    got = {(r["path"], r["step"]): r["users"] for r in history.funnel(frame(spark, rows)).collect()}
    for path, pages in history.FUNNELS.items():
        reached = {}
        for user in {r[0] for r in rows}:
            visits = [(r[3], r[7]) for r in rows if r[0] == user]
            open_ = [(ts, ts) for ts, page in visits if page == pages[0]]
            for step, page in enumerate(pages, 1):
                if step > 1:
                    open_ = [(start, ts) for start, last in open_ for ts, p in visits
                             if p == page and last < ts <= start + 14 * 24 * HOUR]
                reached[step] = reached.get(step, 0) + bool(open_)
        assert {step: got[path, step] for step in reached} == reached


def test_snapshots_know_nothing_of_later_events(spark):
    date = dt.date(2024, 1, 20)
    start = (date - dt.date(1970, 1, 1)).days * 24 * HOUR
    rows = made_up_log(4) + [event(2, 18 * 24, 1, "Cancellation Confirmation", "paid"),
                             event(3, 19 * 24, 1, "Cancellation Confirmation", "paid"),
                             event(4, 33 * 24, 1, "Cancellation Confirmation", "paid")]
    before = backtest.snapshot(frame(spark, rows), date)
    labels = {r["user_id"]: r["churn"] for r in before.collect()}
    # User 2 has left already, user 3 leaves on the day itself, user 4 just after the two weeks.
    assert labels == {"1": 0, "3": 1, "4": 0, "5": 0, "6": 0}
    shifted = [r if r[3] < start else (*r[:3], r[3] + 40 * 24 * HOUR, *r[4:]) for r in rows]
    after = backtest.snapshot(frame(spark, shifted), date)
    same = [c for c in before.columns if c not in ("churn", "os_versions", "states")]
    assert sorted(map(tuple, before.select(same).collect())) == sorted(map(tuple, after.select(same).collect()))


def test_drift_of_hand_made_weeks(spark):
    # Baseline: friends added 0, 0, 1, 2 by four users; next week both active users add 3.
    monday = dt.date(2024, 1, 1)
    rows = [event(u, 1 + i, 1, "Add Friend", "free", item=i) for u, n in ((3, 1), (4, 2)) for i in range(n)]
    rows += [event(u, 0, 1, "Home", "free") for u in (1, 2, 3, 4)]
    rows += [event(u, WEEK + i, 2, "Add Friend", "free", item=i) for u in (1, 2) for i in range(3)]
    got = {r["feature"]: r for r in drift.feature_drift(frame(spark, rows), monday).collect()}
    friend = got["add_friend"]
    # Cuts at 0, 1 and 2; a value on a cut lies below it, so the bin above 2 was empty.
    from math import log
    least = 0.0001
    expected = sum((w - b) * log(w / b) for w, b in ((least, 0.5), (least, 0.25), (least, 0.25), (1, least)))
    assert (friend["users"], friend["mean"]) == (2, 3.0) and friend["psi"] == pytest.approx(expected)
    assert got["thumbs_up"]["psi"] == 0
    nobody = drift.feature_drift(frame(spark, golden_rows()), dt.date(2023, 12, 25)).collect()
    assert nobody and all(r["psi"] is None for r in nobody)
