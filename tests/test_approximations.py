"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnscope.jobs import activity
from churnscope.operators import cleaning, songs
from churnscope.sources.tables import read_activity_log
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_top_songs_guarantee(spark, tables):
    clean = cleaning.clean_log(read_activity_log(spark, tables))
    exact = {r["song"]: r["plays"] for r in songs.song_play_counts(clean).collect()}
    n = sum(exact.values())
    approx = {r["song"]: r["plays_approx"] for r in activity.approx_top_songs(spark, tables).collect()}
    assert len(approx) == min(100, len(exact))
    hundredth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    for song, plays in exact.items():
        if plays > hundredth + 0.001 * n:
            assert song in approx
    for song, plays in approx.items():
        assert abs(plays - exact[song]) <= 0.001 * n


def test_length_quantiles_rank_error(spark, tables):
    clean = cleaning.clean_log(read_activity_log(spark, tables))
    values = sorted(r["length"] for r in clean.where("page = 'NextSong' and length is not null").select("length").collect())
    n = len(values)
    rows = activity.approx_song_length_quantiles(spark, tables).collect()
    assert {r["p"] for r in rows} == {0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99}
    import bisect
    for r in rows:
        assert r["n"] == n
        # A tied value occupies a range of ranks: from (values below it) + 1 to (values at or below it).
        lo, hi = bisect.bisect_left(values, r["value"]) + 1, bisect.bisect_right(values, r["value"])
        assert r["value"] in values
        assert lo - 0.001 * n - 1 <= r["p"] * n <= hi + 0.001 * n + 1


def test_daily_listeners_within_bound(spark, tables):
    signed = read_activity_log(spark, tables).where("first_name is not null and page = 'NextSong'")
    exact = {r["day"]: r["n"] for r in signed.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    exact[None] = signed.select("user_id").distinct().count()
    got = {r["day"]: r["listeners_approx"] for r in activity.approx_daily_listeners(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n, day
        else:
            assert abs(got[day] - n) <= 0.05 * n, day


def test_binned_job_equals_exact_on_small_runs(spark, tables):
    from churnscope.jobs import scores
    binned = {r["run_id"]: r for r in scores.binned_pr_auc(spark, tables).collect()}
    exact_pr = {r["run_id"]: r["pr_auc_score"] for r in scores.pr_auc(spark, tables).collect()}
    exact_roc = {r["run_id"]: r["roc_auc_score"] for r in scores.roc_auc(spark, tables).collect()}
    for run, r in binned.items():
        assert r["pr_auc_approx"] == pytest.approx(exact_pr[run], abs=1e-12) if exact_pr[run] is not None else r["pr_auc_approx"] is None
        assert r["roc_auc_approx"] == pytest.approx(exact_roc[run], abs=1e-12) if exact_roc[run] is not None else r["roc_auc_approx"] is None
