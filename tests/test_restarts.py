"""Streams resume from their checkpoints, and merges are idempotent.

Inputs are made-up events split into arrival-ordered files; a stream reads
the first files, stops, and resumes after more files land. The final rows
must equal the batch computation over everything, copies counted once.
"""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F
from churnscope.operators import cleaning, features
from churnscope.plans.event_table import EventTable
from churnscope.sources.schemas import LOG_LINES_SCHEMA
from churnscope.streaming import ingest, live
from tests.compare import assert_same_rows
from tests.events import T0, event, frame

SPAN_DAYS = 61


def _rows():
    rows = []
    for u in range(1, 6):
        for h in range(0, 60, 3):
            rows.append(event(u, h, 100 + h // 24, "NextSong", "free" if u % 2 else "paid", 200 + u + h,
                              item=h, received_delay_h=0.1))
        rows.append(event(u, 61, 200, "Home", "free", item=1))
    rows.append(event(1, 62, 300, "Cancellation Confirmation", "paid", item=2))
    late = event(2, 5, 900, "NextSong", "free", 321, item=9, received_delay_h=50)   # arrives two days late
    copy = event(3, 6, 101, "NextSong", "free", 209, item=6, received_delay_h=30)    # re-sent copy
    behind = event(4, 0, 500, "NextSong", "free", 100, ts=T0 - 365 * 24 * 3_600_000)  # clock a year behind
    return rows + [late, copy, behind]


def _chunks(rows, n=3):
    ordered = sorted(rows, key=lambda r: r[4])
    size = (len(ordered) + n - 1) // n
    return [ordered[i * size:(i + 1) * size] for i in range(n)]


def _land(spark, rows, folder):
    frame(spark, rows).coalesce(1).write.parquet(folder)


def test_session_hours_resume(spark):
    base = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    rows = _rows()
    for i, chunk in enumerate(_chunks(rows)):
        _land(spark, chunk, f"{base}/c{i}")
        result = live.session_hours(spark, f"{base}/c*", out)
    resumed = live.session_hours(spark, f"{base}/c*", out)  # nothing new: no change
    clean = cleaning.clean_log(frame(spark, rows))
    expected = features.session_listening_hours(clean).join(
        clean.where("page = 'NextSong' and length is not null").groupBy("user_id", "session_id").agg(
            F.max("ts").alias("last_ts")), ["user_id", "session_id"])
    assert_same_rows(result.collect(), expected.select("user_id", "session_id", "plays", "hours", "last_ts").collect())
    assert_same_rows(resumed.collect(), result.collect())


def test_hourly_counts_incremental_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    rows = _rows()
    span = live.LogSpan(T0, T0 + SPAN_DAYS * 86_400_000)
    for i, chunk in enumerate(_chunks(rows)):
        _land(spark, chunk, f"{base}/c{i}")
        result = live.hourly_page_counts(spark, f"{base}/c*", out, span=span)
    clean = cleaning.clean_log(frame(spark, rows)).where(F.col("ts") >= T0)
    expected = clean.groupBy(F.timestamp_millis(F.col("ts") - F.pmod("ts", F.lit(3_600_000))).alias("w"), "page").count()
    assert_same_rows(result.collect(), expected.collect())
    outside = [r for r in rows if r[3] < T0 and r[10] is not None]
    side = live.AppendTable(spark, f"{out}/outside_span", live.ACTIVITY_LOG_SCHEMA).read()
    assert side.count() == len(outside)


def test_late_copies_and_files_count_once(spark):
    """A copy a month later adds nothing, and an event in a file that lands after newer ones is not lost."""
    base, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    play = event(1, 1, 100, "NextSong", "free", 3600, item=1)
    newer = event(1, 1000, 101, "NextSong", "free", 1800, item=2)
    copy = event(1, 1, 100, "NextSong", "free", 3600, item=1, received_delay_h=30 * 24)
    overdue = event(1, 2, 100, "NextSong", "free", 7200, item=3)
    span = live.LogSpan(T0, T0 + SPAN_DAYS * 86_400_000)
    for i, rows in enumerate([[play], [newer], [copy, overdue]]):
        _land(spark, rows, f"{base}/c{i}")
        sessions = live.session_hours(spark, f"{base}/c*", f"{out}/sessions")
        counts = live.hourly_page_counts(spark, f"{base}/c*", f"{out}/counts", span=span)
    got = {r["session_id"]: (r["plays"], r["hours"]) for r in sessions.collect()}
    assert got == {100: (2, 3.0), 101: (1, 0.5)}
    assert sorted(r["events"] for r in counts.collect()) == [1, 1, 1]


def test_merge_keeps_the_earliest_arrival_in_any_order(spark):
    first = event(1, 1, 100, "NextSong", "free", 200, item=1, received_delay_h=2)
    later = event(1, 1, 100, "NextSong", "free", 200, item=1, received_delay_h=6)
    other = event(2, 1, 100, "Home", "free", item=1)
    for order in ([first, later], [later, first]):
        table = EventTable(spark, tempfile.mkdtemp(prefix="t-") + "/events")
        assert table.merge(frame(spark, [order[0], other])) == 2
        assert table.merge(frame(spark, [order[1]])) == 0
        assert_same_rows(table.read().collect(), frame(spark, [first, other]).collect())


def test_cancellations_once_per_user(spark):
    base = tempfile.mkdtemp(prefix="src-")
    rows = _rows() + [event(1, 62, 300, "Cancellation Confirmation", "paid", item=2, received_delay_h=40)]
    out = tempfile.mkdtemp(prefix="out-")
    for i, chunk in enumerate(_chunks(rows)):
        _land(spark, chunk, f"{base}/c{i}")
        result = live.cancellations(spark, f"{base}/c*", out)
    got = result.collect()
    assert [r["user_id"] for r in got] == ["1"]
    assert got[0]["level"] == "paid" and got[0]["cancel_ts"] == T0 + 62 * 3_600_000


def test_number_out_of_range_does_not_stop_the_ingest(spark):
    # A made-up line whose status is too large for its column.
    lines = spark.createDataFrame(_lines([_event_json(1, 1000, status=3_000_000_000)], "f.json", 0), LOG_LINES_SCHEMA)
    rows = ingest.deliveries.typed_events(ingest.deliveries.classify(lines)).collect()
    assert [(r["ts"], r["status"]) for r in rows] == [(1000, None)]


def test_a_line_is_one_whole_object(spark):
    # Made-up lines: events that share a line, text after an event, repeated keys and very large numbers.
    one, two = _event_json(1, 1000), _event_json(2, 2000)
    large = 2**70
    cases = {
        f"{one} {two}": "not_json", f"{one},{two}": "not_json", f"{one}]": "not_json", f"{one}}} x": "not_json",
        f"{one}] {two}": "not_json", f'{one},"x":1': "not_json", f"[{one}]": "not_json", "null": "not_json", " ": "not_json",
        f" {one}\t": None, one[:-1] + ', "page": "Home"}': None, one[:-1] + ', "new": 1, "new": 2}': None,
        _event_json(1, 3, registration=large): None, _event_json(1, 3, registration=1.0): "wrong_type",
        _event_json(1, large): "wrong_type", _event_json(1, 3, userId=7): "wrong_type", "{}": "missing_field",
    }
    lines = spark.createDataFrame(_lines(cases, "f.json", 0), LOG_LINES_SCHEMA)
    classified = ingest.deliveries.classify(lines)
    assert {r["line"]: r["reason"] for r in classified.collect()} == cases
    events = {r["line_no"]: r for r in ingest.deliveries.typed_events(classified).collect()}
    assert events[11]["page"] == "Home" and events[13]["registration"] is None


def _lines(rows_json, file_name, start_received):
    import datetime as dt
    return [(file_name, i + 1, line, dt.datetime(2026, 11, 27, 12) + dt.timedelta(seconds=start_received + i))
            for i, line in enumerate(rows_json)]


def _event_json(user, ts, page="NextSong", level="free", **extra):
    body = {"ts": ts, "userId": str(user), "sessionId": 5, "page": page, "auth": "Logged In", "method": "PUT",
            "status": 200, "level": level, "itemInSession": ts % 7, "firstName": "x", "lastName": "y"}
    body.update(extra)
    return json.dumps(body)


def test_stream_ingest_resume_and_quarantine(spark):
    # Made-up deliveries: the second file repeats a line, holds a cut-off line and a bad level.
    first = [_event_json(1, 1000), _event_json(2, 2000), ""]
    second = [_event_json(2, 2000), '{"ts": 3000, "userId": "3"', _event_json(3, 4000, level="gold"),
              _event_json(3, 5000, length=200.5)]
    base = tempfile.mkdtemp(prefix="lines-")
    spark.createDataFrame(_lines(first, "f1.json", 0), LOG_LINES_SCHEMA).coalesce(1).write.parquet(f"{base}/a")
    out = tempfile.mkdtemp(prefix="out-")
    ingest.ingest(spark, f"{base}/*", out)
    spark.createDataFrame(_lines(second, "f2.json", 100), LOG_LINES_SCHEMA).coalesce(1).write.parquet(f"{base}/b")
    events = ingest.ingest(spark, f"{base}/*", out)
    again = ingest.ingest(spark, f"{base}/*", out)
    assert sorted(r["ts"] for r in events.collect()) == [1000, 2000, 5000]
    assert again.count() == 3
    quarantine = ingest.AppendTable(spark, f"{out}/quarantine", ingest.QUARANTINE_SCHEMA).read()
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["bad_level", "not_json", "not_json"]


def test_merge_is_idempotent_and_order_free(spark):
    rows = _rows()
    a, b = frame(spark, rows[:40]), frame(spark, rows[30:])
    t1 = EventTable(spark, tempfile.mkdtemp(prefix="t1-") + "/events")
    t1.merge(a)
    t1.merge(b)
    assert t1.merge(b) == 0
    t2 = EventTable(spark, tempfile.mkdtemp(prefix="t2-") + "/events")
    t2.merge(b)
    t2.merge(a)
    assert_same_rows(t1.read().collect(), t2.read().collect())
    assert_same_rows(t1.read().collect(), cleaning.collapse_copies(frame(spark, rows)).collect())


def test_versioned_table_snapshot_keeps_latest_rows(spark):
    from churnscope.streaming.sinks import VersionedTable

    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/t", ["user_id"], live.CANCEL_SCHEMA)

    def rows(vals):
        return spark.createDataFrame(vals, live.CANCEL_SCHEMA)

    table.write_batch(rows([("a", 1, None, "free"), ("b", 2, None, "paid")]), 0)
    table.write_batch(rows([("a", 3, None, "paid")]), 1)
    table.snapshot()
    table.write_batch(rows([("a", 9, None, "free")]), 1)  # a replayed batch is ignored
    table.write_batch(rows([("c", 4, None, "free")]), 2)
    got = sorted((r["user_id"], r["cancel_ts"]) for r in table.current().collect())
    assert got == [("a", 3), ("b", 2), ("c", 4)]


def test_label_table_snapshot(spark):
    from churnscope.plans.labels_table import LabelTable

    schema = "user_id string, churn int, downgrade int, last_change string, end_level string, end_level_downgrade_only string"
    table = LabelTable(spark, tempfile.mkdtemp(prefix="lt-") + "/labels")
    table.update(spark.createDataFrame([("1", 0, 0, None, "free", "paid"), ("2", 1, 0, None, "paid", "paid")], schema))
    table.update(spark.createDataFrame([("1", 1, 0, None, "free", "paid")], schema))
    table.snapshot()
    out = table.upsert(spark.createDataFrame([("3", 0, 1, "Submit Downgrade", "free", "free"),
                                              ("2", 1, 0, None, "paid", "paid")], schema))
    got = {r["user_id"]: (r["churn"], r["changed"]) for r in out.collect()}
    assert got == {"1": (1, False), "2": (1, False), "3": (0, True)}
