"""Small hand-built event logs for tests (all names and values are made up)."""

from __future__ import annotations

import datetime as dt

from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA

T0 = 1704067200000  # 2024-01-01 00:00 UTC
HOUR = 3_600_000
AGENT = "Mozilla/5.0 ({}) Engine/1.0 (KHTML, like Gecko)"


def event(user, hour, session, page, level, length=None, *, first_name="x", received_delay_h=0.0,
          agent_platform="Macintosh; Intel Mac OS X 10_9", location="Fresno, CA", gender="M",
          registration=T0, item=0, song=None, artist=None, ts=None):
    ts = T0 + int(hour * HOUR) if ts is None else ts
    received = dt.datetime.fromtimestamp(ts / 1000 + received_delay_h * 3600, dt.timezone.utc).replace(tzinfo=None)
    signed = first_name is not None
    if page == "NextSong" and song is None and length is not None:
        song, artist = f"song {user}-{hour}", "artist"
    return (
        str(user) if signed else "", session, item, ts, received, "Logged In" if signed else "Guest", level, page,
        "PUT" if page == "NextSong" else "GET", 200, first_name, "y" if signed else None,
        gender if signed else None, location if signed else None,
        AGENT.format(agent_platform) if signed else None, registration if signed else None,
        artist, song, float(length) if length is not None else None,
    )


def golden_rows():
    """Users 1-6 cover every plan trajectory; users 3 and 4 are out of time order on purpose."""
    e = event
    return [
        e(1, 1, 1, "NextSong", "free", 1800), e(1, 2, 1, "NextSong", "free", 1800),
        e(1, 3, 1, "Thumbs Up", "free"), e(1, 24, 2, "NextSong", "free", 3600),
        e(1, 48, 3, "Cancellation Confirmation", "free"),
        e(2, 1, 1, "NextSong", "paid", 900), e(2, 2, 1, "Submit Downgrade", "paid"), e(2, 24, 2, "Home", "free"),
        e(3, 3, 1, "Submit Downgrade", "paid"), e(3, 1, 1, "Submit Upgrade", "free"),
        e(3, 2, 1, "NextSong", "paid", 7200), e(3, 12, 2, "Add Friend", "free"),
        e(4, 2, 1, "Submit Upgrade", "free"), e(4, 1, 1, "Submit Downgrade", "paid"),
        e(4, 3, 1, "NextSong", "paid", 1800), e(4, 6, 1, "Thumbs Down", "paid"),
        e(5, 1, 1, "Submit Upgrade", "free"), e(5, 72, 2, "Add to Playlist", "paid"),
        e(6, 1, 1, "NextSong", "paid", 3600), e(6, 2, 1, "Submit Downgrade", "paid"),
        e(6, 24, 2, "Cancellation Confirmation", "free"),
        e("guest", 1, 9, "Login", "free", first_name=None),
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY_LOG_SCHEMA)
