"""Names and constants shared by every operator.

The page names, device recoding tables and thresholds below are the values
the churn analysis is defined by; they are kept together so a reader can
check them in one place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The 19 columns of the activity log, in table order.
EVENT_COLUMNS = [
    "user_id", "session_id", "item_in_session", "ts", "received_at", "auth",
    "level", "page", "method", "status", "first_name", "last_name", "gender",
    "location", "user_agent", "registration", "artist", "song", "length",
]

# An event is the set of these 18 fields: two rows that agree on all of them
# are copies of one event, whatever their arrival time.
EVENT_FIELDS = [c for c in EVENT_COLUMNS if c != "received_at"]

# Page values that carry meaning for labels and features.
PAGE_CANCEL = "Cancellation Confirmation"
PAGE_SUBMIT_DOWNGRADE = "Submit Downgrade"
PAGE_SUBMIT_UPGRADE = "Submit Upgrade"
PAGE_PLAY = "NextSong"
PLAN_CHANGE_PAGES = [PAGE_SUBMIT_UPGRADE, PAGE_SUBMIT_DOWNGRADE]

# Per-user page counts used as model features: (page value, feature name).
SOCIAL_PAGES = [
    ("Add Friend", "add_friend"),
    ("Add to Playlist", "add_to_playlist"),
    ("Thumbs Down", "thumbs_down"),
    ("Thumbs Up", "thumbs_up"),
]

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
SECONDS_PER_HOUR = 3600.0

# Platform token (text in the user agent's first parentheses, cut at the
# first ';') to operating system family. Tokens starting with 'Windows NT'
# are Windows as well; any other token stays as it is.
OS_FAMILY_BY_TOKEN = {
    "Macintosh": "Mac",
    "iPhone": "Mac",
    "iPad": "Mac",
    "X11": "Linux",
    "compatible": "Windows",
}
WINDOWS_NT_PREFIX = "Windows NT"

# Platform token to operating system version, the model's device feature.
# 'iPhone' and 'iPad' are deliberately absent: they stay as they are.
OS_VERSION_BY_TOKEN = {
    "Macintosh": "Mac",
    "X11": "Linux",
    "Windows NT 5.1": "Windows XP",
    "Windows NT 6.0": "Windows Vista",
    "Windows NT 6.1": "Windows 7",
    "Windows NT 6.2": "Windows 8.0",
    "Windows NT 6.3": "Windows 8.1",
    "compatible": "Windows 7",
}

# Ordered substring rules over the whole platform text, as used by the
# exploration reports: the first rule whose text occurs wins.
OS_RULES = [
    ("Macintosh", "Mac"),
    ("iPhone", "iPhone"),
    ("iPad", "iPad"),
    ("X11", "Linux"),
    ("Windows NT 5.1", "Windows XP"),
    ("Windows NT 6.0", "Windows Vista"),
    ("Windows NT 6.1", "Windows 7"),
    ("Windows NT 6.2", "Windows 8"),
    ("Windows NT 6.3", "Windows 8.1"),
]

# Numeric user features, in training-set slot order.
NUMERIC_FEATURES = [
    "listening_hours", "add_friend", "add_to_playlist", "thumbs_down",
    "thumbs_up", "tenure_days",
]

# Seed of the reproducible user split (train 60%, validation 20%, test 20%).
SPLIT_SEED = 139
SPLIT_TRAIN = 0.6
SPLIT_VALIDATION = 0.8

# Importance threshold and cumulative budget for feature reduction.
MIN_IMPORTANCE = 0.01
IMPORTANCE_BUDGET = 0.75


@dataclass(frozen=True)
class LogSpan:
    """Event-time span a log is expected to cover, as epoch milliseconds.

    ``start_ms`` is inclusive, ``end_ms`` exclusive.
    """

    start_ms: int
    end_ms: int


# The span of the delivered activity log: 2026-10-01 to 2026-12-01 UTC.
DEFAULT_SPAN = LogSpan(start_ms=1_790_812_800_000, end_ms=1_796_083_200_000)

# Monday of the log's first whole week, with which later behaviour is compared.
DRIFT_BASELINE = dt.date(2026, 10, 5)

# Dates on which forecasts of churn are tested, with two weeks of the log after each.
BACKTEST_DATES = [dt.date(2026, 10, 29), dt.date(2026, 11, 5), dt.date(2026, 11, 12)]
