"""Row comparison of a Spark result with expected rows, order-insensitive."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 9):
    """Rows as tuples of comparable values; floats rounded to ``digits`` significant digits."""
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual, expected, rel: float = 1e-9, name: str = ""):
    """Same multiset of rows; floats compared with relative tolerance ``rel``."""
    a, e = normalise(actual, 6), normalise(expected, 6)
    assert len(a) == len(e), f"{name}: {len(a)} rows, expected {len(e)}"
    fa, fe = normalise(actual, 17), normalise(expected, 17)
    order_a = sorted(range(len(a)), key=lambda i: _key(a[i]))
    order_e = sorted(range(len(e)), key=lambda i: _key(e[i]))
    for i, j in zip(order_a, order_e):
        if not _close(fa[i], fe[j], rel):
            raise AssertionError(f"{name}: row differs\n  got      {fa[i]}\n  expected {fe[j]}")
