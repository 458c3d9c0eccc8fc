"""Exact quartiles on both paths against numpy, with heavy ties (made-up values)."""

from __future__ import annotations

import numpy as np
import pytest

from churnscope.operators.box import box_summary


@pytest.mark.parametrize("max_distinct", [1_000_000, 0])
def test_quartiles_and_whiskers(spark, max_distinct):
    rng = np.random.default_rng(5)
    groups = {"a": np.round(rng.gamma(2.0, 50.0, 30_000), 1), "b": rng.integers(0, 4, 5_000).astype(float),
              "c": np.array([7.0])}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in box_summary(df, "x", ["g"], with_mean=True, max_distinct_in_task=max_distinct).collect()}
    for g, xs in groups.items():
        q1, med, q3 = np.percentile(xs, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3), rel=1e-12)
        assert r["n"] == len(xs) and r["mean"] == pytest.approx(xs.mean())
        assert r["whisker_low"] == xs[xs >= lo].min() and r["whisker_high"] == xs[xs <= hi].max()
        assert r["n_outliers"] == int(((xs < lo) | (xs > hi)).sum())
