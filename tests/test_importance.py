"""Cumulative importance and the inclusive 75% selection."""

from __future__ import annotations

import pytest

from churnscope.operators import importance


def test_running_sum_and_selection(spark):
    rows = [(1, "a", .5), (1, "b", .25), (1, "c", .125), (1, "d", .1171875), (1, "e", .0078125),
            (2, "x", .9), (2, "y", .1), (3, "z", .005)]
    imp = spark.createDataFrame(rows, "run_id long, feature string, score double")
    ranked = {(r["run_id"], r["feature"]): r for r in importance.cumulative_importance(imp).collect()}
    assert (1, "e") not in ranked
    assert [ranked[(1, f)]["cumsum"] for f in "abcd"] == pytest.approx([.5, .75, .875, .9921875])
    chosen = {(r["run_id"], r["feature"]) for r in importance.select_features(imp).collect()}
    # Boundary inclusive; a dominant feature is kept alone; nothing above 0.01 selects nothing.
    assert chosen == {(1, "a"), (1, "b"), (2, "x")}
