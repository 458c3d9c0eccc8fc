"""Quartiles over the cluster, and categories whose feature names meet."""

from __future__ import annotations

import random
from math import ceil

import pytest

from churnscope.operators import features
from churnscope.plans.training import vocabulary_from_profile


def test_discrete_quantiles_match_sorting(spark):
    rng = random.Random(3)
    columns = {
        "spread": [rng.lognormvariate(0, 6) for _ in range(3000)],
        "ties": [float(rng.choice([0, 0, 0, 1, 7])) for _ in range(3000)],
        "gaps": [rng.random() if rng.random() < 0.4 else None for _ in range(3000)],
        "close": [1e15 + rng.randint(0, 5) for _ in range(3000)],
        "none": [None] * 3000,
    }
    schema = ", ".join(f"{c} double" for c in columns)
    rows = spark.createDataFrame(list(zip(*columns.values())), schema).repartition(4)
    shares = (0.25, 0.5, 0.75, 1.0)
    found = features.discrete_quantiles(rows, list(columns), shares, bins=16)
    for name, values in columns.items():
        known = sorted(v for v in values if v is not None)
        for share in shares:
            expected = known[ceil(share * len(known)) - 1] if known else None
            assert found[name, share] == pytest.approx(expected, rel=0) if known else found[name, share] is None


def test_values_with_one_feature_name_are_one_feature(spark):
    schema = "user_id string, os_versions array<string>, states array<string>"
    profile = spark.createDataFrame(
        [("1", ["Mac"], ["CA"]), ("2", [], ["Ca"]), ("3", ["Mac", "mac"], ["NY"]), ("4", None, None)], schema)
    vocab = vocabulary_from_profile(profile)
    rows = features.categorical_one_hot(profile, vocab).where("value = 1").collect()
    assert sorted((r["user_id"], r["feature"]) for r in rows) == [
        ("1", "os_mac"), ("1", "state_ca"), ("2", "state_ca"), ("3", "os_mac"), ("3", "state_ny")]
    wide = profile.select("user_id", *features.one_hot_columns(profile, vocab))
    assert len(set(wide.columns)) == len(wide.columns)
