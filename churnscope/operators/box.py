"""Box summaries (n, quartiles, whiskers, outliers) computed in Spark.

Quartiles interpolate linearly at position p(n-1) of the sorted values, the
plotting convention, and are exact. Groups with a bounded number of distinct
values use Spark's weighted ``percentile``; larger ones use
``exact_quantiles``, which never holds a group's values in one task:

1. values reduce to (group, value, count);
2. a bounded ``percentile_approx`` sketch per group brackets the two order
   statistics each quartile needs;
3. one distributed pass counts the values below each bracket, and the few
   values inside it are ranked with a window per (group, quartile);
4. if a bracket ever misses its order statistics (the check is exact), that
   quartile falls back to the group's full range, which is still correct.

A second pass over the reduced values finds the whiskers (the most extreme
values within 1.5 IQR of the box) and counts the outliers. The per-group
tables joined back have one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.storage import new_run_dir, write_table

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(values: DataFrame, reduced: DataFrame, key: list[str], probabilities=QUARTILES,
                    accuracy: int = 100_000) -> DataFrame:
    """Exact linearly interpolated quantiles: key, n, q0, q1, ...

    ``values`` holds (key, _v) rows; ``reduced`` the same as (key, _v, _w)
    with counts. ``accuracy`` sets the sketch's rank error (n / accuracy),
    which bounds how many values each bracket holds.
    """
    margin = 3.0 / accuracy
    probes = sorted({min(1.0, max(0.0, p + d)) for p in probabilities for d in (-margin, margin)})
    sketch = values.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", probes, accuracy).alias("_probe"),
    )
    index = {p: i for i, p in enumerate(probes)}
    cols = []
    for j, p in enumerate(probabilities):
        lo = F.col("_probe")[index[min(1.0, max(0.0, p - margin))]]
        hi = F.col("_probe")[index[min(1.0, max(0.0, p + margin))]]
        cols += [lo.alias(f"_lo{j}"), hi.alias(f"_hi{j}")]
    bounds = sketch.select(*key, "n", "_min", "_max", *cols)
    # Counts below and at-or-below each bracket, from one pass over the reduced values.
    checks = reduced.join(F.broadcast(bounds), key).groupBy(*key).agg(*[
        agg for j in range(len(probabilities)) for agg in (
            F.sum(F.when(F.col("_v") < F.col(f"_lo{j}"), F.col("_w")).otherwise(0)).alias(f"_below{j}"),
            F.sum(F.when(F.col("_v") <= F.col(f"_hi{j}"), F.col("_w")).otherwise(0)).alias(f"_upto{j}"),
        )
    ])
    bounds = bounds.join(checks, key)
    # Position p(n-1): order statistics k and k+1 (0-based) must lie inside the bracket.
    fixed, oks = [], []
    for j, p in enumerate(probabilities):
        pos = F.lit(p) * (F.col("n") - 1)
        k = F.floor(pos)
        ok = (F.col(f"_below{j}") <= k) & (F.col(f"_upto{j}") >= F.least(k + 2, F.col("n")))
        fixed += [
            F.when(ok, F.col(f"_lo{j}")).otherwise(F.col("_min")).alias(f"_lo{j}"),
            F.when(ok, F.col(f"_below{j}")).otherwise(F.lit(0)).alias(f"_below{j}"),
            F.when(ok, F.col(f"_hi{j}")).otherwise(F.col("_max")).alias(f"_hi{j}"),
            pos.alias(f"_pos{j}"),
        ]
        oks.append(ok.alias(f"_bracketed{j}"))
    bounds = bounds.select(*key, "n", *fixed, *[ok_col for ok_col in oks])
    parts = []
    for j, _ in enumerate(probabilities):
        inside = reduced.join(F.broadcast(bounds.select(*key, "n", f"_lo{j}", f"_hi{j}", f"_below{j}", f"_pos{j}")), key) \
            .where((F.col("_v") >= F.col(f"_lo{j}")) & (F.col("_v") <= F.col(f"_hi{j}")))
        order = Window.partitionBy(*key).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = inside.select(
            *key, "_v", F.col(f"_pos{j}").alias("_pos"),
            (F.col(f"_below{j}") + F.sum("_w").over(order) - F.col("_w")).alias("_first"),
            (F.col(f"_below{j}") + F.sum("_w").over(order) - 1).alias("_last"),
        )
        k = F.floor(F.col("_pos"))
        at = ranked.groupBy(*key).agg(
            F.max(F.when((F.col("_first") <= k) & (k <= F.col("_last")), F.col("_v"))).alias("_xk"),
            F.max(F.when((F.col("_first") <= k + 1) & (k + 1 <= F.col("_last")), F.col("_v"))).alias("_xk1"),
            F.first("_pos").alias("_pos"),
        )
        frac = F.col("_pos") - F.floor(F.col("_pos"))
        value = F.when(F.col("_xk1").isNull() | (frac == 0), F.col("_xk")).otherwise(
            F.col("_xk") + frac * (F.col("_xk1") - F.col("_xk")))
        parts.append(at.select(*key, value.alias(f"q{j}")))
    out = bounds.select(*key, "n", *[f"_bracketed{j}" for j in range(len(probabilities))])
    for part in parts:
        out = out.join(part, key)
    return out


def box_summary(values: DataFrame, value: str, groups: list[str] | None = None,
                with_mean: bool = False, max_distinct_in_task: int = 1_000_000) -> DataFrame:
    """Box summary of ``value`` per group of ``groups`` (one row overall when none).

    Null values are ignored. When every group has at most
    ``max_distinct_in_task`` distinct values, quartiles come from Spark's
    exact weighted ``percentile`` over (value, count) pairs, whose state is
    one entry per distinct value; above that bound they come from
    ``exact_quantiles``, which never holds a group's values in one task.
    """
    groups = list(groups or [])
    key = groups or ["_all"]
    v = values.where(F.col(value).isNotNull()).select(
        *(groups or [F.lit(0).alias("_all")]), F.col(value).cast("double").alias("_v")
    )
    # Both tables are read several times; written ones need no clearing from memory.
    folder = new_run_dir(values.sparkSession, "box_summary")
    reduced = write_table(v.groupBy(*key, "_v").agg(F.count(F.lit(1)).alias("_w")), f"{folder}/values")
    basics = write_table(reduced.groupBy(*key).agg(
        F.sum("_w").alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max"),
        (F.sum(F.col("_v") * F.col("_w")) / F.sum("_w")).alias("mean"),
        F.count(F.lit(1)).alias("_distinct"),
    ), f"{folder}/basics")
    widest = basics.agg(F.max("_distinct")).collect()[0][0] or 0
    if widest <= max_distinct_in_task:
        quart = reduced.groupBy(*key).agg(
            F.expr("percentile(_v, array(0.25, 0.5, 0.75), _w)").alias("_q")
        ).select(*key, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    else:
        quart = exact_quantiles(v, reduced, key).select(
            *key, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    stats = basics.join(quart, key).withColumns({
        "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
    })
    # One stats row per group: the join side is as small as the number of groups.
    fences = reduced.join(F.broadcast(stats.select(*key, "_lo", "_hi")), key)
    whiskers = fences.groupBy(*key).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
        F.coalesce(F.sum(F.when((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")), F.col("_w"))),
                   F.lit(0)).cast("bigint").alias("n_outliers"),
    )
    return stats.join(whiskers, key).select(
        *groups, F.col("n").cast("bigint").alias("n"), "min", "q1", "median", "q3", "max",
        "whisker_low", "whisker_high", "n_outliers", *(["mean"] if with_mean else []),
    )
