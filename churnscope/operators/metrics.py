"""Model metrics from scored rows: ROC and PR areas, confusion-based metrics.

Input is any table of ``(group..., label, score...)`` rows, so the same
operators score MLlib predictions and stored score tables.

Curves follow the usual evaluator: one point per distinct score, in
descending order, where a point counts rows scoring at or above it. The
ROC curve starts at (0, 0); the PR curve starts at recall 0 with the first
point's precision; areas are trapezoid sums. Rows are first reduced to one
row per (group, score) with positive and negative counts, so ties cost
nothing. Each group's scores are then cut into ranges. The ranges' totals are
added up first, so that only the scores of one range meet in a task.
``binned_curve_areas`` draws the curve from a fixed number of thresholds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Ranges that a group's scores are cut into for the running sums.
SCORE_RANGES = 256


def _positive(label: str) -> Column:
    return (F.col(label) == 1).cast("long")


def _points(scored: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    """One row per group (as the struct ``_g``) and distinct score ``_s``, with its positives and negatives."""
    return scored.groupBy(F.struct(*group).alias("_g"), F.col(score).cast("double").alias("_s")).agg(
        F.sum(_positive(label)).alias("_pos"), F.sum(1 - _positive(label)).alias("_neg")
    )


def _count_cuts(rows: DataFrame, most: int) -> DataFrame:
    """Add ``_at``: how many of the ascending ``_cuts`` (at most ``most``) are not above ``_s``.

    A binary search, one column step per halving; a null score is below all cuts.
    """
    rows = rows.withColumn("_at", F.lit(0))
    for level in reversed(range(most.bit_length())):
        probe = F.get("_cuts", F.col("_at") + (2**level - 1))
        rows = rows.withColumn("_at", F.col("_at") + F.when(probe <= F.col("_s"), 2**level).otherwise(0))
    return rows


def curve_areas(scored: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    """Exact ROC and PR areas per group over one score column.

    Output: group columns, n, n_positive, roc_auc, pr_auc. ROC is null
    without a positive or a negative; PR is null without a positive.
    """
    return _areas_from_points(_points(scored, group, label, score), group)


def _areas_from_points(points: DataFrame, group: list[str]) -> DataFrame:
    grid = [i / SCORE_RANGES for i in range(1, SCORE_RANGES)]
    cuts = points.groupBy("_g").agg(F.array_distinct(F.percentile_approx("_s", grid)).alias("_cuts"))
    placed = _count_cuts(points.join(cuts, "_g"), SCORE_RANGES - 1).drop("_cuts")
    run = Window.partitionBy("_g")
    above = run.orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_g", "_at").agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")).select(
        "_g", "_at",
        F.sum("_p").over(run).alias("P"), F.sum("_n").over(run).alias("N"),
        F.coalesce(F.sum("_p").over(above), F.lit(0)).alias("_p"),
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_n"),
    )
    upto = Window.partitionBy("_g", "_at").orderBy(F.desc("_s")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = placed.join(ranges, ["_g", "_at"]).select(
        "_g", "P", "N", "_pos", "_neg",
        (F.col("_p") + F.sum("_pos").over(upto)).alias("tp"), (F.col("_n") + F.sum("_neg").over(upto)).alias("fp"),
    )
    # The point before has this one's counts without the rows that score exactly this.
    tp0, fp0 = F.col("tp") - F.col("_pos"), F.col("fp") - F.col("_neg")
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    precision0 = F.coalesce(F.try_divide(tp0, tp0 + fp0), precision)
    return curve.groupBy("_g").agg(
        F.first("P").alias("n_positive"),
        (F.first("P") + F.first("N")).alias("n"),
        F.sum(F.try_divide(F.col("_neg"), F.col("N")) * F.try_divide(F.col("tp") + tp0, F.col("P")) / 2).alias("_roc"),
        F.sum(F.try_divide(F.col("_pos"), F.col("P")) * (precision + precision0) / 2).alias("_pr"),
    ).select(
        *[F.col("_g")[c].alias(c) for c in group],
        F.col("n").cast("bigint").alias("n"), F.col("n_positive").cast("bigint").alias("n_positive"),
        F.when((F.col("n_positive") > 0) & (F.col("n") > F.col("n_positive")), F.col("_roc")).alias("roc_auc"),
        F.when(F.col("n_positive") > 0, F.col("_pr")).alias("pr_auc"),
    )


def roc_pr_by_run(scores: DataFrame, group: list[str] | None = None, label: str = "label",
                  raw: str = "raw_score", prediction: str = "prediction") -> DataFrame:
    """ROC and PR areas from raw scores and from hard predictions, per run; both in one pass."""
    group = group or ["run_id"]
    kinds = F.array(*[F.struct(F.lit(hard).alias("hard"), F.col(c).cast("double").alias("value"))
                      for hard, c in ((False, raw), (True, prediction))])
    both = curve_areas(scores.select(*group, label, F.inline(kinds)), [*group, "hard"], label, "value")
    return both.groupBy(*group).agg(
        F.first("n").alias("n"), F.first("n_positive").alias("n_positive"),
        *[F.max(F.when(F.col("hard") == hard, F.col(area))).alias(f"{area}_{name}")
          for area in ("roc_auc", "pr_auc") for hard, name in ((False, "score"), (True, "hard"))],
    )


def binned_curve_areas(scored: DataFrame, group: list[str], label: str, score: str,
                       max_points: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """ROC and PR areas from at most ``max_points`` thresholds per group.

    Groups with at most ``max_points`` distinct scores use every distinct
    score, so their areas are exact. Larger groups are cut at quantiles of the
    positives' scores, as both areas change only slowly between two of these,
    however rare positives are. Each cut gives two points, with exact counts of
    the rows above it and of those at or above it.
    """
    return _areas_from_points(binned_points(scored, group, label, score, max_points, accuracy), group)


def binned_points(scored: DataFrame, group: list[str], label: str, score: str,
                  max_points: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """The points of ``binned_curve_areas``: ``_s`` in the order of the scores, with its positives and negatives."""
    most = max_points // 2 - 1
    grid = [i / most for i in range(1, most + 1)]
    points = _points(scored, group, label, score)
    sizes = points.groupBy("_g").agg(F.count(F.lit(1)).alias("_d"))
    cuts = scored.where(F.col(label) == 1).groupBy(F.struct(*group).alias("_g")).agg(
        F.array_distinct(F.percentile_approx(F.col(score).cast("double"), grid, accuracy)).alias("_cuts")
    )
    placed = _count_cuts(points.join(sizes, "_g").join(cuts, "_g", "left"), most)
    on_cut = F.coalesce(F.get("_cuts", F.col("_at") - 1) == F.col("_s"), F.lit(False)).cast("int")
    bins = F.when(F.col("_d") <= max_points, F.col("_s")).otherwise((2 * F.col("_at") - on_cut).cast("double"))
    return placed.groupBy("_g", bins.alias("_s")).agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))


def confusion_metrics(scored: DataFrame, group: list[str], label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Confusion counts, accuracy and class-weighted precision, recall and F1.

    Per-class precision, recall and F1 are 0 when their denominator is 0;
    class weights are the true class shares.
    """
    pos, pred = F.col(label) == 1, F.col(prediction) == 1
    counts = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(pos & pred, 1)).alias("tp"),
        F.count(F.when(~pos & pred, 1)).alias("fp"),
        F.count(F.when(pos & ~pred, 1)).alias("fn"),
        F.count(F.when(~pos & ~pred, 1)).alias("tn"),
    )
    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn", "n"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    w1, w0 = ratio(tp + fn, n), ratio(tn + fp, n)
    return counts.select(
        *group, "n", "tp", "fp", "fn", "tn",
        ratio(tp + tn, n).alias("accuracy"),
        (w0 * p0 + w1 * p1).alias("weighted_precision"),
        (w0 * r0 + w1 * r1).alias("weighted_recall"),
        (w0 * f1(p0, r0) + w1 * f1(p1, r1)).alias("weighted_f1"),
    )


def holdout_report(scored: DataFrame, label: str = "label", raw: str = "raw_score",
                   prediction: str = "prediction") -> DataFrame:
    """One row: counts, ROC/PR from raw scores and from predictions, and the weighted metrics."""
    one = scored.withColumn("all", F.lit(1))
    areas = roc_pr_by_run(one, ["all"], label, raw, prediction).drop("n")
    return confusion_metrics(one, ["all"], label, prediction).join(areas, "all").select(
        F.col("n").alias("n_users"), "n_positive", "tp", "fp", "fn", "tn",
        "roc_auc_score", "pr_auc_score", "roc_auc_hard", "pr_auc_hard",
        "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
    )


def _user_number(user: str) -> Column:
    """The first six bytes of a user id as a number that keeps their order."""
    return F.conv(F.rpad(F.hex(F.substring(F.col(user).cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")


def _cut_into_ranges(rows: DataFrame, group: list[str], value: Column) -> DataFrame:
    """Add ``_range``: the number of the range of ``value`` that a row lies in, within its group.

    A value that many rows share has a range of its own, whose number is odd.
    """
    grid = [i / SCORE_RANGES for i in range(1, SCORE_RANGES)]
    rows = rows.withColumn("_s", value)
    cuts = rows.groupBy(*group).agg(F.array_distinct(F.percentile_approx("_s", grid)).alias("_cuts"))
    placed = _count_cuts(rows.join(cuts, group), SCORE_RANGES - 1)
    on_cut = F.coalesce(F.get("_cuts", F.col("_at") - 1) == F.col("_s"), F.lit(False)).cast("int")
    return placed.withColumn("_range", 2 * F.col("_at") - on_cut).drop("_cuts", "_at", "_s")


def offer_reach(scores: DataFrame, percents: list[int]) -> DataFrame:
    """How many of a run's positives are among its highest-scoring 10%, 20% and so on.

    Users are ordered by ``raw_score``, highest first, and by ``user_id``. A run's
    order is cut into ranges of scores, and those of one score into ranges of
    users. Their sizes are added up first, so only the users of one range are
    ordered in a task. Returns ``run_id``, ``percent``, ``contacted``, ``reached``,
    ``precision``, ``recall`` and ``lift``; the last two are null without a positive.
    """
    rows = scores.select("run_id", "user_id", F.col("raw_score").cast("double").alias("score"), _positive("label").alias("positive"))
    by_score = _cut_into_ranges(rows, ["run_id"], F.col("score")).withColumnRenamed("_range", "_high")
    # Only a range of equal scores can be cut further by user.
    number = F.when(F.col("_high") % 2 == 1, _user_number("user_id")).otherwise(0.0)
    ranged = _cut_into_ranges(by_score, ["run_id", "_high"], number).withColumnRenamed("_range", "_low")
    run = Window.partitionBy("run_id")
    before = run.orderBy(F.desc("_high"), "_low").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy("run_id", "_high", "_low").agg(F.count(F.lit(1)).alias("_n"), F.sum("positive").alias("_p")).select(
        "run_id", "_high", "_low", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"),
        F.sum("_n").over(run).alias("n"), F.sum("_p").over(run).alias("positives"),
    )
    inside = Window.partitionBy("run_id", "_high", "_low").orderBy(F.desc("score"), "user_id")
    placed = ranged.join(bases, ["run_id", "_high", "_low"]).withColumn("place", F.col("_base") + F.row_number().over(inside))

    def contacted(percent: int) -> Column:
        return F.ceil(F.col("n") * percent / 100).cast("bigint")

    reached = placed.groupBy("run_id", "n", "positives").agg(
        *[F.sum(F.when(F.col("place") <= contacted(p), F.col("positive")).otherwise(0)).alias(f"_{p}") for p in percents])
    steps = F.array(*[F.struct(F.lit(p).alias("percent"), contacted(p).alias("contacted"), F.col(f"_{p}").alias("reached")) for p in percents])
    precision = F.col("reached") / F.col("contacted")
    return reached.select("run_id", "n", "positives", F.inline(steps)).select(
        "run_id", "percent", "contacted", "reached", precision.alias("precision"),
        F.try_divide("reached", "positives").alias("recall"),
        F.try_divide(precision * F.col("n"), F.col("positives")).alias("lift"),
    )


def _resampled(run_id: int, positives: np.ndarray, negatives: np.ndarray, resamples: int) -> dict[str, np.ndarray]:
    """ROC and PR areas of resamples of a curve's points, given from the highest score down.

    ``k`` users with one score and label count as often as a Poisson variable of mean ``k``.
    """
    draw = np.random.default_rng(run_id % 2**63)
    tp = np.cumsum(draw.poisson(positives, (resamples, len(positives))), axis=1, dtype=float)
    fp = np.cumsum(draw.poisson(negatives, (resamples, len(negatives))), axis=1, dtype=float)
    tp0, fp0 = np.pad(tp, ((0, 0), (1, 0)))[:, :-1], np.pad(fp, ((0, 0), (1, 0)))[:, :-1]
    all_p, all_n = tp[:, -1], fp[:, -1]
    with np.errstate(divide="ignore", invalid="ignore"):
        precision = np.where(tp + fp > 0, tp / (tp + fp), 0)
        before = np.where(tp0 + fp0 > 0, tp0 / (tp0 + fp0), precision)
        roc = ((fp - fp0) * (tp + tp0)).sum(axis=1) / (2 * all_p * all_n)
        pr = ((tp - tp0) * (precision + before)).sum(axis=1) / (2 * all_p)
    return {"roc_auc": roc[(all_p > 0) & (all_n > 0)], "pr_auc": pr[all_p > 0]}


def area_intervals(scores: DataFrame, resamples: int = 2000, max_points: int = 1000) -> DataFrame:
    """ROC and PR areas of each run with 95% bootstrap intervals.

    In a resample every user counts a number of times drawn from the Poisson
    distribution of mean 1. The users of one score are drawn together, so a run
    takes as many draws as its curve has points, ``max_points`` at most. The same
    rows give the same intervals in any order. Returns ``run_id``, ``n_users``, and
    ``roc_auc`` and ``pr_auc`` with their ``_low`` and ``_high``; null where undefined.
    """
    areas = curve_areas(scores, ["run_id"], "label", "raw_score")
    points = binned_points(scores, ["run_id"], "label", "raw_score", max_points)

    def intervals(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score", ascending=False)
        run_id = int(rows["run_id"].iloc[0])
        found = _resampled(run_id, rows["positives"].to_numpy(), rows["negatives"].to_numpy(), resamples)
        ends = {}
        for name, values in found.items():
            low, high = np.quantile(values, [0.025, 0.975]) if len(values) else (None, None)
            ends |= {f"{name}_low": [low], f"{name}_high": [high]}
        return pd.DataFrame({"run_id": [run_id], **ends})

    found = points.select(F.col("_g.run_id").alias("run_id"), F.col("_s").alias("score"), F.col("_pos").alias("positives"),
                          F.col("_neg").alias("negatives")).groupBy("run_id").applyInPandas(
        intervals, "run_id bigint, roc_auc_low double, roc_auc_high double, pr_auc_low double, pr_auc_high double")

    def end(area: str, side: str) -> Column:
        # Rounding may carry a resampled area just past 1.
        return F.when(F.col(area).isNotNull(), F.least(F.greatest(f"{area}_{side}", F.lit(0.0)), F.lit(1.0))).alias(f"{area}_{side}")

    return areas.join(found, "run_id").select(
        "run_id", F.col("n").alias("n_users"), "roc_auc", end("roc_auc", "low"), end("roc_auc", "high"),
        "pr_auc", end("pr_auc", "low"), end("pr_auc", "high"))
