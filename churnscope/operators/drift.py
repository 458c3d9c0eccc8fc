"""Compare users' behaviour in later weeks with that of an early one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import SOCIAL_PAGES
from churnscope.functions import calendar
from churnscope.operators.features import discrete_quantiles, listening_hours_expr

# Least share of users that a bin counts as having, so that empty bins have a logarithm.
LEAST_SHARE = 0.0001
TENTHS = [k / 10 for k in range(1, 10)]


def feature_drift(clean: DataFrame, baseline: dt.date) -> DataFrame:
    """How far each feature's spread over users moved from the week of ``baseline`` to each later week.

    Features are counted within a week, per user active in it. They are binned at
    the tenths of the baseline's users; a value equal to a cut lies below it. The
    population stability index ``psi`` is the sum over bins of (w - b) ln(w / b),
    where w and b are the bin's shares of the week's and the baseline's users.
    Returns ``week_start``, ``feature``, ``users``, ``mean`` and ``psi``, which is null
    if no one was active in the baseline week.
    """
    names = ["listening_hours", *[name for _, name in SOCIAL_PAGES]]
    week = calendar.week_start(calendar.utc_date(F.col("ts")))
    weekly = (
        clean.withColumn("week_start", week).filter(F.col("week_start") >= F.lit(baseline)).groupBy("week_start", "user_id")
        .agg(F.round(listening_hours_expr(), 6).alias("listening_hours"),
             *[F.count_if(F.col("page") == page).cast("double").alias(name) for page, name in SOCIAL_PAGES])
    )
    first = F.col("week_start") == F.lit(baseline)
    found = discrete_quantiles(weekly.filter(first), names, TENTHS)
    cuts = {name: sorted({found[name, share] for share in TENTHS} - {None}) for name in names}
    cells = [
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("value"),
                 sum(((F.col(name) > cut).cast("int") for cut in cuts[name]), F.lit(0)).alias("bin"))
        for name in names
    ]
    binned = weekly.select("week_start", F.inline(F.array(*cells))).groupBy("week_start", "feature", "bin").agg(
        F.count(F.lit(1)).alias("users"), F.sum("value").alias("total"))
    sizes = binned.groupBy("week_start", "feature").agg(F.sum("users").alias("users"), F.sum("total").alias("total"))
    # Every bin of every week, the empty ones as well: a few rows for each feature.
    bins = sizes.select("week_start", "feature", F.explode(F.sequence(F.lit(0), _last_bin(cuts))).alias("bin"))
    shares = (
        bins.join(binned.select("week_start", "feature", "bin", F.col("users").alias("in_bin")), ["week_start", "feature", "bin"], "left")
        .join(sizes.select("week_start", "feature", "users"), ["week_start", "feature"])
        .select("week_start", "feature", "bin", F.greatest(F.coalesce("in_bin", F.lit(0)) / F.col("users"), F.lit(LEAST_SHARE)).alias("share"))
    )
    before = shares.filter(first).select("feature", "bin", F.col("share").alias("b"))
    moved = shares.filter(~first).join(before, ["feature", "bin"]).groupBy("week_start", "feature").agg(
        F.sum((F.col("share") - F.col("b")) * F.log(F.col("share") / F.col("b"))).alias("psi"))
    return sizes.filter(~first).join(moved, ["week_start", "feature"], "left").select(
        "week_start", "feature", "users", (F.col("total") / F.col("users")).alias("mean"), "psi")


def _last_bin(cuts: dict[str, list[float]]):
    """Number of the last bin of the row's feature."""
    last = F.lit(0)
    for name, values in cuts.items():
        last = F.when(F.col("feature") == name, len(values)).otherwise(last)
    return last
