"""Feature importance ranking and the 75% cumulative-importance selection.

Per run: drop features scoring below ``min_score``, order by score
descending then name, and add a running sum that is not renormalised.
Selection keeps the rows whose running sum stays within ``budget`` (the
boundary is inclusive), or the top feature alone when none does; the
feature that crosses the budget is left out. Windows are partitioned by
run, and a run has one row per feature slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import IMPORTANCE_BUDGET, MIN_IMPORTANCE


def cumulative_importance(imp: DataFrame, min_score: float = MIN_IMPORTANCE,
                          group: list[str] | None = None) -> DataFrame:
    group = group or ["run_id"]
    kept = imp.select(*group, "feature", "score").distinct().where(F.col("score") >= min_score)
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc("feature"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return kept.select(
        *group, "feature", "score",
        F.row_number().over(order).cast("int").alias("rank"),
        F.sum("score").over(running).alias("cumsum"),
    )


def select_features(imp: DataFrame, budget: float = IMPORTANCE_BUDGET, min_score: float = MIN_IMPORTANCE,
                    group: list[str] | None = None) -> DataFrame:
    group = group or ["run_id"]
    ranked = cumulative_importance(imp, min_score, group)
    return ranked.where((F.col("cumsum") <= budget) | (F.col("rank") == 1)).select(*group, "feature", "rank")


def rank_importances(imp: DataFrame) -> DataFrame:
    """All features of one model ranked by score (descending), ties by name, from 1."""
    order = Window.orderBy(F.desc("score"), F.asc("feature"))
    return imp.select("feature", "score", F.row_number().over(order).cast("int").alias("rank"))
