"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope import storage


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two long columns ``a`` and ``b``; their order, repeats and
    links of a node to itself don't matter. Returns ``node`` and ``root``, one
    row per node that has a link to another one; roots are included.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): every node points
    its larger, then its smaller neighbours at its smallest one, until each
    points at its component's root. A step's links are written to the shared
    work folder, so a lost executor costs one step at most.
    """
    spark = links.sparkSession
    folder = storage.new_run_dir(spark, "components")

    def stars(rows: DataFrame, larger: bool) -> DataFrame:
        """Point the ``larger`` (or else the smaller) neighbours of each node at its smallest neighbour."""
        smallest = rows.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        near = rows.join(smallest, "node")
        if larger:
            moved = near.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        else:
            own = smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
            moved = near.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(own)
        return moved.filter("a <> b").distinct()

    current = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = storage.write_table(current, f"{folder}/links")
    seen, step = None, 0
    while True:
        # Sums of hashes tell whether a step changed anything; decimals don't overflow.
        state = current.select(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        ).first()
        if state == seen or state[0] == 0:
            break
        seen, step = state, step + 1
        both = current.selectExpr("a as node", "b as other").unionByName(current.selectExpr("b as node", "a as other"))
        large = stars(both, larger=True).selectExpr("a as node", "b as other")
        current = storage.write_table(stars(large, larger=False), f"{folder}/step-{step}")
    members = current.selectExpr("a as node", "b as root")
    return members.unionByName(members.select(F.col("root").alias("node"), "root").distinct())
