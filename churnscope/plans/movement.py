"""How many users the service keeps, wins and loses, from one small stored summary per date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructField, StructType, TimestampType

from churnscope.functions.calendar import utc_date
from churnscope.streaming.sinks import AppendTable

WINDOW_DAYS = 28
# A sketch keeps up to 2**15 hashed users (256 KB) and is exact below that. Beyond,
# the standard error is about 0.6 percent of the users in both windows.
SKETCH_SIZE = 15

SUMMARY_SCHEMA = StructType([
    StructField("day", DateType()), StructField("users", BinaryType()), StructField("arrived", TimestampType()),
])


class ActiveUsers:
    """Theta sketches of the users active on each UTC date, kept on shared storage.

    An update reads only events that arrived since the last one. Those of an
    earlier date add to its summary, and repeated ones change nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.summaries = AppendTable(spark, path, SUMMARY_SCHEMA)

    def update(self, events: DataFrame) -> None:
        """Add the users of ``events`` (signed-in rows) that arrived since the last update."""
        last = self.summaries.read().agg(F.max("arrived")).first()[0]
        # More events may have come with the last arrival time; to add a user twice does no harm.
        fresh = events if last is None else events.filter((F.col("received_at") >= F.lit(last)) | F.col("received_at").isNull())
        newest = fresh.agg(F.max("received_at")).first()[0]
        if newest is None or newest == last:
            return
        per_day = fresh.groupBy(utc_date(F.col("ts")).alias("day")).agg(
            # Sketches pass over empty strings, and an empty id is an id like any other.
            F.theta_sketch_agg(F.concat(F.lit("id "), "user_id"), SKETCH_SIZE).alias("users"), F.max("received_at").alias("arrived"))
        self.summaries.append(per_day)

    def movement(self, days: int = WINDOW_DAYS) -> DataFrame:
        """For each date with an active user, users of the ``days`` up to it beside those of the ``days`` before.

        ``active`` counts the current window, ``kept`` users of both, ``won`` those of
        the current one only and ``lost`` those of the previous one only.
        """
        stored = self.summaries.read().select("day", "users")
        ahead = F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("ahead")
        spread = stored.select(F.col("day").alias("from"), "users", ahead).select(
            F.date_add("from", F.col("ahead")).alias("day"), "users", (F.col("ahead") < days).alias("current"))

        def union(window: Column) -> Column:
            return F.theta_union_agg(F.when(window, F.col("users")), SKETCH_SIZE)

        windows = (
            spread.join(stored.select("day").distinct(), "day", "left_semi").groupBy("day")
            .agg(union(F.col("current")).alias("now"), union(~F.col("current")).alias("before"))
        )
        return windows.select(
            "day", F.theta_sketch_estimate("now").alias("active"),
            F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("kept"),
            F.theta_sketch_estimate(F.theta_difference("now", "before")).alias("won"),
            F.theta_sketch_estimate(F.theta_difference("before", "now")).alias("lost"))
