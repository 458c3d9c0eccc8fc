"""Live reports over the activity log arriving as a stream.

Page counts and session hours count each event once, however late a copy
arrives. So each micro-batch is merged into a stored event table, and only
events that are new there are summed up, once for each batch of the table. A
replayed micro-batch adds no events, and a stop between storing and summing is
made up for in the next run. No streaming state is kept for them.

Cancellations need no copies removed. Their aggregate runs in update mode and
reaches storage through a ``VersionedTable``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from churnscope.config import (
    DEFAULT_SPAN,
    PAGE_CANCEL,
    PAGE_PLAY,
    SECONDS_PER_HOUR,
    LogSpan,
)
from churnscope.functions.calendar import utc_hour_start
from churnscope.plans.event_table import EventTable
from churnscope.plans.store import hadoop_fs
from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA
from churnscope.streaming.sinks import AppendTable, VersionedTable


def read_stream(spark: SparkSession, source: str, schema: StructType = ACTIVITY_LOG_SCHEMA,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``source`` (a folder, or a glob of files) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query_df: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    q = (query_df.writeStream.outputMode(mode).foreachBatch(sink.write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _stored_events(events: DataFrame, out: str) -> EventTable:
    """Merge everything that the stream has to offer into the event table under ``out``."""
    table = EventTable(events.sparkSession, f"{out}/events")
    q = (events.writeStream.foreachBatch(lambda batch, _: table.merge(batch))
         .option("checkpointLocation", f"{out}/_checkpoints/events").trigger(availableNow=True).start())
    q.awaitTermination()
    return table


def _batch_totals(table: EventTable, path: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """``summarise`` of each batch of the event table, computed once per batch and stored under ``path``."""
    fs, folder = hadoop_fs(table.spark, path)

    def stored() -> dict[str, str]:
        found = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return {p.getName().split("-")[0]: p.toString() for p in found if fs.exists(p.suffix("/_SUCCESS"))}

    done = stored()
    for batch in table.event_batches():
        name = batch.rsplit("batch=", 1)[1]
        if name not in done:
            summarise(table.batch_events(batch)).write.parquet(f"{path}/{name}-{uuid.uuid4().hex[:8]}")
    totals = list(stored().values())
    return table.spark.read.parquet(*totals) if totals else None


HOURLY_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("page", StringType()),
    StructField("events", LongType()),
])


def hourly_page_counts(spark: SparkSession, source: str, out: str, span: LogSpan = DEFAULT_SPAN,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Signed-in events per UTC hour of ts and page; rows outside the span go to a side output.

    Two queries share the source: the side output (stateless) and the
    counts. Both resume from their own checkpoints under ``out``.
    """
    ev = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger).where(
        F.col("first_name").isNotNull())
    inside = (F.col("ts") >= span.start_ms) & (F.col("ts") < span.end_ms)
    side = AppendTable(spark, f"{out}/outside_span", ACTIVITY_LOG_SCHEMA)
    _run(ev.where(~inside), side, f"{out}/_checkpoints/outside_span", mode="append")
    totals = _batch_totals(
        _stored_events(ev.where(inside), out), f"{out}/counts",
        lambda new: new.groupBy(utc_hour_start(F.col("ts")).alias("window_start"), "page").agg(
            F.count(F.lit(1)).alias("events")))
    if totals is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return totals.groupBy("window_start", "page").agg(F.sum("events").alias("events"))


CANCEL_SCHEMA = StructType([
    StructField("user_id", StringType()), StructField("cancel_ts", LongType()),
    StructField("first_received_at", TimestampType()), StructField("level", StringType()),
])


def cancellations(spark: SparkSession, source: str, out: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per cancelled user: earliest cancellation ts, first arrival and level then.

    min, min and min_by ignore copies, so no de-duplication state is needed;
    the versioned sink keeps exactly one row per user across restarts.
    """
    ev = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    cancels = ev.where(F.col("first_name").isNotNull() & (F.col("page") == PAGE_CANCEL))
    per_user = cancels.groupBy("user_id").agg(
        F.min("ts").alias("cancel_ts"),
        F.min("received_at").alias("first_received_at"),
        # Level of the earliest row; at a tie, 'paid' first.
        F.min_by("level", F.struct("ts", (F.col("level") != "paid").cast("int"))).alias("level"),
    )
    table = VersionedTable(spark, f"{out}/cancellations", ["user_id"], CANCEL_SCHEMA)
    _run(per_user, table, f"{out}/_checkpoints/cancellations")
    table.snapshot()
    return table.current()


SESSION_SCHEMA = StructType([
    StructField("user_id", StringType()), StructField("session_id", LongType()),
    StructField("plays", LongType()), StructField("hours", DoubleType()), StructField("last_ts", LongType()),
])


def session_hours(spark: SparkSession, source: str, out: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Plays, listening hours and last ts per (user_id, session_id), copies once."""
    ev = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    plays = ev.where(F.col("first_name").isNotNull() & (F.col("page") == PAGE_PLAY) & F.col("length").isNotNull())
    totals = _batch_totals(
        _stored_events(plays, out), f"{out}/sessions",
        lambda new: new.groupBy("user_id", "session_id").agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum(F.col("length") / SECONDS_PER_HOUR).alias("hours"),
            F.max("ts").alias("last_ts")))
    if totals is None:
        return spark.createDataFrame([], SESSION_SCHEMA)
    return totals.groupBy("user_id", "session_id").agg(
        F.sum("plays").alias("plays"), F.sum("hours").alias("hours"), F.max("last_ts").alias("last_ts"))
