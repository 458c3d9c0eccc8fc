"""Continuous ingest of delivered JSON lines into the append-only event table.

Each micro-batch is validated natively (see ``sources.deliveries``):
invalid lines go to a quarantine side output, valid ones are merged into an
``EventTable``, whose anti join on the 18 event fields drops every event
already stored, however late its copy arrives. The merge is idempotent, so
a batch replayed after a restart adds nothing; the checkpoint keeps the
source progress so the restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from churnscope.plans.event_table import EventTable
from churnscope.sources import deliveries
from churnscope.sources.schemas import LOG_LINES_SCHEMA
from churnscope.streaming.sinks import AppendTable

QUARANTINE_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType()),
    StructField("received_at", TimestampType()), StructField("reason", StringType()),
])


def ingest(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream delivered lines from ``source`` into ``out/events``; returns the event table."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    table = EventTable(spark, f"{out}/events")
    quarantine = AppendTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = deliveries.classify(deliveries.distinct_lines(batch)).persist()
        quarantine.write_batch(deliveries.quarantined(classified), batch_id)
        table.merge(deliveries.typed_events(classified).drop("file_name", "line_no"))
        classified.unpersist()

    q = (lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoints/ingest")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read()
