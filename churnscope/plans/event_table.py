"""An append-only event table on shared storage with idempotent merges.

The table is a folder of immutable ``batch=<id>`` folders, each a Parquet
write partitioned by ``event_date`` (UTC date of ``ts``). A merge appends one new
batch holding only the events that are not stored yet: an event is its 18
fields (nulls equal), and each one keeps the earliest ``received_at`` among
its copies. Where a later delivery holds an earlier arrival of a stored event,
the merge adds it to a ``batch=<id>-earlier`` folder, which readers apply to the
stored rows. Readers see committed batches only (those whose write
finished with ``_SUCCESS``), so a merge that stops half way is invisible,
and rerunning it writes exactly the missing events: nothing is lost or
doubled, and nothing is ever rewritten or deleted.

Scale: the new-event test is an anti join keyed on the event date plus all
18 fields, for which only stored events that may be in the delivery are moved. The delivery's dates become a partition filter, so only the
stored dates it touches are read, and hashing on all fields spreads a hot
account evenly.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from churnscope.config import EVENT_COLUMNS, EVENT_FIELDS
from churnscope.functions.calendar import utc_date
from churnscope.operators.candidates import with_candidates
from churnscope.operators.cleaning import collapse_copies
from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA
from churnscope.plans.store import hadoop_fs
from churnscope.storage import gathered


# Stored rows: the activity log's columns plus the two partition columns.
STORED_SCHEMA = StructType(
    ACTIVITY_LOG_SCHEMA.fields + [StructField("batch", StringType()), StructField("event_date", DateType())]
)

# End of the names of batches that only hold earlier arrivals of stored events.
EARLIER = "-earlier"
# Most dates that a merge lists to find the stored ones; beyond that it reads their range.
LISTED_DATES = 1000


class EventTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed_batches(self) -> list[str]:
        fs, p = hadoop_fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            q = st.getPath()
            if q.getName().startswith("batch=") and fs.exists(q.suffix("/_SUCCESS")):
                out.append(q.toString())
        return sorted(out)

    def _rows(self, batches: list[str]) -> DataFrame:
        if not batches:
            # Spark plans no join with what is limited to no rows.
            return self.spark.createDataFrame([], STORED_SCHEMA).limit(0)
        return self.spark.read.option("basePath", self.path).schema(STORED_SCHEMA).parquet(*batches)

    def event_batches(self) -> list[str]:
        """Committed folders of new events; each event is in one of them."""
        return [b for b in self.committed_batches() if not b.endswith(EARLIER)]

    def batch_events(self, *batches: str) -> DataFrame:
        """The events that these merges added."""
        return self._rows(list(batches))

    def _stored(self, dates: Column | None = None) -> DataFrame:
        """Stored events with their ``event_date`` and earliest arrival, for the dates that pass a filter."""
        batches = self.committed_batches()
        rows = self._rows([b for b in batches if not b.endswith(EARLIER)])
        rows = rows if dates is None else rows.where(dates)
        if len(self.event_batches()) == len(batches):
            return rows
        earlier = self._rows([b for b in batches if b.endswith(EARLIER)])
        earlier = earlier if dates is None else earlier.where(dates)
        first = earlier.groupBy("event_date", *EVENT_FIELDS).agg(F.min("received_at").alias("earlier"))
        arrival = F.least(rows["received_at"], first["earlier"]).alias("received_at")
        columns = [arrival if c == "received_at" else rows[c] for c in rows.columns]
        return rows.join(first, _same_event(rows, first), "left").select(*columns)

    def read(self) -> DataFrame:
        """The stored events, one row per event, with the activity log's columns."""
        return self._stored().select(*[F.col(f.name).cast(f.dataType) for f in ACTIVITY_LOG_SCHEMA.fields])

    def merge(self, events: DataFrame) -> int:
        """Append the events not stored yet; returns how many were appended.

        Only the stored dates that the delivery touches are read: a list of
        them, or their range if there are very many.
        """
        incoming = collapse_copies(events.select(*EVENT_COLUMNS)).withColumn("event_date", utc_date(F.col("ts")))
        incoming = incoming.persist()
        dates = [r["event_date"] for r in incoming.select("event_date").distinct().limit(LISTED_DATES + 1).collect()]
        touched = F.col("event_date").isin(dates)
        if len(dates) > LISTED_DATES:
            touched = F.col("event_date").between(*incoming.agg(F.min("event_date"), F.max("event_date")).first())
        event = F.xxhash64(*EVENT_FIELDS)
        stored = with_candidates(self._stored(touched), event, incoming, event, "_met").where("_met").drop("_met")
        stored = stored.withColumnRenamed("received_at", "stored_at").withColumn("known", F.lit(True))
        both = incoming.join(stored, _same_event(incoming, stored), "left").select(
            *[incoming[c] for c in incoming.columns], "known", "stored_at"
        ).persist()
        batch = f"{self.path}/batch={uuid.uuid4().hex[:12]}"
        earlier = both.where("known and (received_at < stored_at or stored_at is null and received_at is not null)")
        if not earlier.isEmpty():
            gathered(earlier.drop("known", "stored_at"), "event_date").write.partitionBy("event_date").parquet(batch + EARLIER)
        new = both.where("known is null").drop("known", "stored_at")
        gathered(new, "event_date").write.partitionBy("event_date").parquet(batch)
        both.unpersist()
        incoming.unpersist()
        return self._rows([batch]).count()


def _same_event(left: DataFrame, right: DataFrame) -> Column:
    """Equal in all event fields; nulls are part of an event. The date is never null, so it joins by equality."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in EVENT_FIELDS], left["event_date"] == right["event_date"])
