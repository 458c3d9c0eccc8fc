"""Restart-safe ``foreachBatch`` sinks on shared storage.

``VersionedTable`` stores each micro-batch's updated rows in its own folder
named by batch id. A batch that Spark replays after a restart finds its
folder already committed and writes nothing, so no row is counted twice.
The current table is the row from the latest batch for each key; a
snapshot folder holds that table up to a batch, so reads of a long-running
stream start from the newest snapshot instead of every batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnscope.plans.store import hadoop_fs


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def _committed(self, kind: str = "b") -> list[tuple[int, str]]:
        """(batch id, folder) of committed ``kind`` folders: 'b' batches or 's' snapshots."""
        fs, p = hadoop_fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith(kind) and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append((int(name[1:13]), st.getPath().toString()))
        return sorted(out)

    def _latest_snapshot(self) -> tuple[int, str] | None:
        snaps = self._committed("s")
        return snaps[-1] if snaps else None

    def _batch_done(self, batch_id: int) -> bool:
        snap = self._latest_snapshot()
        if snap is not None and batch_id <= snap[0]:
            return True
        return any(b == batch_id for b, _ in self._committed("b"))

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: store this batch's rows once."""
        if self._batch_done(batch_id):
            return
        out = f"{self.path}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.select(*[f.name for f in self.schema.fields]).withColumn("_batch", F.lit(batch_id).cast("long")) \
            .write.parquet(out)

    def _rows(self) -> tuple[DataFrame | None, int]:
        """Stored rows of the latest snapshot and every later batch, and the newest batch id."""
        stored = StructType(self.schema.fields + [StructField("_batch", LongType())])
        snap = self._latest_snapshot()
        since = snap[0] if snap else -1
        paths = ([snap[1]] if snap else []) + [p for b, p in self._committed("b") if b > since]
        newest = max([since] + [b for b, _ in self._committed("b")])
        if not paths:
            return None, newest
        return self.spark.read.schema(stored).parquet(*paths), newest

    def current(self) -> DataFrame:
        """The row from the latest batch for each key."""
        rows, _ = self._rows()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        latest = Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        return rows.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select(
            *[f.name for f in self.schema.fields])

    def snapshot(self) -> None:
        """Write the current rows as a snapshot, so later reads skip the batches it covers.

        Earlier folders stay where they are; reads simply start from the
        newest snapshot.
        """
        rows, newest = self._rows()
        if rows is None or (self._latest_snapshot() or (-1, ""))[0] >= newest:
            return
        out = f"{self.path}/s{newest:012d}-{uuid.uuid4().hex[:8]}"
        self.current().withColumn("_batch", F.lit(newest).cast("long")).write.parquet(out)


class AppendTable:
    """Append-only side output written once per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.inner = VersionedTable(spark, path, [], schema)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.inner.write_batch(df, batch_id)

    def append(self, df: DataFrame) -> None:
        """Add rows outside a stream, as the next batch."""
        self.inner.write_batch(df, max((b for b, _ in self.inner._committed()), default=-1) + 1)

    def read(self) -> DataFrame:
        batches = [p for _, p in self.inner._committed("b")]
        if not batches:
            return self.inner.spark.createDataFrame([], self.inner.schema)
        return self.inner.spark.read.schema(self.inner.schema).parquet(*batches)
