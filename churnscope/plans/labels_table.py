"""A versioned per-user label table with upserts of changed rows only.

Each update appends a version folder holding only the users whose labels
changed (or who are new); the current table is the latest version of each
user. Rerunning an update with the same labels appends nothing. A snapshot
folder holds the whole current table, so reads start from the newest
snapshot instead of every version; nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.plans.store import hadoop_fs
from churnscope.storage import write_table

LABEL_COLUMNS = ["user_id", "churn", "downgrade", "last_change", "end_level", "end_level_downgrade_only"]


class LabelTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folders(self, prefix: str) -> list[tuple[int, str]]:
        """(creation ms, path) of committed folders named ``prefix-<ms>-<id>``."""
        fs, p = hadoop_fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        return sorted((int(st.getPath().getName().split("-")[1]), st.getPath().toString())
                      for st in fs.listStatus(p)
                      if st.getPath().getName().startswith(prefix + "-")
                      and fs.exists(st.getPath().suffix("/_SUCCESS")))

    def _versions(self) -> list[str]:
        """The newest snapshot, then every version written at or after it."""
        snaps = self._folders("s")
        since = snaps[-1][0] if snaps else -1
        return ([snaps[-1][1]] if snaps else []) + [p for ms, p in self._folders("v") if ms >= since]

    def current(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame(
                [], "user_id string, churn int, downgrade int, last_change string, end_level string, "
                    "end_level_downgrade_only string")
        # Folder names order the rows: 'v-' versions sort after the 's-' snapshot, and by time among themselves.
        rows = self.spark.read.parquet(*versions).withColumn("_v", F.input_file_name())
        latest = Window.partitionBy("user_id").orderBy(F.desc("_v"))
        return rows.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select(*LABEL_COLUMNS)

    def snapshot(self) -> None:
        """Write the current table as a snapshot; later reads start from it."""
        if len(self._versions()) <= 1:
            return
        name = f"s-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        self.current().write.parquet(f"{self.path}/{name}")

    def _append(self, rows: DataFrame) -> DataFrame:
        name = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        return write_table(rows.select(*LABEL_COLUMNS), f"{self.path}/{name}")

    def update(self, labels: DataFrame) -> None:
        """Append the rows of ``labels`` that differ from the current table."""
        self._append(self._changed(labels).select(*LABEL_COLUMNS))

    def _changed(self, fresh: DataFrame) -> DataFrame:
        cur = self.current()
        cond = [fresh[c].eqNullSafe(cur[c]) for c in LABEL_COLUMNS]
        return fresh.join(cur, cond, "left_anti")

    def upsert(self, fresh: DataFrame) -> DataFrame:
        """Upsert recomputed rows; returns the whole current table with ``changed``."""
        changed = self._append(self._changed(fresh))
        out = self.current().join(changed.select("user_id", F.lit(True).alias("changed")), "user_id", "left")
        result = out.select(*LABEL_COLUMNS, F.coalesce("changed", F.lit(False)).alias("changed"))
        return result
