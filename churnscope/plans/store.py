"""Durable, resumable steps of the churn study on a shared file system.

Each step of a study is written under ``<work>/churnscope/study/<key>/``,
where ``key`` fingerprints the input table files (path, size and
modification time) and the settings that the steps depend on. A step is written into a fresh ``attempt-*`` folder
and counts as finished once that folder holds a ``_DONE`` marker, so a run
that stops half way leaves at most an unfinished attempt behind, which the
next run ignores. Finished steps are read back instead of recomputed, and
nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from churnscope.storage import work_dir

MARKER = "_DONE"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of every file under ``paths`` with its size and modification time."""
    entries = []
    for path in paths:
        fs, p = hadoop_fs(spark, path)
        if not fs.exists(p):
            entries.append(f"{path}:missing")
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


class StepStore:
    """Finished-step lookup and writing under one study folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, input_paths: list[str], name: str = "study", settings=None) -> "StepStore":
        """The steps that were computed from these files as they are now, and with these ``settings``."""
        key = fingerprint(spark, input_paths)
        if settings is not None:
            key += "-" + hashlib.sha1(json.dumps(settings).encode()).hexdigest()[:8]
        return cls(spark, f"{work_dir(spark)}/churnscope/{name}/{key}")

    def finished(self, step: str) -> str | None:
        """Folder of a finished attempt of ``step``, if any."""
        fs, p = hadoop_fs(self.spark, f"{self.root}/{step}")
        if not fs.exists(p):
            return None
        done = []
        for st in fs.listStatus(p):
            q = st.getPath()
            if q.getName().startswith("attempt-") and fs.exists(q.suffix("/" + MARKER)):
                done.append(q.toString())
        return sorted(done)[0] if done else None

    def new_attempt(self, step: str) -> str:
        return f"{self.root}/{step}/attempt-{uuid.uuid4().hex[:12]}"

    def mark_done(self, attempt: str) -> None:
        fs, p = hadoop_fs(self.spark, f"{attempt}/{MARKER}")
        fs.create(p, False).close()

    def write_json(self, path: str, payload) -> None:
        fs, p = hadoop_fs(self.spark, path)
        out = fs.create(p, False)
        out.write(bytearray(json.dumps(payload).encode()))
        out.close()

    def read_json(self, path: str):
        fs, p = hadoop_fs(self.spark, path)
        stream = fs.open(p)
        jvm = self.spark.sparkContext._jvm
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def table(self, step: str, build) -> DataFrame:
        """The step's table: read back when finished, else built by ``build()`` and written."""
        done = self.finished(step)
        if done is None:
            attempt = self.new_attempt(step)
            build().write.parquet(f"{attempt}/data")
            self.mark_done(attempt)
            done = attempt
        return self.spark.read.parquet(f"{done}/data")
