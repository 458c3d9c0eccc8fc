"""Where jobs write their tables, and how lineage is cut.

Jobs write to a shared folder so that a lost executor never loses a
finished step. The folder is, in order of preference:

1. the session setting ``churnscope.work.dir``;
2. the session's ``spark.checkpoint.dir`` (the cluster's shared folder);
3. the SparkContext's checkpoint directory, if one was set in code.

Runs write under fresh subfolders. Jobs that keep a table or a checkpoint
between calls have one folder per data folder. Nothing written earlier is
overwritten or removed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "churnscope.work.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write under; raises when none is configured."""
    for key in (WORK_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    raise RuntimeError(
        f"No shared folder configured: set {WORK_DIR_KEY} or spark.checkpoint.dir"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    return f"{work_dir(spark)}/churnscope/{job}/run-{uuid.uuid4().hex[:12]}"


def kept_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which ``job`` keeps what it knows of ``data_dir`` from call to call."""
    return f"{work_dir(spark)}/churnscope/{job}/of-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def gathered(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt by ``column`` so that each value's rows are written to few files; large values are split."""
    return df.sparkSession.sql(f"SELECT /*+ REBALANCE({column}) */ * FROM {{df}}", df=df)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back.

    The read-back DataFrame has a short lineage: later steps start from the
    written files instead of recomputing the plan that produced them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
