"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from statweave.tables import read_table, work_dir

__all__ = ["read_table", "saved", "small_batches"]

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared checkpoint folder and read it back.

    What follows starts from the files: nothing upstream runs a second time, and
    a lost executor costs only the tasks it was running.
    """
    path = os.path.join(work_dir(df.sparkSession, name), "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand rows to Python at most ``rows`` at a time in jobs that run inside.

    Each task holds a batch of texts twice, in the JVM and in Python, so whole documents need smaller batches than numbers do.
    """
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)
