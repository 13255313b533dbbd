"""Structured Streaming ingestion of landed documents.

Each landed table is read as a file stream: new files in its folder are new
documents. Progress lives in the stream's checkpoint, so a restarted query
resumes where it stopped. Workbooks and messages are transformed on their own, so
their rows go to Spark's file sink, which appends every document exactly once.

Rate pages are merged with a streaming aggregation (newest fetch wins per
source and date), whose state is checkpointed; duplicate page deliveries fall
out because the merge keeps the same winner however often a page arrives.
Only changed winners are appended per micro-batch (update mode). The file sink has no
such mode: each micro-batch is written to a fresh attempt folder, and readers keep one
attempt per batch, so a batch that is replayed after a failure counts once.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statweave.plans.rates import all_rate_rows
from statweave.plans.sdmx import monthly_observations
from statweave.plans.workbooks import matrix_series_rows
from statweave.sources.sdmx import parse_messages
from statweave.tables import state_dir


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over the landed table ``name`` (a folder of Parquet files or one file)."""
    path = os.path.join(root, f"{name}.parquet")
    schema: StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _dirs(spark: SparkSession, name: str, root: str, state: str | None) -> tuple[str, str]:
    """Checkpoint and output folders of a stream over the landed tables at ``root``.

    Without an explicit ``state`` the folder is keyed by the input folder: a
    stream resumes over files landing later in the same folder.
    """
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    base = state or state_dir(spark, f"{name}/{tag}")
    return os.path.join(base, "checkpoint"), os.path.join(base, "data")


def _attempt_dir(out: str, batch_id: int) -> str:
    """A fresh folder for one attempt at writing a micro-batch."""
    return os.path.join(out, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")


def _read_output(spark: SparkSession, out: str, schema: str, keep_batch: bool = False) -> DataFrame:
    """Appended rows, one committed attempt per micro-batch.

    A batch replayed after a failure writes a second attempt instead of
    deleting the first; if both completed, only the first (by name) is read,
    so every document is counted once.
    """
    try:
        data = spark.read.parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    chosen = data.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    rows = data.join(chosen, ["batch", "attempt"]).drop("attempt")
    return rows if keep_batch else rows.drop("batch")


def append_rows(rows: DataFrame, checkpoint: str, out: str, schema: str) -> DataFrame:
    """Append what is available of a stream of rows to the folder ``out``, then stop and return all that it holds."""
    rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    try:
        return rows.sparkSession.read.schema(schema).parquet(out)
    except AnalysisException:  # nothing has landed yet
        return rows.sparkSession.createDataFrame([], schema)


WORKBOOK_ROWS = "file_id bigint, indicator string, region string, value double, date_from date, date_to date"
OBSERVATION_ROWS = (
    "message_id bigint, dataset_id string, region string, type_indicator string, goods string, "
    "indicator_value double, date_from date, date_to date"
)


def workbook_stream_ingest(spark: SparkSession, root: str, state: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Transform workbooks as they land, appending their regional indicator rows."""
    checkpoint, out = _dirs(spark, "workbook_stream_ingest", root, state)
    rows = matrix_series_rows(spark, root, table_stream(spark, root, "workbook_files", max_files))
    return append_rows(rows.select("file_id", "indicator", "region", "value", "date_from", "date_to"), checkpoint, out, WORKBOOK_ROWS)


def sdmx_stream_ingest(spark: SparkSession, root: str, state: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Decode SDMX messages as they land, appending labelled monthly observations."""
    checkpoint, out = _dirs(spark, "sdmx_stream_ingest", root, state)
    rows = monthly_observations(parse_messages(table_stream(spark, root, "sdmx_messages", max_files)))
    return append_rows(rows, checkpoint, out, OBSERVATION_ROWS)


def rate_page_stream_ingest(spark: SparkSession, root: str, state: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Per rate source and date, the value from the newest fetched page, merged as pages stream in.

    Pages are decoded per micro-batch into (source, date) candidates ranked by
    fetch time, then page id, then nearness to the top of the page. A streaming
    ``max_by`` aggregation keeps one winner per (source, date) in checkpointed
    state, so an older page arriving late never replaces a newer one and a page
    delivered twice changes nothing. In update mode each micro-batch appends
    only the keys whose winner changed; the result keeps, per key, the row of
    the latest batch, so storage grows with changes rather than with the state.
    """
    checkpoint, out = _dirs(spark, "rate_page_stream_ingest", root, state)
    pages = table_stream(spark, root, "rate_pages", max_files)
    rows = all_rate_rows(spark, root, pages).where(F.col("date_from").isNotNull())
    rank = F.struct("fetched_at", "page_id", (-F.col("pos")).alias("neg_pos"))
    merged = rows.groupBy("source_id", "date_from").agg(
        F.max_by(F.struct("indicator", "value", "fetched_at"), rank).alias("b")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(_attempt_dir(out, batch_id))

    q = (
        merged.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    changes = _read_output(spark, out, "source_id string, date_from date, "
                                       "b struct<indicator: string, value: double, fetched_at: timestamp_ntz>, "
                                       "batch int", keep_batch=True)
    latest = changes.groupBy("source_id", "date_from").agg(F.max_by("b", "batch").alias("b"))
    return latest.select("source_id", "b.indicator", "date_from", "b.value", "b.fetched_at")
