"""Access to the landed tables and the job's working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The landed tables a collector run reads, one Parquet dataset each.
TABLES = (
    "source_catalog",
    "landing_pages",
    "workbook_files",
    "rate_pages",
    "data_requests",
    "sdmx_messages",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


ROW_IDENTITY = ("_file", "_row")


def read_documents(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with each row's physical identity (file and row index) as two columns.

    The identity lets identical copies of a document be told apart, so one copy
    can be chosen from compact keys (see ``one_copy_each``).
    """
    df = read_table(spark, root, name)
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def one_copy_each(docs: DataFrame, key: str) -> DataFrame:
    """One physical row per ``key`` from a table read with ``read_documents``.

    The copy is chosen on compact (key, file, row) rows, whose partial
    aggregation sends at most one row per key and map task however many copies
    a document has. The documents then meet the choice on their unique physical
    identity, so they move evenly; both sides use one explicit partition count
    (``parsing_tasks``) that adaptive execution keeps, which also spreads
    the parsing that follows.
    """
    ident = list(ROW_IDENTITY)
    chosen = docs.select(key, *ident).groupBy(key).agg(F.min(F.struct(*ident)).alias("c")).select(
        *[F.col(f"c.{c}").alias(c) for c in ident]
    )
    n = parsing_tasks(docs)
    # An inner join (the choice is unique) stays above the exchange, which a semi join would not.
    kept = docs.repartition(n, *ident).join(chosen.repartition(n, *ident), ident)
    return kept.drop(*ident)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The source catalog: a small fixed list of sources, safe to broadcast."""
    return read_table(spark, root, "source_catalog")


#: Characters or bytes of documents that one task parses, on average.
TASK_SIZE = 16_000_000
#: Tasks per shuffle partition for a stream's documents, whose sizes aren't known before they arrive.
STREAM_TASKS = 4


def task_count(spark: SparkSession) -> int:
    """The session's shuffle partitions, one per core at least."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def parsing_tasks(docs: DataFrame) -> int:
    """Tasks over which documents are dealt before parsing: ``task_count``, or more where each would have much to parse.

    Published documents compress to a tenth or less, so their files' size tells little. Adding up lengths is a small part of the work of parsing.
    """
    lengths = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in docs.schema.fields if f.dataType.typeName() in ("string", "binary")]
    size = docs.agg(F.sum(sum(lengths, F.lit(0)).cast("long"))).first()[0] if lengths else 0
    return max(task_count(docs.sparkSession), -(-(size or 0) // TASK_SIZE))


def spread(docs: DataFrame, key: str) -> DataFrame:
    """Deal landed documents evenly over tasks before CPU-heavy parsing.

    A few Parquet row groups hold many documents, so a scan can be narrower than
    the cluster. The explicit count keeps adaptive execution from merging the
    tasks again.
    """
    return docs.repartition(STREAM_TASKS * task_count(docs.sparkSession) if docs.isStreaming else parsing_tasks(docs), key)


def _shared_base(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="statweave-"))
        base = sc.getCheckpointDir()
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. When the session has none
    (local runs and tests), a private temporary folder is created and set as the
    context's checkpoint folder; on a cluster an unset folder is an error, since
    a machine-local path would not survive the loss of an executor.
    """
    return os.path.join(_shared_base(spark), f"{name}-{uuid.uuid4().hex[:12]}")


# Kept tables and stream checkpoints live under this folder of the shared
# checkpoint location; the name carries the layout version of their contents.
STATE_FOLDER = "statweave-state-v4"


def state_dir(spark: SparkSession, name: str) -> str:
    """A stable folder, reused across runs, for kept tables and stream checkpoints."""
    return os.path.join(_shared_base(spark), STATE_FOLDER, name)


def folder_key(root: str) -> str:
    """A short name for an input folder, under which state about it is kept across runs."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
