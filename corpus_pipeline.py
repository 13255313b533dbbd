"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left and returns those that
remain, with the columns of ``documents``; the last returns packed sequences.
Stages are written as Parquet in between, so each can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.llm.decontaminate import without_benchmark_passages
from statweave.llm.line_dedup import without_repeated_lines
from statweave.llm.packing import pack_documents
from statweave.llm.quality_rules import keep_good_documents
from statweave.llm.set_join import one_of_each
from statweave.llm.storage import read_table, saved, small_batches
from statweave.llm.tokens import vocabulary_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one; ``n_chars`` follows the text."""
    cleaned = without_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table: a row per piece of a document with its place in a sequence."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
