"""Shards of limited size by extendible hashing.

A directory maps the first bits of a row's hash to a shard. It starts as one
shard, and only shards over the size limit split, on one more bit each time.
A row's shard is therefore found from its hash alone, and a growing table moves
only the rows of shards that split.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statweave.llm.storage import read_table, saved
from statweave.tables import work_dir

SHARD_BYTES = 64_000_000
#: Bits looked at in one pass over the sizes.
STEP = 8


def assign_shards(rows: DataFrame, key: str, size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with a column ``shard``: the hash bits that its shard stands for, '' if one shard holds all.

    The sizes in a shard add up to at most ``limit``; null and negative sizes
    count as 0. A row larger than that has a shard of its own, all 128 bits of it. Rows with equal
    or null keys share the first 64 bits and split on the next 64, which differ
    by row: a very frequent key fills several shards, and every split comes to an end. A column of ``rows``
    that is called ``shard`` is replaced.
    """
    names = [c for c in rows.columns if c != "shard"]
    kept = saved(rows.select(F.struct(*names).alias("row"), F.monotonically_increasing_id().alias("number")), "rows")
    bits = F.concat(*[F.lpad(F.bin(F.xxhash64(c)), 64, "0") for c in (f"row.{key}", "number")])
    weight = F.greatest(F.coalesce(F.col(f"row.{size}").cast("long"), F.lit(0)), F.lit(0))
    kept = kept.select("row", bits.alias("bits"), weight.alias("size"))
    alone = F.col("size") > limit
    placed, left, depth = [kept.where(alone).select("row", F.col("bits").alias("shard"))], kept.where(~alone), 0
    while True:
        # Sizes of the buckets at the next STEP bits, and of all buckets above them since the last pass.
        leaf = F.substring("bits", 1, depth + STEP)
        leaves = left.groupBy(leaf.alias("leaf")).agg(F.sum("size").alias("size"))
        above = leaves.select("leaf", "size", F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP))).alias("depth"))
        above = above.withColumn("shard", F.expr("substring(leaf, 1, depth)"))
        fits = above.groupBy("shard").agg(F.sum("size").alias("total")).where(F.col("total") <= limit)
        found = above.join(fits, "shard").groupBy("leaf").agg(F.min_by("shard", "depth").alias("shard"))
        found = saved(leaves.select("leaf").join(found, "leaf", "left"), "directory")
        marked = left.join(found, leaf == found["leaf"])
        placed.append(marked.where("shard is not null").select("row", "shard"))
        depth += STEP
        if found.where("shard is null").isEmpty():
            return reduce(DataFrame.union, placed).select("row.*", "shard")
        left = marked.where("shard is null").select("row", "bits", "size")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows that have a ``shard`` to a folder of their own for each shard, in one file.

    There are twice as many tasks as shards, so that few shards meet in one, however many there are.
    """
    shards = rows.select("shard").distinct().count()
    rows.repartition(max(1, 2 * shards), "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``write_shards`` wrote, with the ``shard`` that each is in; ``schema`` is that of the rows."""
    return spark.read.schema(schema).parquet(path).withColumn("shard", F.coalesce("shard", F.lit("")))


def row_bytes(rows: DataFrame) -> Column:
    """Bytes of a row's values, written as text."""
    return reduce(Column.__add__, [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)).cast("long") for c in rows.columns])


def stored_in_shards(rows: DataFrame, key: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write whole rows to shards of at most ``limit`` bytes and read them back: ``rows`` with the ``shard`` whose file holds each."""
    placed = assign_shards(rows.withColumn("_bytes", row_bytes(rows)), key, "_bytes", limit).drop("_bytes")
    path = os.path.join(work_dir(rows.sparkSession, "shards"), "rows")
    write_shards(placed, path)
    return read_shards(rows.sparkSession, path, placed.schema)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the shards of ``documents`` hold: doc_id, n_bytes, shard."""
    docs = read_table(spark, sf_dir, "documents")
    return stored_in_shards(docs, "doc_id").select("doc_id", row_bytes(docs).alias("n_bytes"), "shard")
