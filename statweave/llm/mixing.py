"""Sources mixed to target weights, by balanced sampling with the cube method.

A source's share of the mix says how often each of its documents is due: 1.4 times,
for example. The whole part is certain, and the rest is the probability of one more
copy. Probabilities move three documents at a time, in the one direction that
changes neither the expected number of documents nor that of words (the null space
of these two constraints), until one of the three reaches 0 or 1. So a mix meets
both totals, although each document is drawn with its own probability.

Parts of a source are settled apart. The few documents that each leaves open are
settled together, in as many rounds as it takes. At the end, one document of a
source may be left, of which the mix takes only as many words as are still due.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.llm.storage import read_table, saved
from statweave.llm.text_statistics import words_of

#: A source is used this often at most.
MOST_REPEATS = 3
#: Documents of a source that one task settles.
PART_DOCS = 10_000
#: Probabilities this close to 0 or 1 are there.
CLOSE = 1e-9

_WORD = "[^\\x20\\x09-\\x0D]+"
_UNITS = "source string, place long, size long, open double"


def targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight and others) with each one's target: words that the mix takes of it.

    Targets share the size of all sources by weight. None is above ``most_repeats``
    times its source's size; what is over goes to the others, by weight again.
    """
    limit, weight = most_repeats * F.col("source_size"), F.col("weight")
    total, level, n_full = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        # Sources that are full at this level (words for a weight of 1) stay full at a higher one.
        full = limit <= F.lit(level) * weight
        n, held, free = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))).first()
        if n == n_full or not free:
            return sources.withColumn("target", F.least(limit.cast("double"), F.lit(level) * weight))
        n_full, level = n, (total - (held or 0)) / free


def settle(chance: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """The probabilities after moving them to 0 or 1 with both totals unchanged; at most two stay in between."""
    p, rng = chance.copy(), np.random.default_rng(seed & (1 << 63) - 1)
    left = np.flatnonzero((p > CLOSE) & (p < 1 - CLOSE))
    while len(left) > 2:
        three = left[: len(left) // 3 * 3].reshape(-1, 3)
        s = size[three].astype(np.float64)
        way = np.roll(s, -1, axis=1) - np.roll(s, -2, axis=1)
        way[~way.any(axis=1)] = [1, -1, 0]
        way /= np.abs(way).max(axis=1, keepdims=True)
        p[three] = _moved(p[three], way, rng)
        left = left[(p[left] > CLOSE) & (p[left] < 1 - CLOSE)]
    return p


def _moved(p: np.ndarray, way: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Each row of ``p`` moved forth or back along ``way`` until one of its values is 0 or 1, so that its expected value stays."""
    with np.errstate(divide="ignore", invalid="ignore"):
        forth = np.where(way > 0, (1 - p) / way, np.where(way < 0, -p / way, np.inf)).min(axis=1)
        back = np.where(way > 0, p / way, np.where(way < 0, (p - 1) / way, np.inf)).min(axis=1)
    step = np.where(rng.random(len(p)) * (forth + back) < back, forth, -back)
    return np.clip(p + step[:, None] * way, 0, 1)


def _settled(part: pa.Table) -> pa.Table:
    """Largest documents first, so that those that move together are alike and small ones are left."""
    part = part.sort_by([("size", "descending"), ("place", "ascending")])
    p = settle(part["open"].to_numpy(), part["size"].to_numpy(), int(part["place"][0].as_py()))
    return part.select(["source", "place", "size"]).append_column("open", pa.array(p))


def _landed(part: pa.Table) -> pa.Table:
    """As ``_settled``; then one of the last two documents is settled for the sake of words alone."""
    part = _settled(part)
    p, size = part["open"].to_numpy().copy(), part["size"].to_numpy()
    left = np.flatnonzero((p > CLOSE) & (p < 1 - CLOSE))
    if len(left) == 2 and size[left].any():
        way = size[left][::-1] * [1.0, -1.0] / size[left].max()
        p[left] = _moved(p[None, left], way[None], np.random.default_rng(0))[0]
    return part.set_column(3, "open", pa.array(p))


def mix(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        most_repeats: int = MOST_REPEATS, part_docs: int = PART_DOCS) -> DataFrame:
    """How much of each document a mix takes that is as large as all documents together.

    ``weights`` has source and weight (positive), a row for each source; a source
    without a row isn't used. The result has a row per document: doc_id, source,
    size (its words), source_size, target (words of its source in the mix), copies
    (how often the mix has the whole document) and part (words of one more copy that
    is cut short; at most one document of a source has any).

    A null text has no words, and a null source or id is one like any other. Repeated
    rows are documents of their own. Other columns are ignored. The result depends on
    the rows alone, not on their order or partitions.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"), size.alias("size"))
    # Rows that are equal so far are told apart by a number.
    sized = sized.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("n"))
    units = saved(sized.select("id", "source", "size", F.explode(F.sequence(F.lit(1), "n")).alias("nth")), "document-sizes")
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = saved(sources.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "source-sizes")
    sources = saved(targets(sources, most_repeats), "targets").withColumnRenamed("source", "_source")

    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = units.join(sources, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").withColumn("due", F.coalesce(due, F.lit(0.0)))
    planned = planned.withColumns({"place": F.xxhash64("id", "source", "size", "nth"), "copies": F.floor("due")})

    left = planned.select("source", "place", "size", (F.col("due") - F.col("copies")).alias("open")).where(f"open > {CLOSE}")
    done = None
    while left is not None:
        counts = left.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / part_docs).alias("parts"))
        counts = saved(counts.withColumnRenamed("source", "_source"), "parts")
        last = (counts.agg(F.max("parts")).first()[0] or 0) <= 1
        dealt = left.join(counts, F.col("source").eqNullSafe(F.col("_source"))).withColumn("part", F.pmod("place", "parts"))
        moved = saved(dealt.groupBy("source", "part").applyInArrow(_landed if last else _settled, _UNITS), "settled")
        open_now = f"open > {CLOSE} and open < 1 - {CLOSE}"
        settled = moved if last else moved.where(f"not ({open_now})")
        done = settled if done is None else done.union(settled)
        left = None if last else moved.where(open_now)

    # Should two documents have one hash, both get the same answer.
    done = done.groupBy("place").agg(F.max("open").alias("open"))
    joined = planned.join(done, "place", "left").withColumn("open", F.coalesce("open", F.lit(0.0)))
    more = F.col("open") >= 1 - CLOSE
    return joined.select(F.col("id").alias(doc_id), F.col("source").alias(source), "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
                         F.coalesce("target", F.lit(0.0)).alias("target"), (F.col("copies") + more.cast("long")).alias("copies"),
                         F.when(more, 0).otherwise(F.round(F.col("open") * F.col("size"))).cast("long").alias("part"))


def mixed_documents(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The documents (doc_id, text and others) as often as ``taken``, a result of ``mix``, says; one that is cut short has its first words.

    Of rows with the same id, each appears as often as the one that is taken most.
    """
    taken = taken.groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.struct("copies", "part")).alias("_taken"))
    joined = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")))
    text = F.coalesce("text", F.lit(""))
    start = F.array_join(F.slice(words_of(text), 1, F.greatest(F.col("_taken.part"), F.lit(1)).cast("int")), " ")
    texts = F.concat(F.array_repeat("text", F.col("_taken.copies").cast("int")), F.when(F.col("_taken.part") > 0, F.array(start)).otherwise(F.array().cast("array<string>")))
    return joined.withColumn("_texts", texts).select(*[F.explode("_texts").alias(c) if c == "text" else F.col(c) for c in docs.columns])


def weights_in_turn(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """A weight for each source of ``docs``: ``weights`` in turn, by the code points of their names, null last."""
    names = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    numbered = names.rdd.zipWithIndex().map(lambda row: (row[0][0], weights[row[1] % len(weights)]))
    return docs.sparkSession.createDataFrame(numbered, "source string, weight long")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table mixed with weights of 1, 2 and 3 in turn: doc_id, size, source_size, target, taken (words), copies and part."""
    docs = read_table(spark, sf_dir, "documents")
    taken = mix(docs, weights_in_turn(docs))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"), "copies", "part")
