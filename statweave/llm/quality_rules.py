"""Quality rules whose cutoffs are proven to spare good documents.

Fixed rules reject texts that are very short or mostly repeat themselves. Beyond
them, each document has a ``strain``: the largest of its symbol, repetition and
shouting shares, each measured in units of a customary limit. How much strain is
too much is decided from labelled documents, separately for each stratum:

- A cutoff is safe if, by an exact binomial test on the stratum's good
  documents, its rejection rate among them is at most ``FALSE_REJECTION``.
- All strata together are wrong with a probability of at most ``ERROR``: each
  test has the share ``ERROR`` / strata. Cutoffs within a stratum reject nested
  sets of documents and are tested from the loosest on, up to the first that
  fails, which needs no further correction.
- Of the safe cutoffs, the one that rejects most documents labelled bad is
  used, the loosest if several do. A stratum without a safe cutoff rejects
  nothing beyond the fixed rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statweave.llm.storage import read_table, saved
from statweave.llm.text_statistics import count_of, with_counts, with_repeated_words

FALSE_REJECTION = 0.05
ERROR = 0.05
CUTOFFS = (8.0, 5.0, 3.0, 2.0, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25)
LEAST_WORDS = 50
REPEATED_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of ``COUNTS``, ``base_failed`` (the fixed rules' verdict) and ``strain``."""
    docs = with_repeated_words(with_counts(docs, text))
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    strain = F.greatest(
        share(F.col("n_symbols"), F.col("word_chars")) / 0.1,
        share(F.col("n_dup_lines"), F.col("n_lines")) / 0.3,
        share(F.col("n_repeat_words"), F.col("n_words")) / 0.3,
        share(count_of(F.col("_text"), "!"), F.col("n_words")) / 0.3,
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return docs.withColumns({"strain": strain, "base_failed": failed}).drop("_text", "_words", "n_lines")


def at_most(k: Column, n: Column, rate: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` trials at ``rate``; 1 where ``k`` is not below the expected number.

    The last term is computed by logarithms, the ones before it by their ratios to it.
    """
    odds = math.log(rate / (1 - rate))
    last = F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), n * math.log(1 - rate),
                       lambda total, i: total + F.when(i <= k, F.log((n - i + 1) / i) + odds).otherwise(0.0))
    terms = F.aggregate(
        F.sequence(F.lit(0), F.greatest(k - 1, F.lit(0))), F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda s, i: F.struct((s["term"] * (k - i) / (n - k + i + 1) * math.exp(-odds)).alias("term"),
                              (s["total"] + s["term"] * (k - i) / (n - k + i + 1) * math.exp(-odds)).alias("total")))
    return F.when(k >= n * rate, 1.0).otherwise(F.exp(last) * terms["total"])


def safe_cutoffs(judged: DataFrame, labels: DataFrame, stratum: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """The cutoff of each stratum that has one: (stratum, cutoff).

    ``judged`` has ``base_failed`` and ``strain``; ``labels`` has the column
    ``quality``, 1 for good. Documents without a label, or with labels that
    contradict each other, don't count; nor do those that the fixed rules reject.
    Null is a stratum of its own.
    """
    agreed = labels.groupBy(F.col(doc_id).alias("_id")).agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
    known = judged.where(~F.col("base_failed")).select(F.col(doc_id).alias("_id"), F.col(stratum).alias("stratum"), "strain").join(
        agreed.where("good = most"), "_id")
    over = [F.count_if((F.col("good") == side) & (F.col("strain") > c)).cast("int") for c in CUTOFFS for side in (0, 1)]
    cells = [F.struct(F.lit(c).alias("cutoff"), over[2 * i].alias("bad"), over[2 * i + 1].alias("good")) for i, c in enumerate(CUTOFFS)]
    counted = known.groupBy("stratum").agg(F.count_if(F.col("good") == 1).cast("int").alias("n"), F.array(*cells).alias("cells"))
    tested = counted.withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))).select(
        "stratum", "n", "strata", F.inline("cells"))
    safe = tested.where(at_most(F.col("good"), F.col("n"), FALSE_REJECTION) <= ERROR / F.col("strata"))
    return safe.groupBy("stratum").agg(F.max_by("cutoff", F.struct("bad", "cutoff")).alias("cutoff"))


def with_verdict(judged: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``judged`` with ``kept``: whether neither the fixed rules nor the stratum's cutoff reject the document."""
    cutoffs = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("strain") <= F.col("_cutoff"), F.lit(True))
    joined = judged.join(cutoffs, judged[stratum].eqNullSafe(cutoffs["_stratum"]), "left")
    return joined.withColumn("kept", kept).drop("_stratum", "_cutoff")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang and any others) without the documents that the rules reject.

    All rows with a rejected row's id go; rows without an id stay.
    """
    judged = saved(with_statistics(docs.select("doc_id", "lang", "text")).drop("text"), "statistics")
    rejected = with_verdict(judged, safe_cutoffs(judged, labels)).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for each document of ``documents``, with cutoffs from ``labels``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    judged = saved(with_statistics(docs).drop("text"), "statistics")
    judged = with_verdict(judged, safe_cutoffs(judged, read_table(spark, sf_dir, "labels")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "lang", "strain")
