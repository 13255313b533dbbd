"""A quality classifier that is a short list of weighted rules.

Small decision trees over text statistics are trained on labelled documents.
Every path in them, from the root to any node, is a candidate rule: a few
comparisons joined by AND. A logistic regression with a lasso penalty weighs the
candidates and drops most. The rules that remain become one Spark column
expression, so scoring runs inside the query, without a model to load.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.llm.storage import read_table, saved
from statweave.llm.text_statistics import count_of, with_counts

TREES = 20
DEPTH = 3
PENALTY = 0.002
FEATURES = ("words", "word_length", "distinct_words", "symbols", "exclamations", "upper_case", "digits", "dup_lines")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ" + "".join(chr(c) for c in range(0xC0, 0xDF) if c != 0xD7)

#: A comparison of a feature with a threshold: (feature, whether it is larger, threshold).
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights. The score is the logistic function of the intercept and the weights of all rules that hold."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(conditions), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(conditions: tuple[Condition, ...]) -> Column:
    return reduce(Column.__and__, [F.col(f) > t if larger else F.col(f) <= t for f, larger, t in conditions])


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``FEATURES``, from the text alone; they are 0 for an empty or null text."""
    docs = with_counts(docs, text)
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    n, chars = F.col("n_words"), F.col("word_chars")
    return docs.withColumns({
        "words": n.cast("double"),
        "word_length": share(chars, n),
        "distinct_words": share(F.size(F.array_distinct("_words")), n),
        "symbols": share(F.col("n_symbols"), chars),
        "exclamations": share(count_of(F.col("_text"), "!"), n),
        "upper_case": share(count_of(F.col("_text"), UPPER), chars),
        "digits": share(count_of(F.col("_text"), "0123456789"), chars),
        "dup_lines": share(F.col("n_dup_lines"), F.col("n_lines")),
    }).drop("_text", "_words", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """The paths to all nodes of the trees in a forest's ``toDebugString``, each once."""
    rules, path = {}, []
    for line in description.splitlines():
        if found := re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1]) - 4  # a tree's first level is indented by four spaces, each further one by one more
            path[depth:] = [(FEATURES[int(found[2])], found[3] == ">", float(found[4]))]
            rules[tuple(sorted(path))] = None
    return list(rules)


def fit(labelled: DataFrame, label: str = "label") -> RuleEnsemble:
    """Fit an ensemble to rows with the columns of ``FEATURES`` and a ``label`` of 0 or 1.

    With labels of one kind only, or none, the ensemble has no rules and always
    gives the smoothed share of the label 1.
    """
    labelled = labelled.select(*FEATURES, F.col(label).cast("double").alias("label"))
    n, ones = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return RuleEnsemble(math.log((ones + 1) / (n - ones + 1)), ())
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)
    rules = tree_rules(forest.toDebugString)
    holds = labelled.select("label", *[_holds(r).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)])
    holds = VectorAssembler(inputCols=holds.columns[1:], outputCol="features").transform(holds)
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=50, standardization=False).fit(holds)
    weights = model.coefficients.toArray().tolist()
    return RuleEnsemble(model.intercept, tuple((r, w) for r, w in zip(rules, weights, strict=True) if w))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that training never sees; a null id does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of ``documents``, learnt from ``labels``: doc_id, held_out, score, predicted."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    features = saved(with_features(docs).drop("text").withColumn("held_out", held_out(F.col("doc_id"))), "features")
    labels = read_table(spark, sf_dir, "labels").where("quality in (0, 1)").select("doc_id", "quality").distinct()
    ensemble = fit(saved(features.where("not held_out").join(labels, "doc_id"), "labelled"), "quality")
    scored = features.withColumn("score", ensemble.score())
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
