"""Counts over a text's words, lines and characters, as Spark column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def count_of(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    return (F.length(text) - F.length(without(text, characters))).cast("long")


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, SPACES[1:], " " * (len(SPACES) - 1)), " "), lambda w: w != "")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: without(line, SPACES) != "")


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines and n_dup_lines, and ``_text`` and ``_words`` to go on with.

    ``n_dup_lines`` counts the lines that equal an earlier one.
    """
    docs = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    docs = docs.withColumns({"_words": words_of(F.col("_text")), "_lines": lines_with_words(F.col("_text"))})
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(without(F.col("_text"), SPACES)).cast("long"),
        "n_symbols": count_of(F.col("_text"), SYMBOLS),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_lines")


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words`` to the result of ``with_counts``: words inside three-word windows that occur more than once.

    Windows are sorted by the upper bits of their hashes, with their positions
    in the lower bits, so equal windows become neighbours. Neighbours count as
    equal if their whole hashes are.
    """
    n = F.size("_words")
    docs = docs.withColumn("_hashes", F.when(n < 3, F.array().cast("array<long>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))),
        lambda i: F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1)))))
    repeated = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    docs = docs.withColumn("_hashes", F.when(repeated, F.col("_hashes")).otherwise(F.array().cast("array<long>")))
    docs = docs.withColumn("_low", F.length(F.bin(F.size("_hashes"))))  # bits that hold any position
    docs = docs.withColumn("_sorted", F.sort_array(F.transform("_hashes", lambda h, i: F.call_function(
        "shiftleft", F.call_function("shiftright", h, F.col("_low")), F.col("_low")).bitwiseOR(i.cast("long")))))
    place = lambda x: (x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_low")) - 1)).cast("int")
    hash_at = lambda k: F.get("_hashes", place(F.get("_sorted", k)))
    docs = docs.withColumn("_places", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, k: F.coalesce(hash_at(k) == hash_at(k - 1), F.lit(False))
                 | F.coalesce(hash_at(k) == hash_at(k + 1), F.lit(False))), place)))
    # A window covers three words, or as many as there are before the next repeated window.
    covered = F.aggregate(
        F.transform("_places", lambda x, k: F.least(F.lit(3), F.coalesce(F.get("_places", k + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return docs.withColumn("n_repeat_words", covered).drop("_hashes", "_low", "_sorted", "_places")
