"""Parsing documents into nested values and exploding these into rows, without evaluating anything twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def per_document(parse: Callable, result: DataType | str) -> Callable[..., Column]:
    """A column function that parses one document at a time in Python.

    Plain functions get rows in small batches. Arrow batches hold thousands of rows, however large,
    and thousands of documents fill a worker's memory. Marked as not deterministic, so that
    Spark never parses a document once more for a condition on the result.
    """
    return F.udf(parse, result, useArrow=False).asNondeterministic()


def explode_rows(df: DataFrame, array: Column | str, alias: str, *keep: Column | str,
                 pos: str | None = None) -> DataFrame:
    """One row per element of ``array`` (none for an empty or NULL array), next to ``keep``.

    ``pos`` names an optional 0-based position column. This is ``posexplode_outer``
    followed by a filter on the position. A plain ``explode`` makes the optimizer
    infer a ``size(array) > 0`` filter and push it below the projection that
    computes the array, so an expensive array (a parsed document, a chain of
    higher-order functions) would be evaluated twice, the first time before
    any repartitioning that spreads the work.
    """
    p = pos or "__pos"
    out = df.select(*keep, F.posexplode_outer(array).alias(p, alias)).where(F.col(p).isNotNull())
    return out if pos else out.drop(p)
