"""Regional values beside the key rate and the exchange rates: what was in effect, and how lending follows.

Both jobs start from the consolidated indicator table, whose national rows are the
rates. A rate holds from its date to the next one, so finding the rate on a day is
a join on intervals. Intervals are cut into calendar months first: rows then
meet by month, an ordinary join that Spark can spread, and exact dates decide
within it. A table of rates holds at most a row for each source and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.operators.nested import explode_rows
from statweave.plans.publish import consolidated_rows
from statweave.plans.rates import DEFAULT_AS_OF
from statweave.sources.sinks import staged

LONGEST_LAG = 12


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def in_effect(days: DataFrame, rates: DataFrame, day: str, how: str = "inner") -> DataFrame:
    """``days`` with ``rate_indicator`` and ``rate`` of every rate in effect on ``day``.

    ``rates`` has indicator, value, date_from and date_to (exclusive). An empty interval is never in effect.
    """
    months = F.sequence(_month("date_from"), _month(F.date_sub("date_to", 1)), F.expr("interval 1 month"))
    spans = rates.where("date_from < date_to").select(F.col("indicator").alias("rate_indicator"), F.col("value").alias("rate"),
                                                      F.col("date_from").alias("_from"), F.col("date_to").alias("_to"), months.alias("_months"))
    spans = explode_rows(spans, "_months", "_month", "rate_indicator", "rate", "_from", "_to")
    on = (_month(day) == F.col("_month")) & (F.col("_from") <= F.col(day)) & (F.col(day) < F.col("_to"))
    return days.join(spans, on, how).drop("_month", "_from", "_to")


def correlation(x: str, y: str) -> Column:
    """Pearson's coefficient of two columns of a group, NULL if one of them is constant.

    Spark computes every aggregate of a group before any condition on it, and its ``corr`` divides by zero for a constant.
    """
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    return F.when(~constant, F.try_divide(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x)), F.stddev_pop(y)))


def _regions_and_rates(spark: SparkSession, root: str, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    rows = staged(consolidated_rows(spark, root, as_of).where("date_from is not null"), "indicator_rows")
    return rows.where("region is not null"), rows.where("region is null")


def regional_values_with_rates(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every dated regional value with each rate in effect on its date; without any, one row with NULLs."""
    regional, rates = _regions_and_rates(spark, root, as_of)
    return in_effect(regional.drop("date_to"), rates, "date_from", "left").select(
        "indicator", "region", "date_from", "value", "rate_indicator", "rate")


def rate_response_lags(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How closely each region's yearly growth follows the yearly change of each rate, 0 to 12 months earlier.

    Growth is a value divided by that of the same day a year before. The change is taken
    between the day ``lag_months`` before and a year before that. The correlation of a constant is NULL.
    """
    regional, rates = _regions_and_rates(spark, root, as_of)
    before = regional.select("indicator", "region", F.col("date_from").alias("_day"), F.col("value").alias("_before"),
                             F.add_months("date_from", 12).alias("date_from"))
    before = before.where(F.dayofmonth("_day") == F.dayofmonth("date_from")).drop("_day")  # 29 February has no such day a year later
    growth = regional.join(before, ["indicator", "region", "date_from"]).select(
        "indicator", "region", "date_from", F.try_divide("value", "_before").alias("growth")).where("growth is not null")

    # Rates are looked up once for each date, however many regions have it.
    lags = F.explode(F.sequence(F.lit(0), F.lit(LONGEST_LAG))).alias("lag_months")
    days = regional.select("date_from").distinct().select("date_from", lags)
    days = days.withColumn("_now", F.add_months("date_from", -F.col("lag_months"))).withColumn("_then", F.add_months("_now", -12))
    now = in_effect(days, rates, "_now").withColumnRenamed("rate", "_rate_now")
    then = in_effect(days.select("date_from", "lag_months", "_then"), rates, "_then")
    changes = now.drop("_now", "_then").join(then.drop("_then"), ["date_from", "lag_months", "rate_indicator"])
    changes = changes.select("date_from", "lag_months", "rate_indicator", (F.col("_rate_now") - F.col("rate")).alias("change")).where("change is not null")

    return growth.join(changes, "date_from").groupBy("indicator", "region", "rate_indicator", "lag_months").agg(
        F.count(F.lit(1)).alias("pairs"), correlation("growth", "change").alias("correlation"))
