"""Jobs over both results and over regional values with rates, against plain Python on the same rows."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
import os

import pytest
from statweave.plans import regional_rates
from statweave.plans.sdmx import  messages
from statweave.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def shifted(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def test_intervals_of_any_length_are_searched_exactly(spark):
    day = dt.date.fromisoformat
    spans = [("long", 1.0, day("1990-01-31"), day("2024-02-29")), ("none", 2.0, day("2024-02-01"), day("2024-02-01")), ("day", None, day("2024-02-28"), day("2024-02-29"))]
    rates = spark.createDataFrame(spans, "indicator string, value double, date_from date, date_to date")
    days = spark.createDataFrame([(day(d),) for d in ("1990-01-30", "1990-01-31", "2024-02-28", "2024-02-29")], "d date")
    got = {(str(r.d), r.rate_indicator, r.rate) for r in regional_rates.in_effect(days, rates, "d", "left").collect()}
    assert got == {("1990-01-30", None, None), ("1990-01-31", "long", 1.0), ("2024-02-28", "long", 1.0), ("2024-02-28", "day", None), ("2024-02-29", None, None)}


def test_a_constant_has_no_correlation(spark):
    groups = {"first constant": [(1.5, 1.0), (1.5, 2.0), (1.5, 4.0)], "second constant": [(1.0, 0.0), (2.0, 0.0)], "both constant": [(0.1, 0.1)] * 3,
              "one pair": [(1.0, 2.0)], "rising": [(1.0, 10.0), (2.0, 20.0), (3.0, 30.0)], "falling": [(1.0, 5.0), (2.0, 3.0)]}
    rows = spark.createDataFrame([(name, *pair) for name, pairs in groups.items() for pair in pairs], "name string, x double, y double")
    got = dict(rows.groupBy("name").agg(regional_rates.correlation("x", "y")).collect())
    assert got == {"first constant": None, "second constant": None, "both constant": None, "one pair": None,
                   "rising": pytest.approx(1), "falling": pytest.approx(-1)}
