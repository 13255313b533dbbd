"""Scalar parsing functions and the in-row interval helper, on hand-written odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from statweave.functions.parse import (
    absolute_url,
    is_rollup_region,
    month_first_day,
    month_last_day,
    month_number,
    parse_dotted_date,
    parse_locale_number,
    split_token,
    year_number,
)
from statweave.functions.series import with_next_date


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dotted_dates_are_strict(spark):
    values = ["01.02.2020", "31.02.2020", "05.03.25", "1.2.2020", "01.02.2020 ", "29.02.2024", "-", "", None]
    assert one_col(spark, values, parse_dotted_date) == [
        dt.date(2020, 2, 1), None, None, None, None, dt.date(2024, 2, 29), None, None, None,
    ]


def test_locale_numbers(spark):
    values = ["5 000,5000", "5\u00a0000,5000", "5\u202f000,5000", "7,50", "-", "", "abc", "1.5", "-2,5", None]
    assert one_col(spark, values, parse_locale_number) == [5000.5, 5000.5, 5000.5, 7.5, None, None, None, 1.5, -2.5, None]


def test_months_and_bounds(spark):
    assert one_col(spark, ["январь", "Февраль", "май ", "декабрь", "I квартал", None], month_number) == [
        1, None, None, 12, None, None]
    df = spark.createDataFrame([("2020", 2), ("2023", 2), ("x", 5), ("2020", None)], "y string, m int")
    got = df.select(month_first_day(year_number("y"), F.col("m")), month_last_day(year_number("y"), F.col("m"))).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2020, 2, 1), dt.date(2020, 2, 29)), (dt.date(2023, 2, 1), dt.date(2023, 2, 28)),
        (None, None), (None, None)]


def test_links_rollups_and_tokens(spark):
    assert one_col(spark, ["/files/a.xlsx", "https://x.test/b", None], absolute_url) == [
        "https://stat.example.test/files/a.xlsx", "https://x.test/b", None]
    regions = ["СЕВЕРНЫЙ ОКРУГ", None, "Горный автономный округ", "ТЕСТОВАЯ ФЕДЕРАЦИЯ ", "РОССИЙСКАЯ ФЕДЕРАЦИЯ"]
    assert one_col(spark, regions, is_rollup_region) == [True, True, False, False, True]
    df = spark.createDataFrame([("TERR_07",), ("GOODS_10_2",), ("bad",)], "t string")
    c, k = split_token("t")
    assert [tuple(r) for r in df.select(c, k).collect()] == [("TERR", "07"), ("GOODS", "10_2"), (None, None)]


def test_next_date_inside_a_row(spark):
    recs = [(dt.date(2020, 1, 3), 0), (dt.date(2020, 1, 1), 1), (dt.date(2020, 1, 1), 2), (None, 3),
            (dt.date(2020, 1, 2), 4)]
    df = spark.createDataFrame([(recs,)], "r array<struct<date_from: date, pos: int>>")
    got = {r.pos: r.date_to for r in df.select(F.explode(with_next_date(F.col("r"))).alias("x")).select("x.*").collect()}
    assert got == {1: dt.date(2020, 1, 1), 2: dt.date(2020, 1, 2), 4: dt.date(2020, 1, 3), 0: None, 3: None}
