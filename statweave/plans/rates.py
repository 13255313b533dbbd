"""Rate-history pages (the key rate and exchange rates) as indicator series.

Every landed page is one series. A page's first table is parsed once into a
single row holding all table rows; header lookup, preamble skipping, number and
date parsing and validity intervals are then array expressions on that row,
so no per-page shuffle is needed. Cross-page work (the latest value per date,
conflicts, monthly figures) aggregates on fine-grained keys with map-side
partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statweave.functions.parse import parse_dotted_date, parse_locale_number
from statweave.functions.series import with_next_date
from statweave.operators.nested import explode_rows
from statweave.sources.html import first_table_rows
from statweave.tables import ROW_IDENTITY, catalog, one_copy_each, read_documents

DEFAULT_AS_OF = dt.date(2027, 1, 1)

# Column titles of the key-rate table.
KEY_RATE_DATE = "Дата"
KEY_RATE_VALUE = "Ставка"

# Exchange-rate tables: a caption row and a column-title row precede the data,
# and cells are read by position.
FX_PREAMBLE_ROWS = 2
FX_DATE_CELL, FX_UNITS_CELL, FX_VALUE_CELL = 0, 1, 2


def page_tables(spark: SparkSession, root: str, prefix: str | None = None,
                pages: DataFrame | None = None) -> DataFrame:
    """Each distinct rate page once: ``(page_id, source_id, fetched_at, rows)``.

    Identical copies of a re-landed page are reduced to one before parsing
    (``one_copy_each``), which also spreads the parsing over all cores.
    """
    pages = pages if pages is not None else read_documents(spark, root, "rate_pages")
    if prefix is not None:
        pages = pages.where(F.col("source_id").startswith(prefix))
    keep = ("source_id", "fetched_at")
    if pages.isStreaming:
        # A stream feeds newest-wins merges, where a page seen twice is harmless;
        # skipping the de-duplication keeps the stream free of unbounded state.
        return first_table_rows(pages, keep=keep)
    if all(c in pages.columns for c in ROW_IDENTITY):
        return first_table_rows(one_copy_each(pages, "page_id"), keep=keep, dealt=True)
    return first_table_rows(pages.dropDuplicates(["page_id"]), keep=keep)


def _data_rows(skip_rows: Column | int) -> Column:
    """A page's data rows after ``skip_rows`` header rows as ``struct<row_idx, cells>`` (0-based row_idx)."""
    skip = F.lit(skip_rows) if isinstance(skip_rows, int) else skip_rows
    return F.filter(
        F.transform(F.col("rows"), lambda r, i: F.struct(i.alias("row_idx"), r.alias("cells"))),
        lambda x: x["row_idx"] >= skip,
    )


def _preamble_rows() -> Column:
    return F.when(F.col("source_id").startswith("fx_"), F.lit(FX_PREAMBLE_ROWS)).otherwise(F.lit(1))


def _value_cell() -> Column:
    """0-based value cell: the 'Ставка' column of key-rate tables, cell 2 of exchange-rate tables."""
    titled = F.array_position(F.get(F.col("rows"), 0), KEY_RATE_VALUE).cast("int") - 1
    return F.when(F.col("source_id").startswith("fx_"), F.lit(FX_VALUE_CELL)).otherwise(titled)


def table_data_rows(tables: DataFrame) -> DataFrame:
    """Data rows of every page: key-rate tables skip one title row, exchange-rate tables two.

    Returns ``(page_id, source_id, fetched_at, value_cell, row_idx, cells)``.
    """
    return explode_rows(
        tables, _data_rows(_preamble_rows()), "d",
        "page_id", "source_id", "fetched_at", _value_cell().alias("value_cell"),
    ).select("page_id", "source_id", "fetched_at", "value_cell", "d.row_idx", "d.cells")


def _series_rows(tables: DataFrame, date_idx: Column, value_idx: Column, skip: int,
                 units_idx: Column | None = None) -> DataFrame:
    """Dated rows of each page with validity intervals computed inside the page row."""

    def rec(x):
        fields = [
            parse_dotted_date(F.get(x["cells"], date_idx)).alias("date_from"),
            x["row_idx"].alias("pos"),
            parse_locale_number(F.get(x["cells"], value_idx)).alias("value"),
        ]
        if units_idx is not None:
            fields.append(parse_locale_number(F.get(x["cells"], units_idx)).alias("units"))
        return F.struct(*fields)

    recs = F.transform(_data_rows(skip), rec)
    return explode_rows(tables, with_next_date(recs), "r", "page_id", "source_id", "fetched_at").select(
        "page_id", "source_id", "fetched_at", "r.*"
    )


def _with_indicator(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    # The catalog is a fixed list of configured sources, so broadcasting it is bounded.
    cat = F.broadcast(catalog(spark, root).select("source_id", "indicator"))
    return rows.join(cat, "source_id", "left")


def policy_rate_rows(spark: SparkSession, root: str, pages: DataFrame | None = None) -> DataFrame:
    """Key-rate rows with page metadata: date and value found by column title."""
    tables = page_tables(spark, root, "key_rate", pages).where(F.col("source_id") == "key_rate")
    header = F.get(F.col("rows"), 0)
    date_idx = F.array_position(header, KEY_RATE_DATE).cast("int") - 1
    value_idx = F.array_position(header, KEY_RATE_VALUE).cast("int") - 1
    rows = _series_rows(tables, date_idx, value_idx, skip=1)
    return _with_indicator(spark, root, rows)


def exchange_rate_rows(spark: SparkSession, root: str, with_units: bool = False,
                       pages: DataFrame | None = None) -> DataFrame:
    """Exchange-rate rows with page metadata: date and quote read by cell position."""
    tables = page_tables(spark, root, "fx_", pages)
    rows = _series_rows(
        tables, F.lit(FX_DATE_CELL), F.lit(FX_VALUE_CELL), skip=FX_PREAMBLE_ROWS,
        units_idx=F.lit(FX_UNITS_CELL) if with_units else None,
    )
    return _with_indicator(spark, root, rows)


def _series_out(rows: DataFrame) -> DataFrame:
    return rows.select(
        "page_id", "indicator", F.lit(None).cast("string").alias("region"), "value", "date_from", "date_to"
    )


def policy_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """Key-rate pages as dated rows with exclusive validity intervals and a NULL region."""
    return _series_out(policy_rate_rows(spark, root))


def exchange_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """Exchange-rate pages as dated quote rows; the quote is not divided by its units."""
    return _series_out(exchange_rate_rows(spark, root))


def exchange_rate_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Exchange-rate rows with the quote divided by the unit count (price of one unit)."""
    rows = exchange_rate_rows(spark, root, with_units=True)
    per_unit = F.when(F.col("units") != 0, F.col("value") / F.col("units"))
    return rows.select("page_id", "indicator", "units", per_unit.alias("value"), "date_from", "date_to")


def all_rate_rows(spark: SparkSession, root: str, pages: DataFrame | None = None) -> DataFrame:
    """Key-rate and exchange-rate rows together, with source, fetch time and row position."""
    cols = ["page_id", "source_id", "fetched_at", "pos", "indicator", "value", "date_from", "date_to"]
    return policy_rate_rows(spark, root, pages).select(cols).unionByName(
        exchange_rate_rows(spark, root, pages=pages).select(cols)
    )


def close_open_intervals(rows: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Close each series' open last interval at the run date; undated rows stay open."""
    end = F.lit(as_of or DEFAULT_AS_OF) if not isinstance(as_of, Column) else as_of
    return rows.withColumn(
        "date_to",
        F.when(F.col("date_from").isNotNull(), F.coalesce(F.col("date_to"), end.cast("date"))),
    )


def close_open_rate_intervals(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Key-rate and exchange-rate series with open intervals closed at ``as_of``."""
    rows = policy_rate_series(spark, root).unionByName(exchange_rate_series(spark, root))
    return close_open_intervals(rows, as_of)


def date_range_selection(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                         source_id: str | None = None) -> DataFrame:
    """Rate rows dated from the source's catalog start date to ``as_of``, both inclusive."""
    pages = read_documents(spark, root, "rate_pages")
    if source_id is not None:
        pages = pages.where(F.col("source_id") == source_id)
    rows = all_rate_rows(spark, root, pages)
    starts = F.broadcast(
        catalog(spark, root).select("source_id", parse_dotted_date("start_date").alias("start"))
    )
    kept = rows.join(starts, "source_id").where(
        F.col("date_from").between(F.col("start"), F.lit(as_of))
    )
    return kept.select(
        "page_id", "source_id", "indicator", F.lit(None).cast("string").alias("region"),
        "value", "date_from", "date_to",
    )


def latest_rate_per_date(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Per (source, date): the value from the latest-fetched page listing it, among all rate rows or the given ones.

    Ties on fetch time go to the larger page id, and within one page to the row
    nearest the top. ``max_by`` aggregates partially on the map side, so only
    one candidate per key and partition crosses the shuffle.
    """
    rows = (rows if rows is not None else all_rate_rows(spark, root)).where(F.col("date_from").isNotNull())
    rank = F.struct("fetched_at", "page_id", (-F.col("pos")).alias("neg_pos"))
    best = rows.groupBy("source_id", "date_from").agg(
        F.max_by(F.struct("indicator", "value", "fetched_at"), rank).alias("b")
    )
    return best.select("source_id", "b.indicator", "date_from", "b.value", "b.fetched_at")


def monthly_average_rate(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and maximum exchange rate over the quoted days of each month."""
    daily = latest_rate_per_date(spark, root, exchange_rate_rows(spark, root)).where(F.col("value").isNotNull())
    return daily.groupBy("source_id", F.trunc("date_from", "month").alias("month")).agg(
        F.count("*").alias("days"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def monthly_rate_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each exchange rate's monthly average.

    ``previous_month`` is the source's preceding month with quotes (which may be
    more than one calendar month earlier); ``change`` is the difference of the
    averages and ``change_pct`` it relative to the previous average. The window
    runs per source over one row per month.
    """
    monthly = monthly_average_rate(spark, root)
    w = Window.partitionBy("source_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_avg = F.lag("avg_value").over(w)
    return monthly.select(
        "source_id", "month", "avg_value", prev_month.alias("previous_month"), prev_avg.alias("previous_avg"),
        (F.col("avg_value") - prev_avg).alias("change"),
        F.when(prev_avg != 0, (F.col("avg_value") - prev_avg) / prev_avg * 100).alias("change_pct"),
    )


def compact_rate_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive equal rates per source, each as one validity interval.

    The windows are partitioned by source over at most one row per calendar day,
    so a task holds one source's dates however many pages were landed.
    """
    daily = latest_rate_per_date(spark, root).where(F.col("value").isNotNull())
    by_date = Window.partitionBy("source_id").orderBy("date_from")
    starts = daily.withColumn(
        "starts", F.coalesce(F.lag("value").over(by_date) != F.col("value"), F.lit(True)).cast("int")
    ).withColumn("run", F.sum("starts").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("source_id", "run").agg(
        F.first("value").alias("value"),
        F.min("date_from").alias("date_from"),
        F.count("*").alias("days"),
    )
    return runs.select(
        "source_id", "value", "date_from",
        F.lead("date_from").over(Window.partitionBy("source_id").orderBy("date_from")).alias("date_to"),
        "days",
    )


def value_in_effect(spark: SparkSession, root: str, first_day: dt.date = dt.date(1992, 7, 1),
                    last_day: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """The rate in effect on the first day of each month, per source (an as-of lookup).

    Each per-date rate is in effect until the source's next date. Instead of a
    range join against a calendar, every rate row emits the month starts that
    fall inside its own interval, so the lookup is a window plus a narrow explode.
    """
    daily = latest_rate_per_date(spark, root)
    nxt = F.lead("date_from").over(Window.partitionBy("source_id").orderBy("date_from"))
    spans = daily.select("source_id", "date_from", "value", nxt.alias("until"))
    first_start = F.when(F.dayofmonth("date_from") == 1, F.col("date_from")).otherwise(
        F.add_months(F.trunc("date_from", "month"), 1)
    )
    lo = F.greatest(F.lit(first_day), first_start)
    hi = F.least(
        F.lit(last_day),
        F.coalesce(F.trunc(F.date_sub("until", 1), "month"), F.lit(last_day)),
    )
    days = F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month")))
    return explode_rows(spans, days, "day", "source_id", "date_from", "value").select(
        "source_id", "day", "date_from", "value"
    )


def rate_series_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which overlapping pages of one source publish different values.

    Two partial aggregations: first per (source, date, page), then per
    (source, date); the values disagree exactly when their min and max differ.
    """
    rows = all_rate_rows(spark, root).where(F.col("date_from").isNotNull() & F.col("value").isNotNull())
    per_page = rows.groupBy("source_id", "date_from", "page_id").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    per_date = per_page.groupBy("source_id", "date_from").agg(
        F.count("*").alias("pages"), F.min("lo").alias("min_value"), F.max("hi").alias("max_value")
    )
    return per_date.where(F.col("min_value") < F.col("max_value"))


def html_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every td/th cell of each distinct rate page's first table, as text."""
    tables = page_tables(spark, root)
    rows = explode_rows(tables, "rows", "cells", "page_id", pos="row_idx")
    return explode_rows(rows, "cells", "text", "page_id", "row_idx", pos="col_idx").select(
        "page_id", F.col("row_idx").cast("int"), F.col("col_idx").cast("int"), "text"
    )


def row_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of each page numbered 1..n from the top, restarting on every page.

    Data rows are contiguous after the page's header rows, so the ordinal is
    the table position minus the header length: computed in the page's own
    row, it cannot depend on how pages are split or ordered in storage.
    """
    data = table_data_rows(page_tables(spark, root))
    skip = _preamble_rows()
    return data.select("page_id", "row_idx", (F.col("row_idx") - skip + 1).cast("int").alias("ordinal"))


def validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every data row of every page with the next date of its page as ``date_to``."""
    tables = page_tables(spark, root)
    recs = F.transform(
        _data_rows(_preamble_rows()),
        lambda x: F.struct(
            parse_dotted_date(F.get(x["cells"], 0)).alias("date_from"), x["row_idx"].alias("pos")
        ),
    )
    out = explode_rows(tables, with_next_date(recs), "r", "page_id")
    return out.select("page_id", F.col("r.pos").alias("row_idx"), "r.date_from", "r.date_to")


def _value_cells(tables: DataFrame) -> DataFrame:
    """Value-cell texts of the data rows of every page."""
    data = table_data_rows(tables)
    return data.select("page_id", "row_idx", F.get("cells", F.col("value_cell")).alias("text"))


def parse_dotted_date_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct first-column text of the rate tables with its strict dd.MM.yyyy parse."""
    data = table_data_rows(page_tables(spark, root))
    texts = data.select(F.get("cells", 0).alias("text")).distinct()
    return texts.select("text", parse_dotted_date("text").alias("value"))


def parse_locale_number_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct rate or quote text of the rate tables with its decimal-comma parse."""
    texts = _value_cells(page_tables(spark, root)).select("text").distinct()
    return texts.select("text", parse_locale_number("text").alias("value"))
