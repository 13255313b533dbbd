"""General readers: any HTML table or spreadsheet range as a rectangular frame with column headers.

The rate jobs only need the first table of a known layout. This reader handles
any table: row and column spans are expanded so that each cell covering
several slots appears in each of them, nested tables are frames of their own,
and the leading rows made only of header cells name the columns (several header
rows are joined top to bottom, so a spanning group title and its sub-titles
give ``group / sub-title``). Spreadsheets are read the same way from any
anchor cell, with number formats (date serials become dates) and merged
ranges (every covered cell shows the top-left value) applied. CSV files give
a row per record and named column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.operators.nested import explode_rows
from statweave.sources.csv_files import csv_records
from statweave.sources.html import table_grids
from statweave.sources.xlsx import sheet_values
from statweave.tables import ROW_IDENTITY, catalog, one_copy_each, read_documents, read_table, spread

HEADER_JOIN = " / "


def table_frames(grids: DataFrame, *keep: str) -> DataFrame:
    """Body cells of table grids with their column header: one row per (table, row, column)."""
    is_head_row = F.transform("grid", lambda r: F.forall(r, lambda c: c.isNull() | c["is_header"]))
    first_body = F.array_position(is_head_row, F.lit(False))
    header_rows = F.when(first_body > 0, first_body - 1).otherwise(F.size("grid")).cast("int")
    width = F.coalesce(F.array_max(F.transform("grid", lambda r: F.size(r))), F.lit(0))
    t = grids.select(*keep, "page_id", "table_idx", "parent_table", "grid", header_rows.alias("header_rows"),
                     width.alias("width"))
    heads = F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("width") - 1, F.lit(0))),
        lambda j: F.concat_ws(
            HEADER_JOIN,
            F.array_distinct(F.filter(
                F.transform(F.slice("grid", 1, F.col("header_rows")), lambda r: F.get(r, j)["text"]),
                lambda x: x.isNotNull() & (x != ""),
            )),
        ),
    )
    t = t.withColumn("headers", heads)
    body = F.slice("grid", F.col("header_rows") + 1, F.greatest(F.size("grid") - F.col("header_rows"), F.lit(0)))
    rows = explode_rows(t, body, "cells", *keep, "page_id", "table_idx", "parent_table", "headers", pos="row_idx")
    cells = explode_rows(rows, "cells", "c", *keep, "page_id", "table_idx", "parent_table", "headers", "row_idx",
                         pos="col_idx")
    return cells.select(
        *keep, "page_id", "table_idx", "parent_table", F.col("row_idx").cast("int"), F.col("col_idx").cast("int"),
        F.nullif(F.get("headers", F.col("col_idx")), F.lit("")).alias("header"),
        F.col("c.text").alias("text"), F.col("c.origin_row").alias("origin_row"),
        F.col("c.origin_col").alias("origin_col"),
    )


def general_html_table_reader(spark: SparkSession, root: str) -> DataFrame:
    """Every table of every rate page (each distinct page once) and landing page as a frame."""
    rate = one_copy_each(read_documents(spark, root, "rate_pages").select("page_id", "html", *ROW_IDENTITY), "page_id")
    rate = table_grids(rate, dealt=True).withColumn("doc_kind", F.lit("rate_page"))
    landing = read_table(spark, root, "landing_pages").select("page_id", "html")
    landing = table_grids(landing).withColumn("doc_kind", F.lit("landing_page"))
    return table_frames(rate.unionByName(landing), "doc_kind")


_ANCHOR = re.compile(r"^(?:(?:'((?:[^']|'')+)'|([^!']+))!)?\$?([A-Za-z]+)\$?([0-9]+)$")


def parse_anchor(anchor: str) -> tuple[str | None, int, int]:
    """``'Sheet name'!B3`` (or ``Sheet!B3`` or ``B3``) as (sheet or None, row, column), 1-based."""
    m = _ANCHOR.match(anchor.strip())
    if not m:
        raise ValueError(f"not a cell address: {anchor!r}")
    sheet = m.group(1).replace("''", "'") if m.group(1) else m.group(2)
    col = 0
    for ch in m.group(3).upper():
        col = col * 26 + ord(ch) - 64
    return sheet, int(m.group(4)), col


def _shown(c) -> F.Column:
    """A cell's displayed text: its text, its date (ISO) or its number."""
    return F.coalesce(c["text"], c["date"].cast("string"), c["number"].cast("string"))


def workbook_frames(values: DataFrame, first_row: int, first_col: int, header_rows: int, *keep: str) -> DataFrame:
    """A rectangular frame from each sheet's displayed values, starting at an anchor cell.

    The ``header_rows`` rows from the anchor name the columns (several rows are
    joined top to bottom); the rows after them, up to the last used row, give
    one output row per column from the anchor's column to the last used one,
    empty cells included.
    """
    rows = F.col("rows")
    used = F.filter(rows, lambda r: F.exists(r["cells"], lambda c: c["col_idx"] >= first_col))
    last_row = F.coalesce(F.array_max(F.transform(used, lambda r: r["row_idx"])), F.lit(0))
    last_col = F.coalesce(F.array_max(F.flatten(F.transform(used, lambda r: F.transform(r["cells"], lambda c: c["col_idx"])))),
                          F.lit(0))
    t = values.select(*keep, "file_id", "rows", last_row.alias("last_row"), last_col.alias("last_col"))
    cols = F.when(F.col("last_col") >= first_col, F.sequence(F.lit(first_col), F.col("last_col"))).otherwise(
        F.array().cast("array<int>"))
    head = F.filter(rows, lambda r: r["row_idx"].between(first_row, first_row + header_rows - 1))
    headers = F.transform(
        cols,
        lambda j: F.struct(
            j.alias("col_idx"),
            F.nullif(F.concat_ws(" / ", F.array_distinct(F.filter(
                F.transform(head, lambda r: _shown(F.get(F.filter(r["cells"], lambda c: c["col_idx"] == j), 0))),
                lambda x: x.isNotNull() & (x != ""),
            ))), F.lit("")).alias("header"),
        ),
    )
    body_start = first_row + header_rows
    present = F.filter(rows, lambda r: r["row_idx"] >= body_start)
    all_idx = F.when(F.col("last_row") >= body_start, F.sequence(F.lit(body_start), F.col("last_row"))).otherwise(
        F.array().cast("array<int>"))
    missing = F.transform(
        F.array_except(all_idx, F.transform(present, lambda r: r["row_idx"])),
        lambda i: F.struct(i.alias("row_idx"), F.array().cast(
            "array<struct<col_idx: int, text: string, number: double, date: date>>").alias("cells")),
    )
    t = t.select(*keep, "file_id", headers.alias("headers"), F.concat(present, missing).alias("body"))
    r = explode_rows(t, "body", "r", *keep, "file_id", "headers")
    cells = F.transform(
        "headers",
        lambda h: F.struct(h["col_idx"].alias("col_idx"), h["header"].alias("header"),
                           F.get(F.filter(F.col("r.cells"), lambda c: c["col_idx"] == h["col_idx"]), 0).alias("c")),
    )
    out = explode_rows(r, cells, "x", *keep, "file_id", F.col("r.row_idx").alias("row_idx"))
    return out.select(
        *keep, "file_id", "row_idx", F.col("x.col_idx").alias("col_idx"), F.col("x.header").alias("header"),
        F.col("x.c.text").alias("text"), F.col("x.c.number").alias("number"), F.col("x.c.date").alias("date"),
    )


def general_workbook_reader(spark: SparkSession, root: str, anchor: str | None = None,
                            header_rows: int = 1) -> DataFrame:
    """Every landed workbook read as a frame from an anchor cell, with formats and merges applied.

    By default each workbook is read from ``A2`` of its source's catalog sheet
    with one header row, the layout the regional jobs use; ``anchor`` (such as
    ``'Sheet'!B3``) and ``header_rows`` read other layouts.
    """
    sheet, first_row, first_col = parse_anchor(anchor or "A2")
    files = read_table(spark, root, "workbook_files")
    cat = F.broadcast(catalog(spark, root).select("source_id", "sheet"))
    files = files.join(cat, "source_id", "left")
    if sheet is not None:
        files = files.withColumn("sheet", F.lit(sheet))
    values = sheet_values(files, "sheet", keep=("sheet",))
    return workbook_frames(values.where("has_sheet"), first_row, first_col, header_rows, "sheet").select(
        "file_id", "sheet", "row_idx", "col_idx", "header", "text", "number", "date"
    )


def csv_frames(files: DataFrame) -> DataFrame:
    """The fields of headed CSV files (file_id, content): a row per record and header column, NULL where a record ends early.

    Bytes that aren't UTF-8 are read as replacement characters.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    records = explode_rows(files.select("file_id", csv_records(text).alias("records")), "records", "record",
                           "file_id", F.get("records", 0).alias("header"), pos="record_no").where("record_no > 0")
    fields = explode_rows(records, "header", "name", "file_id", F.col("record_no").cast("int").alias("record_no"), "record", pos="pos")
    return fields.select("file_id", "record_no", (F.col("pos") + 1).cast("int").alias("col_idx"), "name", F.get("record", F.col("pos")).alias("text"))


def general_csv_reader(spark: SparkSession, root: str) -> DataFrame:
    """Every published CSV file, however many columns it has, as named fields."""
    files = read_table(spark, root, "published_files").where(F.col("kind") == "csv").select("file_id", "content")
    return csv_frames(spread(files, "file_id"))
