"""What can't be read: documents that are damaged, and texts that fail to parse in workbooks and rate tables.

The series jobs keep such rows with a NULL value or date; this report writes
the offending cells to a separate table so they can be inspected and fixed at
the source. The '-' placeholder for a missing value is not an error.
"""

from __future__ import annotations

from collections.abc import Callable
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.functions.parse import parse_dotted_date, parse_locale_number
from statweave.operators.nested import explode_rows, per_document
from statweave.plans.rates import KEY_RATE_DATE, _preamble_rows, _value_cell, page_tables
from statweave.plans.workbooks import FIRST_DATA_ROW, HEADER_ROW, REGION_COL, data_sheets, matrix_layout
from statweave.sources.sinks import publish_parquet
from statweave.sources.xlsx import workbook_problem
from statweave.tables import read_table, spread

PLACEHOLDER = "-"
QUARANTINE_COLUMNS = ["doc_kind", "doc_id", "row_idx", "col_idx", "text", "reason"]


def _unparsable(cells: DataFrame) -> DataFrame:
    """Cells whose ``text`` isn't what ``reason`` expects, a date or a number."""
    text, reason = F.col("text"), F.col("reason")
    return cells.where((text != "") & (text != PLACEHOLDER) & (
        ((reason == "date") & parse_dotted_date(text).isNull()) | ((reason == "number") & parse_locale_number(text).isNull())))


def workbook_bad_cells(spark: SparkSession, root: str) -> DataFrame:
    """Unparsable period headers and text value cells of every workbook's data sheet."""
    lay = matrix_layout(data_sheets(spark, root))
    rows = explode_rows(lay, "rows", "r", "file_id", "last_row")
    cells = explode_rows(rows, "r.cells", "c", "file_id", "last_row", F.col("r.row_idx").alias("row_idx")).where(
        F.col("c.col_idx") > REGION_COL
    )
    expected = F.when(F.col("row_idx") == HEADER_ROW, "date").when(
        F.col("row_idx").between(F.lit(FIRST_DATA_ROW), F.col("last_row")), "number")
    return _unparsable(cells.select(
        F.lit("workbook").alias("doc_kind"), F.col("file_id").alias("doc_id"), "row_idx",
        F.col("c.col_idx").alias("col_idx"), F.col("c.text").alias("text"), expected.alias("reason")))


def rate_bad_cells(spark: SparkSession, root: str) -> DataFrame:
    """Unparsable date and value cells of the data rows of every distinct rate page."""
    tables = page_tables(spark, root)
    titled_date = F.array_position(F.get(F.col("rows"), 0), KEY_RATE_DATE).cast("int") - 1
    date_cell = F.when(F.col("source_id").startswith("fx_"), F.lit(0)).otherwise(titled_date)
    data = explode_rows(
        tables, "rows", "cells", "page_id", date_cell.alias("date_cell"), _value_cell().alias("value_cell"),
        _preamble_rows().alias("skip"), pos="row_idx",
    ).where(F.col("row_idx") >= F.col("skip"))
    both = F.array(*[F.struct(F.col(cell).cast("int").alias("cell"), F.get("cells", F.col(cell)).alias("text"), F.lit(reason).alias("reason"))
                     for cell, reason in (("date_cell", "date"), ("value_cell", "number"))])
    return _unparsable(data.select("page_id", "row_idx", F.inline(both)).select(
        F.lit("rate_page").alias("doc_kind"), F.col("page_id").alias("doc_id"),
        (F.col("row_idx") + 1).cast("int").alias("row_idx"), (F.col("cell") + 1).cast("int").alias("col_idx"),
        "text", "reason",
    ))


def parse_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every unparsable date or number text to the quarantine table and return it."""
    bad = workbook_bad_cells(spark, root).unionByName(rate_bad_cells(spark, root))
    return publish_parquet(spark, bad.select(QUARANTINE_COLUMNS), output, "parse_quarantine")


def xml_problem(body: bytes | str | None) -> str | None:
    """Why a message can't be read: it isn't one well-formed XML document; else None."""
    try:
        ET.fromstring(body or b"")
    except (ET.ParseError, ValueError, LookupError) as e:  # the last for an unknown encoding
        return f"{type(e).__name__}: {e}"
    return None


def _damaged(docs: DataFrame, problem_of: Callable[[bytes | str | None], str | None]) -> DataFrame:
    problem = per_document(problem_of, "string")("content").alias("problem")
    return spread(docs, "doc_id").select("source_table", F.col("doc_id").cast("bigint").alias("doc_id"), problem).where("problem is not null")


def unreadable_documents(spark: SparkSession, root: str) -> DataFrame:
    """Landed workbooks and XML messages that can't be read, with the reason.

    Other jobs go on past such documents; this report shows what their results lack.
    """
    def docs(table: str, key: str, content: str) -> DataFrame:
        rows = read_table(spark, root, table)
        return rows.select(F.lit(table).alias("source_table"), F.col(key).alias("doc_id"), F.col(content).alias("content"))

    published = read_table(spark, root, "published_files").select("file_id", "kind", "content")
    of_kind = lambda kind: published.where(F.col("kind") == kind).select(
        F.lit("published_files").alias("source_table"), F.col("file_id").alias("doc_id"), "content")
    workbooks = docs("workbook_files", "file_id", "content").union(of_kind("xlsx"))
    return _damaged(workbooks, workbook_problem).union(
        _damaged(docs("sdmx_messages", "message_id", "body"), xml_problem)).union(_damaged(of_kind("xml"), xml_problem)).distinct()
