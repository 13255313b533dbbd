"""Regional workbooks: a region-by-month matrix on a named sheet, as long series.

Layout of the data sheet: row 2 holds the period headers from column B on,
rows 3 to the last used row are regions (column A) with one value per period.
Each workbook is decoded into one row holding its sheet, and the header axis,
the region-by-period grid and the unpivot are array expressions on that row:
a workbook never needs to be shuffled to meet its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statweave.functions.parse import is_rollup_region, parse_dotted_date, parse_locale_number
from statweave.functions.series import with_next_date
from statweave.operators.nested import explode_rows
from statweave.sources.sinks import staged
from statweave.sources.xlsx import named_sheet, workbook_sheets
from statweave.tables import catalog, read_table

HEADER_ROW = 2
FIRST_DATA_ROW = 3
REGION_COL = 1
NATIONAL_SUFFIX = "ФЕДЕРАЦИЯ"
DISTRICT_SUFFIX = "ФЕДЕРАЛЬНЫЙ ОКРУГ"
_CELLS_TYPE = "array<struct<col_idx: int, text: string, number: double>>"

# Reference SQL (DuckDB dialect) over the landed tables for duplicate_workbook_files.
DUPLICATE_FILES_SQL = """
SELECT url, count(*) AS copies,
       list(file_id ORDER BY fetched_at, file_id)[1] AS first_file_id,
       list(file_id ORDER BY file_id) AS file_ids
FROM workbook_files
GROUP BY url, content
HAVING count(*) > 1
"""


def _non_empty(c: Column) -> Column:
    return (c["text"].isNotNull() & (c["text"] != "")) | c["number"].isNotNull()


def _cell_text(c: Column) -> Column:
    """Text of a cell as stored; numbers in their plain string form."""
    return F.coalesce(c["text"], c["number"].cast("string"))


def data_sheets(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """The data sheet of every workbook, chosen by the catalog ``sheet`` name of its source.

    Returns ``(file_id, source_id, fetched_at, indicator, has_sheet, rows)``.
    The catalog is a fixed list of sources, so the join that attaches the sheet
    name is a broadcast and keeps the workbooks where they are.
    """
    files = files if files is not None else read_table(spark, root, "workbook_files")
    cat = F.broadcast(catalog(spark, root).select("source_id", "indicator", "sheet"))
    tagged = files.join(cat, "source_id", "left")
    return named_sheet(tagged, "sheet", keep=("source_id", "fetched_at", "indicator"))


def matrix_layout(sheets: DataFrame) -> DataFrame:
    """Add the header axis, data rows and last used row of each data sheet, in-row.

    ``axis``: period columns (from B, non-empty header) with ``pos`` (the
    column), ``header_text``, ``date_from`` and ``date_to`` (the next header
    date of the file, ties giving zero-length intervals). ``data``: rows 3 to
    the last used row, rows without stored cells included with no cells.
    """
    rows = F.col("rows")
    header_cells = F.coalesce(F.get(F.filter(rows, lambda r: r["row_idx"] == HEADER_ROW), 0)["cells"], F.array())
    periods = F.filter(header_cells, lambda c: (c["col_idx"] > REGION_COL) & _non_empty(c))
    axis = with_next_date(
        F.transform(
            periods,
            lambda c: F.struct(
                parse_dotted_date(c["text"]).alias("date_from"),
                c["col_idx"].alias("pos"),
                _cell_text(c).alias("header_text"),
            ),
        )
    )
    used = F.filter(rows, lambda r: F.exists(r["cells"], _non_empty))
    last_row = F.coalesce(F.array_max(F.transform(used, lambda r: r["row_idx"])), F.lit(0))
    present = F.filter(
        rows, lambda r: (r["row_idx"] >= FIRST_DATA_ROW) & (r["row_idx"] <= F.col("last_row"))
    )
    all_idx = F.when(
        F.col("last_row") >= FIRST_DATA_ROW, F.sequence(F.lit(FIRST_DATA_ROW), F.col("last_row"))
    ).otherwise(F.array().cast("array<int>"))
    missing = F.transform(
        F.array_except(all_idx, F.transform(present, lambda r: r["row_idx"])),
        lambda i: F.struct(i.alias("row_idx"), F.array().cast(_CELLS_TYPE).alias("cells")),
    )
    return (
        sheets.withColumn("last_row", last_row.cast("int"))
        .withColumn("axis", axis)
        .withColumn("period_count", F.size(periods))
        .withColumn("data", F.concat(present, missing))
    )


def _grid(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """One row per (data row, period column) of every file, with the cell found in-row."""
    lay = matrix_layout(data_sheets(spark, root, files))
    rows = explode_rows(lay, "data", "d", "file_id", "source_id", "fetched_at", "indicator", "axis")

    def region_of(cells: Column) -> Column:
        text = _cell_text(F.get(F.filter(cells, lambda c: c["col_idx"] == REGION_COL), 0))
        return F.when(text != "", text)

    cells = F.transform(
        F.col("axis"),
        lambda p: F.struct(
            p["pos"].alias("col_idx"), p["date_from"].alias("date_from"), p["date_to"].alias("date_to"),
            F.get(F.filter(F.col("d.cells"), lambda c: c["col_idx"] == p["pos"]), 0).alias("cell"),
        ),
    )
    out = explode_rows(
        rows, cells, "p", "file_id", "source_id", "fetched_at", "indicator", F.col("d.row_idx").alias("row_idx"),
        region_of(F.col("d.cells")).alias("region"),
    )
    value = F.coalesce(F.col("p.cell.number"), parse_locale_number(F.col("p.cell.text")))
    return out.select(
        "file_id", "source_id", "fetched_at", "indicator", "row_idx", F.col("p.col_idx").alias("col_idx"),
        "region", value.alias("value"), F.col("p.cell.text").alias("cell_text"),
        F.col("p.date_from").alias("date_from"), F.col("p.date_to").alias("date_to"),
    )


def workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every stored cell with content in every sheet of every workbook."""
    sheets = workbook_sheets(read_table(spark, root, "workbook_files"))
    rows = explode_rows(sheets, "rows", "r", "file_id", "sheet")
    cells = explode_rows(rows, "r.cells", "c", "file_id", "sheet", F.col("r.row_idx").alias("row_idx"))
    return cells.select("file_id", "sheet", "row_idx", "c.col_idx", "c.text", "c.number")


def source_order(spark: SparkSession, root: str) -> DataFrame:
    """Decoded workbook cells in row-major order: a range-partitioned global sort of saved cells, so files are decoded once."""
    return staged(workbook_cells(spark, root), "source_order").orderBy("file_id", "sheet", "row_idx", "col_idx")


def header_date_axis(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook's period columns with their header date and the next header date."""
    lay = matrix_layout(data_sheets(spark, root))
    axis = explode_rows(lay, "axis", "a", "file_id")
    return axis.select(
        "file_id", F.col("a.pos").alias("col_idx"), "a.header_text", "a.date_from", "a.date_to"
    )


def region_date_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every data row of each workbook paired with every period of the same workbook."""
    return _grid(spark, root).select("file_id", "row_idx", "col_idx", "region", "date_from")


def unpivot_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row per data row and period column, empty cells kept as NULL values."""
    return _grid(spark, root).select("file_id", "row_idx", "col_idx", "region", "value")


def drop_rollups(rows: DataFrame, region_col: str = "region") -> DataFrame:
    """Drop national and district totals (and unnamed rows) by their name suffix."""
    return rows.where(~is_rollup_region(region_col))


def drop_rollup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Unpivoted workbook cells without the roll-up rows."""
    return drop_rollups(unpivot_matrix(spark, root))


def matrix_series_rows(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """Regional series rows with their file, source, fetch time and cell position."""
    return drop_rollups(_grid(spark, root, files))


def regional_matrix_series(spark: SparkSession, root: str) -> DataFrame:
    """Every landed regional workbook as indicator rows: one per region and month column."""
    rows = matrix_series_rows(spark, root)
    return rows.select("file_id", "indicator", "region", "value", "date_from", "date_to")


def header_layout_check(spark: SparkSession, root: str) -> DataFrame:
    """Layout validation of each workbook before it is transformed.

    The data sheet must exist, its header dates must parse and rise strictly
    from left to right (unparsable headers ignored).
    """
    lay = matrix_layout(data_sheets(spark, root))
    in_col_order = F.array_sort(
        F.transform(F.filter("axis", lambda a: a["date_from"].isNotNull()),
                    lambda a: F.struct(a["pos"].alias("pos"), a["date_from"].alias("d")))
    )
    dates = F.transform(in_col_order, lambda a: a["d"])
    rising = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(dates) - 1, F.lit(1))),
        lambda i: (i >= F.size(dates)) | (F.get(dates, i) > F.get(dates, i - 1)),
    )
    bad = F.size(F.filter("axis", lambda a: a["date_from"].isNull()))
    has = F.col("has_sheet")
    return lay.select(
        "file_id",
        has.alias("has_sheet"),
        F.when(has, F.col("period_count")).otherwise(0).cast("int").alias("period_columns"),
        F.when(has, bad).otherwise(0).cast("int").alias("bad_headers"),
        F.when(has, rising).alias("ascending"),
        F.when(has, F.greatest(F.col("last_row") - (FIRST_DATA_ROW - 1), F.lit(0)))
        .otherwise(0).cast("int").alias("data_rows"),
    )


def rollup_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Compare national and district total rows with the sums of the rows they cover.

    A district covers the rows after it up to the next district row; the
    national row (the first ending in the national suffix) covers the district
    rows. One pass: every window is partitioned by (file, period column) or a
    refinement of it, so the workbooks are decoded once and shuffled once, and a
    partition holds one column of one sheet.
    """
    cells = _grid(spark, root).select("file_id", "row_idx", "col_idx", "region", "value")
    is_district = F.coalesce(F.col("region").endswith(DISTRICT_SUFFIX), F.lit(False))
    is_national = F.coalesce(F.col("region").endswith(NATIONAL_SUFFIX), F.lit(False))
    column = Window.partitionBy("file_id", "col_idx")
    running = column.orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    tagged = cells.select(
        "*", is_district.alias("is_district"),
        F.max(F.when(is_district, F.col("row_idx"))).over(running).alias("district"),
        F.min(F.when(is_national, F.col("row_idx"))).over(column).alias("national_row"),
        F.sum(F.when(is_district, F.col("value"))).over(column).alias("districts_sum"),
        F.count(F.when(is_district, F.col("value"))).over(column).alias("districts_n"),
    )
    covered = Window.partitionBy("file_id", "col_idx", "district")
    member = F.col("row_idx") != F.col("district")
    tagged = tagged.select(
        "*",
        F.sum(F.when(member, F.col("value"))).over(covered).alias("covered_sum"),
        F.count(F.when(member, F.col("value"))).over(covered).alias("covered_n"),
    )
    totals = tagged.where(F.col("is_district") | (F.col("row_idx") == F.col("national_row")))
    national = ~F.col("is_district")
    members_sum = F.when(national, F.col("districts_sum")).otherwise(F.col("covered_sum"))
    return totals.select(
        "file_id", "row_idx", "col_idx",
        F.when(national, F.lit("national")).otherwise(F.lit("district")).alias("level"),
        F.col("value").alias("total"), members_sum.alias("members_sum"),
        F.when(national, F.col("districts_n")).otherwise(F.col("covered_n")).cast("bigint").alias("members"),
        (F.col("value") - members_sum).alias("diff"),
    )


def workbook_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How published regional values change between successive workbooks of one source.

    Per file a (region, date) cell holds its rightmost column's value; files of
    a source are ordered by fetch time then id, and a row is reported where the
    value differs from the previous file's (NULL compared as a value).
    """
    rows = matrix_series_rows(spark, root).where(F.col("date_from").isNotNull())
    # Rightmost column, then the later row; an exact integer order (sheets have under
    # 2^21 rows) keeps the aggregation hash-based.
    rightmost = F.col("col_idx").cast("long") * (1 << 21) + F.col("row_idx")
    per_file = rows.groupBy("source_id", "region", "date_from", "file_id", "fetched_at").agg(
        F.max_by("value", rightmost).alias("value")
    )
    w = Window.partitionBy("source_id", "region", "date_from").orderBy("fetched_at", "file_id")
    prev = per_file.select(
        "*", F.lag("file_id").over(w).alias("previous_file_id"), F.lag("value").over(w).alias("previous_value")
    )
    changed = prev.where(F.col("previous_file_id").isNotNull() & ~F.col("value").eqNullSafe(F.col("previous_value")))
    return changed.select(
        "source_id", "region", "date_from", "previous_file_id", "previous_value", "file_id", "value"
    )


def duplicate_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks landed more than once with the same address and identical bytes.

    Files are first grouped by (url, size, SHA-256), which moves only small
    keys; only the candidate groups then have their bytes compared exactly.
    """
    files = read_table(spark, root, "workbook_files").select(
        "file_id", "url", "fetched_at", "content", F.sha2("content", 256).alias("digest")
    )
    keys = files.groupBy("url", "digest").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = files.join(keys, ["url", "digest"], "left_semi")
    groups = candidates.groupBy("url", "content").agg(
        F.count("*").alias("copies"),
        F.min_by("file_id", F.struct("fetched_at", "file_id")).alias("first_file_id"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
    )
    return groups.where("copies > 1").select("url", "copies", "first_file_id", "file_ids")
