"""Rate tables staged as CSV files, and the header-based and positional CSV readers.

Staging writes each rate page's first table as its own CSV file: key-rate
files start with the line ``Дата,Ставка`` followed by the data rows;
exchange-rate files start with ``0,1,2`` followed by every table row (caption
and column titles included), which is why their reader skips a preamble.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.operators.nested import explode_rows
from statweave.plans.rates import KEY_RATE_DATE, KEY_RATE_VALUE, page_tables
from statweave.sources.csv_files import by_position, csv_line, read_csv_records, record_arrays, write_line_files
from statweave.sources.sinks import new_version, take_place
from statweave.tables import work_dir

KEY_RATE_HEADER = [KEY_RATE_DATE, KEY_RATE_VALUE]
FX_HEADER = ["0", "1", "2"]
FX_FIELDS = ["date_from_src", "units_src", "value_src"]


def staged_lines(tables: DataFrame) -> DataFrame:
    """Each page's staged file as one row: ``(kind, page_id, lines)``."""
    is_fx = F.col("source_id").startswith("fx_")
    header = F.when(is_fx, F.array(*[F.lit(h) for h in FX_HEADER])).otherwise(
        F.array(*[F.lit(h) for h in KEY_RATE_HEADER])
    )
    body = F.when(is_fx, F.col("rows")).otherwise(F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0))))
    lines = F.transform(F.concat(F.array(header), body), csv_line)
    return tables.select(
        F.when(is_fx, F.lit("fx")).otherwise(F.lit("key_rate")).alias("kind"), "page_id", lines.alias("lines")
    )


def stage_rate_tables(spark: SparkSession, root: str, output: str | None = None, sources: str | None = None) -> str:
    """Write one CSV file per distinct rate page, in place of earlier staging under ``output``, and return the folder.

    Files land in ``<output>/rate_csv/kind=<kind>/page_id=<id>/``. With ``sources``, only the pages of
    sources that start with it are staged.
    """
    base = output or work_dir(spark, "rate_csv_staging")
    path, new = os.path.join(base, "rate_csv"), os.path.join(base, f"_new-{new_version()}")
    write_line_files(staged_lines(page_tables(spark, root, sources)), new, "page_id", "kind")
    take_place(spark, new, path)
    return path


def rate_csv_staging(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stage every rate page as CSV and return the staged lines as read back from the files."""
    return read_by_position(spark, stage_rate_tables(spark, root, output), ["c0", "c1", "c2"])


def read_by_header(spark: SparkSession, path: str, columns: dict[str, str], **folders: str) -> DataFrame:
    """Read line-numbered CSV files whose first line names the columns.

    ``columns`` maps an output name to a header title; each later line gives
    the field under that title (NULL when the file lacks it).
    """
    files = record_arrays(spark, path, **folders)
    # The header is the file's own first record, read inside the file's row.
    with_header = explode_rows(files, "records", "record", "page_id", F.get("records", 0).alias("header"),
                               pos="pos")
    data = with_header.where(F.col("pos") > 0).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("line_no"), "header", F.col("record").alias("fields")
    )
    picks = [
        F.get("fields", F.array_position("header", F.lit(title)).cast("int") - 1).alias(out)
        for out, title in columns.items()
    ]
    return data.select("page_id", "line_no", *picks)


def csv_header_scan(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Staged key-rate files read by column title: the date and rate text of each data line."""
    path = staged or stage_rate_tables(spark, root, sources="key_rate")
    return read_by_header(spark, path, {"date_text": KEY_RATE_DATE, "rate_text": KEY_RATE_VALUE}, kind="key_rate")


def read_by_position(spark: SparkSession, path: str, names: list[str], **folders: str) -> DataFrame:
    """Read line-numbered headerless CSV files by position under a fixed string schema."""
    return read_csv_records(spark, path, **folders).select("page_id", "line_no", *by_position(F.col("record"), names))


def csv_schema_scan(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Staged exchange-rate files read headerless by position: every line, header included."""
    path = staged or stage_rate_tables(spark, root, sources="fx_")
    return read_by_position(spark, path, FX_FIELDS, kind="fx")


def skip_lines(rows: DataFrame, n: int) -> DataFrame:
    """Drop each file's own first ``n`` lines (per file, not once overall)."""
    return rows.where(F.col("line_no") > n)


def skip_preamble(spark: SparkSession, root: str, n: int = 3, staged: str | None = None) -> DataFrame:
    """Staged exchange-rate lines without each file's preamble (header, caption, titles)."""
    return skip_lines(csv_schema_scan(spark, root, staged), n)
