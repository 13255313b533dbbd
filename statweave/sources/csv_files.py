"""CSV texts as records of fields, and CSV files with line numbers: one staged file per document, read back per file.

Spark's CSV reader does not report line numbers, and a global row counter would
mix files and depend on how they are split. Here each file is read whole
(``wholetext``) and cut into records; the line number is the record's position inside its own file, so
per-file rules (a header line, a preamble to skip) hold however files are
split or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.operators.nested import explode_rows

# Marks for the commas and line ends that separate fields and records. The
# character they start with is itself written as _ESCAPED while a text is cut.
_MARK, _ESCAPED, _COMMA, _LINE = "\x01", "\x01x", "\x01c", "\x01n"


def csv_records(text: Column) -> Column:
    """The records of a CSV text, each an array of its fields.

    A quoted field may hold commas, line breaks and doubled quotes. Records end in
    LF or CRLF; a byte-order mark is skipped. Fields are exact texts, and an empty one is
    empty, not NULL. The text is cut at its quotes: what separates stands in the first, third,
    fifth, ... part, however long the text is.
    """
    text = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)

    def marked(part: Column) -> Column:
        for old, new in (("\r\n", "\n"), ("\n", _LINE), (",", _COMMA)):
            part = F.replace(part, F.lit(old), F.lit(new))
        return part

    parts = F.transform(F.split(F.replace(text, F.lit(_MARK), F.lit(_ESCAPED)), '"'),
                        lambda part, i: F.when(i % 2 == 0, marked(part)).otherwise(part))
    lines = F.split(F.array_join(parts, '"'), _LINE)
    lines = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)

    def plain(field: Column) -> Column:
        inner = F.replace(F.regexp_replace(field, '^"|"\\z', ""), F.lit('""'), F.lit('"'))
        return F.replace(F.when(field.startswith('"'), inner).otherwise(field), F.lit(_ESCAPED), F.lit(_MARK))

    return F.transform(lines, lambda line: F.transform(F.split(line, _COMMA), plain))


def csv_field(text: Column) -> Column:
    """One CSV field: quoted when it holds a comma, quote or line break; NULL is empty."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def csv_line(fields: Column) -> Column:
    """A CSV line from an array of field texts."""
    return F.array_join(F.transform(fields, csv_field), ",")


def write_line_files(docs: DataFrame, path: str, file_col: str, *folders: str, lines_col: str = "lines") -> None:
    """Write one text file per row of ``docs``: its ``lines`` array, in order, under ``file_col=<id>``.

    ``folders`` are columns whose values name the folders above that. A document's lines are
    exploded from its own row, so they are all produced by one task and land in one file
    without a shuffle; the local sort keeps them in order and satisfies the writer's
    grouping by the partition columns.
    """
    rows = explode_rows(docs, lines_col, "line", *folders, file_col, pos="line_no")
    (
        rows.sortWithinPartitions(*folders, file_col, "line_no")
        .drop("line_no")
        .write.mode("errorifexists")
        .partitionBy(*folders, file_col)
        .text(path)
    )


def record_arrays(spark: SparkSession, path: str, file_col: str = "page_id", **folders: str) -> DataFrame:
    """One row per file under ``path``: ``(file_col, records)`` in file order.

    ``folders`` picks files by the partition folders they are in. ``file_col`` is the partition column naming each file's document. Files are
    read whole, one row per file, which suits documents of bounded size such as
    staged tables. A folder without files gives no rows.
    """
    files = spark.read.text(path, wholetext=True)
    for name in {file_col, *folders} - set(files.columns):  # there are no files
        files = files.withColumn(name, F.lit(None).cast("bigint"))
    for name, value in folders.items():
        files = files.where(F.col(name) == value)
    return files.select(file_col, csv_records(F.col("value")).alias("records"))


def read_csv_records(spark: SparkSession, path: str, file_col: str = "page_id", **folders: str) -> DataFrame:
    """Every record of every file under ``path``: ``(file_col, line_no, record)``, a record being the array of its fields.

    ``line_no`` is 1-based within the file.
    """
    recs = explode_rows(record_arrays(spark, path, file_col, **folders), "records", "record", file_col, pos="pos")
    return recs.select(file_col, (F.col("pos") + 1).cast("int").alias("line_no"), "record")


def by_position(record: Column, names: list[str]) -> list[Column]:
    """The fields of a record as columns of these names (missing fields NULL, empty ones empty)."""
    return [F.get(record, i).alias(name) for i, name in enumerate(names)]
