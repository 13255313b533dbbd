"""How landed documents are dealt over tasks and handed to their parsers."""

from __future__ import annotations

from statweave import tables
from statweave.sources.html import first_table_rows
from statweave.sources.xlsx import named_sheet, sheet_values, workbook_sheets

PAGES = [(i, f"<table><tr><td>{i}</td></tr></table>") for i in range(250)]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_pages_reach_the_parser_in_small_batches(spark, capsys):
    rows = first_table_rows(spark.createDataFrame(PAGES, "page_id long, html string"))
    assert "BatchEvalPython" in plan_of(rows, capsys) and "MapIn" not in plan_of(rows, capsys)
    assert sorted(map(tuple, rows.collect())) == [(i, [[str(i)]]) for i in range(250)]


def test_workbooks_reach_the_parser_in_small_batches(spark, capsys):
    files = spark.createDataFrame([(1, b"no archive", "Sheet"), (2, None, None)], "file_id long, content binary, sheet string")
    for rows in (workbook_sheets(files), named_sheet(files, "sheet"), sheet_values(files, "sheet")):
        assert "BatchEvalPython" in plan_of(rows, capsys) and "MapIn" not in plan_of(rows, capsys)
    assert [tuple(r) for r in named_sheet(files, "sheet").orderBy("file_id").collect()] == [(1, False, []), (2, False, [])]


def test_documents_are_dealt_over_more_tasks_where_there_is_more_to_parse(spark, monkeypatch):
    pages = spark.createDataFrame(PAGES, "page_id long, html string")
    assert tables.spread(pages, "page_id").rdd.getNumPartitions() == tables.task_count(spark)
    monkeypatch.setattr(tables, "TASK_SIZE", 100)
    size = sum(len(html) for _, html in PAGES)
    assert tables.spread(pages, "page_id").rdd.getNumPartitions() == -(-size // 100) > tables.task_count(spark)


def test_documents_of_a_stream_are_dealt_over_tasks(spark, tmp_path, capsys):
    spark.createDataFrame(PAGES, "page_id long, html string").coalesce(1).write.parquet(str(tmp_path / "pages"))
    stream = spark.readStream.schema("page_id long, html string").parquet(str(tmp_path / "pages"))
    assert "hashpartitioning(page_id" in plan_of(tables.spread(stream, "page_id"), capsys)
