"""General readers: any HTML table and any spreadsheet range as rectangular frames."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from statweave.plans.tables import csv_frames, general_csv_reader, parse_anchor, table_frames, workbook_frames
from statweave.sources import html
from statweave.sources.csv_files import csv_records
from statweave.sources.html import all_tables, table_grids
from statweave.sources.xlsx import decode_sheet_values, serial_date, sheet_values
from tests.conftest import rows_as_set

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def styled_xlsx(sheet_xml: str, date1904: bool = False) -> bytes:
    """A one-sheet workbook with a date style (s=1) and a plain number style (s=2)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL}">{pr}<sheets>'
                   f'<sheet name="Лист 1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" '
                   'formatCode="dd/mm/yyyy"/></numFmts><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/>'
                   '<xf numFmtId="4"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}>{sheet_xml}</worksheet>")
    return buf.getvalue()


# A made-up sheet for the tests: a title, a two-row header whose group title is
# merged over two columns, dates stored as serials, and a gap row.
SHEET = (
    '<sheetData>'
    '<row r="1"><c r="A1" t="inlineStr"><is><t>Заголовок</t></is></c></row>'
    '<row r="2"><c r="B2" t="inlineStr"><is><t>Регион</t></is></c><c r="C2" t="inlineStr"><is><t>Кредиты</t></is></c></row>'
    '<row r="3"><c r="B3" t="inlineStr"><is><t>Регион</t></is></c><c r="C3" s="1"><v>43831</v></c>'
    '<c r="D3" s="1"><v>43862</v></c></row>'
    '<row r="4"><c r="B4" t="inlineStr"><is><t>Север</t></is></c><c r="C4" s="2"><v>1.5</v></c><c r="D4"><v>2</v></c></row>'
    '<row r="6"><c r="B6" t="inlineStr"><is><t>Юг</t></is></c><c r="D6"><v>3</v></c></row>'
    '</sheetData><mergeCells count="1"><mergeCell ref="C2:D2"/></mergeCells>'
)


def test_sheet_values_apply_formats_and_merges():
    rows = {r["row_idx"]: {c["col_idx"]: c for c in r["cells"]} for r in decode_sheet_values(styled_xlsx(SHEET), "Лист 1")}
    assert rows[2][4]["text"] == "Кредиты"  # filled from the merged range's top-left cell
    assert rows[3][3]["date"] == dt.date(2020, 1, 1) and rows[3][4]["date"] == dt.date(2020, 2, 1)
    assert rows[4][3]["date"] is None and rows[4][3]["number"] == 1.5
    assert decode_sheet_values(styled_xlsx(SHEET), "нет") is None
    in_1904 = {r["row_idx"]: {c["col_idx"]: c for c in r["cells"]}
               for r in decode_sheet_values(styled_xlsx(SHEET, date1904=True), "Лист 1")}
    assert in_1904[3][3]["date"] == serial_date(43831, True) == dt.date(2024, 1, 2)


def test_anchor_addresses():
    assert parse_anchor("'итого'!A2") == ("итого", 2, 1)
    assert parse_anchor("'it''s'!$B$3") == ("it's", 3, 2)
    assert parse_anchor("Sheet1!AA10") == ("Sheet1", 10, 27)
    assert parse_anchor("C4") == (None, 4, 3)


def test_workbook_frame_from_anchor(spark):
    files = spark.createDataFrame([(1, styled_xlsx(SHEET), "Лист 1")], "file_id bigint, content binary, sheet string")
    frame = workbook_frames(sheet_values(files, "sheet"), 2, 2, 2).collect()
    got = {(r.row_idx, r.col_idx): (r.header, r.text, r.number) for r in frame}
    assert got == {
        (4, 2): ("Регион", "Север", None), (4, 3): ("Кредиты / 2020-01-01", None, 1.5),
        (4, 4): ("Кредиты / 2020-02-01", None, 2.0),
        (5, 2): ("Регион", None, None), (5, 3): ("Кредиты / 2020-01-01", None, None),
        (5, 4): ("Кредиты / 2020-02-01", None, None),
        (6, 2): ("Регион", "Юг", None), (6, 3): ("Кредиты / 2020-01-01", None, None),
        (6, 4): ("Кредиты / 2020-02-01", None, 3.0),
    }


# A made-up page for the tests: spans in the header and body, a nested table.
PAGE = """<table><thead><tr><th rowspan=2>Дата</th><th colspan="2">Курс</th></tr><tr><th>A</th><th>B</th></tr></thead>
<tr><td>01.01.2020<td rowspan="2">5<td>6</tr><tr><td>02.01.2020</td><td><table><tr><td>in</td></tr></table>7</td></tr>
</table>"""


def test_all_tables_expand_spans():
    outer, inner = all_tables(PAGE)
    assert [[c[0] for c in row] for row in outer["grid"]] == [
        ["Дата", "Курс", "Курс"], ["Дата", "A", "B"], ["01.01.2020", "5", "6"], ["02.01.2020", "5", "7"]]
    assert outer["grid"][3][1][2:] == (2, 1)  # the spanning cell starts on row 2, column 1
    assert (inner["parent"], [[c[0] for c in r] for r in inner["grid"]]) == (0, [["in"]])


def test_table_frames(spark):
    pages = spark.createDataFrame([(9, PAGE)], "page_id bigint, html string")
    got = {(r.table_idx, r.row_idx, r.col_idx): (r.header, r.text) for r in table_frames(table_grids(pages)).collect()}
    assert got == {
        (0, 0, 0): ("Дата", "01.01.2020"), (0, 0, 1): ("Курс / A", "5"), (0, 0, 2): ("Курс / B", "6"),
        (0, 1, 0): ("Дата", "02.01.2020"), (0, 1, 1): ("Курс / A", "5"), (0, 1, 2): ("Курс / B", "7"),
        (1, 0, 0): (None, "in"),
    }


def test_general_readers_on_landed_tables(spark, data_dir):
    from statweave.plans import tables, workbooks

    root = os.path.join(data_dir, "odd")
    frame = tables.general_workbook_reader(spark, root)
    grid = workbooks.unpivot_matrix(spark, root)
    # Read from A2 with one header row, every data cell of the matrix appears with its header date text.
    joined = frame.where("col_idx > 1").join(grid, ["file_id", "row_idx", "col_idx"])
    assert joined.count() == grid.count()
    assert joined.where("NOT (value <=> coalesce(number, try_cast(replace(replace(text, ' ', ''), ',', '.') AS double)))"
                        " AND text <> '-'").count() == 0
    html = tables.general_html_table_reader(spark, root)
    assert html.where("doc_kind = 'rate_page' AND table_idx = 0").count() > 0


def test_csv_texts_read_like_pythons_reader(spark):
    # Made-up texts: quotes, line breaks, marks of our own, and very long fields and records.
    texts = ['a,b,c\n1,,"x, ""y""\r\nz"\r\n,2\n"",\n', "\ufeffname,name\nv\x01c,\x01\n", '"one"', "a\nb", 'h\n"' + 'q""' * 50_000 + '"\n', "a\n" + "b," * 50_000]
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "file_id bigint, content binary")
    got = df.select("file_id", csv_records(F.col("content").cast("string")).alias("r")).collect()
    assert {r.file_id: r.r for r in got} == {i: list(csv.reader(io.StringIO(t.removeprefix("\ufeff"), newline=""))) for i, t in enumerate(texts)}


def test_csv_frames_name_fields_and_tell_empty_from_missing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    files = spark.read.parquet(os.path.join(root, "published_files.parquet")).where("kind = 'csv'").collect()
    want = []
    for f in files:
        head, *records = csv.reader(io.StringIO(bytes(f.content).decode("utf-8-sig"), newline=""))
        want += [(f.file_id, n, i + 1, name, r[i] if i < len(r) else None) for n, r in enumerate(records, 1) for i, name in enumerate(head)]
    assert rows_as_set(general_csv_reader(spark, root)) == sorted(want, key=repr)
    odd = spark.createDataFrame([(1, b""), (2, None), (3, b"a,b"), (4, b"a\n\xff\n")], "file_id bigint, content binary")
    assert [tuple(r) for r in csv_frames(odd).collect()] == [(4, 1, 1, "a", "\ufffd")]


def test_unclosed_tags_are_read_once():
    import time

    from statweave.sources.html import first_table

    started = time.monotonic()
    assert first_table("<table><tr><td>1</table>" + "<a href='x " * 100_000) == [["1"]]
    assert time.monotonic() - started < 5


def test_damaged_workbooks_are_named(spark):
    from statweave.plans.quality import xml_problem
    from statweave.sources.xlsx import decode_workbook, workbook_problem

    for content in (None, b"", b"<html>an error page, made up for this test</html>"):
        assert workbook_problem(content) and decode_workbook(content) == []
    assert xml_problem("<a/>") is None and xml_problem("<a>") and xml_problem(None)
    odd = b"<?xml version='1.0' encoding='no-such-encoding'?><a/>"
    assert xml_problem(odd)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("xl/workbook.xml", odd)
    assert workbook_problem(packed.getvalue()) and decode_workbook(packed.getvalue()) == []


def test_a_page_is_handed_on_before_the_next_is_parsed(monkeypatch):
    parsed = []
    monkeypatch.setattr(html, "all_tables", lambda page, parse=html.all_tables: parsed.append(page) or parse(page))
    pages = [f"<table><tr><td>{i}</td></tr></table>" for i in range(3)]
    found = html.grid_batches(iter([pa.RecordBatch.from_pydict({"page_id": [0, 1, 2], "html": pages})]))
    assert next(found)["grid"].to_pylist() == [[[{"text": "0", "is_header": False, "origin_row": 0, "origin_col": 0}]]]
    assert parsed == pages[:1]
    assert [b["page_id"].to_pylist() for b in found] == [[1], [2]]
