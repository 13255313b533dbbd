"""Workbooks: the XLSX decoder and the matrix plans, against a pure-Python reading."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile

import pytest

from statweave.plans import workbooks
from statweave.sources.xlsx import decode_workbook
from statweave.tables import read_table
from tests.conftest import rows_as_set

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_xlsx(sheets: dict[str, str], shared: list[str]) -> bytes:
    """A minimal workbook: sheet name -> sheetData XML, plus a shared-string table."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = list(sheets)
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/s{i}.xml"/>'
                       for i in range(1, len(names) + 1))
                   + f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(
            f'<si><t xml:space="preserve">{s}</t></si>' for s in shared) + "</sst>")
        for i, n in enumerate(names, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{sheets[n]}</sheetData></worksheet>")
    return buf.getvalue()


# A made-up data sheet for the tests: header dates, a national total, a district,
# regions, an empty row, a '-' placeholder, a decimal-comma text and a note row.
DATA_SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="2"><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c><c r="D2" t="s"><v>3</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>4</v></c><c r="B3"><v>30.5</v></c><c r="C3"><v>12</v></c></row>'
    '<row r="4"><c r="A4" t="s"><v>5</v></c><c r="B4"><v>30.5</v></c><c r="C4"><v>12</v></c></row>'
    '<row r="5"><c r="A5" t="inlineStr"><is><t>Озёрная область </t></is></c><c r="B5"><v>10.5</v></c>'
    '<c r="C5" t="inlineStr"><is><t>1 2,5</t></is></c><c r="D5" t="inlineStr"><is><t>-</t></is></c></row>'
    '<row r="7"><c r="A7" t="s"><v>6</v></c><c r="B7"><v>20</v></c></row>'
    '<row r="8"><c r="A8" t="inlineStr"><is><t>Примечание</t></is></c></row>'
)
SHARED = ["Заголовок", "01.01.2020", "01.02.2020", "31.02.2020", "ТЕСТОВАЯ ФЕДЕРАЦИЯ",
          "СЕВЕРНЫЙ ФЕДЕРАЛЬНЫЙ ОКРУГ", "Горный автономный округ"]


def test_decoder_reads_sheets_strings_and_numbers():
    content = make_xlsx({"справочно": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>', "итого": DATA_SHEET}, SHARED)
    sheets = decode_workbook(content)
    assert [(p, n) for p, n, _ in sheets] == [(1, "справочно"), (2, "итого")]
    rows = {r["row_idx"]: r["cells"] for r in sheets[1][2]}
    assert sorted(rows) == [1, 2, 3, 4, 5, 7, 8]
    assert rows[5][0] == {"col_idx": 1, "text": "Озёрная область ", "number": None}
    assert rows[3][1] == {"col_idx": 2, "text": None, "number": 30.5}
    assert decode_workbook(content, "итого")[0][1] == "итого"
    assert decode_workbook(content, "нет") == []
    assert decode_workbook(b"not a zip") == []


def test_matrix_plans_on_a_built_workbook(spark, tmp_path):
    root = str(tmp_path / "landed")
    os.makedirs(root)
    content = make_xlsx({"справочно": "", "итого": DATA_SHEET}, SHARED)
    spark.createDataFrame(
        [(1, "wb_x", "https://x/1.xlsx", dt.datetime(2024, 1, 1), len(content), content),
         (2, "wb_x", "https://x/2.xlsx", dt.datetime(2024, 2, 1), 4, b"junk")],
        "file_id bigint, source_id string, url string, fetched_at timestamp_ntz, byte_size bigint, content binary",
    ).write.parquet(os.path.join(root, "workbook_files.parquet"))
    spark.createDataFrame(
        [("wb_x", "Кредиты", "workbook", "итого")], "source_id string, indicator string, kind string, sheet string"
    ).write.parquet(os.path.join(root, "source_catalog.parquet"))

    series = rows_as_set(workbooks.regional_matrix_series(spark, root))
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert series == sorted([
        (1, "Кредиты", "Озёрная область ", 10.5, jan, feb),
        (1, "Кредиты", "Озёрная область ", 12.5, feb, None),
        (1, "Кредиты", "Озёрная область ", None, None, None),
        (1, "Кредиты", "Горный автономный округ", 20.0, jan, feb),
        (1, "Кредиты", "Горный автономный округ", None, feb, None),
        (1, "Кредиты", "Горный автономный округ", None, None, None),
        (1, "Кредиты", "Примечание", None, jan, feb),
        (1, "Кредиты", "Примечание", None, feb, None),
        (1, "Кредиты", "Примечание", None, None, None),
    ], key=repr)
    grid = workbooks.unpivot_matrix(spark, root)
    assert grid.count() == 6 * 3  # rows 3..8 (row 6 empty) times three period columns
    check = {r.file_id: r for r in workbooks.header_layout_check(spark, root).collect()}
    assert (check[1].has_sheet, check[1].period_columns, check[1].bad_headers, check[1].ascending,
            check[1].data_rows) == (True, 3, 1, True, 6)
    assert (check[2].has_sheet, check[2].period_columns, check[2].ascending) == (False, 0, None)
    roll = {(r.row_idx, r.col_idx): r for r in workbooks.rollup_consistency(spark, root).collect()}
    assert roll[(4, 2)].level == "district" and roll[(4, 2)].members_sum == 30.5 and roll[(4, 2)].members == 2
    assert roll[(3, 2)].level == "national" and roll[(3, 2)].members_sum == 30.5 and roll[(3, 2)].diff == 0.0


def parse_date(t):
    if t is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%d.%m.%Y").date()
    except ValueError:
        return None


def parse_number(t):
    s = re.sub("[ \u00a0\u202f]", "", t).replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def brute_grid(content, sheet):
    """(row, col, region, value, date_from, date_to) of the data sheet by plain Python loops."""
    found = decode_workbook(content, sheet)
    if not found:
        return []
    rows = {r["row_idx"]: {c["col_idx"]: c for c in r["cells"]} for r in found[0][2]}
    used = [i for i, cells in rows.items() if any(
        (c["text"] not in (None, "")) or c["number"] is not None for c in cells.values())]
    last = max(used, default=0)
    header = rows.get(2, {})
    periods = sorted(c for c, v in header.items() if c > 1 and ((v["text"] not in (None, "")) or v["number"] is not None))
    dates = {c: parse_date(header[c]["text"]) for c in periods}
    dated = sorted((d, c) for c, d in dates.items() if d is not None)
    nxt = {c: (dated[i + 1][0] if i + 1 < len(dated) else None) for i, (d, c) in enumerate(dated)}
    out = []
    for r in range(3, last + 1):
        cells = rows.get(r, {})
        a = cells.get(1)
        region = None if a is None else (a["text"] if a["text"] is not None else str(a["number"]))
        region = region if region != "" else None
        for c in periods:
            v = cells.get(c)
            value = None if v is None else (v["number"] if v["number"] is not None else parse_number(v["text"]))
            out.append((r, c, region, value, dates[c], nxt.get(c)))
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_regional_series_match_brute_force(spark, root):
    cat = {r.source_id: (r.indicator, r.sheet) for r in read_table(spark, root, "source_catalog").collect()}
    want, grid_want = [], []
    for f in read_table(spark, root, "workbook_files").collect():
        indicator, sheet = cat[f.source_id]
        for r, c, region, value, d_from, d_to in brute_grid(f.content, sheet):
            grid_want.append((f.file_id, r, c, region, value))
            if region is None or region.endswith("ФЕДЕРАЦИЯ") or region.endswith("ОКРУГ"):
                continue
            want.append((f.file_id, indicator, region, value, d_from, d_to))
    assert rows_as_set(workbooks.regional_matrix_series(spark, root)) == sorted(want, key=repr)
    assert rows_as_set(workbooks.unpivot_matrix(spark, root)) == sorted(grid_want, key=repr)


def test_cells_and_source_order(spark, root):
    got = workbooks.source_order(spark, root).collect()
    keys = [(r.file_id, r.sheet, r.row_idx, r.col_idx) for r in got]
    assert keys == sorted(keys)
    want = 0
    for f in read_table(spark, root, "workbook_files").collect():
        want += sum(len(r["cells"]) for _, _, rows in decode_workbook(f.content) for r in rows)
    assert len(got) == want


def test_workbook_stream_equals_batch(spark, root, tmp_path):
    from statweave.streaming.ingest import workbook_stream_ingest

    batch = rows_as_set(workbooks.regional_matrix_series(spark, root))
    assert rows_as_set(workbook_stream_ingest(spark, root, state=str(tmp_path / "s")),
                       ["file_id", "indicator", "region", "value", "date_from", "date_to"]) == batch
    assert workbook_stream_ingest(spark, root, state=str(tmp_path / "s")).count() == len(batch)


def test_revisions_between_workbooks(spark, root):
    cat = {r.source_id: (r.indicator, r.sheet) for r in read_table(spark, root, "source_catalog").collect()}
    cells = {}
    for f in read_table(spark, root, "workbook_files").collect():
        for r, c, region, value, d_from, _ in brute_grid(f.content, cat[f.source_id][1]):
            if d_from is None or region is None or region.endswith("ФЕДЕРАЦИЯ") or region.endswith("ОКРУГ"):
                continue
            per_file = cells.setdefault((f.source_id, region, d_from), {})
            k = (f.fetched_at, f.file_id)
            if k not in per_file or (c, r) > per_file[k][0]:
                per_file[k] = ((c, r), value)
    want = []
    for ident, per_file in cells.items():
        ordered = sorted(per_file.items())
        for (pk, (_, pv)), (k, (_, v)) in zip(ordered, ordered[1:]):
            if pv != v:
                want.append(ident + (pk[1], pv, k[1], v))
    assert rows_as_set(workbooks.workbook_revisions(spark, root)) == sorted(want, key=repr)
