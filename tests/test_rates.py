"""Rate pages: the HTML table reader and the rate series, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import html
import os
import re

import pytest

from statweave.plans import rates, staging
from statweave.sources.html import first_table, titled_anchors
from statweave.tables import read_table
from tests.conftest import rows_as_set


def test_first_table_reads_like_a_browser():
    # Made-up page for the test: a fake table in a script and a comment, implied end
    # tags, entities, a colspan cell, a nested table inside a cell and a second table.
    page = """<html><head><script>var s = "<table><tr><td>fake</td></tr></table>";</script></head>
    <body><!-- <table><tr><td>commented</td></tr></table> -->
    <table><tr><th colspan="2"> Caption &amp; more </th>
    <tr><td>01.02.2020<td>1&nbsp;234,5</td></tr>
    <tr><td>x <b>bold</b>
    </td><td><table><tr><td>inner</td></tr></table>after</td></tr>
    </table><table><tr><td>later</td></tr></table></body></html>"""
    assert first_table(page) == [
        ["Caption & more"],
        ["01.02.2020", "1 234,5"],
        ["x bold", "innerafter"],
    ]
    assert first_table("<p>no table</p>") == []
    assert first_table(None) == []


def test_titled_anchors_skip_scripts_and_comments():
    # Made-up landing page for the test.
    page = """<script>document.write('<a data-zoom-title="T" href="/fake.xlsx">')</script>
    <!-- <a data-zoom-title="T" href="/commented.xlsx"> -->
    <a data-zoom-title="T" href="/a.xlsx">a</a>
    <a data-zoom-title="T&nbsp;x">no link</a>
    <a href="/untitled.xlsx">u</a>
    <A DATA-ZOOM-TITLE="T" HREF="https://other.test/b.xlsx">b</A>"""
    assert titled_anchors(page) == [
        ("T", "/a.xlsx"), ("T x", None), ("T", "https://other.test/b.xlsx"),
    ]


def brute_table(page: str) -> list[list[str]]:
    """First table of a well-formed page by regular expressions (pages hold no scripts)."""
    m = re.search(r"<table[^>]*>(.*?)</table>", page, re.S)
    if not m:
        return []
    rows = re.findall(r"<tr[^>]*>(.*?)</tr>", m.group(1), re.S)
    return [[html.unescape(re.sub(r"<[^>]+>", "", c)).strip(" \t\n\r\f")
             for c in re.findall(r"<t[dh][^>]*>(.*?)</t[dh]>", r, re.S)] for r in rows]


def parse_date(t):
    if t is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%d.%m.%Y").date()
    except ValueError:
        return None


def parse_number(t):
    if t is None:
        return None
    s = re.sub("[ \u00a0\u202f]", "", t).replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def with_next(recs):
    """recs: [(date, pos, payload)] -> [(payload, date, date_to)] with the next date by (date, pos)."""
    dated = sorted((r for r in recs if r[0] is not None), key=lambda r: (r[0], r[1]))
    out = [(r[2], r[0], dated[i + 1][0] if i + 1 < len(dated) else None) for i, r in enumerate(dated)]
    return out + [(r[2], None, None) for r in recs if r[0] is None]


def cell(cells, k):
    return cells[k] if k is not None and 0 <= k < len(cells) else None


def by_title(title):
    def find(header):
        return header.index(title) if title in header else None
    return find


def brute_series(spark, root, prefix, date_cell, value_cell, skip):
    cat = {r.source_id: r.indicator for r in read_table(spark, root, "source_catalog").collect()}
    pages = {r.page_id: r for r in read_table(spark, root, "rate_pages").collect() if r.source_id.startswith(prefix)}
    out = []
    for pid, p in pages.items():
        rows = brute_table(p.html)
        header = rows[0] if rows else []
        di = date_cell(header)
        vi = value_cell(header)
        recs = []
        for i, cells in enumerate(rows[skip:], start=skip):
            recs.append((parse_date(cell(cells, di)), i, parse_number(cell(cells, vi))))
        for value, d_from, d_to in with_next(recs):
            out.append((pid, cat.get(p.source_id), None, value, d_from, d_to))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01", "sf0.1"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_exchange_rate_series(spark, root):
    got = rows_as_set(rates.exchange_rate_series(spark, root))
    assert got == brute_series(spark, root, "fx_", lambda h: 0, lambda h: 2, 2)


def test_policy_rate_series(spark, root):
    got = rows_as_set(rates.policy_rate_series(spark, root))
    assert got == brute_series(spark, root, "key_rate", by_title("Дата"), by_title("Ставка"), 1)


def test_html_cells_match_regex_reading(spark, root):
    got = rows_as_set(rates.html_table_cells(spark, root))
    pages = {r.page_id: r.html for r in read_table(spark, root, "rate_pages").collect()}
    want = [(pid, i, j, t) for pid, h in pages.items() for i, row in enumerate(brute_table(h))
            for j, t in enumerate(row)]
    assert got == sorted(want, key=repr)


def test_latest_rate_per_date_and_stream_agree(spark, root, tmp_path):
    from statweave.streaming.ingest import rate_page_stream_ingest

    batch = rows_as_set(rates.latest_rate_per_date(spark, root))
    cat = {r.source_id: r.indicator for r in read_table(spark, root, "source_catalog").collect()}
    best = {}
    for p in read_table(spark, root, "rate_pages").collect():
        rows = brute_table(p.html)
        fx = p.source_id.startswith("fx_")
        header = rows[0] if rows else []
        di = 0 if fx else header.index("Дата")
        vi = 2 if fx else header.index("Ставка")
        for i, cells in enumerate(rows[2 if fx else 1:], start=2 if fx else 1):
            d = parse_date(cells[di] if di < len(cells) else None)
            if d is None:
                continue
            rank = (p.fetched_at, p.page_id, -i)
            k = (p.source_id, d)
            if k not in best or rank > best[k][0]:
                best[k] = (rank, parse_number(cells[vi] if vi < len(cells) else None), p.fetched_at)
    want = sorted(((s, cat[s], d, v, f) for (s, d), (_, v, f) in best.items()), key=repr)
    assert batch == want
    streamed = rate_page_stream_ingest(spark, root, state=str(tmp_path / "s"))
    assert rows_as_set(streamed) == want
    assert rows_as_set(rate_page_stream_ingest(spark, root, state=str(tmp_path / "s"))) == want


def test_intervals_runs_and_as_of_lookup(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    daily = {}
    for r in rates.latest_rate_per_date(spark, root).collect():
        daily.setdefault(r.source_id, []).append((r.date_from, r.value))
    runs = rows_as_set(rates.compact_rate_runs(spark, root))
    want_runs = []
    for s, pts in daily.items():
        pts = sorted(p for p in pts if p[1] is not None)
        starts = [i for i, p in enumerate(pts) if i == 0 or pts[i - 1][1] != p[1]]
        for k, i in enumerate(starts):
            end = starts[k + 1] if k + 1 < len(starts) else len(pts)
            nxt = pts[starts[k + 1]][0] if k + 1 < len(starts) else None
            want_runs.append((s, pts[i][1], pts[i][0], nxt, end - i))
    assert runs == sorted(want_runs, key=repr)

    got = rows_as_set(rates.value_in_effect(spark, root))
    want = []
    days = [dt.date(y, m, 1) for y in range(1992, 2027) for m in range(1, 13)
            if dt.date(1992, 7, 1) <= dt.date(y, m, 1) <= dt.date(2026, 12, 1)]
    for s, pts in daily.items():
        pts = sorted(pts, key=lambda p: p[0])
        j = -1
        for d in days:
            while j + 1 < len(pts) and pts[j + 1][0] <= d:
                j += 1
            if j >= 0:
                want.append((s, d, pts[j][0], pts[j][1]))
    assert got == sorted(want, key=repr)


def test_staged_csv_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    path = staging.stage_rate_tables(spark, root, str(tmp_path / "staged"))
    lines = rows_as_set(staging.rate_csv_staging(spark, root, str(tmp_path / "staged2")))
    want = []
    for pid, h in {r.page_id: r.html for r in read_table(spark, root, "rate_pages").collect()}.items():
        rows = [["0", "1", "2"]] + brute_table(h)
        for i, cells in enumerate(rows, start=1):
            cells = (cells + [None, None, None])[:3]
            want.append((pid, i, *[c if c != "" else None for c in cells]))
    assert [tuple(None if v == "" else v for v in r) for r in lines] == sorted(want, key=repr)
    scan = staging.csv_schema_scan(spark, root, path)
    kept = staging.skip_preamble(spark, root, 3, path)
    per_page = {}
    for r in scan.collect():
        per_page[r.page_id] = per_page.get(r.page_id, 0) + 1
    assert kept.count() == sum(n - 3 for n in per_page.values())
    assert kept.where("line_no <= 3").count() == 0


def test_csv_quoting_survives_round_trip(spark, tmp_path):
    from pyspark.sql import functions as F

    from statweave.sources.csv_files import csv_line, write_line_files

    # Made-up cells for the test: commas, quotes and a line break inside fields.
    fields = [["a,b", 'say "hi"', "x"], ["line\nbreak", "", None], ["plain", "1 234,5", "-"]]
    df = spark.createDataFrame([(7, fields)], "page_id bigint, f array<array<string>>")
    write_line_files(df.select("page_id", F.transform("f", csv_line).alias("lines")), str(tmp_path / "c"), "page_id")
    got = staging.read_by_position(spark, str(tmp_path / "c"), ["c0", "c1", "c2"])
    assert [tuple(r) for r in got.orderBy("line_no").collect()] == [
        (7, 1, "a,b", 'say "hi"', "x"), (7, 2, "line\nbreak", "", ""), (7, 3, "plain", "1 234,5", "-"),
    ]


def test_rate_stream_over_many_files_with_restart(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from statweave.streaming.ingest import rate_page_stream_ingest

    # Land the odd rate pages one file each, newest fetch first, with one page
    # delivered again at the end; the stream reads one file per micro-batch.
    src = os.path.join(data_dir, "odd")
    schema = read_table(spark, src, "rate_pages").schema
    pages = read_table(spark, src, "rate_pages").orderBy(F.col("fetched_at").desc()).collect()
    single = tmp_path / "single"
    files = []
    for i, p in enumerate(pages + pages[:1]):
        spark.createDataFrame([p], schema).coalesce(1).write.parquet(str(single / str(i)))
        files += [single / str(i) / f for f in os.listdir(single / str(i)) if f.endswith(".parquet")]
    root = tmp_path / "landed"
    table = root / "rate_pages.parquet"
    os.makedirs(table)
    read_table(spark, src, "source_catalog").write.parquet(str(root / "source_catalog.parquet"))
    state = str(tmp_path / "state")

    def land(batch):
        for i, f in batch:
            os.link(f, table / f"{i:03d}.parquet")

    # The first files land and are processed; the stream stops; the rest land; it resumes.
    land(list(enumerate(files))[:2])
    first = rows_as_set(rate_page_stream_ingest(spark, str(root), state=state, max_files=1))
    assert first
    land(list(enumerate(files))[2:])
    final = rows_as_set(rate_page_stream_ingest(spark, str(root), state=state, max_files=1))
    assert final == rows_as_set(rates.latest_rate_per_date(spark, src))
