"""Row-level workbook, link and rate views compared with brute-force readings."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from statweave.plans import rates, staging, workbooks
from statweave.tables import read_table
from tests.conftest import rows_as_set
from tests.test_rates import brute_table, parse_date, parse_number, with_next
from tests.test_workbooks import brute_grid

AS_OF = dt.date(2027, 1, 1)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_workbook_views(spark, root):
    cat = {r.source_id: r.sheet for r in read_table(spark, root, "source_catalog").collect()}
    grid, kept, axis = [], [], set()
    for f in read_table(spark, root, "workbook_files").collect():
        for r, c, region, value, d_from, d_to in brute_grid(f.content, cat[f.source_id]):
            grid.append((f.file_id, r, c, region, d_from))
            axis.add((f.file_id, c, d_from, d_to))
            if region is not None and not region.endswith("ФЕДЕРАЦИЯ") and not region.endswith("ОКРУГ"):
                kept.append((f.file_id, r, c, region, value))
    assert rows_as_set(workbooks.region_date_grid(spark, root)) == sorted(grid, key=repr)
    assert rows_as_set(workbooks.drop_rollup_rows(spark, root)) == sorted(kept, key=repr)
    got_axis = {(r.file_id, r.col_idx, r.date_from, r.date_to) for r in workbooks.header_date_axis(spark, root).collect()}
    assert {a for a in got_axis if (a[0], a[1]) in {(g[0], g[2]) for g in grid}} == axis


def test_rate_row_views(spark, root, tmp_path):
    cat = {r.source_id: r for r in read_table(spark, root, "source_catalog").collect()}
    pages = {r.page_id: r for r in read_table(spark, root, "rate_pages").collect()}
    intervals, ordinals, dates, numbers, ranged, headed = [], [], {}, {}, [], []
    for pid, p in pages.items():
        table = brute_table(p.html)
        fx = p.source_id.startswith("fx_")
        skip = 2 if fx else 1
        di = 0 if fx else table[0].index("Дата")
        vi = 2 if fx else table[0].index("Ставка")
        recs = []
        for k, (i, cells) in enumerate(list(enumerate(table))[skip:], start=1):
            ordinals.append((pid, i, k))
            recs.append((parse_date(cells[0]), i, i))
            dates[cells[0]] = parse_date(cells[0])
            numbers[cells[vi]] = parse_number(cells[vi])
            if not fx:
                headed.append((pid, i + 1, cells[di], cells[vi]))
        intervals += [(pid, i, d_from, d_to) for i, d_from, d_to in with_next(recs)]
    assert rows_as_set(rates.validity_intervals(spark, root)) == sorted(intervals, key=repr)
    assert rows_as_set(rates.row_ordinal(spark, root)) == sorted(ordinals, key=repr)
    assert rows_as_set(rates.parse_dotted_date_texts(spark, root)) == sorted(dates.items(), key=repr)
    assert rows_as_set(rates.parse_locale_number_texts(spark, root)) == sorted(numbers.items(), key=repr)
    staged = staging.stage_rate_tables(spark, root, str(tmp_path / "staged"))
    assert rows_as_set(staging.csv_header_scan(spark, root, staged)) == sorted(headed, key=repr)

    series = rates.all_rate_rows(spark, root).collect()
    closed = rows_as_set(rates.close_open_rate_intervals(spark, root))
    assert closed == sorted(((r.page_id, r.indicator, None, r.value, r.date_from,
                              r.date_to if r.date_to is not None or r.date_from is None else AS_OF)
                             for r in series), key=repr)
    for r in series:
        start = parse_date(cat[r.source_id].start_date)
        if r.date_from is not None and start <= r.date_from <= AS_OF:
            ranged.append((r.page_id, r.source_id, r.indicator, None, r.value, r.date_from, r.date_to))
    assert rows_as_set(rates.date_range_selection(spark, root)) == sorted(ranged, key=repr)
