"""Row-level SDMX views compared with an ElementTree reading of the same messages."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import os
import re

import pytest

from statweave.plans import sdmx
from statweave.tables import read_table
from tests.conftest import rows_as_set
from tests.test_sdmx import MONTHS, brute_message, last, parse_number


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def messages(spark, root):
    rows = read_table(spark, root, "sdmx_messages").select("message_id", "request_id", "dataset_id", "body").collect()
    return [(m.message_id, m.request_id, m.dataset_id, brute_message(m.body)) for m in rows]


def month(period):
    return MONTHS.index(period) + 1 if period in MONTHS else None


def test_series_level_views(spark, root, messages):
    obs, attrs, keys, months = [], [], [], []
    for mid, _, _, (_, _, series) in messages:
        for i, (key, at, os_) in enumerate(series, start=1):
            for j, (t, v) in enumerate(os_, start=1):
                obs.append((mid, i, j, t, v, parse_number(v)))
            attrs.append((mid, i, last(at, "PERIOD"), last(at, "UNIT")))
            keys += [(mid, i, p, c, k) for p, (c, k) in enumerate(key)]
            months.append((mid, i, last(at, "PERIOD"), month(last(at, "PERIOD"))))
    assert rows_as_set(sdmx.sdmx_observations(spark, root)) == sorted(obs, key=repr)
    assert rows_as_set(sdmx.sdmx_attribute(spark, root)) == sorted(attrs, key=repr)
    assert rows_as_set(sdmx.sdmx_key_dimension(spark, root)) == sorted(keys, key=repr)
    assert rows_as_set(sdmx.month_lookup(spark, root)) == sorted(months, key=repr)


def test_month_bounds_and_unknown_periods(spark, root, messages):
    pairs, unknown = set(), {}
    for _, _, ds, (_, _, series) in messages:
        for _, at, os_ in series:
            p = last(at, "PERIOD")
            for t, _ in os_:
                pairs.add((t, p))
            if p not in MONTHS:
                n, o = unknown.get((ds, p), (0, 0))
                unknown[(ds, p)] = (n + 1, o + len(os_))
    want = []
    for t, p in pairs:
        m = month(p)
        ok = m is not None and t is not None and re.fullmatch(r"[+-]?[0-9]+", t) and 1 <= int(t) <= 9999
        first = dt.date(int(t), m, 1) if ok else None
        lastd = dt.date(int(t), m, calendar.monthrange(int(t), m)[1]) if ok else None
        want.append((t, p, m, first, lastd))
    assert rows_as_set(sdmx.month_bounds(spark, root)) == sorted(want, key=repr)
    assert rows_as_set(sdmx.unknown_period_report(spark, root)) == sorted(
        ((d, p, n, o) for (d, p), (n, o) in unknown.items()), key=repr)


def test_code_list_views(spark, root, messages):
    terr, used, decoded = [], [], []
    for mid, _, _, (lists, order, series) in messages:
        in_use = {pair for key, _, _ in series for pair in key}
        for concept, codes in order:
            for pos, (code, label) in enumerate(codes, start=1):
                if concept == "TERR":
                    terr.append((mid, pos, code, label))
                if (concept, code) in in_use:
                    used.append((mid, concept, pos, code, label))
        for i, (key, _, _) in enumerate(series, start=1):
            if "TERR" in [c for c, _ in key]:
                code = last(key, "TERR")
                decoded += [(mid, i, code, lab) for c, lab in lists.get("TERR", []) if c == code]
    assert rows_as_set(sdmx.select_code_list(spark, root)) == sorted(terr, key=repr)
    assert rows_as_set(sdmx.used_codes(spark, root)) == sorted(used, key=repr)
    assert rows_as_set(sdmx.decode_dimension(spark, root)) == sorted(decoded, key=repr)


def test_dimension_selection(spark, root, messages):
    requests = {r.request_id: json.loads(r.filters) for r in read_table(spark, root, "data_requests").collect()}
    want = []
    for mid, rid, _, (_, _, series) in messages:
        if rid not in requests:
            continue
        sel = {}
        for tok in requests[rid].get("selectedFilterIds") or []:
            c, _, k = tok.partition("_")
            sel.setdefault(c, set()).add(k)
        want += [(mid, i, rid) for i, (key, _, _) in enumerate(series, start=1)
                 if all(last(key, c) in ks for c, ks in sel.items())]
    assert rows_as_set(sdmx.dimension_selection(spark, root)) == sorted(want, key=repr)
