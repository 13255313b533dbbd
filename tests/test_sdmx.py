"""SDMX decoding checked against a brute-force ElementTree reading of the same bodies."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import os
import re
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from statweave.plans import sdmx
from statweave.sources.sdmx import parse_messages
from statweave.tables import read_table
from tests.conftest import rows_as_set

MONTHS = ["январь", "февраль", "март", "апрель", "май", "июнь",
          "июль", "август", "сентябрь", "октябрь", "ноябрь", "декабрь"]


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def children(elem, name):
    return [c for c in elem if local(c.tag) == name]


def parse_number(text):
    if text is None:
        return None
    t = re.sub("[ \u00a0\u202f]", "", text).replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def brute_message(body):
    """(code_lists {concept: [(code, label)]}, series [(key pairs, attr pairs, [(time, value)])])."""
    root = ET.fromstring(body.encode("utf-8"))
    lists = {}
    order = []
    for e in root.iter():
        if local(e.tag) == "CodeList":
            codes = []
            for c in children(e, "Code"):
                d = children(c, "Description")
                codes.append((c.get("value"), d[0].text if d else None))
            lists.setdefault(e.get("id"), []).extend(codes)
            order.append((e.get("id"), codes))
    series = []
    for s in root.iter():
        if local(s.tag) != "Series":
            continue
        key = [(v.get("concept"), v.get("value")) for k in children(s, "SeriesKey") for v in children(k, "Value")]
        attrs = [(v.get("concept"), v.get("value")) for a in children(s, "Attributes") for v in children(a, "Value")]
        obs = []
        for o in children(s, "Obs"):
            t = children(o, "Time")
            ov = children(o, "ObsValue")
            obs.append((t[0].text if t else None, ov[0].get("value") if ov else None))
        series.append((key, attrs, obs))
    return lists, order, series


def last(pairs, concept):
    vals = [v for c, v in pairs if c == concept]
    return vals[-1] if vals else None


def brute_observations(msgs):
    out = []
    for mid, ds, body in msgs:
        lists, _, series = brute_message(body)
        for key, attrs, obs in series:
            concepts = [c for c, _ in key]
            terr, kind = last(key, "TERR"), last(key, "KIND")
            regions = [lab for code, lab in lists.get("TERR", []) if code == terr]
            kinds = [lab for code, lab in lists.get("KIND", []) if code == kind]
            if "GOODS" in concepts:
                goods = [lab for code, lab in lists.get("GOODS", []) if code == last(key, "GOODS")]
            else:
                goods = [None]
            period = last(attrs, "PERIOD")
            month = MONTHS.index(period) + 1 if period in MONTHS else None
            for r in regions:
                for k in kinds:
                    for g in goods:
                        for time, value in obs:
                            d_from = d_to = None
                            if month and time and re.fullmatch(r"[0-9]+", time) and 1 <= int(time) <= 9999:
                                y = int(time)
                                d_from = dt.date(y, month, 1)
                                d_to = dt.date(y, month, calendar.monthrange(y, month)[1])
                            out.append((mid, ds, r, k, g, parse_number(value), d_from, d_to))
    return sorted(out, key=repr)


def load_messages(spark, root):
    return [(r.message_id, r.dataset_id, r.body)
            for r in read_table(spark, root, "sdmx_messages").select("message_id", "dataset_id", "body").collect()]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_monthly_observations_match_brute_force(spark, root):
    got = rows_as_set(sdmx.monthly_observations(sdmx.messages(spark, root)))
    assert got == brute_observations(load_messages(spark, root))


def test_code_lists_keep_raw_labels(spark, root):
    got = rows_as_set(sdmx.sdmx_code_lists(spark, root))
    want = []
    for mid, _, body in load_messages(spark, root):
        _, order, _ = brute_message(body)
        for concept, codes in order:
            for pos, (code, label) in enumerate(codes, start=1):
                want.append((mid, concept, pos, code, label))
    assert got == sorted(want, key=repr)


def test_series_scan_maps_and_counts(spark, root):
    got = {(r.message_id, r.series_pos): (dict(r.series_key), dict(r.attributes), r.obs_count)
           for r in sdmx.sdmx_series_scan(spark, root).collect()}
    want = {}
    for mid, _, body in load_messages(spark, root):
        for i, (key, attrs, obs) in enumerate(brute_message(body)[2], start=1):
            want[(mid, i)] = (dict(key), dict(attrs), len(obs))
    assert got == want


def test_unknown_codes_are_what_decoding_drops(spark, root):
    got = rows_as_set(sdmx.unknown_code_report(spark, root))
    want = {}
    for mid, _, body in load_messages(spark, root):
        lists, _, series = brute_message(body)
        for key, _, obs in series:
            for concept, code in set(key):
                if code not in {c for c, _ in lists.get(concept, [])}:
                    s, o = want.get((mid, concept, code), (0, 0))
                    want[(mid, concept, code)] = (s + 1, o + len(obs))
    assert got == sorted(((m, c, k, s, o) for (m, c, k), (s, o) in want.items()), key=repr)


def test_selected_observations_follow_the_request(spark, root):
    got = rows_as_set(sdmx.sdmx_selected_observations(spark, root).drop("request_id"))
    requests = {r.request_id: json.loads(r.filters) for r in read_table(spark, root, "data_requests").collect()}
    msgs = read_table(spark, root, "sdmx_messages").collect()
    want = []
    for m in msgs:
        req = requests.get(m.request_id)
        if req is None:
            continue
        sel = {}
        for tok in req.get("selectedFilterIds") or []:
            concept, _, code = tok.partition("_")
            sel.setdefault(concept, set()).add(code)
        lists, _, series = brute_message(m.body)
        kept_series = []
        for key, attrs, obs in series:
            if not all(last(key, c) in codes for c, codes in sel.items()):
                continue
            if last(attrs, "PERIOD") not in (req.get("periods") or []):
                continue
            lo, hi = req["years"]
            obs = [(t, v) for t, v in obs if t and re.fullmatch(r"[0-9]+", t) and lo <= int(t) <= hi]
            kept_series.append((key, attrs, obs))
        body = rebuild(lists, kept_series)
        want.extend(brute_observations([(m.message_id, m.dataset_id, body)]))
    assert got == sorted(want, key=repr)


def rebuild(lists, series):
    """A minimal message holding the given code lists and series (to reuse the brute force)."""
    parts = ["<GenericData><CodeLists>"]
    for concept, codes in lists.items():
        parts.append(f'<CodeList id="{esc(concept)}">')
        for code, label in codes:
            lab = "" if label is None else f"<Description>{esc(label)}</Description>"
            parts.append(f'<Code value="{esc(code)}">{lab}</Code>')
        parts.append("</CodeList>")
    parts.append("</CodeLists><DataSet>")
    for key, attrs, obs in series:
        parts.append("<Series><SeriesKey>")
        parts += [f'<Value concept="{esc(c)}" value="{esc(v)}"/>' for c, v in key]
        parts.append("</SeriesKey><Attributes>")
        parts += [f'<Value concept="{esc(c)}" value="{esc(v)}"/>' for c, v in attrs]
        parts.append("</Attributes>")
        for t, v in obs:
            parts.append(f'<Obs><Time>{esc(t)}</Time><ObsValue value="{esc(v)}"/></Obs>')
        parts.append("</Series>")
    parts.append("</DataSet></GenericData>")
    return "".join(parts)


def esc(s):
    return "" if s is None else s.replace("&", "&amp;").replace("<", "&lt;").replace('"', "&quot;")


def test_prefixes_entities_and_white_space(spark):
    # Made-up messages for the test: the same content under three prefix styles.
    def message(m, s, g):
        return (
            f'<{m}:GenericData xmlns:{m}="urn:example:sdmx:message" xmlns:{s}="urn:example:sdmx:structure" '
            f'xmlns:{g}="urn:example:sdmx:generic"><{m}:CodeLists>'
            f'<{s}:CodeList id="TERR"><{s}:Code value="07"><{s}:Description xml:lang="ru">  Север &amp; Юг \n'
            f'</{s}:Description></{s}:Code><{s}:Code value="7"><{s}:Description xml:lang="ru">Семь</{s}:Description>'
            f'</{s}:Code></{s}:CodeList><{s}:CodeList id="KIND"><{s}:Code value="M"><{s}:Description xml:lang="ru">'
            f'К&#x20;месяцу</{s}:Description></{s}:Code></{s}:CodeList></{m}:CodeLists><{m}:DataSet>'
            f'<{g}:Series><{g}:SeriesKey><{g}:Value concept="TERR" value="07"/><{g}:Value concept="KIND" value="M"/>'
            f'</{g}:SeriesKey><{g}:Attributes><{g}:Value concept="PERIOD" value="февраль"/></{g}:Attributes>'
            f'<{g}:Obs><{g}:Time>2020</{g}:Time><{g}:ObsValue value="1 234,5"/></{g}:Obs></{g}:Series>'
            f'</{m}:DataSet></{m}:GenericData>'
        )

    rows = [(i, "d", message(*p)) for i, p in enumerate([("ns0", "ns2", "ns3"), ("m", "s", "g"),
                                                          ("message", "structure", "generic")])]
    df = spark.createDataFrame(rows, "message_id bigint, dataset_id string, body string")
    got = sdmx.monthly_observations(sdmx.messages(spark, "", df)).collect()
    assert len(got) == 3
    for r in got:
        assert r.region == "  Север & Юг \n"
        assert r.type_indicator == "К месяцу"
        assert r.indicator_value == 1234.5
        assert (r.date_from, r.date_to) == (dt.date(2020, 2, 1), dt.date(2020, 2, 29))


def test_positional_zip_pairs_in_document_order(spark, root):
    got = rows_as_set(sdmx.positional_zip(spark, root))
    want = []
    for mid, _, body in load_messages(spark, root):
        obs = [o for _, _, os_ in brute_message(body)[2] for o in os_]
        left = [t for t, _ in obs if t is not None]
        right = [v for _, v in obs if v is not None]
        want += [(mid, k + 1, a, b) for k, (a, b) in enumerate(zip(left, right))]
    assert got == sorted(want, key=repr)


def test_approximations_are_within_bounds(spark, root):
    est = {r.dataset_id: r for r in sdmx.approx_distinct_series(spark, root).collect()}
    msgs = read_table(spark, root, "sdmx_messages").select("dataset_id", "body").collect()
    ids, counts, values = {}, {}, {}
    for m in msgs:
        counts[m.dataset_id] = counts.get(m.dataset_id, 0) + 1
        for key, _, obs in brute_message(m.body)[2]:
            ids.setdefault(m.dataset_id, set()).add(frozenset(key))
            values.setdefault(m.dataset_id, []).extend(
                x for x in (parse_number(v) for _, v in obs) if x is not None)
    for ds, n in counts.items():
        assert est[ds].exact_messages == n
        exact = max(len(ids.get(ds, ())), 1)
        assert abs(est[ds].series_estimate - exact) <= 0.05 * exact
    for r in sdmx.approx_value_quantiles(spark, root).collect():
        vals = sorted(values[r.dataset_id])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - q * len(vals)) for i in ranks) <= max(0.01 * len(vals), 1)


def test_stream_ingest_equals_batch(spark, root, tmp_path):
    from statweave.streaming.ingest import sdmx_stream_ingest

    batch = rows_as_set(sdmx.monthly_observations(sdmx.messages(spark, root)))
    streamed = sdmx_stream_ingest(spark, root, state=str(tmp_path / "s"))
    assert rows_as_set(streamed, ["message_id", "dataset_id", "region", "type_indicator", "goods",
                                  "indicator_value", "date_from", "date_to"]) == batch
    # Restarting on the same checkpoint appends nothing twice.
    again = sdmx_stream_ingest(spark, root, state=str(tmp_path / "s"))
    assert again.count() == len(batch)


def test_label_conflicts_and_revisions(spark, root):
    msgs = read_table(spark, root, "sdmx_messages").select("message_id", "request_id", "fetched_at", "body").collect()
    labels, listed = {}, {}
    obs = {}
    for m in msgs:
        lists, order, series = brute_message(m.body)
        for concept, codes in order:
            for code, label in codes:
                listed.setdefault((concept, code), set()).add(m.message_id)
                if label is not None:
                    labels.setdefault((concept, code), set()).add(label)
        for key, attrs, os_ in series:
            goods = last(key, "GOODS") if "GOODS" in [c for c, _ in key] else None
            for t, v in os_:
                ident = (m.request_id, last(key, "TERR"), last(key, "KIND"), goods, t, last(attrs, "PERIOD"))
                obs.setdefault(ident, {})[(m.fetched_at, m.message_id)] = parse_number(v)
    want = sorted(((c, k, sorted(ls), len(listed[(c, k)])) for (c, k), ls in labels.items() if len(ls) > 1), key=repr)
    got = sorted(((r.concept, r.code, list(r.labels), r.messages) for r in sdmx.code_label_conflicts(spark, root).collect()),
                 key=repr)
    assert got == want
    changes = []
    for ident, per_msg in obs.items():
        ordered = sorted(per_msg.items())
        for (prev_key, prev_v), (key, v) in zip(ordered, ordered[1:]):
            if prev_v != v:
                changes.append(ident + (prev_key[1], prev_v, key[1], v))
    assert rows_as_set(sdmx.sdmx_revisions(spark, root)) == sorted(changes, key=repr)


def test_messages_are_read_as_xml(spark):
    """Texts are whole whatever interrupts them, prefixes needn't be declared, and a damaged message has no series."""
    # Made up for the test, as is the damage to the second message.
    message = ("<m:Data><m:CodeLists><CodeList id='TERR'><Code value='07'><Description>North<!-- and --> &amp; <![CDATA[South]]></Description></Code>"
               "<Code value='08'><Description> </Description></Code></CodeList></m:CodeLists>"
               "<m:DataSet><g:Series><g:SeriesKey><Value concept='TERR' value='07'/></g:SeriesKey><g:Obs><Time>2020</Time><ObsValue value='1,5'/></g:Obs><g:Obs/></g:Series></m:DataSet></m:Data>")
    rows = spark.createDataFrame([(1, message), (2, message[:-9]), (3, None)], "message_id long, body string")
    got = {r.message_id: r.asDict(recursive=True) for r in parse_messages(rows).collect()}
    assert got[1]["code_lists"] == [{"id": "TERR", "codes": [{"code": "07", "label": "North & South"}, {"code": "08", "label": None}]}]
    assert got[1]["series"] == [{"key": [{"concept": "TERR", "value": "07"}], "attrs": [],
                                 "obs": [{"time": "2020", "value_text": "1,5"}, {"time": None, "value_text": None}]}]
    assert all(got[i][c] == [] for i in (2, 3) for c in ("code_lists", "series"))


def test_labels_of_repeated_and_unknown_codes(spark):
    codes = "array<struct<code: string, label: string>>"
    lists = {"once": [("a", "A"), ("b", None), (None, "N")], "twice": [("a", "A"), ("b", "B"), ("a", "C")], "none": None}
    rows = spark.createDataFrame([(k, v, code) for k, v in lists.items() for code in ("a", "b", "x", None)], f"name string, codes {codes}, code string")
    rows = rows.withColumn("book", sdmx._code_book(F.col("codes"))).select("name", "code", sdmx._labels_in(F.col("book"), F.col("code")).alias("labels"))
    got = {(r.name, r.code): r.labels for r in rows.collect()}
    assert {k: v for k, v in got.items() if v} == {("once", "a"): ["A"], ("once", "b"): [None], ("twice", "a"): ["A", "C"], ("twice", "b"): ["B"]}
