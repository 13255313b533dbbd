"""Tokens, packing, pseudonyms, quality and page text on small inputs made up here."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statweave.llm import packing, pseudonyms, quality_rules, rule_ensemble, token_store
from statweave.llm.page_text import extract_text, main_text
from statweave.llm.tokens import encoder, vocabulary_path

TEXTS = [None, "", "one two", "one  two \n\t three", "<|endoftext|> é日本\U0001F600", "word " * 3000, "the end. " * 100]


def ids_of(text: str | None, end: int) -> np.ndarray:
    ids = encoder(vocabulary_path()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], dtype="<u4")


def test_packing_places_every_id_once(spark):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, item string")
    rows = packing.pack_documents(df, vocabulary_path(), lane_items=5).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for place in places.values():
        assert sum(n for _, n in place) <= 1024
        assert [o for o, _ in sorted(place)] == [sum(n for p, n in place if p < o) for o, _ in sorted(place)]
    for i, text in enumerate(TEXTS * 3):
        ids, at = ids_of(text, packing.END_ID), 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)


def test_packing_loses_nothing_by_what_lanes_keep(spark, monkeypatch):
    # Few lanes meet at once, so that there are several levels.
    monkeypatch.setattr(packing, "FAN_IN", 3)
    shapes = {"mixed": lambda i: 1 + i * i % 1023, "over half": lambda i: 520 + i % 300 if i % 23 else 1 + i % 90, "small": lambda i: 30 + i % 60}
    for size in shapes.values():
        lanes = 40
        items = spark.createDataFrame([(i, size(i)) for i in range(lanes * 25)], "item long, size int")
        groups = defaultdict(list)
        for r in items.select("size", packing.lane_of(F.col("item"), lanes).alias("lane")).collect():
            groups[r.lane].append(r.size)
        full = 0
        while True:  # the same tree, where lanes hand on all that isn't nearly full
            above = defaultdict(list)
            for lane, sizes in groups.items():
                sums = [sum(sizes[i] for i in b) for b in packing.best_fit(np.array(sizes))]
                full += sum(s >= 1024 - packing.NEARLY_FULL for s in sums)
                above[lane // 3] += [s for s in sums if s < 1024 - packing.NEARLY_FULL]
            if len(groups) == 1:
                break
            groups = above
        packed = packing.pack_items(items, lane_items=25).collect()
        members = [np.frombuffer(r["items"], dtype=[("item", "<i8"), ("length", "<i4")]) for r in packed]
        assert sorted(np.concatenate([m["item"] for m in members])) == list(range(lanes * 25))
        assert all(m["length"].sum() == r["size"] <= 1024 for m, r in zip(members, packed, strict=True))
        assert len(packed) <= full + len(above[0])


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *np.left_shift(1, np.arange(30))])
    for longest in (5, 8, 30):
        lengths = token_store.code_lengths(counts, longest)
        assert lengths.max() <= longest and lengths[0] == 0
        assert sum(2.0 ** -int(n) for n in lengths[1:]) == 1
    assert (counts * lengths).sum() == sum((30 - max(i, 1)) << i for i in range(30))


def test_token_store_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    path = str(tmp_path / "store")
    token_store.write_store(df, path, vocabulary_path())
    got, start = {r.doc_id: r for r in token_store.read_store(spark, path).collect()}, 0
    for i in sorted(got):
        ids = ids_of(TEXTS[100 - i], token_store.END_ID)
        assert (got[i].start, got[i].n_tokens, bytes(got[i].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    assert len(got) == len(TEXTS)


def test_token_store_files_are_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 300)
    df = spark.createDataFrame([(i * 37 % 101, "word " * (i * i % 400)) for i in range(101)], "doc_id long, text string").repartition(7)
    path = tmp_path / "store"
    token_store.write_store(df, str(path), vocabulary_path())
    files = sorted((path / "blocks").glob("part-*"))
    assert len(files) > 1
    assert [d for f in files for ids in pq.read_table(f)["doc_ids"].to_pylist() for d in ids] == list(range(101))


def test_a_very_long_dotted_address_is_read(spark):
    # Made up for the test: far more labels than a host name can have, and an address after them.
    text = "a@" + "ab." * 350_000 + "1 me@mail.example.com"
    row = pseudonyms.pseudonymize(spark.createDataFrame([(text,)], "text string"), "key").first()
    assert len(row.text) == len(text) and row.text.endswith(".com") and "me@mail" not in row.text


def test_pseudonyms_keep_format_validity_and_links(spark):
    # Made-up numbers and addresses.
    texts = ["a 4111 1111 1111 1111 b", "4111111111111111!", "on 2024-02-29 or 31.12.2023", "x.y7@mail.example.com", "at 192.168.0.1.",
             "+1 (017) 555-7713", "no 12 value", "", None]
    rows = pseudonyms.pseudonymize(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect()
    assert [r.n_replaced for r in rows] == [1, 1, 2, 1, 1, 1, 0, 0, 0]
    assert [r.text for r in rows[6:]] == texts[6:]
    shape = lambda t: re.sub("[a-z]", "a", re.sub(r"\d", "9", t))
    assert all(shape(r.text) == shape(t) and r.text != t for r, t in zip(rows[:4], texts[:4], strict=True))
    digits = re.sub(r"\D", "", rows[0].text)
    assert digits == rows[1].text[:-1]
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    values = spark.range(270).select(pseudonyms.permuted(F.array(F.col("id") % 10, F.floor(F.col("id") / 10)), F.array(F.lit(10), F.lit(27)), "k").alias("p"))
    assert len({tuple(r.p) for r in values.collect()}) == 270


def test_only_valid_numbers_and_dates_are_personal(spark):
    # Made-up order numbers with wrong check digits, and days that no calendar has.
    texts = ["order 4111 1111 1111 1112", "on 2023-02-30 and 31.11.2023", "card 4111111111111111, order 4111111111111112"]
    rows = pseudonyms.pseudonymize(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect()
    assert [r.n_replaced for r in rows] == [0, 0, 1] and [r.text for r in rows[:2]] == texts[:2]
    assert rows[2].text.endswith(", order 4111111111111112") and "4111111111111111" not in rows[2].text


def test_quality_counts_equal_a_plain_reading(spark):
    texts = ["a b c a b c d", "x\n x\nx\n\n\n", "# $$ | <b>", "w " * 60, "p q r s p q r", *TEXTS]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in quality_rules.with_statistics(df).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}))


def test_binomial_bound_is_exact(spark):
    cases = [(k, n) for n in (5, 90, 700) for k in (0, 1, 4, 30)]
    rows = spark.createDataFrame(cases, "k int, n int").select("k", "n", quality_rules.at_most(F.col("k"), F.col("n"), 0.05).alias("p"))
    for r in rows.collect():
        want = sum(math.comb(r.n, i) * 0.05**i * 0.95 ** (r.n - i) for i in range(r.k + 1)) if r.k < 0.05 * r.n else 1
        assert r.p == pytest.approx(want)


def test_cutoffs_need_enough_good_documents(spark):
    rows = [(i, "many", 0.1, False) for i in range(300)] + [(i, "many", 4.0, False) for i in range(300, 340)] + [(400, "few", 0.1, False)]
    judged = spark.createDataFrame(rows, "doc_id long, lang string, strain double, base_failed boolean")
    labels = spark.createDataFrame([(r[0], int(r[2] < 1)) for r in rows], "doc_id long, quality int")
    assert [tuple(r) for r in quality_rules.safe_cutoffs(judged, labels).collect()] == [("many", 3.0)]


def test_rule_ensemble_without_two_kinds_of_labels(spark):
    rows = rule_ensemble.with_features(spark.createDataFrame([("a b",), (None,)], "text string")).withColumn("label", F.lit(1))
    assert rule_ensemble.fit(rows).intercept == pytest.approx(math.log(3))
    assert rule_ensemble.fit(rows.limit(0)).rules == ()


def test_page_text_is_the_article(spark):
    page = ("<html><head><title>t</title><script>'<p>'</script></head><body><nav><ul><li><a href=/>menu</a></ul></nav><div class='content'>"
            "<h1>Head {0}</h1><p>One &amp; <b>two\n {0}</b><p>three<div class=comments><p>me too</div></div><footer>&copy;</footer></body></html>")
    rows = [(i, "http://a.example/x", page.format("long text " * (i + 1)), "clash") for i in range(4)] + [(8, None, None, ""), (9, "odd", "<p>x<a ", "")]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got[0].text == "Head long text\n\nOne & two long text\n\nthree" and got[0].n_chars == len(got[0].text)
    assert (got[8].text, got[9].text) == ("", "x")


def test_page_text_keeps_all_slots_and_drops_shared_text(spark):
    page = ("<main><h1>Head {0}</h1><div class=lead>Lead {0}</div><div class=body><p>{1}</p></div>"
            "<div class=x7>All prices include taxes.</div></main>")
    rows = [(i, "http://b.example/x", page.format(i, f"long text {i} " * 30)) for i in range(6)]
    rows += [(i, "http://copies.example/x", f"<p>{'the same ' * 20}</p><p>seen {i}</p>") for i in range(10, 16)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Head {i}\n\nLead {i}\n\n{(f'long text {i} ' * 30).strip()}" for i in range(6))
    assert all(got[i] == f"{('the same ' * 20).strip()}\n\nseen {i}" for i in range(10, 16))


def test_a_name_drops_no_part_with_most_of_the_text():
    text = "A sentence of the article that is long enough to be running text."
    aside = "<div class=sidebar>A shorter sentence that stands beside the article.</div>"
    for page in ("<div class='content with-sidebar'><p>{0}</p><p>{0}</p>{1}</div>", "<form><p>{0}</p>{1}<p>{0}</p></form>",
                 "<datalist><option>a<option>b</datalist><p>{0}</p>{1}<p>{0}</p>", "<p>{0}</p><select><option>a{1}<p>{0}</p>",
                 "<noscript><iframe src=x></noscript><p>{0}</p>{1}<p>{0}</p>",
                 "<head><title>t</title><body><p>{0}</p>{1}<p>{0}</p>"):
        assert main_text(page.format(text, aside), None).replace("a\n\n", "") == f"{text}\n\n{text}"


def test_comments_and_notices_go_however_long():
    # A made-up page.
    text, other = "The only sentence of a short article, which is running text.", "Someone has much to say about this, and says it at length. "
    for name in ("comments", "cookie-notice"):
        page = f"<article><header class=article-header><h1>Head</h1></header><p>{text}</p></article><section class={name}>{f'<p>{other * 5}</p>' * 4}</section>"
        assert main_text(page, None) == f"Head\n\n{text}"
        assert main_text(page.replace("article>", "div>").replace("<header class=article-header>", "<header>"), None) == text
    wrapped = f"<div class=with-comments><h1>Head</h1><p>{text}</p><div class=comments><p>{other * 9}</p></div></div><p>{other}</p>"
    assert main_text(wrapped, None) == f"Head\n\n{text}\n\n{other.strip()}"
