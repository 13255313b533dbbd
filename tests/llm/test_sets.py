"""The joins on similar sets, the benchmark search and the shards against plain readings of small texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from statweave.llm import decontaminate, line_dedup, set_join, sharding
from statweave.llm.components import connected_components
from statweave.llm.shingles import shingle_sets, word_hashes
from statweave.llm.storage import BATCH_ROWS, small_batches

ROWS = "doc_id long, text string, component_id string, ids string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for n in [*range(1, 16), 40, 90]:
        base = rng.choices(words, k=n)
        for edits in (0, 0, 1, 1, 2, 5):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(n)] = rng.choice(words)
            texts.append(" ".join(text) if edits else " ".join(text).upper() + "\n")
    return [*texts, None, "", " \t\n", "x " * 3000]


def shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], None, None), rows[3]], ROWS)


@pytest.mark.parametrize("group_shingles", [set_join.GROUP_SHINGLES, 60])
def test_classes_equal_brute_force(docs, texts, group_shingles):
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = set_join.link_documents(docs, group_shingles=group_shingles).collect()
    assert len(got) == len(texts) + 2
    assert {tuple(r) for r in got} == {(i, len(s), root[i]) for i, s in enumerate(sets)} | {(None, len(sets[0]), None)}


def test_unrelated_texts_that_share_a_passage_are_not_compared(spark):
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(8))
    one, two, three = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(3))
    texts = [f"{one} {passage}", f"{two} {passage}", f"{two} {passage} more", f"{passage} {three}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    sets = docs.mapInArrow(set_join._describe(5), "id long, n long, content binary, small array<long>, sketch array<long>")
    members = sets.select(F.col("id").alias("node"), F.col("n").cast("int").alias("n"), F.lit(0).cast("long").alias("hub"))
    assert {(r.node, r.hub) for r in set_join._without_strangers(members, sets, 80).collect()} == {(1, 1), (2, 1)}


def test_long_unrelated_texts_that_share_a_passage_are_not_compared(spark):
    rng = random.Random(8)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(3000))
    long = text()
    docs = spark.createDataFrame(list(enumerate([text(), long, text(), long + " and a few more words", text()])), "id long, text string")
    sets = docs.mapInArrow(set_join._describe(5), "id long, n long, content binary, small array<long>, sketch array<long>")
    members = sets.select(F.col("id").alias("node"), F.col("n").cast("int").alias("n"), F.lit(0).cast("long").alias("hub"))
    assert {(r.node, r.hub) for r in set_join._without_strangers(members, sets, 80).collect()} == {(1, 1), (3, 1)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(None, 3), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_words_split_at_the_six_spaces_only():
    texts = pa.array(["A b\x0bc\x1cd e", None, "", " é\n"])
    a, none, empty, e = word_hashes(texts)
    assert (len(a), len(none), len(empty), len(e)) == (3, 0, 0, 1)
    assert a[0] == next(word_hashes(pa.array(["a"])))[0]
    assert [len(s) for s in shingle_sets(pa.array(["a b", "a a a a a a a"]))] == [1, 1]


@pytest.mark.parametrize(("list_length", "near"), [(line_dedup.LIST_LENGTH, line_dedup.NEAR), (1, 2), (0, 1)])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, list_length, near):
    monkeypatch.setattr(line_dedup, "LIST_LENGTH", list_length)
    monkeypatch.setattr(line_dedup, "NEAR", near)
    rng = random.Random(5)
    base = [[f"v{rng.randrange(500)}" for _ in range(n)] for n in (1, 3, 4, 5, 9, 12, 30, 60, 75, 90, 130)]
    docs = []
    for i in range(40):
        lines = []
        for words in base:
            words = list(words)
            for _ in range(rng.choice((0, 0, 1, 1, 1, len(words) // 12, len(words) // 8))):
                words[rng.randrange(len(words))] = "changed" + str(rng.randrange(99))
            words = words[: len(words) - rng.choice((0, 0, len(words) // 8))]
            lines.append(" ".join(words))
        docs.append((i, "\n".join(lines), "clash"))
    earlier, want = [], set()
    for i, text, _ in docs:
        for k, line in enumerate(text.split("\n")):
            tokens = set(line.split())
            if tokens and any(100 * len(tokens & t) >= 80 * len(tokens | t) for t in earlier):
                want.add((i, k))
            earlier += [tokens] * bool(tokens)
    df = spark.createDataFrame([*docs, (None, docs[0][1], ""), (99, None, ""), (98, "", "")], "doc_id long, text string, line string")
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(df).collect()} == want
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(df).collect()}
    assert kept[0] == docs[0][1] and kept[98] == "" and kept[99] is None
    assert all(kept[i].split("\n") == [x for k, x in enumerate(t.split("\n")) if (i, k) not in want] for i, t, _ in docs if i in kept)


def listed_places(line: str, rarity: np.ndarray) -> set[tuple[int, int]]:
    lines = next(line_dedup._lines(pa.array([line])))
    return {(largest, key) for largest, keys, _ in line_dedup._places(lines, rarity) for key in keys.tolist()}


def test_similar_lines_of_all_sizes_meet_in_few_lists():
    rng = random.Random(5)
    rarity = np.array([rng.randrange(60) for _ in range(line_dedup.COUNTERS)], dtype=np.uint8)
    for n in [*range(4, 60), 86, 87, 108, 174, 175, 400]:
        for _ in range(6):
            words = rng.sample(range(10**6), 2 * n)
            gone = rng.randint(0, n // 5)
            new = max(k for k in range(n) if 100 * (n - gone) >= 80 * (n + k))  # as different as similar lines can be
            one, other = (listed_places(" ".join(f"w{w}" for w in line), rarity) for line in (words[:n], words[gone : n + new]))
            assert one & other
            assert len(one) <= max(10, n // 2) + 5


def test_short_copies_and_lines_with_a_changed_word_are_repeats(spark):
    line = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Short heading\n{line}"), (2, f"short heading\n\n{line.replace('five', 'other')}")], "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 0, 1, 0), (2, 2, 1, 1)}


def test_benchmark_passages_are_found_with_an_edit_and_clean_texts_are_not(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(f"t{rng.randrange(10**6)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 15, 40, 80])] + [(9, None), (10, "")]
    edited = items[3][1].split()
    edited[0] = "other"
    docs = [(0, text(200)), (1, f"{text(50)} {items[2][1].upper()} {text(9)}"), (2, items[1][1]), (3, text(5) + " " + " ".join(edited)),
            (4, f"a {items[0][1]} b"), (5, None), (6, "")]
    df, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (decontaminate.PART_BYTES, 200):
        found = decontaminate.find_passages(df, benchmark, part_bytes=part_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 2), (2, 1), (3, 3), (4, 0)}
    assert next(r.first_word for r in found if r.doc_id == 1) == 50


def test_passages_of_items_that_share_text_are_found_in_any_number_of_parts(spark):
    rng = random.Random(4)
    text = lambda n: [f"t{rng.randrange(10**6)}" for _ in range(n)]
    twice, start = text(60), text(30)
    items = [(0, twice), (1, twice), *((i, start + text(30)) for i in range(2, 8))]
    copies = [[*words[:20], "changed", *words[21:]] for words in (twice, items[2][1])]
    docs = spark.createDataFrame([(i, " ".join(text(20) + c + text(20))) for i, c in enumerate(copies)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id long, text string")
    whole, parts = ({tuple(r) for r in decontaminate.find_passages(docs, benchmark, part_bytes=n).collect()} for n in (10**6, 500))
    assert {r[:3] for r in whole} == {(0, 0, 20), (0, 1, 20), (1, 2, 20)}
    assert {(*r[:3], round(r[3], 9)) for r in whole} == {(*r[:3], round(r[3], 9)) for r in parts}


def test_an_item_without_its_last_words_is_found_as_a_whole_document(spark):
    words = [f"t{i}" for i in range(100)]
    docs = spark.createDataFrame([(0, " ".join(words[:95])), (1, " ".join(words[:70]))], "doc_id long, text string")
    found = decontaminate.find_passages(docs, spark.createDataFrame([(5, " ".join(words))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.first_word, round(r.similarity, 3)) for r in found] == [(0, 5, 0, 0.948)]


def test_shards_keep_their_limit(spark):
    sizes = np.random.default_rng(1).integers(0, 100, 500).tolist()
    rows = [(i if i % 3 else 0, s, "clash") for i, s in enumerate(sizes)] + [(1, None, ""), (None, 5000, "")]
    got = sharding.assign_shards(spark.createDataFrame(rows, "k long, size long, shard string"), "k", "size", 1000).collect()
    assert Counter((r.k, r.size) for r in got) == Counter(r[:2] for r in rows)
    total, largest = defaultdict(int), defaultdict(int)
    for r in got:
        total[r.shard] += r["size"] or 0
        largest[r.shard] = max(largest[r.shard], r["size"] or 0)
    assert all(total[s] <= 1000 or total[s] == largest[s] for s in total)
    shared = [s for s in total if len(s) < 128]  # a row over the limit has all of its bits as its shard
    assert not any(a != b and b.startswith(a) for a in shared for b in shared)


def test_shards_hold_whole_rows(spark):
    rows = [(i, "text " * (i % 40), None if i % 3 else "en") for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for limit in (2000, 10**6):
        got = sharding.stored_in_shards(df, "doc_id", limit).withColumn("file", F.input_file_name()).collect()
        assert sorted(r[:3] for r in got) == rows
        assert len({r.file for r in got}) == len({r.shard for r in got}) and ({r.shard for r in got} == {""}) == (limit > 2000)
        held = Counter()
        for r in got:
            held[r.shard] += sum(len(str(v)) for v in r[:3] if v is not None)
            assert not r.shard or f"shard={r.shard}/" in r.file
        assert max(held.values()) <= limit


def test_texts_reach_python_in_small_batches(spark):
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]) for b in batches)
    before = spark.conf.get(BATCH_ROWS)
    with small_batches(spark, 100):
        assert [r.n for r in spark.range(0, 250, 1, 1).mapInArrow(sizes, "n long").collect()] == [100, 100, 50]
    assert spark.conf.get(BATCH_ROWS) == before
