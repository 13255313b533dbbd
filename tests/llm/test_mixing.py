"""Mixes of small made-up sources: totals, limits, repeated runs and odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from statweave.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def shared(sizes: dict, weights: dict) -> dict:
    """Targets by moving what is over 3 times a source's size to the others, again and again."""
    share, over = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while over > 1e-6:
        free = [s for s in sizes if share[s] < 3 * sizes[s]]
        total = sum(weights[s] for s in free)
        for s in free:
            share[s] += over * weights[s] / total
        over = sum(max(0.0, share[s] - 3 * sizes[s]) for s in free)
        share = {s: min(share[s], 3.0 * sizes[s]) for s in sizes}
    return share


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    found = [(i, "\tw" * int(rng.paretovariate(0.8) % 900), f"s{min(i % 9, 4)}", "clash") for i in range(1500)]
    found += [(9000 + i, "one  two\n", "tiny", None) for i in range(3)] + [(None, "a b c", None, None), (7, None, None, ""), (8, "", "empty", "")]
    return found + [found[5], found[5], found[0]]


@pytest.mark.parametrize("part_docs", [mixing.PART_DOCS, 40])
def test_totals_are_met_and_no_document_is_used_too_often(spark, rows, part_docs):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix(docs, mixing.weights_in_turn(docs), part_docs=part_docs).collect()
    size = lambda text: len((text or "").split())
    assert sorted((str(r.doc_id), str(r.source), r["size"]) for r in got) == sorted((str(i), str(s), size(t)) for i, t, s, _ in rows)
    sizes, taken, due, copies = defaultdict(int), defaultdict(int), defaultdict(float), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"] + r.part
        due[r.source] += r.target / r.source_size if r.source_size else 0
        copies[r.source] += r.copies
        assert r.copies * r["size"] + r.part <= 3 * r["size"] and (r.part == 0 or r.part < r["size"])
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    want = shared(sizes, weights)
    assert {r.source: pytest.approx(r.target) for r in got} == want
    assert all(abs(taken[s] - want[s]) <= 1 and abs(copies[s] - due[s]) <= 2 for s in sizes)
    again = mixing.mix(docs.repartition(7), mixing.weights_in_turn(docs), part_docs=part_docs).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_probabilities_keep_their_expected_value():
    size, chance = np.array([5, 9, 9, 40, 1, 0, 300]), np.array([0.3, 0.5, 0.5, 0.9, 0.2, 0.4, 0.7])
    runs = np.array([mixing.settle(chance, size, seed) for seed in range(4000)])
    assert np.abs(runs.mean(axis=0) - chance).max() < 0.04
    assert np.abs(runs @ size - chance @ size).max() < 1e-4 and np.abs(runs.sum(axis=1) - chance.sum()).max() < 1e-6
    assert (((runs > 1e-9) & (runs < 1 - 1e-9)).sum(axis=1) <= 2).all()


def test_the_mix_has_the_words_that_were_planned(spark, rows):
    docs = spark.createDataFrame(rows[:400], SCHEMA)
    taken = mixing.mix(docs, mixing.weights_in_turn(docs))
    words = sum(r.copies * r["size"] + r.part for r in taken.collect())
    mixed = mixing.mixed_documents(docs, taken)
    assert mixed.columns == docs.columns and sum(len((r.text or "").split()) for r in mixed.collect()) == words


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(docs, mixing.weights_in_turn(docs)).count() == 0
