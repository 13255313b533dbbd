"""Hard negatives against a plain search over small made-up vectors."""

from __future__ import annotations

import math
import random

import pytest

from statweave.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, score string"


def plain_negatives(rows, picked):
    steps = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    anchors = {}
    for i, label, v in sorted(steps):
        if picked(i):
            anchors.setdefault(i, (label, v))
    found = []
    for a, (label, v) in anchors.items():
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in steps)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            found += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize(("block_numbers", "scores"), [(hard_negatives.BLOCK_NUMBERS, hard_negatives.SCORES), (60, 200)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, block_numbers, scores):
    monkeypatch.setattr(hard_negatives, "SCORES", scores)
    rng = random.Random(8)
    vector = lambda: [rng.choice((0.0, 0.25, 0.5, -0.5, rng.randrange(999) / 1024)) for _ in range(6)]
    rows = [(i - 20, rng.randrange(3), vector(), "clash") for i in range(400)]
    odd = [None, [], [1.0], [None] * 6, [math.nan] * 6, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0], [1.0] * 7]
    rows += [(500 + i, 1, v, None) for i, v in enumerate(odd)]
    rows += [(None, 1, [1.0] * 6, None), (700, None, [1.0] * 6, None), rows[0], rows[40], rows[41]]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", block_numbers=block_numbers)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 20 == 0)


def test_large_components_are_scored_exactly(spark):
    rows = [(0, 1, [float(2**20), 1.0]), (1, 1, [float(2**20), 3.0]), (2, 2, [float(2**20), 2.0]), (3, 2, [float(2**20), 4.0])]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, vector array<double>"), "vec_id = 0").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 2**56 + 3 * 2**16, 2**56 + 2 * 2**16)]


def test_no_vectors_give_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 20 = 0").count() == 0
