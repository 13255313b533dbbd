"""Benchmark passages inside training documents.

Every window of a document that has the length of a benchmark item is a
candidate copy of it, and so is a whole document that is shorter. Windows and items get 64-bit SimHash fingerprints of
their weighted word shingles. The fingerprints are indexed by eight blocks of
eight bits: two fingerprints within ``RADIUS`` bits of each other agree in one
block up to two bits, so looking up each block and its neighbours finds
all of them. What is found is then compared exactly, shingle by shingle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.llm.shingles import WIDTH, shingle_sequence, shingle_sets, word_hashes
from statweave.llm.storage import read_table, saved

SIMILARITY = 0.8
#: 23 differing bits over eight blocks leave one block with at most two.
RADIUS = 23
#: Benchmark text broadcast at a time. A larger benchmark is searched for in parts, with a pass over the documents each.
PART_BYTES = 16_000_000


@dataclass
class Items:
    """The fingerprint index of benchmark items that have the same number of words."""

    width: int
    span: int  # shingles in a window
    where: list[int]  # positions in the benchmark part
    shingles: list[Counter]
    prints: np.ndarray
    lightest: float  # weight of the item that weighs least
    near: np.ndarray  # (8, 256, items): whether an item's block is that value, up to two bits


@dataclass
class Index:
    by_length: dict[int, Items]
    lengths_of: dict[int, dict[int, set[int]]]  # width -> shingle -> lengths of the items that have it
    known: dict[int, np.ndarray]  # width -> sorted shingles of all items
    weight: dict[int, float]


def fingerprints(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """SimHash of each window of ``span`` shingles that begins at ``starts``."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    signed = np.where(bits, weights[:, None], -weights[:, None])
    sums = np.vstack([np.zeros((1, 64)), np.cumsum(signed, axis=0)])
    # Rounding lets equal windows have equal fingerprints wherever they stand.
    positive = np.round(sums[starts + span] - sums[starts], 6) > 0
    return np.packbits(positive, axis=1).view(np.uint64).ravel()


def build_index(texts: list[str], width: int = WIDTH, shared: dict[int, int] | None = None) -> Index:
    """Index benchmark texts. A shingle that several items have weighs less: one over their number.

    ``shared`` has these numbers if ``texts`` are only a part of the benchmark; shingles that it lacks have one item.
    """
    words = list(word_hashes(pc.utf8_lower(pa.array(texts, pa.string()))))
    sequences = [shingle_sequence(w, width) for w in words]
    have = Counter(s for seq in sequences for s in set(seq.tolist()))
    weight = {s: 1 / (n if shared is None else shared.get(s, 1)) for s, n in have.items()}
    groups = defaultdict(list)
    for i, w in enumerate(words):
        if len(w):
            groups[len(w)].append(i)
    by_length, lengths_of = {}, defaultdict(lambda: defaultdict(set))
    for length, where in groups.items():
        w = min(width, length)
        span = length - w + 1
        prints = np.concatenate([
            fingerprints(sequences[i], np.array([weight[s] for s in sequences[i].tolist()]), np.zeros(1, np.int64), span)
            for i in where])
        blocks = prints.view(np.uint8).reshape(-1, 8)
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(values[None, :, None] ^ blocks.T[:, None, :]) <= 2
        lightest = min(sum(weight[s] for s in sequences[i].tolist()) for i in where)
        by_length[length] = Items(w, span, where, [Counter(sequences[i].tolist()) for i in where], prints, lightest, near)
        for i in where:
            for s in sequences[i].tolist():
                lengths_of[w][s].add(length)
    known = {w: np.sort(np.array(list(d), dtype=np.uint64)) for w, d in lengths_of.items()}
    return Index(by_length, {w: dict(d) for w, d in lengths_of.items()}, known, weight)


def find_items(words: np.ndarray, index: Index, similarity: float = SIMILARITY) -> dict[int, tuple[int, float]]:
    """Items found in a text given by its word hashes: position of the item -> first word and similarity of its best window."""
    best: dict[int, tuple[int, float]] = {}
    for width, known in index.known.items():
        if len(words) < width:
            continue
        shingles = shingle_sequence(words, width)
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        hits = np.flatnonzero(known[at] == shingles)
        # A window without any shingle of its item can't be similar to it: only windows around a known one are candidates.
        around = defaultdict(list)
        for p in hits.tolist():
            for length in index.lengths_of[width][int(shingles[p])]:
                around[length].append(p)
        if not around:
            continue
        # A shingle of no item weighs as much as the nearest one of an item, like the one that it may replace.
        middles = (hits[1:] + hits[:-1] + 1) // 2
        of_hits = np.array([index.weight[s] for s in shingles[hits].tolist()])
        weights = of_hits[np.searchsorted(middles, np.arange(len(shingles)), side="right")]
        for length, positions in around.items():
            items = index.by_length[length]
            span = min(items.span, len(shingles))  # a text shorter than the item is one window
            starts = np.unique(np.add.outer(np.array(positions), -np.arange(span)))
            starts = starts[(starts >= 0) & (starts + span <= len(shingles))]
            # Shingles of items must make up enough of a window's weight.
            own = np.zeros(len(shingles) + 1)
            own[np.array(positions) + 1] = weights[positions]
            own = np.cumsum(own)
            starts = starts[own[starts + span] - own[starts] >= similarity * items.lightest - 1e-6]
            for lot in np.array_split(starts, max(1, len(starts) // 2000)):
                _match(lot, span, shingles, weights, items, similarity, index.weight, best)
    return best


def _match(starts: np.ndarray, span: int, shingles: np.ndarray, weights: np.ndarray, items: Items, similarity: float,
           weight: dict[int, float], best: dict[int, tuple[int, float]]) -> None:
    if not len(starts):
        return
    low, high = int(starts[0]), int(starts[-1]) + span
    prints = fingerprints(shingles[low:high], weights[low:high], starts - low, span)
    blocks = prints.view(np.uint8).reshape(-1, 8)
    found = np.zeros((len(starts), len(items.where)), dtype=bool)
    for b in range(8):
        found |= items.near[b, blocks[:, b]]
    window, item = np.nonzero(found)
    close = np.bitwise_count(prints[window] ^ items.prints[item]) <= RADIUS
    for w, i in zip(window[close].tolist(), item[close].tolist(), strict=True):
        start = int(starts[w])
        have, want = Counter(shingles[start : start + span].tolist()), items.shingles[i]
        shared = sum(weight[s] * min(n, have[s]) for s, n in want.items() if s in have)
        missing = sum(weight[s] * n for s, n in want.items()) - shared
        n_shared = sum(min(n, have[s]) for s, n in want.items() if s in have)
        # The window's other shingles weigh as much as the item's that they replace.
        other = (have.total() - n_shared) / max(1, want.total() - n_shared) * missing
        score = shared / (shared + missing + other)
        if score >= similarity - 1e-9 and score > best.get(items.where[i], (0, 0.0))[1]:
            best[items.where[i]] = (start, score)


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                  text: str = "text", similarity: float = SIMILARITY, part_bytes: int = PART_BYTES) -> DataFrame:
    """Benchmark items in documents: a row per document and item, with the best window's ``first_word`` and ``similarity``.

    The similarity is the weighted Jaccard similarity of the shingles of the
    window and the item, repeats counted and upper case read as lower case. Fingerprints can miss a window whose
    similarity is close to the limit. In a trial on made-up texts none of 771 windows between 0.80 and 0.84 was missed. Items or documents without words match
    nothing. Ids are handed through as they are, nulls and repeats included; an
    item text that occurs twice is found twice. Other columns are ignored.
    """
    ids = [docs.select(F.col(doc_id).alias("doc_id")).schema[0], benchmark.select(F.col(item_id).alias("item_id")).schema[0]]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ids) + ", first_word long, similarity double"
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found, shared = None, _shared_shingles(items, parts) if parts > 1 else None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        numbers = None
        if shared is not None:
            table = shared.where(F.array_contains("parts", part)).select("shingle", "n").toArrow()
            numbers = dict(zip(table["shingle"].to_numpy().view(np.uint64).tolist(), table["n"].to_pylist(), strict=True))
        passages = docs.mapInArrow(_search([r["item_id"] for r in rows], [r["text"] for r in rows], similarity, numbers), schema)
        found = passages if found is None else found.union(passages)
    return found


def _shared_shingles(items: DataFrame, parts: int) -> DataFrame:
    """Shingles that several benchmark items have: shingle, the number of items, and the parts that these are in."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, s in zip(batch.column("part").to_pylist(), shingle_sets(pc.utf8_lower(batch.column("text"))), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64)), pa.array([part] * len(s), pa.int64())], ["shingle", "part"])

    rows = items.select("text", F.pmod(F.xxhash64("text"), F.lit(parts)).cast("long").alias("part")).mapInArrow(shingles, "shingle long, part long")
    return saved(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.collect_set("part").alias("parts")).where("n > 1"), "shared-shingles")


def _search(item_ids: list, texts: list[str], similarity: float, shared: dict[int, int] | None):
    """``texts`` travel with the tasks: they are at most one part of the benchmark."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = build_index(texts, shared=shared)
        for batch in batches:
            rows = [(i, item, start, score) for i, words in enumerate(word_hashes(pc.utf8_lower(batch.column("text"))))
                    for item, (start, score) in sorted(find_items(words, index, similarity).items())]
            if rows:
                where, item, start, score = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(where)), pa.array([item_ids[i] for i in item]),
                     pa.array(start, pa.int64()), pa.array(score, pa.float64())],
                    ["doc_id", "item_id", "first_word", "similarity"])
    return search


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in ``documents``: doc_id, item_id, first_word, similarity."""
    return find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all of their columns; rows without an id stay."""
    found = find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
