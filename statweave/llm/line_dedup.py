"""Repeated and nearly repeated lines across documents, by an exact set-similarity join.

A line's tokens are its distinct words, in lower case. Lines with equal tokens count as
one, whatever their length. The tokens of a line are dealt into cells by their hashes. There are
more cells than similar lines can differ in, so two similar lines agree in some of them.
Lines meet in lists by the contents of their cells. Several tokens together are
rare even where each is frequent, so lists stay short as the corpus grows. The
cells with the most frequent contents are left out, as many as can be without losing a
match. Very short lines meet by what is left of them without one token.

Places in lists travel as packed arrays, with a small sketch of each line's tokens that
rules out most pairs for certain. The Jaccard similarity of the others is
computed from all of their tokens. These are 32-bit hashes: two lines of 60 words have a
collision between them about once in a million pairs. A line that matches an earlier one, by
document id and then line number, is a repeat.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statweave.llm.set_join import COUNTERS, count_parts, total_counts
from statweave.llm.shingles import hash_words, mix, text_bytes
from statweave.llm.storage import read_table, saved

PERCENT = 80
#: Smaller sets are similar to equal ones only.
LEAST_SIZE = 4
#: Lines of up to this many tokens are similar if they are equal without one token of each, at most.
SHORT = 9
#: Longer lines are compared within ranges of sizes; each range ends at this many times its beginning.
RANGE = 2
#: Cells beyond those that similar lines may differ in: the more there are, the fewer frequent ones are listed, but the fewer tokens each has.
SPARE_CELLS = 2
#: In lists of up to this many lines all pairs are compared at once.
LIST_LENGTH = 64
#: In longer lists a line meets this many of the first lines at once, and the others only if it matches none of these.
NEAR = 1
#: A sketch has 64 bits for each so many tokens, and this many times 64 at most. Longer lines are told apart by their tokens alone.
SKETCHED, SKETCH_MOST = 100, 4
#: Lines handled at once, and the bits that number them beside a token's hash.
LINES, LINE_BITS = 4096, 12
#: Bytes of text handled at once, and places in lists that are packed together: together they bound a task's memory.
TEXT_BYTES, PACKED = 1 << 19, 1 << 17
#: Lines whose lists are put together by one task, about, and the least number of parts that each range of sizes is dealt in.
TASK_LINES, LEAST_TASKS = 1 << 16, 16
#: Bits that tell which lines' tokens are needed.
WANTED_BITS = 1 << 24

_LOW = np.uint64(0xFFFFFFFF)


class Lines:
    """Lines with words: the document's position in its batch, line number (from 0), and distinct tokens, ``tokens[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, doc: np.ndarray, line: np.ndarray, tokens: np.ndarray, bounds: np.ndarray):
        self.doc, self.line, self.tokens, self.bounds = doc, line, tokens, bounds
        self.n = np.diff(bounds)
        self.content = mix(np.add.reduceat(mix(tokens), bounds[:-1])).view(np.int64)

    def pick(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of some lines, one line after the other, and for each token the position of its line in ``rows``."""
        n = self.n[rows]
        at = np.repeat(self.bounds[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return self.tokens[at], np.repeat(np.arange(len(rows)), n)


def _lines(texts: pa.Array) -> Iterator[Lines]:
    before = 0
    for data, offsets in text_bytes(texts, TEXT_BYTES):
        breaks = np.flatnonzero(data == 10)
        starts = np.sort(np.concatenate([offsets, breaks + 1]))
        if len(data):
            hashes, bounds = hash_words(data, starts)
            full = np.flatnonzero(bounds[1:] > bounds[:-1])
            doc = np.searchsorted(offsets, starts[full], side="right") - 1
            line = np.searchsorted(breaks, starts[full]) - np.searchsorted(breaks, offsets[doc])
            for i in range(0, len(full), LINES):
                part = full[i : i + LINES]
                n = bounds[part + 1] - bounds[part]
                numbered = hashes[bounds[part[0]] : bounds[part[-1] + 1]] >> np.uint64(LINE_BITS)
                numbered |= np.repeat(np.arange(len(part), dtype=np.uint64) << np.uint64(64 - LINE_BITS), n)
                numbered.sort()
                numbered = numbered[np.r_[True, numbered[1:] != numbered[:-1]]]
                own = np.searchsorted(numbered, np.arange(len(part), dtype=np.uint64) << np.uint64(64 - LINE_BITS))
                tokens = numbered & np.uint64((1 << 64 - LINE_BITS) - 1)
                yield Lines(before + doc[i : i + LINES], line[i : i + LINES], tokens, np.append(own, len(tokens)))
        before += len(offsets) - 1


def _short_keys(lines: Lines, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of whole lines and of lines without one of their tokens, and the line of each."""
    tokens, row = lines.pick(rows)
    tokens = mix(tokens)
    whole = np.add.reduceat(tokens, np.flatnonzero(np.r_[True, row[1:] != row[:-1]]))
    return mix(np.concatenate([whole, whole[row] - tokens])), np.concatenate([rows, rows[row]])


def _cell_keys(lines: Lines, rows: np.ndarray, largest: int, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lines' cells, and the line of each, for pairs of which the larger line has up to ``largest`` tokens.

    A line is listed under its rarest cells only: one more than it can differ in from a similar line. The
    rarest cell that two similar lines have in common is then among them, for either line.
    """
    differ = lambda n: (n + np.minimum(100 * n // PERCENT, largest)) * (100 - PERCENT) // (100 + PERCENT)
    cells = int(differ(largest)) + 1 + SPARE_CELLS
    tokens, row = lines.pick(rows)
    mixed = mix(tokens + np.uint64(largest))
    cell = row * cells + (mixed % np.uint64(cells)).astype(np.int64)
    total = lambda values: np.bincount(cell, values, minlength=len(rows) * cells).astype(np.uint64)
    mixed = mix(mixed)
    content = total(mixed & _LOW) + (total(mixed >> np.uint64(32)) << np.uint64(32))
    content = mix(content + np.tile(np.arange(cells, dtype=np.uint64), len(rows)))
    rare = np.minimum(total(rarity[(tokens & np.uint64(COUNTERS - 1)).astype(np.int64)]), np.uint64((1 << 16) - 1))
    keys = np.sort((rare << np.uint64(48) | content >> np.uint64(16)).reshape(len(rows), cells), axis=1)
    listed = differ(lines.n[rows]) + 1
    return mix(keys[np.arange(cells) >= cells - listed[:, None]]), np.repeat(rows, listed)


def _sketches(lines: Lines, rows: np.ndarray, words: int) -> np.ndarray:
    """Bits that each tell whether an odd number of a line's tokens falls on them. Lines differ in at least as many tokens as their sketches in bits."""
    tokens, row = lines.pick(rows)
    bits = 64 * words
    odd = np.bincount(row * bits + (mix(tokens) % np.uint64(bits)).astype(np.int64), minlength=len(rows) * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(len(rows), words)


def _sketch_words(largest: int) -> int:
    return min(SKETCH_MOST, -(-largest // SKETCHED))


def _places(lines: Lines, rarity: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Places in lists for each range of sizes: its largest size, the lists' keys, and the lines with their sizes and sketches. Equal lines are listed once."""
    once = np.zeros(len(lines.n), dtype=bool)
    once[np.unique(lines.content, return_index=True)[1]] = True
    least, largest = LEAST_SIZE, SHORT
    while least <= lines.n.max():
        rows = np.flatnonzero(once & (lines.n >= least) & (lines.n <= largest))
        if len(rows):
            keys, at = _short_keys(lines, rows) if largest == SHORT else _cell_keys(lines, rows, largest, rarity)
            words = _sketch_words(largest)
            known = np.zeros(len(lines.n), dtype=_place_type(words))
            known["line"], known["n"] = lines.content, np.minimum(lines.n, (1 << 16) - 1)
            known["sketch"][rows] = _sketches(lines, rows, words)
            yield largest, keys, known[at]
        least, largest = -(-PERCENT * (largest + 1) // 100), RANGE * (largest + 1)


def _place_type(words: int) -> np.dtype:
    return np.dtype([("line", np.int64), ("n", np.uint16), ("sketch", np.uint64, (words,))])


def _packed_places(rarity, tasks: int):
    """Packs places in lists by the task that puts the lists together."""
    def packed(largest: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, places = (np.concatenate(x) for x in zip(*found, strict=True))
        task = (keys & np.uint64(tasks - 1)).astype(np.int64)
        order = np.argsort(task, kind="stable")
        ends = np.cumsum(np.bincount(task, minlength=tasks))
        keys, places = (keys[order] >> np.uint64(32)).astype(np.uint32), places[order]
        some = [(t, a, b) for t, (a, b) in enumerate(zip(np.r_[0, ends[:-1]], ends, strict=True)) if a < b]
        return pa.RecordBatch.from_arrays(
            [pa.array([largest] * len(some), pa.int64()), pa.array([t for t, _, _ in some], pa.int32()),
             pa.array([keys[a:b].tobytes() for _, a, b in some], pa.binary()),
             pa.array([places[a:b].tobytes() for _, a, b in some], pa.binary())], ["largest", "task", "keys", "places"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = defaultdict(list), 0
        for batch in batches:
            for lines in _lines(batch.column("text")):
                for largest, keys, places in _places(lines, rarity.value):
                    found[largest].append((keys, places))
                    n += len(keys)
                if n >= PACKED:
                    yield from (packed(*some) for some in found.items())
                    found, n = defaultdict(list), 0
        yield from (packed(*some) for some in found.items())
    return pack


def _meet(list_length: int):
    """Pairs of lines (a, b) from lists of up to ``list_length`` lines that may be similar, and the lines of longer lists: a, with the list's number."""
    def meet(group: pa.Table) -> pa.Table:
        largest, task = group.column("largest")[0].as_py(), group.column("task")[0].as_py()
        keys = np.frombuffer(b"".join(group.column("keys").to_pylist()), dtype=np.uint32)
        places = np.frombuffer(b"".join(group.column("places").to_pylist()), dtype=_place_type(_sketch_words(largest)))
        order = np.argsort(keys)
        keys = keys[order]
        same = keys[1:] == keys[:-1]
        shared = np.r_[same, False] | np.r_[False, same]
        keys, order = keys[shared], order[shared]
        by_line = np.lexsort((places["line"][order], keys))
        keys, places = keys[by_line], places[order[by_line]]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (places["line"][1:] != places["line"][:-1])][: len(keys)]
        keys, places = keys[new], places[new]
        lines, n, sketches = places["line"], places["n"].astype(np.int64), places["sketch"]
        heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        length = np.diff(np.r_[heads, len(keys)])
        after = np.repeat(heads + length, length) - np.arange(len(keys)) - 1  # lines that follow in the list
        long = np.repeat(length > list_length, length)

        pairs, at, d = [np.zeros((0, 2), np.int64)], np.flatnonzero(~long & (after > 0)), 1
        while len(at):
            both = n[at] + n[at + d]
            overlap = -(-PERCENT * both // (100 + PERCENT))
            differ = np.bitwise_count(sketches[at] ^ sketches[at + d]).sum(axis=1, dtype=np.int64)
            similar = at[(np.minimum(n[at], n[at + d]) >= overlap) & (differ <= both - 2 * overlap)]
            pairs.append(np.stack([lines[similar], lines[similar + d]], axis=1))
            d += 1
            at = at[after[at] >= d]
        pairs = np.concatenate(pairs)
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        pairs = pairs[np.r_[True, (pairs[1:] != pairs[:-1]).any(axis=1)][: len(pairs)]]
        numbers = mix(keys[long].astype(np.uint64) << np.uint64(32) | np.uint64(largest << 20 ^ task)).view(np.int64)
        nothing = lambda count: pa.nulls(count, pa.int64())
        return pa.table({"list": pa.chunked_array([nothing(len(pairs)), pa.array(numbers)]),
                         "a": np.concatenate([pairs[:, 0], lines[long]]),
                         "b": pa.chunked_array([pa.array(pairs[:, 1]), nothing(len(numbers))])})
    return meet


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with words (doc, line, content), and how many of them have a token, by the lowest bits of its hash (k, counts)."""
    total, doc = np.zeros(COUNTERS, dtype=np.int64), None
    for batch in batches:
        doc = batch.column("doc")
        for lines in _lines(batch.column("text")):
            np.add.at(total, (lines.tokens & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
            n = len(lines.n)
            yield pa.RecordBatch.from_arrays([doc.take(pa.array(lines.doc)), pa.array(lines.line, pa.int32()), pa.array(lines.content),
                                              pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], ["doc", "line", "content", "k", "counts"])
    for k, part in count_parts(total):
        yield pa.RecordBatch.from_arrays([pa.nulls(1, doc.type), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()),
                                          pa.array([k], pa.int32()), pa.array([part], pa.binary())], ["doc", "line", "content", "k", "counts"])


def _token_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The tokens of the lines in ``wanted`` (content), and of some others: content, tokens."""
    slot = F.pmod("content", F.lit(WANTED_BITS)) + 1
    parts = wanted.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros((WANTED_BITS >> 15, 1 << 12), dtype=np.uint8)
    for part in parts:
        bits[part["part"] - 1] = np.frombuffer(part["bits"], dtype=np.uint8)
    known = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in _lines(batch.column("text")):
                content, rows = np.unique(lines.content, return_index=True)
                at = content & (WANTED_BITS - 1)
                found = (known.value[at >> 3] >> (at & 7) & 1).astype(bool)
                if found.any():
                    each, _ = lines.pick(rows[found])
                    ends = np.r_[0, np.cumsum(lines.n[rows[found]])].astype(np.int32)
                    sets = pa.ListArray.from_arrays(pa.array(ends), pa.array((each >> np.uint64(20)).astype(np.uint32).view(np.int32)))
                    yield pa.RecordBatch.from_arrays([pa.array(content[found]), sets], ["content", "tokens"])

    return docs.select("text").mapInArrow(tokens, "content long, tokens array<int>").dropDuplicates(["content"])


def _sketch(half: int) -> Column:
    """64 bits, each telling whether an odd number of tokens falls on it; each half of the tokens has its own sketch.

    Lines differ in at least as many tokens as their sketches differ in bits.
    """
    return F.expr(f"aggregate(tokens, 0L, (s, t) -> s ^ if((t & 64) = {64 * half}, shiftleft(1L, cast(t & 63 as int)), 0L))")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines that repeat an earlier one: doc_id, line (from 0), and match_doc_id and match_line, an earlier similar line.

    Lines are similar if the Jaccard similarity of their distinct words is at least
    ``PERCENT`` / 100; equal lines are, of any length. Lines without words, and
    documents without an id or text, take no part. Rows with
    the same id and text count as one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc"), F.lower(text).alias("text")).where("doc is not null and text is not null")
    id_type = docs.schema["doc"].dataType.simpleString()
    described = saved(docs.mapInArrow(_described, f"doc {id_type}, line int, content long, k int, counts binary"), "lines")
    lines = described.where("content is not null").select("doc", "line", "content")
    first = saved(lines.groupBy("content").agg(F.min(F.struct("doc", "line")).alias("at")), "first-lines")

    n_lines = first.count()
    # Tokens that share a counter count together. That can misjudge how rare a token is, which costs time but no match.
    counts = total_counts(described.where("k is not null").select("k", "counts"))
    rarity = spark.sparkContext.broadcast(np.clip(4 * np.log2((n_lines + 1) / np.maximum(counts, 1)), 0, 255).astype(np.uint8))
    tasks = max(LEAST_TASKS, 1 << (n_lines // TASK_LINES).bit_length())
    places = docs.select("text").mapInArrow(_packed_places(rarity, tasks), "largest long, task int, keys binary, places binary")
    listed = saved(places.groupBy("largest", "task").applyInArrow(_meet(LIST_LENGTH), "list long, a long, b long"), "lists")
    wanted = listed.select(F.col("a").alias("content")).union(listed.where("b is not null").select("b")).distinct()
    sets = saved(_token_sets(docs, wanted).join(first, "content"), "token-sets")

    def similar(pairs: DataFrame) -> DataFrame:
        """The later line of each pair (a, b) of similar lines, and where the earlier one is: content, match."""
        side = lambda c: sets.select(F.col("content").alias(c), F.struct("at", "content", "tokens").alias(f"{c}_set"))
        both = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
        overlap = F.size(F.array_intersect("a_set.tokens", "b_set.tokens"))
        both = both.where(overlap * (100 + PERCENT) >= PERCENT * (F.size("a_set.tokens") + F.size("b_set.tokens")))
        later = F.when(F.col("a_set.at") > F.col("b_set.at"), F.col("a")).otherwise(F.col("b"))
        return saved(both.select(later.alias("content"), F.least("a_set.at", "b_set.at").alias("match")), "matches")

    members = listed.where("list is not null").select("list", F.col("a").alias("content")).join(
        sets.select("content", "at", F.size("tokens").alias("n"), _sketch(0).alias("low"), _sketch(1).alias("high")), "content")
    in_list = Window.partitionBy("list").orderBy("at", "content")
    line = F.struct("content", "n", "low", "high")
    near = F.array(*(F.nth_value(line, k + 1).over(in_list.rowsBetween(Window.unboundedPreceding, 0)) for k in range(NEAR)))
    members = saved(members.select("list", "content", "n", "low", "high", F.row_number().over(in_list).alias("place"), near.alias("near")), "long-lists")

    def may_match(x: str, y: str) -> str:
        """Whether sizes and sketches allow the similarity: tokens that only one line has are at most the sizes less twice the overlap."""
        least = f"ceil({PERCENT} * ({x}n + {y}n) / {100 + PERCENT})"
        return (f"least({x}n, {y}n) >= {least} and "
                f"bit_count({x}low ^ {y}low) + bit_count({x}high ^ {y}high) <= {x}n + {y}n - 2 * {least}")

    first_met = members.select(F.col("content").alias("a"), F.expr(
        f"explode(transform(filter(near, y -> y.content != content and {may_match('', 'y.')}), y -> y.content))").alias("b"))
    found = similar(listed.where("list is null").select("a", "b").union(first_met))
    still_open = members.join(found.select("content").distinct(), "content", "left_anti")
    others = still_open.alias("x").join(members.where(f"place > {NEAR}").alias("y"), "list").where(
        f"y.place < x.place and {may_match('x.', 'y.')}").selectExpr("x.content as a", "y.content as b")
    match = found.union(similar(others)).groupBy("content").agg(F.min("match").alias("match"))

    repeats = lines.distinct().join(first.join(match, "content", "left"), "content")
    repeats = repeats.withColumn("match", F.coalesce("match", "at")).where(F.struct("doc", "line") > F.col("match"))
    return repeats.select(F.col("doc").alias(doc_id), "line", F.col("match.doc").alias(f"match_{doc_id}"), F.col("match.line").alias("match_line"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with repeated lines taken out of the text.

    A document goes if no word is left of a text that had some.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("line").alias("_gone"))
    joined = docs.join(gone.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    cleaned = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left))
    return cleaned.where("_gone is null or text rlike '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'").select(docs.columns)


def document_line_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated lines of the ``documents`` table: doc_id, line, match_doc_id, match_line."""
    return repeated_lines(read_table(spark, sf_dir, "documents"))
