"""Near-duplicate documents by an exact Jaccard join over word shingles.

The join treats sets by size, because the two cheap ways to find similar sets
are cheap for opposite sizes:

- A **light** set enumerates its subsets of a few fixed sizes. Two similar sets
  share their intersection, so they meet under it, and the sizes alone then
  prove the similarity.
- A **heavy** set would have far too many subsets. It is listed under its rarest
  shingles instead, enough of them that similar sets share one. Small sketches
  rule out most of the lists' members, and the texts of the others are compared by
  scanning inverted lists of whole sets.

The boundary is the size at which enumerating starts to write more rows than
listing and comparing would. It is computed from the corpus on each run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.llm.components import connected_components
from statweave.llm.shingles import WIDTH, mix, shingle_sets
from statweave.llm.storage import read_table, saved

PERCENT = 80
#: Counters for shingle frequencies: a fixed 4 MB, whatever the corpus holds.
COUNTERS = 1 << 20
#: Largest set that may count as light: with 14 shingles a set has at most 106 subsets to enumerate.
LIGHT_MOST = 14
#: Shingles compared in one group; a larger group of candidates is split in blocks, and its blocks meet in pairs.
GROUP_SHINGLES = 1_000_000
#: Bits of a set's sketch for each of its shingles, at least. Too few of them, and sets well below the limit look similar.
SKETCH_BITS = 4
#: Groups with more members are compared without a look at their sketches, as these would have too many pairs.
SKETCHED_MEMBERS = 10_000
#: Groups are dealt in this many parts when their sketches are compared.
SKETCH_TASKS = 1024
#: Bits that tell which documents are compared at all.
WANTED_BITS = 1 << 24


def least_overlap(a: int, b: int, percent: int = PERCENT) -> int:
    """Shingles that sets of sizes ``a`` and ``b`` must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                   percent: int = PERCENT, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Two documents link when their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest id reachable over
    links, the document's own id included. Documents without words (empty or
    null text) have no shingles and link with nothing. Rows with the same id
    count as one document; rows without an id link with nothing and have no
    component. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sets = saved(docs.mapInArrow(_describe(width), "id long, n long, content binary, small array<long>, sketch array<long>"), "sets")
    known = sets.where("id is not null and n > 0")
    # Documents with equal sets are linked to the first of them, which stands for all in the join.
    first = saved(known.groupBy("content").agg(F.min("id").alias("first"), F.first("small").alias("small")), "first")
    copies = known.join(first, "content").where("id > first").select("id", "first")
    spare = copies.select("id").distinct().join(first.select(F.col("first").alias("id")), "id", "left_anti")

    counts = spark.sparkContext.broadcast(_shingle_counts(docs, width))
    small = first.where("small is not null")
    light = _light_boundary(small, counts, percent)
    links = copies.toDF("a", "b")
    links = links.union(_light_links(small.where(F.size("small") <= light), percent))
    links = links.union(_heavy_links(docs.where("id is not null"), known, spare, light, counts, width, percent, group_shingles))
    found = connected_components(links)
    return (
        sets.join(found, sets["id"] == found["node"], "left")
        .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
                F.coalesce("component", "id").alias("component_id"))
    )


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The size, a 128-bit digest and a sketch of each set, and the set itself if it may be light."""
        for batch in batches:
            n, content, small, sketch = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                n.append(len(s))
                content.append(s.sum(dtype=np.uint64).tobytes() + mix(s ^ np.uint64(1)).sum(dtype=np.uint64).tobytes())
                small.append(s.view(np.int64) if 0 < len(s) <= LIGHT_MOST else None)
                sketch.append(_sketch(s))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(content, pa.binary()),
                 pa.array(small, pa.list_(pa.int64())), pa.array(sketch, pa.list_(pa.int64()))], ["id", "n", "content", "small", "sketch"])
    return describe


def _sketch(s: np.ndarray) -> np.ndarray:
    """Bits that each tell whether an odd number of shingles falls on them. Sets differ in at least as many shingles as their sketches in bits.

    Their number is a power of two that grows with the set. Folding a sketch once (upper half XOR lower half) gives the one of half the length.
    """
    bits = max(64, 1 << (SKETCH_BITS * len(s) - 1).bit_length())
    odd = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(n: np.ndarray, sketches: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """For each set that may be similar to others of at least its size, as far as sketches tell: their positions and its own.

    ``n`` holds the sets' sizes in ascending order. Similar sets differ in size by less than
    half, so the larger one's sketch is as long or twice as long.
    """
    words = np.array([len(s) for s in sketches])
    ends = np.searchsorted(n, 100 * n // percent, side="right")
    for length in np.unique(words).tolist():
        at = np.flatnonzero((words == length) | (words == 2 * length))
        table = np.stack([s if len(s) == length else s[:length] ^ s[length:] for s in (sketches[i] for i in at)])
        for k in range(np.count_nonzero(words == length)):
            stop = np.searchsorted(at, ends[at[k]])
            both = n[at[k:stop]] + n[at[k]]
            differ = np.bitwise_count(table[k:stop] ^ table[k]).sum(axis=1, dtype=np.int64)
            similar = at[k:stop][differ <= both - 2 * -(-percent * both // (100 + percent))]
            if len(similar) > 1:
                yield similar


# Shingle frequencies -------------------------------------------------------------------------------

def _shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents have a shingle, by the lowest bits of its hash.

    Shingles that share a counter count together. That keeps the table at a
    fixed size and costs no result, as the join needs only an order that all
    documents agree on, with the very frequent shingles last.
    """
    no_slots = np.zeros(0, dtype=np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            slots = []
            for s in shingle_sets(batch.column("text"), width):
                slots.append(s & np.uint64(COUNTERS - 1))
            total += np.bincount(np.concatenate([*slots, no_slots]).astype(np.int64), minlength=COUNTERS)
        for k, part in count_parts(total):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part], pa.binary())], ["k", "counts"])

    return total_counts(docs.select("text").mapInArrow(count, "k int, counts binary"))


def count_parts(counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """A task's ``COUNTERS`` counts in numbered parts, without those that are all zero."""
    for k, part in enumerate(np.split(counts, 64)):
        if part.any():
            yield k, part.tobytes()


def total_counts(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' counts, from their parts (k, counts)."""
    chunk = COUNTERS // 64

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(chunk, dtype=np.int64)
        for part in parts:
            for counts in part["counts"]:
                total += np.frombuffer(counts, dtype=np.int64)
        yield pd.DataFrame({"k": [key[0]], "counts": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})

    rows = parts.groupBy("k").applyInPandas(add, "k int, counts binary").collect()
    total = np.zeros(COUNTERS, dtype=np.int32)
    for row in rows:
        total[row["k"] * chunk : (row["k"] + 1) * chunk] = np.frombuffer(row["counts"], dtype=np.int32)
    return total


def _rarest(s: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a set, so many that every similar set has one of them among its own; their counts."""
    often = counts[(s & np.uint64(COUNTERS - 1)).astype(np.int64)]
    order = np.lexsort((s, often))[: len(s) - -(-percent * len(s) // 100) + 1]
    return s[order], often[order]


# Light sets ----------------------------------------------------------------------------------------

def _subset_sizes(n: int, percent: int) -> range:
    return range(max(1, -(-percent * n // 100)), n + 1)


def _light_boundary(small: DataFrame, counts: Broadcast, percent: int) -> int:
    """The largest size whose sets are cheaper to enumerate than to list and compare."""
    background = float(np.median(counts.value))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cost = [(len(s), float(np.maximum(1, _rarest(np.asarray(s).view(np.uint64), counts.value, percent)[1] - background).sum()))
                    for s in batch["small"]]
            yield pd.DataFrame(cost, columns=["n", "cost"])

    rows = small.select("small").mapInPandas(listed, "n int, cost double").groupBy("n").agg(F.avg("cost").alias("cost")).collect()
    cheap = [r["n"] for r in rows if sum(math.comb(r["n"], c) for c in _subset_sizes(r["n"], percent)) <= r["cost"]]
    return max(cheap, default=0)


def _light_links(small: DataFrame, percent: int) -> DataFrame:
    """Links between light sets, each similar pair connected through the smallest set that has the shared subset."""
    def subsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for node, s in zip(batch["first"], batch["small"], strict=True):
                s = mix(np.asarray(s).view(np.uint64))
                for c in _subset_sizes(len(s), percent):
                    picks = np.array(list(combinations(range(len(s)), c)))
                    rows.append(pd.DataFrame({"key": mix(s[picks].sum(axis=1, dtype=np.uint64) + np.uint64(c)).view(np.int64),
                                              "shared": c, "n": len(s), "node": node}))
            if rows:
                yield pd.concat(rows)

    rows = small.select("first", "small").mapInPandas(subsets, "key long, shared int, n int, node long")
    rows = saved(rows, "subsets")
    hub = rows.groupBy("key", "shared").agg(F.min(F.struct("n", "node")).alias("hub"))
    similar = F.expr(f"100 * shared >= {percent} * (n + hub.n - shared)")
    return rows.join(hub, ["key", "shared"]).where(similar & (F.col("node") != F.col("hub.node"))).select("node", "hub.node")


# Heavy sets ----------------------------------------------------------------------------------------

def _heavy_links(docs: DataFrame, sets: DataFrame, spare: DataFrame, light: int, counts: Broadcast, width: int, percent: int, group_shingles: int) -> DataFrame:
    """Links that connect all similar sets of which one at least is heavy. Documents in ``spare`` are copies of others and take no part."""
    least = -(-percent * (light + 1) // 100)  # smaller sets are similar to light ones only

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = [], []
            for s in shingle_sets(batch.column("text"), width):
                keys.append(_rarest(s, counts.value, percent)[0] if len(s) >= max(1, least) else s[:0])
                n.append(len(s))
            each = np.array([len(k) for k in keys], dtype=np.int64)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)),
                 pa.array(np.repeat(ids, each), pa.int64()), pa.array(np.repeat(np.array(n, dtype=np.int32), each), pa.int32())],
                ["key", "node", "n"])

    # A list's members all join the group of its first member: rows grow with the lists, not with their pairs.
    rows = docs.mapInArrow(postings, "key long, node long, n int")
    hub = F.expr("first(node) over (partition by key order by node rows between unbounded preceding and current row)")
    met = rows.select("node", "n", hub.alias("hub")).where("node != hub").dropDuplicates(["node", "hub"])
    # Copies are taken out here, where rows are few and small: the texts then needn't move for it.
    met = saved(met.join(spare.withColumnRenamed("id", "node"), "node", "left_anti"), "met")
    members = saved(_without_strangers(met.union(_hubs_as_members(met)), sets, percent), "members")
    size = saved(members.groupBy("hub").agg(F.sum("n").alias("size")), "groups")
    total = size.agg(F.sum("size")).first()[0] or 0
    groups = max(1, math.ceil(total / group_shingles))

    # Small groups share a task by hash; a large one is dealt in blocks, and each two of its blocks meet in a task.
    blocks = F.ceil(F.col("size") / group_shingles).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.array(F.lit(0), F.lit(0)))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.array(F.least(other, own), F.greatest(other, own))))
    dealt = (
        members.join(size.select("hub", blocks.alias("blocks")), "hub")
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("hub"), F.lit(groups))).otherwise(F.col("hub")))
        .select("node", "blocks", "task", F.explode(pairs).alias("pair"))
        .select("node", F.when(F.col("blocks") == 1, -1).otherwise(F.col("pair")[0]).alias("i"), F.col("pair")[1].alias("j"), "task")
        .distinct()
    )
    dealt = saved(dealt, "dealt")  # read twice

    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        a, b = links_within(list(shingle_sets(group.column("text").combine_chunks(), width)), percent)
        return pa.table({"a": nodes[a], "b": nodes[b]})

    with_text = dealt.join(_wanted(docs, dealt).select(F.col("id").alias("node"), "text"), "node")
    return with_text.groupBy("task", "i", "j").applyInArrow(compare, "a long, b long")


def _without_strangers(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` (node, n, hub) with each group split in those that may be similar, as far as sketches tell; who is left alone goes.

    Sketches are much smaller than texts, and most groups come from a shingle that unrelated texts share.
    """
    counts = members.groupBy("hub").agg(F.count(F.lit(1)).alias("members"))
    members = members.join(counts, "hub")
    few = members.where(F.col("members") <= SKETCHED_MEMBERS).select("node", "hub")
    sketched = few.join(sets.select(F.col("id").alias("node"), F.col("n").cast("int").alias("n"), "sketch"), "node")

    def split(group: pa.Table) -> pa.Table:
        group = group.sort_by([("hub", "ascending"), ("n", "ascending")]).combine_chunks()
        nodes, n, hubs = (group.column(c).to_numpy() for c in ("node", "n", "hub"))
        lists = group.column("sketch").combine_chunks()
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        sketches = np.split(lists.flatten().to_numpy().view(np.uint64), ends[:-1])
        label, bounds = nodes.copy(), np.flatnonzero(np.r_[True, hubs[1:] != hubs[:-1], True])
        together = np.zeros(len(nodes), dtype=bool)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = label[a:b]
            for similar in _may_link(n[a:b].astype(np.int64), sketches[a:b], percent):
                together[a + similar] = True
                if (own[similar] != own[similar[0]]).any():
                    own[np.isin(own, own[similar])] = own[similar].min()
        return pa.table({"node": nodes[together], "n": n[together], "hub": label[together]})

    return members.where(F.col("members") > SKETCHED_MEMBERS).select("node", "n", "hub").union(
        sketched.groupBy(F.pmod(F.xxhash64("hub"), F.lit(SKETCH_TASKS)).alias("task")).applyInArrow(split, "node long, n int, hub long").dropDuplicates(["node", "hub"]))


def _wanted(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``docs`` without most of those that aren't among ``nodes``, so that their texts needn't move to find that out."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(WANTED_BITS))
    slots = nodes.select(slot("node").alias("slot")).distinct().toArrow()
    bits = np.zeros(WANTED_BITS, dtype=np.uint8)
    bits[slots["slot"].to_numpy()] = 1
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))

    @F.pandas_udf("boolean")
    def known(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((packed.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return docs.where(known(slot("id")))


def _hubs_as_members(met: DataFrame) -> DataFrame:
    """Each group's first member as a member of its own; its size stands for that of the smallest it met."""
    return met.groupBy("hub").agg(F.min("n").alias("n")).select(F.col("hub").alias("node"), "n", "hub")


def links_within(sets: list[np.ndarray], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked sets, so that every two similar sets of the list are connected.

    For each set the inverted lists of its shingles are scanned, which counts
    the shingles that it shares with every other. At most one link per set is
    returned.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    heads = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    lengths = np.diff(np.r_[heads, len(values)])
    shared = np.repeat(lengths > 1, lengths)
    lists_of = np.repeat(np.arange(len(heads)), lengths)[shared]
    by_owner = np.argsort(owner[shared], kind="stable")
    lists_of = lists_of[by_owner]
    bounds = np.searchsorted(owner[shared][by_owner], np.arange(len(sets) + 1))

    label = np.arange(len(sets))
    for r in range(len(sets)):
        lists = lists_of[bounds[r] : bounds[r + 1]]
        if len(lists) * 100 < percent * sizes[r] or not sizes[r]:
            continue  # too few of its shingles occur elsewhere
        n = lengths[lists]
        at = np.repeat(heads[lists] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        overlap = np.bincount(owner[at], minlength=len(sets))
        similar = overlap * (100 + percent) >= percent * (sizes + sizes[r])
        similar[r] = True
        low = label[similar].min()
        for other in np.unique(label[similar]):
            if other != low:
                label[label == other] = low
    linked = np.flatnonzero(label != np.arange(len(sets)))
    return linked, label[linked]


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without documents that reach one with a smaller id over links."""
    classes = link_documents(docs)
    others = classes.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table: doc_id, n_shingles, component_id."""
    return link_documents(read_table(spark, sf_dir, "documents"))
