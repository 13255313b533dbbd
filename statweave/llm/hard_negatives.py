"""Hard negatives: vectors of another class that are nearly as close to an anchor as its own class is.

Anchors are compared with all vectors, a block of anchors at a time. A task never
passes on more than the few rows of its own that can be in the result: first the
closest of the anchor's class, and once these positives are known, the closest
that may follow each of them. What is left is put in order by a secondary sort: a
row's key holds the anchor, the descending score and the id, rows are dealt by
anchor and sorted within partitions, and one pass over the sorted rows opens a window
at each positive and emits the negatives that come after it. No anchor's rows
are ever held in memory together.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statweave.llm.storage import saved

#: Components are scored in steps of 1 / SCALE.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative's score is between these per cent of the positive's.
LOW, HIGH = 80, 100
#: Numbers in one block of anchors, which is broadcast.
BLOCK_NUMBERS = 4_000_000
#: Scores that a task holds at a time.
SCORES = 2_000_000

_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_EXACT = 1 << 53


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, label, vector) without nulls and whose components are all finite, as whole numbers of steps."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(SCALE * x)))


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` numbers for each vector; missing components are 0, and those beyond the width fall away."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    full = np.zeros((len(lengths), width), dtype=np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = column < width
    full[row[inside], column[inside]] = values[inside]
    return full


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is used where its whole numbers are exact."""
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * rows.shape[1]
    if most < _EXACT:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return anchors @ rows.T


def _closest(scores: np.ndarray, allowed: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each anchor (a row of ``scores``) its ``n`` highest allowed scores, the first ones of equal: (anchor, column) pairs."""
    allowed = allowed.copy()
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    which = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        best = masked.argmax(axis=1)
        met = allowed[which, best]
        yield which[met], best[met]
        masked[which, best] = np.iinfo(np.int64).min
        allowed[which, best] = False


def _blocks(batches: Iterator[pa.RecordBatch], anchors: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows in order of their ids with their scores: (ids, labels, scores by anchor and row)."""
    step = max(1, SCORES // len(anchors["id"]))
    for batch in batches:
        order = np.argsort(batch["vec_id"].to_numpy(), kind="stable")
        for i in range(0, len(order), step):
            some = batch.take(pa.array(order[i : i + step]))
            yield some["vec_id"].to_numpy(), some["label"].to_numpy(), _scores(_matrix(some["vector"], anchors["vector"].shape[1]), anchors["vector"])


def _rows(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=names)


def _near_positives(anchors: Broadcast, n: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = anchors.value
        for ids, labels, scores in _blocks(batches, a):
            same = (labels == a["label"][:, None]) & (ids != a["id"][:, None])
            yield _rows([(a["id"][i], ids[j], scores[i, j]) for i, j in _closest(scores, same, n)], ["anchor_id", "vec_id", "score"])

    return find


def _near_negatives(anchors: Broadcast, n: int, low: int, high: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = anchors.value
        for ids, labels, scores in _blocks(batches, a):
            other, taken = labels != a["label"][:, None], np.zeros(scores.shape, dtype=bool)
            for positive, known in zip(a["scores"].T[:, :, None], a["known"].T[:, :, None], strict=True):
                # 80 * p <= 100 * s <= 100 * p, for whole numbers
                inside = other & known & (scores >= -(-low * positive // 100)) & (scores <= high * positive // 100)
                for i, j in _closest(scores, inside, n):
                    taken[i, j] = True
            i, j = np.nonzero(taken)
            yield _rows([(a["id"][i], ids[j], scores[i, j])], ["anchor_id", "vec_id", "score"])

    return find


def _key(anchor_id: int, score: int, negative: bool, vec_id: int) -> bytes:
    """Sorts by anchor, descending score, positives before negatives, and id."""
    flip = 1 << 63
    return struct.pack(">QQ?Q", anchor_id + flip, flip - 1 - score, negative, vec_id + flip)


def _read_key(key: bytes) -> tuple[int, int, bool, int]:
    flip = 1 << 63
    anchor_id, score, negative, vec_id = struct.unpack(">QQ?Q", key)
    return anchor_id - flip, flip - 1 - score, negative, vec_id - flip


def _windows(keys: Iterator[tuple[bytes, None]], n: int, low: int, high: int) -> Iterator[tuple]:
    """The negatives of each positive, from keys in order. Only the windows of the current anchor are kept, a few numbers each."""
    anchor, windows = None, []
    for key, _ in keys:
        anchor_id, score, negative, vec_id = _read_key(key)
        if anchor_id != anchor:
            anchor, windows = anchor_id, []
        if not negative:
            windows.append([vec_id, score, 0])
            continue
        windows = [w for w in windows if w[2] < n and low * w[1] <= 100 * score]
        for w in windows:
            if 100 * score <= high * w[1]:
                w[2] += 1
                yield anchor_id, w[0], w[2], vec_id, w[1], score


def hard_negatives(vectors: DataFrame, anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW,
                   high: int = HIGH, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """For each anchor and each of its closest ``positives``, the closest ``negatives`` that score nearly as high.

    ``vectors`` has vec_id, label and vector; other columns are ignored. ``anchor`` is
    a condition on vec_id that picks the anchors. A row's score is its inner product
    with the anchor, in whole steps. Higher scores come first, and of equal ones the smaller
    vec_id. Negatives have another label and between ``low`` and ``high`` (100 at most) per cent of the
    positive's score. The result has anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; a positive without negatives has no row.

    Rows with a null or a component that isn't finite take no part. Repeated rows each
    count, but never as partners of their own id; of several anchors with one id, the smallest
    label and vector count. A shorter vector counts as having zeros at its end. Scores must fit into 64 bits.
    """
    spark = vectors.sparkSession
    vectors = saved(usable(vectors), "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = vectors.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    n_blocks = max(1, -(-chosen.count() * width // block_numbers))
    chosen = saved(chosen.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))), "anchors")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = None
    for block in range(n_blocks):
        table = chosen.where(F.col("block") == block).orderBy("vec_id").toArrow()
        if table.num_rows == 0:
            continue
        anchors = {"id": table["vec_id"].to_numpy(), "label": table["label"].to_numpy(), "vector": _matrix(table["vector"], width)}
        near = vectors.mapInArrow(_near_positives(spark.sparkContext.broadcast(anchors), positives), "anchor_id long, vec_id long, score long")
        order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
        near = saved(near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives), "positives")

        rows = near.select("anchor_id", "nth", "score").toArrow()  # a few for each anchor of the block
        at, nth = np.searchsorted(anchors["id"], rows["anchor_id"].to_numpy()), rows["nth"].to_numpy() - 1
        anchors["scores"], anchors["known"] = np.zeros((table.num_rows, positives), dtype=np.int64), np.zeros((table.num_rows, positives), dtype=bool)
        anchors["scores"][at, nth], anchors["known"][at, nth] = rows["score"].to_numpy(), True
        far = vectors.mapInArrow(_near_negatives(spark.sparkContext.broadcast(anchors), negatives, low, high), "anchor_id long, vec_id long, score long")

        pairs = near.select("anchor_id", "score", F.lit(False).alias("negative"), "vec_id").union(far.select("anchor_id", "score", F.lit(True), "vec_id"))
        keys = pairs.rdd.map(lambda r: (_key(*r), None))
        sorted_keys = keys.repartitionAndSortWithinPartitions(tasks, lambda key: int.from_bytes(key[:8]) * 0x9E3779B97F4A7C15 >> 32)
        part = saved(spark.createDataFrame(sorted_keys.mapPartitions(lambda it: _windows(it, negatives, low, high)), _FOUND), "hard-negatives")
        found = part if found is None else found.union(part)
    return spark.createDataFrame([], _FOUND) if found is None else found
