"""Packing tokenized documents into training sequences of a fixed length.

Packing goes up a tree. At its leaves, independent lanes of documents are packed
best-fit: longest first, each into the fullest sequence that still has room.
Sequences that come out nearly full are done. Underfull ones are items themselves
for the next level, where several lanes meet in one and are packed again, until
one lane is left.

Two sequences only fit into one if one of them is at most half full, and best-fit
leaves at most one such sequence in a lane. So where ``FAN_IN`` lanes meet, at most as
many sequences find room in others, and the emptiest others serve them best. A lane
therefore hands on its emptiest sequences, ``FAN_IN`` for each level above it and one
more. Handing on all others as well would not save a sequence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.llm.storage import read_table, saved
from statweave.llm.tokens import encoder, vocabulary_path

CAPACITY = 1024
END_ID = 2
#: A sequence with at most this much room left is done.
NEARLY_FULL = 4
LANE_ITEMS = 20_000
#: Lanes that meet in one.
FAN_IN = 64

BINS = "lane long, size int, items binary"
_ITEM = np.dtype([("item", "<i8"), ("length", "<i4")])


def cut(n_ids: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces: whole if it fits, else full pieces behind a first one with the remainder."""
    rest = n_ids % capacity
    return [rest] * (rest > 0) + [capacity] * (n_ids // capacity)


def best_fit(sizes: np.ndarray, capacity: int = CAPACITY) -> list[list[int]]:
    """Positions of the items of each bin, packed longest first into the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has exactly r left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, lane_items: int = LANE_ITEMS) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` ids.

    A document is its text's ids and ``END_ID``; an empty or null text has that
    one alone. Only documents longer than ``capacity`` are cut. Returns for each
    piece the document's id, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Every
    row of ``docs`` is packed, also with a null or repeated id; other columns
    are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"item long, doc_id {rows.schema[0].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    pieces = saved(rows.mapInArrow(_pieces(vocabulary, capacity), schema), "pieces")

    sequences = pack_items(pieces.select("item", F.col("length").alias("size")), capacity, lane_items)
    places = saved(sequences.withColumn("sequence_id", F.monotonically_increasing_id()), "sequences").mapInPandas(
        _places, "item long, sequence_id long, offset long")
    return pieces.join(places, "item").drop("item").withColumnRenamed("doc_id", doc_id)


def lane_of(item: Column, lanes: int) -> Column:
    return F.pmod(F.xxhash64(item), F.lit(lanes))


def pack_items(items: DataFrame, capacity: int = CAPACITY, lane_items: int = LANE_ITEMS) -> DataFrame:
    """Sequences of at most ``capacity`` for ``items`` (item, and size up to ``capacity``): lane, size and the packed items."""
    lanes = max(1, math.ceil(items.where(F.col("size") < capacity).count() / lane_items))
    level = items.select(lane_of(F.col("item"), lanes).alias("lane"), F.col("size").cast("int"), "item")
    sequences = level.where(F.col("size") == capacity).mapInPandas(_single, BINS)
    level = level.where(F.col("size") < capacity).mapInPandas(_single, BINS)
    while True:
        above = levels_above(lanes)
        packed = level.groupBy("lane").applyInPandas(_pack(capacity, FAN_IN * above + 1 if above else 0), BINS + ", done boolean")
        packed = saved(packed, "packed")
        sequences = sequences.union(packed.where("done").drop("done"))
        if not above:
            return sequences
        lanes = math.ceil(lanes / FAN_IN)
        level = packed.where("not done").select(F.floor(F.col("lane") / FAN_IN).alias("lane"), "size", "items")


def levels_above(lanes: int) -> int:
    """How often lanes meet until one is left."""
    return 0 if lanes == 1 else 1 + levels_above(math.ceil(lanes / FAN_IN))


def _pieces(vocabulary: str, capacity: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        item = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, batch.num_rows, 2500):
                some = batch.slice(first, 2500)
                rows = []
                for i, ids in enumerate(encode(some.column("text"))):
                    ids, start = np.append(ids, np.uint32(END_ID)).astype("<u4"), 0
                    for piece, length in enumerate(cut(len(ids), capacity)):
                        rows.append((item, i, piece, start, length, zlib.crc32(ids[start : start + length].tobytes())))
                        item, start = item + 1, start + length
                items, where, *numbers = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items, pa.int64()), some.column("doc_id").take(pa.array(where))]
                    + [pa.array(x, t) for x, t in zip(numbers, [pa.int32(), pa.int64(), pa.int64(), pa.int64()], strict=True)],
                    ["item", "doc_id", "piece", "start", "length", "ids_crc32"])
    return pieces


def _single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        items = np.empty(len(batch), dtype=_ITEM)
        items["item"], items["length"] = batch["item"], batch["size"]
        yield batch[["lane", "size"]].assign(items=[x.tobytes() for x in items])


def _pack(capacity: int, handed_on: int):
    def pack(lane: pd.DataFrame) -> pd.DataFrame:
        sizes, items = lane["size"].to_numpy(), lane["items"].to_numpy()
        bins = best_fit(sizes, capacity)
        out = pd.DataFrame({"lane": lane["lane"].iloc[0], "size": [int(sizes[b].sum()) for b in bins],
                            "items": [b"".join(items[b]) for b in bins]})
        out["done"] = (out["size"] >= capacity - NEARLY_FULL) | (out["size"].rank(method="first") > handed_on)
        return out
    return pack


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        members = [np.frombuffer(x, dtype=_ITEM) for x in batch["items"]]
        if members:
            yield pd.DataFrame({
                "item": np.concatenate([m["item"] for m in members]),
                "sequence_id": np.repeat(batch["sequence_id"].to_numpy(), [len(m) for m in members]),
                "offset": np.concatenate([np.cumsum(m["length"], dtype=np.int64) - m["length"] for m in members])})


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 1024 ids: a row per piece."""
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary_path())
