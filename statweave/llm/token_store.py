"""A compressed store of token ids: Huffman-coded blocks that decode independently.

Ids get canonical Huffman codes, at most ``LONGEST`` bits long, from their
counts over the whole corpus. The codes are therefore fully described by one
length per id. A block holds the ids of some consecutive documents as one
string of bits, with a checkpoint (a bit offset) every ``STEP`` ids, so a reader
can start at any block, and inside it at any checkpoint. The decoder uses one
table lookup for each id and works on all checkpoints of a block side by side.

On disk a store is two Parquet tables: ``codes`` (id, bits) and ``blocks``, one
row per block. Read by file name and then by row, blocks are in ascending order of ``doc_id``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statweave.llm.storage import read_table, saved
from statweave.llm.tokens import encoder, vocabulary_path
from statweave.tables import work_dir

LONGEST = 18
STEP = 256
#: Ids after which a block ends. A document is never split over blocks.
BLOCK_IDS = 262_144
END_ID = 0

BLOCKS = "part int, first long, doc_ids array<long>, n_tokens array<long>, n_ids long, bits binary, checkpoints binary"


# Codes ---------------------------------------------------------------------------------------------

def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits for each id: an optimal prefix code with no code over ``longest`` bits (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit codes of {longest} bits")
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    # Each level merges the single ids with pairs of the level below; a chosen pair chooses its two members there.
    levels, merged = [], single
    for _ in range(longest - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(single))
        merged = both[rank]
    take = 2 * len(single) - 2
    for is_single in reversed(levels):
        n = int(is_single[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    lengths[order[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code of each id: codes count upwards by length, then by id."""
    codes = np.zeros(len(lengths), dtype=np.uint32)
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    longest = int(lengths.max(initial=0))
    steps = np.left_shift(1, longest - lengths[order].astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(steps)[:-1]]) if len(order) else steps
    codes[order] = starts >> (longest - lengths[order].astype(np.int64))
    return codes


def encode_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray, step: int = STEP) -> tuple[bytes, np.ndarray]:
    """The ids' codes as one string of bits, and the bit offset of every ``step``-th id."""
    n = lengths[ids].astype(np.int64)
    ends = np.cumsum(n)
    starts = ends - n
    # Codes are at most 32 bits long, so each lies in one or two words of 32 bits.
    word, shift = starts >> 5, 64 - (starts & 31) - n
    value = codes[ids].astype(np.uint64) << shift.astype(np.uint64)
    size = (int(ends[-1]) >> 5) + 2 if len(ids) else 0
    bits = np.zeros(size, dtype=np.uint64)
    if len(ids):
        heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        bits[word[heads]] |= np.bitwise_or.reduceat(value >> np.uint64(32), heads)
        bits[word[heads] + 1] |= np.bitwise_or.reduceat(value & np.uint64(0xFFFFFFFF), heads)
    return bits.astype(">u4").tobytes(), starts[::step]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each value of the next ``longest`` bits: the id that they begin with, and its code's length."""
    longest = int(lengths.max(initial=1)) or 1
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    repeat = np.left_shift(1, longest - lengths[order].astype(np.int64))
    ids, n = np.zeros(1 << longest, dtype=np.uint32), np.ones(1 << longest, dtype=np.uint8)
    ids[: repeat.sum()], n[: repeat.sum()] = np.repeat(order, repeat), np.repeat(lengths[order], repeat)
    return ids, n, longest


def decode_bits(bits: bytes, checkpoints: np.ndarray, n_ids: int, table: tuple[np.ndarray, np.ndarray, int],
                step: int = STEP) -> np.ndarray:
    """All ids of a block, read from every checkpoint at once."""
    if not n_ids:
        return np.zeros(0, dtype=np.uint32)
    ids, lengths, longest = table
    words = np.frombuffer(bits, dtype=">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = checkpoints.astype(np.int64)
    out = np.zeros((step, len(at)), dtype=np.uint32)
    low = np.uint64((1 << longest) - 1)
    for k in range(step):
        if k and k == n_ids - (len(at) - 1) * step:
            at = at[:-1]  # the last stretch is over
        if not len(at):
            break
        value = (pairs[at >> 5] >> (64 - longest - (at & 31)).astype(np.uint64)) & low
        out[k, : len(at)] = ids[value]
        at = at + lengths[value]
    return out.T.ravel()[:n_ids]


# Store ---------------------------------------------------------------------------------------------

def write_store(docs: DataFrame, path: str, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize ``docs`` and write them to a new store at ``path``, in ascending order of ``doc_id``.

    Each document's ids end with ``END_ID``; an empty or null text has that id
    alone. Documents without an id come first; those with the same id follow
    each other in the order of their texts. Other columns are ignored.
    """
    order = ["doc_id", "text"]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(_partitions(docs), "doc_id").sortWithinPartitions(*order)
    tokens = saved(rows.mapInArrow(_tokenize(vocabulary), "part int, first long, doc_id long, ids binary"), "token-ids")
    counts = np.zeros(encoder(vocabulary).size, dtype=np.int64)
    for row in tokens.select("ids").mapInPandas(_count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]  # at most one row for each id of the vocabulary
    lengths = code_lengths(counts)
    spark = docs.sparkSession
    spark.createDataFrame(pd.DataFrame({"id": np.flatnonzero(lengths), "bits": lengths[lengths > 0].astype(np.int32)}),
                          "id int, bits int").coalesce(1).write.parquet(os.path.join(path, "codes"))
    # Saved rows are read back in any order, so the blocks, which are small by now, are put in order.
    blocks = saved(tokens.mapInArrow(_encode(lengths), BLOCKS), "blocks").repartitionByRange(_partitions(docs), "part", "first")
    blocks.sortWithinPartitions("part", "first").write.parquet(os.path.join(path, "blocks"))


def _partitions(docs: DataFrame) -> int:
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.sparkSession.sparkContext.defaultParallelism)


def _tokenize(vocabulary: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of the documents, with their place: the range partition and the number of ids before them in it."""
        encode = encoder(vocabulary).encode
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 2500):
                some = batch.slice(start, 2500)
                ids = [np.append(x, np.uint32(END_ID)).astype("<u4").tobytes() for x in encode(some.column("text"))]
                first = np.cumsum([before, *(len(x) // 4 for x in ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ids), pa.int32()), pa.array(first[:-1], pa.int64()),
                     some.column("doc_id"), pa.array(ids, pa.binary())], ["part", "first", "doc_id", "ids"])
                before = int(first[-1])
    return tokenize


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(1, dtype=np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            n = np.bincount(np.frombuffer(ids, dtype="<u4"))
            if len(n) > len(total):
                total = np.pad(total, (0, len(n) - len(total)))
            total[: len(n)] += n
    yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0]})


def _encode(lengths: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = canonical_codes(lengths)
        held, place, size = [], None, 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in held])
            bits, checkpoints = encode_bits(ids, lengths, codes)
            cells = [*place, [d for d, _ in held], [len(x) for _, x in held], len(ids), bits, checkpoints.astype("<i8").tobytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array([c], t) for c, t in zip(cells, [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                                                          pa.int64(), pa.binary(), pa.binary()], strict=True)],
                ["part", "first", "doc_ids", "n_tokens", "n_ids", "bits", "checkpoints"])

        for batch in batches:
            for part, first, doc, ids in zip(*(batch.column(c).to_pylist() for c in ("part", "first", "doc_id", "ids")), strict=True):
                if held and (size >= BLOCK_IDS or (part, first) != (place[0], place[1] + size)):
                    yield block()
                    held, size = [], 0
                place = place if held else (part, first)
                held.append((doc, np.frombuffer(ids, dtype="<u4")))
                size += len(held[-1][1])
        if held:
            yield block()
    return encode


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, ``start`` (ids of all documents before it), n_tokens and ``ids``, 4 bytes each."""
    lengths = np.zeros(1, dtype=np.uint8)
    for row in spark.read.parquet(os.path.join(path, "codes")).collect():
        if row["id"] >= len(lengths):
            lengths = np.pad(lengths, (0, 2 * row["id"] + 1 - len(lengths)))
        lengths[row["id"]] = row["bits"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_bits(row["bits"], np.frombuffer(row["checkpoints"], dtype="<i8"), row["n_ids"], table)
                n = np.array(row["n_tokens"])
                ends = np.cumsum(n)
                docs = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - n, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - n + row["start"], pa.int64()), pa.array(n, pa.int64()),
                     pa.array(docs, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(os.path.join(path, "blocks"))
    # A block knows its place in its part. There is one part for each task that tokenized, so their totals can be broadcast.
    before = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("first"))
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` written to a token store and read back: doc_id, start, n_tokens, ids_crc32."""
    path = work_dir(spark, "token-store")
    write_store(read_table(spark, sf_dir, "documents"), path, vocabulary_path())
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
