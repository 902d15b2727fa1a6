"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

Documents are cut into pieces no longer than the capacity.  The pieces are dealt evenly over shards of
bounded size, and every shard packs its own by best fit, longest first: a segment tree over the remaining
capacities finds the tightest open sequence that still has room in logarithmic time.  A shard leaves at
most a few sequences part-filled, so the total stays next to tokens / capacity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.common import text_blocks
from ledgerlens.llm.tokens import WordEncoder
from ledgerlens.session import materialize

SHARD_ROWS = 200_000


def token_pieces(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """One row per piece: key, piece (from 0), start, length, ids_crc32 and, if asked for, the ids.

    A document is its token ids followed by ``end_id``; only one longer than ``capacity`` is cut, into full
    pieces and a last one that may be shorter.  Null and empty texts give one piece holding ``end_id``.
    """
    fields = [df.schema[key], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        for block in text_blocks(batches, text):
            ids, begins = encoder.encode(block.column(text))
            ids = np.insert(ids, begins[1:], end_id).astype("<u4")
            begins = begins + np.arange(len(begins))
            sizes = np.diff(begins)
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            at = begins[row] + start
            crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
            out = [block.column(key).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            if with_ids:
                out.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays(out, names=[f.name for f in fields])

    return df.select(key, text).mapInArrow(run, T.StructType(fields))


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that knows which capacities have any."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def tightest(self, size: int) -> int | None:
        """The least remaining capacity of at least ``size`` that an open bin has."""
        tree, node = self.any, self.leaves + size
        while not tree[node]:
            while node & 1:  # a right child: all to its right lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not tree[2 * node])
        return node - self.leaves

    def add(self, remaining: int, bin_: int) -> None:
        self.bins[remaining].append(bin_)
        node = self.leaves + remaining
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, remaining: int) -> int:
        bin_ = self.bins[remaining].pop()
        if not self.bins[remaining]:
            node = self.leaves + remaining
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return bin_


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, packed by best fit in order of falling length."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_, made = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        room = open_.tightest(size)
        if room is None:
            bin_, room, made = made, capacity, made + 1
        else:
            bin_ = open_.take(room)
        bins[i], offsets[i] = bin_, capacity - room
        if room > size:
            open_.add(room - size, bin_)
    return bins, offsets


def pack(pieces: DataFrame, length: str = "length", capacity: int = 4096, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Add sequence_id and offset (gapless from 0 within a sequence) to every row.

    Lengths lie between 1 and ``capacity``.  Rows are dealt over shards evenly, whatever their values, so
    repeated rows don't gather; an empty table gives an empty result.
    """
    pieces = materialize(pieces, "pieces")
    shards = max(1, -(-pieces.count() // shard_rows))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            bins, offsets = best_fit(table.column(length).to_numpy(), capacity)
            bins += TaskContext.get().partitionId() << 40
            yield from table.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets)).to_batches()

    return pieces.repartition(shards).mapInArrow(run, schema)


def packed_sequences(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The training sequences themselves: sequence_id, the keys of their documents in order, and the token ids."""
    from pyspark.sql import functions as F

    packed = pack(token_pieces(df, tokenizer, key, text, capacity, end_id, with_ids=True), capacity=capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(key).alias("key"), "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.col("parts.key").alias("keys"), F.flatten("parts.ids").alias("ids"))
