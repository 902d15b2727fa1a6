"""Reproducible shuffling into shards by a Feistel permutation of global row numbers.

Rows are numbered in the order of their key.  A keyed Feistel network permutes the smallest power of four
that holds all numbers; numbers that leave the range walk on along their cycle until they return.  The place
``p`` of a row gives its shard, ``p mod shards``, and slot, ``p div shards``, so shards differ by at most one
row, and the row at any shard and slot can be computed without reading the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import materialize

_ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit mixing function; products wrap around."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Permutation:
    """A permutation of 0 .. rows - 1, fixed by ``seed``."""

    def __init__(self, rows: int, seed: int = 0):
        self.rows = rows
        self.half = max(1, (max(rows - 1, 1).bit_length() + 1) // 2)
        self.keys = [(seed * 0x2545F4914F6CDD1D + r * 0xD1342543DE82EF95 + 1) % 2**64 for r in range(_ROUNDS)]

    def _network(self, x: np.ndarray, keys: list[int], back: bool) -> np.ndarray:
        half, mask = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        left, right = x >> half, x & mask
        for k in keys:
            if back:
                left, right = right ^ (_mix(left, k) & mask), left
            else:
                left, right = right, left ^ (_mix(right, k) & mask)
        return left << half | right

    def _walk(self, x: np.ndarray, keys: list[int], back: bool) -> np.ndarray:
        x = self._network(np.asarray(x).astype(np.uint64), keys, back)
        while len(out := np.flatnonzero(x >= np.uint64(self.rows))):
            x[out] = self._network(x[out], keys, back)
        return x.astype(np.int64)

    def place(self, number: np.ndarray) -> np.ndarray:
        """The places of these row numbers in the shuffled order."""
        return self._walk(number, self.keys, False)

    def number(self, place: np.ndarray) -> np.ndarray:
        """The row numbers at these places."""
        return self._walk(place, self.keys[::-1], True)


def number_rows(df: DataFrame, order: list[str], number: str = "row_number") -> DataFrame:
    """Add global row numbers from 0 in the order of ``order``, then of all other columns.

    The sorted rows are stored once with their partition, so that the partitions' offsets belong to the
    same sort.  The offsets are one small row for each partition.
    """
    keys = [*order, *(c for c in df.columns if c not in order)]
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__part", F.spark_partition_id()).withColumn("__at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    rows = materialize(rows, "numbered")
    offsets, total = [], 0
    for part, n in sorted(map(tuple, rows.groupBy("__part").count().collect())):
        offsets.append((part, total))
        total += n
    offsets = df.sparkSession.createDataFrame(offsets, "__part int, __offset bigint")
    return rows.join(F.broadcast(offsets), "__part").withColumn(number, F.col("__offset") + F.col("__at")).drop("__part", "__at", "__offset")


def shuffle_into_shards(df: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Add shard (0 .. shards - 1) and slot (gapless from 0 in its shard) to every row.

    Every row gets a place, equal rows too; null keys sort first.  ``order`` names sortable columns.
    """
    numbered = number_rows(df, order, "__number")
    permutation = Permutation(numbered.count(), seed)
    names = df.columns
    schema = T.StructType([*df.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = permutation.place(batch.column("__number").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(place % shards, pa.int32()), pa.array(place // shards)], names=[*names, "shard", "slot"])

    return numbered.mapInArrow(run, schema)
