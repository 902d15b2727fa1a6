"""Compression of vectors to short codes by product quantization in exact integers.

A vector is cut into parts, and every part position has a codebook of entries, learnt by k-means.  The parts at a
position are sorted along a Hilbert curve and stored in flat blocks, each with the least and greatest value of every
component and the components' sums.  In each round, the distances from a block's box to the entries leave a short list of
those that can be nearest to any of its parts.  Where a single one is left, the block's sums stand for all its
parts; otherwise the parts are compared with the entries listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import numbered_rows
from ledgerlens.llm.vectors import is_finite, matrix
from ledgerlens.session import materialize

BLOCK_PARTS = 512
LIMIT = 1 << 28  # squared distances of parts with smaller components fit 64-bit integers


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of points with components below 2**bits (Skilling, 2004)."""
    x = points.astype(np.int64).copy()
    dims = x.shape[1]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(dims):
            is_set = x[:, i] >> b & 1 == 1
            swap = np.where(is_set, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(is_set, low, swap)
            x[:, i] ^= swap
    for i in range(1, dims):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), np.int64)
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[:, -1] >> b & 1 == 1, (1 << b) - 1, 0)
    place = np.zeros(len(x), np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            place = place << 1 | (x[:, i] ^ flip) >> b & 1
    return place


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entries that can be nearest to a point between ``low`` and ``high``, ties included, in order."""
    nearest = np.maximum(np.maximum(low - entries, entries - high), 0)
    farthest = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return np.flatnonzero((nearest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between all points and entries."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def _blocks(rows: DataFrame, parts: int) -> DataFrame:
    """Blocks (part, rows, points, low, high, sums) of all vectors' parts, in curve order within a position."""
    span = rows.agg(F.min(F.array_min("__point")), F.max(F.array_max("__point"))).first()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column("__point")).astype(np.int64)
            width = points.shape[1] // parts
            seen = min(width, 62)  # components beyond these don't fit the curve's position
            bits = max(1, 62 // seen)
            for p in range(parts):
                part = points[:, p * width : (p + 1) * width]
                scaled = (part[:, :seen] - span[0]) * ((1 << bits) - 1) // max(span[1] - span[0], 1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, part.size + 1, width), pa.int32()), pa.array(part.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), p), pa.int32()), pa.array(hilbert(scaled, bits)), batch.column("__row"), lists], names=["part", "place", "row", "point"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").to_numpy()
            cuts = np.flatnonzero(np.diff(part)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(part)]):
                for at in range(a, b, BLOCK_PARTS):
                    block = batch.slice(at, min(BLOCK_PARTS, b - at))
                    points = matrix(block.column("point")).astype(np.int64)
                    arrays = {"rows": block.column("row").to_numpy(), "points": points.ravel(), "low": points.min(axis=0), "high": points.max(axis=0), "sums": points.sum(axis=0)}
                    yield pa.RecordBatch.from_arrays([pa.array([part[at]], pa.int32()), *(pa.array([x], pa.list_(pa.int64())) for x in arrays.values())], names=["part", *arrays])

    # The row number splits runs of equal parts, however long.
    order = ["part", "place", "row"]
    cut = materialize(rows.select("__row", "__point").mapInArrow(split, "part int, place long, row long, point array<long>"), "parts")
    sorted_parts = cut.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_parts.mapInArrow(gather, "part int, rows array<long>, points array<long>, low array<long>, high array<long>, sums array<long>"), "blocks")


def _array(batch: pa.RecordBatch, column: str, at: int) -> np.ndarray:
    return batch.column(column)[at].values.to_numpy()


def _means(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the floored mean of the parts nearest to it; unused ones stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for at, p in enumerate(batch.column("part").to_pylist()):
                near = shortlist(_array(batch, "low", at), _array(batch, "high", at), codebooks[p])
                if len(near) == 1:
                    sums[p, near[0]] += _array(batch, "sums", at)
                    counts[p, near[0]] += len(batch.column("rows")[at])
                    continue
                points = _array(batch, "points", at).reshape(-1, codebooks.shape[2])
                entry = near[distances(points, codebooks[p][near]).argmin(axis=1)]
                np.add.at(sums[p], entry, points)
                np.add.at(counts[p], entry, 1)
        part, entry, place = np.indices(sums.shape).reshape(3, -1)
        used = counts[part, entry] > 0
        columns = [part[used], entry[used], place[used], counts[part, entry][used], sums.ravel()[used]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "place", "n", "total"])

    # As many rows as the codebooks have components.
    totals = blocks.mapInArrow(add, "part long, entry long, place long, n long, total long").groupBy("part", "entry", "place")
    codebooks = codebooks.copy()
    for part, entry, place, n, total in totals.agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        codebooks[part, entry, place] = int(total) // n
    return codebooks


def compress_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    Components become floor(scale * component).  The codebooks start from the vectors with the smallest keys (nulls last,
    ties by components).  Adds code (an entry number for each part) and error (the squared distances to these
    entries) to every row; columns of these names are replaced.  Rows whose vector is null, empty or has null or non-finite
    components are dropped; repeated rows count as often as they occur.  Vectors must have equal lengths, divisible by
    ``parts``, and scaled components below 2**28 in size; others raise an error.
    """
    names = [c for c in df.columns if c not in ("code", "error")]
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = materialize(numbered_rows(df.where(is_finite(vector)).select(*names, scaled.alias("__point"))), "points")
    shape = rows.agg(F.min(F.size("__point")), F.max(F.size("__point")), F.min(F.array_min("__point")), F.max(F.array_max("__point"))).first()
    if shape[0] is None:
        empty = rows.select(*names, F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    if shape[0] != shape[1] or shape[0] % parts:
        raise ValueError(f"vectors need one length, divisible by {parts}")
    if max(-shape[2], shape[3]) >= LIMIT:
        raise ValueError(f"scaled components must be below {LIMIT} in size")

    first = rows.orderBy(F.col(key).asc_nulls_last(), "__point").select("__point").limit(entries).collect()
    codebooks = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    blocks = _blocks(rows, parts)
    for _ in range(rounds):
        codebooks = _means(blocks, codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, p in enumerate(batch.column("part").to_pylist()):
                near = shortlist(_array(batch, "low", at), _array(batch, "high", at), codebooks[p])
                found = distances(_array(batch, "points", at).reshape(-1, codebooks.shape[2]), codebooks[p][near])
                entry = near[found.argmin(axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array(_array(batch, "rows", at)), pa.array(np.full(len(entry), p), pa.int32()), pa.array(entry, pa.int32()), pa.array(found.min(axis=1))], names=["__row", "part", "entry", "distance"])

    assigned = blocks.mapInArrow(assign, "__row long, part int, entry int, distance long").groupBy("__row")
    codes = assigned.agg(F.array_sort(F.collect_list(F.struct("part", "entry")))["entry"].alias("code"), F.sum("distance").alias("error"))
    return rows.select("__row", *names).join(codes, "__row").select(*names, "code", "error"), codebooks
