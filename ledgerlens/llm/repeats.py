"""Removal of long byte strings that occur more than once in a corpus.

A suffix matters here only by its first LENGTH bytes.  To bring equal ones together without sorting every
suffix of the corpus, each is filed under an anchor: the place with the least hash among its first REACH
positions.  Equal strings have equal anchors, and all strings filed under an anchor share its core, the bytes
that every one of them covers.

1. Cores are hashed from prefix polynomial sums and counted.  Few occur again.
2. Anchors whose whole surroundings are equal repeat throughout.
3. The others end or begin a repeat nearby.  Their surroundings are brought together by core, and the suffixes
   under that anchor are merge-sorted by the prefix hash of LENGTH bytes; equal neighbours are verified by a second hash.
   A core with very many different surroundings has its suffixes counted by a distributed aggregate instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import numbered_rows, text_blocks, text_buffer
from ledgerlens.session import Scratch, materialize

LENGTH = 400
REACH = 200
CROWDED = 5_000
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(400).integers(0, 1 << 63, (2, 256)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 20


class PrefixHashes:
    """Hashes of any substrings of ``data`` from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, data: np.ndarray, which: int = 0):
        self.inverse = pow(_BASES[which], -1, 1 << 64)
        self.sums = np.full(len(data) + 1, _BASES[which], np.uint64)
        terms = self.sums[1:]  # powers from the zeroth on, then terms, then sums, all in place
        terms[:1] = 1
        np.multiply.accumulate(terms, out=terms)
        terms *= _BYTES[which][data]
        np.cumsum(terms, out=terms)
        self.sums[0] = 0

    @staticmethod
    def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
        def table(b: int, size: int) -> np.ndarray:
            out = np.full(size, b, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        exponents = np.asarray(exponents)
        high = table(pow(base, 1 << 12, 1 << 64), int(exponents.max(initial=0) >> 12) + 1)
        return high[exponents >> 12] * table(base, 1 << 12)[exponents & 4095]

    def of(self, start: np.ndarray, length: int) -> np.ndarray:
        hashed = (self.sums[start + length] - self.sums[start]) * self._powers(self.inverse, start)
        return hashed ^ (hashed >> np.uint64(31))


def nearest_anchors(data: np.ndarray, reach: int) -> np.ndarray:
    """The anchor of the string that starts at each position: where the least hash of eight bytes is, of ``reach``."""
    wide = data.astype(np.uint64)
    for shift in (1, 2, 4):
        wide[:-shift] |= wide[shift:] << np.uint64(8 * shift)
    least = (wide * np.uint64(_BASES[0]) >> np.uint64(32)) << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
    span = 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchors(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, reach: int = REACH) -> np.ndarray:
    """Anchors of all strings of ``length`` bytes that lie within one text."""
    if len(data) < length:
        return np.empty(0, np.int64)
    inside = np.zeros(len(data) + 1, np.int32)
    fits = np.diff(starts) >= length
    np.add.at(inside, starts[:-1][fits], 1)
    np.add.at(inside, starts[1:][fits] - length + 1, -1)
    return np.unique(nearest_anchors(data, reach)[np.flatnonzero(np.cumsum(inside[:-1]))])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column + 1 of every run of true values."""
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1]


def repeated_spans(texts: DataFrame, key: str, text: str = "text", length: int = LENGTH, reach: int = REACH, crowded: int = CROWDED) -> DataFrame:
    """key and spans (start, end in bytes) that strings of ``length`` bytes cover which also start elsewhere.

    Spans can overlap.  Texts without such strings have no row.  ``key`` is unique, never null, and the same
    each time ``texts`` is read.
    """
    from xxhash import xxh3_64_intdigest

    scratch = Scratch(texts.sparkSession)
    core = length - reach + 1
    key_field = T.StructField("key", texts.schema[key].dataType)
    found_schema = T.StructType([T.StructField("core", T.LongType()), T.StructField("around", T.LongType()), key_field, T.StructField("at", T.IntegerType())])

    def surroundings(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(at - reach + 1, low), np.minimum(at + length, high)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, _BLOCK):
            data, starts = text_buffer(block.column(text))
            at = anchors(data, starts, length, reach)
            row = np.searchsorted(starts, at, "right") - 1
            first, last = surroundings(at, starts[row], starts[row + 1])
            raw = data.tobytes()
            around = [xxh3_64_intdigest(raw[a:b], p - a) for p, a, b in zip(at.tolist(), first.tolist(), last.tolist())]
            cores = PrefixHashes(data).of(at, core) if len(at) else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(cores.view(np.int64)), pa.array(np.array(around, np.uint64).view(np.int64)), block.column(key).take(pa.array(row)), pa.array(at - starts[row], pa.int32())], names=found_schema.names)

    found = scratch.store(texts.select(key, text).mapInArrow(find, found_schema), "anchors")
    again = scratch.store(found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "cores")
    found = scratch.store(found.join(again, "core"), "anchors")
    classes = found.groupBy("core", "around").agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("one"))
    classes = scratch.store(classes, "classes")
    kinds = scratch.store(classes.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1"), "kinds")
    whole = found.join(scratch.store(classes.where("n > 1").select("core", "around"), "whole"), ["core", "around"])
    whole = whole.select("key", F.greatest(F.col("at") - reach + 1, F.lit(0)).alias("start"), (F.col("at") + length).alias("end"))

    # Surroundings of one anchor for each class, cut from the texts.
    wanted = classes.join(kinds, "core").select("core", "kinds", "n", "one.*")
    wanted = wanted.groupBy("key").agg(F.collect_list(F.struct("core", "kinds", "n", "at")).alias("wanted"))
    cut_schema = T.StructType([T.StructField("core", T.LongType()), T.StructField("kinds", T.LongType()), T.StructField("n", T.LongType()), key_field, T.StructField("start", T.IntegerType()), T.StructField("lead", T.IntegerType()), T.StructField("bytes", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, _BLOCK):
            out = {c: [] for c in cut_schema.names}
            for name, t, places in zip(*(block.column(c).to_pylist() for c in ("key", text, "wanted"))):
                raw = t.encode()
                for w in places:
                    a, b = max(w["at"] - reach + 1, 0), min(w["at"] + length, len(raw))
                    for c, x in zip(cut_schema.names, (w["core"], w["kinds"], w["n"], name, a, w["at"] - a, raw[a:b])):
                        out[c].append(x)
            types = [pa.int64(), pa.int64(), pa.int64(), block.column("key").type, pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(out.values(), types)], names=cut_schema.names)

    once = texts.select(F.col(key).alias("key"), text).join(wanted, "key")
    cuts = scratch.store(once.mapInArrow(cut, cut_schema), "surroundings")

    def suffixes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By row and place: which suffixes are long enough and have the row's anchor, and two hashes of each."""
        raw = rows.column("bytes").combine_chunks().cast(pa.large_binary())
        raw = pa.concat_arrays(raw.chunks) if isinstance(raw, pa.ChunkedArray) else raw
        starts = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        data, starts = np.frombuffer(raw.buffers()[2], np.uint8)[starts[0] : starts[-1]], starts - starts[0]
        place = np.arange(reach)
        lead = rows.column("lead").to_numpy()[:, None]
        usable = (place <= lead) & (place + length <= np.diff(starts)[:, None])
        nearest = nearest_anchors(data, reach)
        usable &= nearest[np.minimum(starts[:-1, None] + place, len(nearest) - 1)] == starts[:-1, None] + lead
        at = (starts[:-1, None] + place)[usable]
        return usable, PrefixHashes(data).of(at, length), PrefixHashes(data, 1).of(at, length)

    def spans(rows: pa.Table, repeated: np.ndarray) -> pa.RecordBatch:
        row, first, last = _runs(repeated)
        start = rows.column("start").to_numpy()[row]
        names = rows.column("key").combine_chunks().take(pa.array(row))
        names = pa.concat_arrays(names.chunks) if isinstance(names, pa.ChunkedArray) else names
        return pa.RecordBatch.from_arrays([names, pa.array(start + first, pa.int32()), pa.array(start + last - 1 + length, pa.int32())], names=["key", "start", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "core"):
            usable, one, two = suffixes(rows)
            order = np.argsort(one, kind="stable")
            same = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
            again = np.zeros(len(one), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            repeated = np.zeros(usable.shape, bool)
            repeated[usable] = again
            repeated[rows.column("n").to_numpy() > 1] = False  # these are known to repeat throughout
            yield spans(rows, repeated)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                usable, one, two = suffixes(pa.Table.from_batches([part]))
                row, place = np.nonzero(usable)
                start = part.column("start").to_numpy()[row] + place
                yield pa.RecordBatch.from_arrays([pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), part.column("n").take(pa.array(row)), part.column("key").take(pa.array(row)), pa.array(start, pa.int32())], names=["one", "two", "n", "key", "start"])

    span_schema = T.StructType([key_field, T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    near = cuts.where(F.col("kinds") <= crowded).repartition("core").sortWithinPartitions("core").mapInArrow(sort, span_schema)
    spelt = cuts.where(F.col("kinds") > crowded).mapInArrow(spell, T.StructType([T.StructField("one", T.LongType()), T.StructField("two", T.LongType()), T.StructField("n", T.LongType()), key_field, T.StructField("start", T.IntegerType())]))
    common = scratch.store(spelt.groupBy("one", "two").agg(F.sum("n").alias("all")).where("all > 1").drop("all"), "common")
    far = spelt.join(common, ["one", "two"]).select("key", "start", (F.col("start") + length).alias("end"))
    spans = materialize(whole.union(near).union(far).withColumnRenamed("key", key), "spans")
    scratch.clear()
    return spans


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int = 5_000) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows, except the last, that end where ``column`` changes; it is sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
            held.append(part)
            if sum(b.num_rows for b in held) >= rows:
                table = pa.Table.from_batches(held)
                values = table.column(column).to_numpy()
                end = int(np.searchsorted(values, values[-1], "left"))
                if end:
                    yield table.slice(0, end)
                held = table.slice(end).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _cut(raw: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside all spans, which may overlap or pass the end, and the number of maximal runs removed."""
    parts, at, runs = [], 0, 0
    for start, end in sorted((s["start"], min(s["end"], len(raw))) for s in spans or ()):
        if start > at or not runs:
            parts.append(raw[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*parts, raw[at:]]), runs


def _with_spans(texts: DataFrame, text: str, length: int, reach: int, crowded: int) -> DataFrame:
    """Every row with the spans to remove from its text."""
    rows = numbered_rows(texts)
    spans = repeated_spans(rows, "__row", text, length, reach, crowded).groupBy("__row").agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    return rows.join(spans, "__row", "left")


def remove_repeats(texts: DataFrame, text: str = "text", length: int = LENGTH, reach: int = REACH, crowded: int = CROWDED) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Strings are judged on the input, in one text or several, and never run across texts.  Replaces ``text`` by
    ``kept``, the remaining bytes end to end, and adds n_bytes (before), n_removed and n_spans (maximal removed
    runs); other columns of these names are replaced.  Null texts are empty; texts shorter than ``length`` stay whole.
    Every row is a text of its own, whatever its other columns hold.
    """
    added = T.StructType([T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    names = [c for c in texts.columns if c not in (text, *added.names)]
    schema = T.StructType([*(texts.schema[c] for c in names), *added])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, _BLOCK):
            raw = [(t or "").encode() for t in block.column(text).to_pylist()]
            kept, runs = zip(*map(_cut, raw, block.column("__spans").to_pylist()))
            counts = list(map(len, raw)), [len(a) - len(b) for a, b in zip(raw, kept)], runs
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in counts)], names=schema.names)

    return _with_spans(texts.select(*names, text), text, length, reach, crowded).mapInArrow(remove, schema)


def texts_without_repeats(texts: DataFrame, text: str = "text") -> DataFrame:
    """The same table with the repeats cut out of its texts; a character that a cut leaves incomplete goes too.  A null text becomes empty."""
    names = texts.columns

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, _BLOCK):
            kept = [_cut((t or "").encode(), s)[0].decode("utf-8", "ignore") for t, s in zip(block.column(text).to_pylist(), block.column("__spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()) if c == text else block.column(c) for c in names], names=names)

    return _with_spans(texts, text, LENGTH, REACH, CROWDED).mapInArrow(remove, texts.schema)
