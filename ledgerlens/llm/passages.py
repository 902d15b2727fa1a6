"""Removal of passages that an earlier document holds already, by seeds that are extended.

Of every window of WINDOW words, winnowing picks a seed: the SEED words in it with the least hash.  Equal windows have
equal seeds, and neighbouring windows mostly share theirs.

1. Seeds are counted.  Most stand in a single document, and all windows around these are new.
2. The others are extended both ways, as far as windows keep the same seed.  Equal stretches form a class, of which only
   the first document matters.
3. A stretch that repeats only in part ends or begins a repeat.  Its class is joined with others of that seed, window by
   window, to find how far the match extends.

Windows that follow each other join into maximal repeats.  Equality rests on two 64-bit hashes, of the seed and of
the words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import text_blocks, text_buffer
from ledgerlens.llm.repeats import PrefixHashes
from ledgerlens.session import Scratch, materialize

WINDOW = 13
SEED = 4
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LAST = (1 << 63) - 1
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts end to end, and where each text's words begin (one more entry for the end)."""
    data, starts = text_buffer(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    bounds = starts[:-1][np.diff(starts) > 0]
    begins[bounds] = inside[bounds]
    ends = inside[:-1] & ~inside[1:]
    ends[bounds[1:] - 1] = inside[bounds[1:] - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = PrefixHashes(data).of(begins, ends - begins) if len(begins) else np.empty(0, np.uint64)
    return hashes, np.searchsorted(begins, starts)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from every position on."""
    n = max(len(words) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = (out + words[i : n + i]) * _BASE
        out ^= out >> np.uint64(32)
    return out * _MIX


class Stretches:
    """The stretches of windows with one seed in a block of texts."""

    def __init__(self, texts: pa.Array, window: int, seed: int):
        words, starts = word_hashes(texts)
        inside = np.zeros(len(words) + 1, np.int32)
        fits = np.diff(starts) >= window
        np.add.at(inside, starts[:-1][fits], 1)
        np.add.at(inside, starts[1:][fits] - window + 1, -1)
        windows = np.flatnonzero(np.cumsum(inside[:-1]))
        seeds = run_hashes(words, seed)
        # The upper half of the hash, then the place: the least in ever longer runs, up to all seeds of a window.
        least = seeds >> np.uint64(32) << np.uint64(32) | np.arange(len(seeds), dtype=np.uint64)
        span, seeds_in_window = 1, window - seed + 1
        while span < seeds_in_window and len(windows):
            step = min(span, seeds_in_window - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(windows), bool)
        new[1:] = (at[1:] != at[:-1]) | (np.diff(windows) != 1)
        bounds = np.append(np.flatnonzero(new), len(windows))
        self.first, self.count = windows[bounds[:-1]], np.diff(bounds)
        self.seed = seeds[at[bounds[:-1]]].view(np.int64)
        self.text = np.searchsorted(starts, self.first, "right") - 1
        self.start = self.first - starts[self.text]
        self.words = words


def _covered(spans: list[dict] | None, words: int, window: int) -> np.ndarray:
    """Which words the repeated windows cover; a span is a start and a bit for each window from there on."""
    edges = np.zeros(words + 1, np.int64)
    for span in spans or ():
        at, bits = span["start"], span["windows"]
        while bits:
            skip = (bits & -bits).bit_length() - 1
            at, bits = at + skip, bits >> skip
            run = (~bits & bits + 1).bit_length() - 1
            edges[at] += 1
            edges[at + run - 1 + window] -= 1
            at, bits = at + run, bits >> run
    return np.cumsum(edges[:-1]) > 0


def remove_known_passages(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Remove every word in a window of ``window`` words that also starts in a text with a smaller ``key``, an integer.

    Words are what ASCII white space separates.  Windows are judged on the input, not on what is left.  Returns key, kept (the
    remaining words, joined by a space), n_words (before) and n_removed for every row.  Null texts have no words; texts
    with fewer words than a window stay whole.  Rows with equal keys leave each other alone, and so do rows without a
    key, which come after all others.
    """
    # Rows that agree in key and text also agree in the result, so these two name a text, whatever the table's order.
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("rank"), F.xxhash64(key, text).alias("print"))
    name, scratch = ["rank", "print"], Scratch(df.sparkSession)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = Stretches(block.column("text"), window, seed)
            order = np.lexsort((found.seed, found.text))
            at, of = found.seed[order], found.text[order]
            once = np.ones(len(order), bool)
            once[1:] = (at[1:] != at[:-1]) | (of[1:] != of[:-1])
            of = pa.array(of[once])
            yield pa.RecordBatch.from_arrays([pa.array(at[once]), *(block.column(c).take(of) for c in name)], names=["seed", *name])

    named = texts.select(*name, "text").mapInArrow(seeds, "seed long, rank long, print long")
    shared = scratch.store(named.groupBy("seed").count().where("count > 1").select("seed"), "seeds")
    wanted = named.join(shared, "seed", "left_semi").groupBy(*name).agg(F.collect_set("seed").alias("seeds"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = Stretches(block.column("text"), window, seed)
            lists = block.column("seeds")
            bounds = np.searchsorted(found.text, np.arange(len(block) + 1))
            use = np.concatenate([np.isin(found.seed[a:b], lists[i].values.to_numpy()) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))])
            first, count = found.first[use], found.count[use]
            begins = np.zeros(len(count) + 1, np.int64)
            np.cumsum(count, out=begins[1:])
            hashes = run_hashes(found.words, window).view(np.int64)[np.repeat(first - begins[:-1], count) + np.arange(begins[-1])]
            # The hash of a stretch is made from those of its windows.
            mixed = (hashes.view(np.uint64) ^ (np.arange(len(hashes)) - np.repeat(begins[:-1], count)).astype(np.uint64)) * _BASE
            mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
            stretch = (sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)
            of = pa.array(found.text[use])
            windows = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(found.seed[use]), pa.array(stretch), *(block.column(c).take(of) for c in name), pa.array(found.start[use], pa.int32()), windows], names=["seed", "stretch", *name, "start", "windows"])

    once = texts.select(*name, "text").join(wanted, name)
    found = scratch.store(once.mapInArrow(extend, "seed long, stretch long, rank long, print long, start int, windows array<long>"), "stretches")

    classes = found.groupBy("seed", "stretch").agg(F.min("rank").alias("first"), F.first("windows").alias("windows"))
    classes = scratch.store(classes, "classes")
    several = scratch.store(classes.groupBy("seed").count().where("count > 1").select("seed"), "seeds")
    single = scratch.store(classes.join(several, "seed", "left_semi").select("seed", "stretch", "first", F.posexplode("windows").alias("place", "window")), "windows")
    least = single.groupBy("seed", "window").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most").drop("most")
    part = single.join(least, ["seed", "window"]).where("least < first").groupBy("seed", "stretch").agg(F.expr("bit_or(shiftleft(1L, place))").alias("known"))
    classes = scratch.store(classes.select("seed", "stretch", "first").join(part, ["seed", "stretch"], "left"), "classes")

    known = F.when(F.col("rank") > F.col("first"), F.expr("shiftleft(1L, size(windows)) - 1")).otherwise(F.col("known"))
    spans = found.join(classes, ["seed", "stretch"]).select(*name, F.struct("start", known.alias("windows")).alias("span")).where("span.windows != 0")
    spans = materialize(spans.groupBy(*name).agg(F.collect_set("span").alias("spans")), "spans")
    scratch.clear()
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            kept, total, gone = [], [], []
            for t, found in zip(block.column("text").to_pylist(), block.column("spans").to_pylist()):
                words = (t or "").encode().split()
                known = _covered(found, len(words), window)
                rest = [w for w, k in zip(words, known) if not k] if found else words
                kept.append(b" ".join(rest).decode())
                total.append(len(words))
                gone.append(len(words) - len(rest))
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(kept, pa.string()), pa.array(total), pa.array(gone)], names=schema.names)

    return texts.join(spans, name, "left").select("key", "text", "spans").mapInArrow(remove, schema)
