"""SimHash near-duplicates by covering locality-sensitive hashing.

The bits of a fingerprint are dealt over the non-zero vectors of r + 1 bits, r being the distance.  Each
such vector gives one table, whose mask keeps the bits with an odd inner product.  Up to r differing bits
leave some vector orthogonal to all of theirs, so every pair within the distance agrees under some mask
(Pagh, "CoveringLSH", 2018): no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import text_blocks
from ledgerlens.llm.components import connected_components
from ledgerlens.session import materialize

DISTANCE = 2


def covering_masks(distance: int = DISTANCE) -> list[int]:
    """One 64-bit mask for each table."""
    tables = (1 << distance + 1) - 1
    return [sum(1 << i for i in range(64) if (i % tables + 1 & v).bit_count() & 1) for v in range(1, tables + 1)]


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes.

    Fewer words than a shingle has form one shingle; a text without words gives 0.
    """
    from xxhash import xxh64_intdigest

    found = text.lower().split()  # of bytes: only A-Z change, and only ASCII white space separates
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, also: tuple[str, ...] = ()) -> DataFrame:
    """key, the columns ``also`` and fingerprint (its 64 bits as a long) of every row; a null text counts as empty."""
    names = [key, *also]
    schema = T.StructType([*(df.schema[c] for c in names), T.StructField("fingerprint", T.LongType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            found = [fingerprint((t or "").encode(), words) for t in block.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), pa.array(found, pa.int64())], names=schema.names)

    return df.select(*names, text).mapInArrow(run, schema)


def _near(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that differ in one or two bits.

    Two such fingerprints have one between them that is at most a bit away from either.  Only fingerprints
    that share a bucket with another look for those, along the bits that their buckets' masks leave free.
    At most 65 fingerprints meet at one point, and all of them are linked, so a chain of links does for them.
    """
    tables = F.array(*(F.struct(F.lit(m).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bucket")) for m in ((m ^ 1 << 63) - (1 << 63) for m in covering_masks())))
    buckets = prints.select("fingerprint", F.inline(tables))
    shared = materialize(buckets.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "buckets")
    free = buckets.join(shared, ["mask", "bucket"]).groupBy("fingerprint").agg(F.expr("bit_or(~mask)").alias("free"))
    between = F.expr(
        "concat(array(fingerprint), transform(filter(sequence(0, 63), i -> getbit(free, i) = 1), i -> fingerprint ^ shiftleft(1L, i)))"
    )
    met = free.select("fingerprint", F.explode(between).alias("between")).groupBy("between").agg(F.collect_list("fingerprint").alias("met")).where("size(met) > 1")
    return met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a != b")


def near_duplicates(prints: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add component_id, the least key that links between near fingerprints reach from the row, to every row.

    ``prints`` holds the key and its ``fingerprint``; two are linked if they differ in at most two bits.
    Equal fingerprints are one node, however many rows have them.  A component's id is null only
    where all its keys are.
    """
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    linked = connected_components(_near(distinct), "a", "b")
    parts = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("part"))
    parts = materialize(parts, "parts")
    # Stored before it is joined, so that the join can split a component with very many fingerprints.
    least = materialize(parts.groupBy("part").agg(F.min("first").alias("component_id")), "least")
    groups = materialize(parts.join(least, "part").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(*prints.columns, "component_id")
