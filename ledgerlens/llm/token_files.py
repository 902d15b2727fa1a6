"""Document lengths in flat token files that have no index.

A file holds token ids of fixed width, one document after the other, each ended by a separator id.  Files are
read in blocks, side by side; every block reports where its separators are, and a prefix scan over the
blocks finds where the document began that each block's first separator ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4 << 20


def open_store(path: str):
    """The file system of a path as Spark writes it, and the path there."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", path))


def document_lengths(spark: SparkSession, path: str, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """path, document (from 0 in its file), start and n_tokens of every document in the files under ``path``.

    ``width`` is an id's size in bytes (little-endian).  Neither start nor n_tokens counts separators' own
    tokens in a length; two separators in a row enclose an empty document.  Tokens after the last separator
    are a document too.  An empty file has no documents.  A file that ends within an id raises an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(path).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / (width * block_tokens))))
    blocks = files.where("length > 0").select("path", "length", starts.alias("block")).repartition("path", "block")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, length, block in zip(*(c.to_pylist() for c in batch.columns)):
                if length % width:
                    raise ValueError(f"{name} ends within a token id")
                store, at = open_store(name)
                with store.open_input_file(at) as f:
                    f.seek(block * block_tokens * width)
                    ids = np.frombuffer(f.read(block_tokens * width), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + block * block_tokens
                yield pa.RecordBatch.from_pylist([{"path": name, "block": block, "tokens": length // width, "ends": ends.tolist()}], pa.schema([("path", pa.string()), ("block", pa.int64()), ("tokens", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    scanned = blocks.mapInArrow(scan, "path string, block long, tokens long, ends array<long>")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("block"))) == 1
    stitched = scanned.select(
        "path",
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.array_max("ends") + 1).over(earlier), F.lit(0).cast("long")).alias("open"),
        # The file's end closes what follows the last separator.
        F.when(last & (F.coalesce(F.greatest(F.array_max("ends") + 1, F.max(F.array_max("ends") + 1).over(earlier)), F.lit(0)) < F.col("tokens")), F.concat("ends", F.array("tokens"))).otherwise(F.col("ends")).alias("ends"),
    )
    begins = F.concat(F.array("open"), F.transform("ends", lambda x: x + 1))
    found = stitched.select("path", "documents", F.posexplode(F.arrays_zip(F.slice(begins, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))))
    return found.select("path", (F.col("documents") + F.col("pos")).alias("document"), F.col("col.start").alias("start"), (F.col("col.end") - F.col("col.start")).alias("n_tokens"))
