"""Shared helpers: table access and Arrow text buffers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize, ship_package

# Texts are worked on in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 8 << 20


# Texts are long, so an Arrow batch takes fewer rows than Spark's default, which suits short ones.
BATCH_ROWS = "1000"


def prepare(spark: SparkSession) -> None:
    """Make the session ready for tasks in Python that take whole texts."""
    ship_package(spark)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) == 10_000:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def numbered_rows(df: DataFrame) -> DataFrame:
    """The table with ``__row``, a number that no other row has and that stays the same however often it is read.

    Where the table only selects from files, each row is known by its place there.  Any other table is stored once
    with its numbers, because Spark may number the rows otherwise each time it computes them.
    """
    steps = df._jdf.queryExecution().analyzed().toString().strip().splitlines()
    if all(re.match(r"[ +-]*(Project|Filter|SubqueryAlias|Relation .* parquet$)", s) for s in steps):
        # Half the hash, so that adding to it can't overflow.
        return df.select("*", (F.shiftright(F.xxhash64("_metadata.file_path"), 1) + F.col("_metadata.row_index")).alias("__row"))
    return materialize(df.withColumn("__row", F.monotonically_increasing_id()), "rows")


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's start (one more entry for the end); nulls are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, starts, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.empty(0, np.uint8)
    return data, starts - starts[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of bounded text size; a longer text is a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(starts, starts[at] + size, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end
