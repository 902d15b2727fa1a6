"""A quality classifier that compares how well texts compress.

One zstandard dictionary is built from good texts and one from bad ones.  A text like the good ones gets shorter
with the first.  The difference of the two sizes, relative to their sum and to the text's length, becomes a
probability by logistic regression on labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import text_blocks

DICTIONARY_BYTES = 112_640
PART_BYTES = 4_096  # a text is compressed in parts of this size, or its own beginning would come to serve as the dictionary
SAMPLE_ROWS = 4_000  # of each label
SAMPLE_CHARS = 16_384  # longer texts aren't learnt from; they are scored whole like all others


def _dictionary(texts: list[bytes]) -> tuple[bytes, int]:
    """A trained dictionary; of texts too few or too short to train on, the texts themselves."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes(), zstandard.DICT_TYPE_FULLDICT
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:], zstandard.DICT_TYPE_RAWCONTENT


@dataclass
class CompressionClassifier:
    dictionaries: list[tuple[bytes, int]]  # of good and of bad texts
    weights: np.ndarray

    @classmethod
    def fit(cls, good: list[bytes], bad: list[bytes], odds: float | None = None) -> "CompressionClassifier":
        """Every second text goes into the dictionaries, the others into the calibration.

        ``odds`` is how many good texts there are to a bad one where the texts were drawn from, if not as here.
        With fewer than two texts of either label there is nothing to tell apart, and all texts score alike.
        """
        if min(len(good), len(bad)) < 2:
            share = (len(good) + 1) / (len(good) + len(bad) + 2)
            return cls([], np.array([np.log(share / (1 - share))]))
        model = cls([_dictionary(good[::2]), _dictionary(bad[::2])], np.zeros(4))
        x = model._features(good[1::2] + bad[1::2])
        y = np.repeat([1.0, 0.0], [len(good) // 2, len(bad) // 2])
        for _ in range(50):  # Newton's method with a slight ridge
            p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            ridge = 1e-2 * np.eye(x.shape[1])
            model.weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ model.weights)
        if odds:
            model.weights[0] += np.log(odds * len(bad) / len(good))
        return model

    def _features(self, texts: list[bytes]) -> np.ndarray:
        import zstandard

        tables = [zstandard.ZstdCompressionDict(d, dict_type=kind) for d, kind in self.dictionaries]
        for table in tables:
            table.precompute_compress(level=3)
        tools = [zstandard.ZstdCompressor(level=3, dict_data=table) for table in tables]
        good, bad = (np.array([sum(len(tool.compress(t[i : i + PART_BYTES])) for i in range(0, len(t) or 1, PART_BYTES)) for t in texts], float) for tool in tools)
        size = np.array([len(t) for t in texts], float) + 1
        return np.column_stack([np.ones(len(texts)), 10 * (bad - good) / (good + bad), 10 * (bad - good) / size, np.minimum(good, bad) / size])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        x = self._features(texts) if self.dictionaries else np.ones((len(texts), 1))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def fit_quality(documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", may_learn: Column | None = None) -> CompressionClassifier:
    """Fit on up to SAMPLE_ROWS documents of each label (1 good, 0 bad), chosen by a hash of their key.

    ``may_learn`` says, over the columns of ``labels``, which labels may be used at all.
    """
    labels = labels.where(F.col(label).isin(0, 1) & (F.lit(True) if may_learn is None else may_learn)).select(key, F.col(label).alias("__good"))
    chosen = [labels.where(F.col("__good") == good).orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS) for good in (0, 1)]
    rows = documents.select(key, text).where(F.length(text) <= SAMPLE_CHARS).join(F.broadcast(chosen[0].union(chosen[1])), key)
    rows = rows.select("__good", text, key).toArrow().sort_by(key)
    counts = dict(map(tuple, labels.groupBy("__good").count().collect()))
    odds = counts[1] / counts[0] if len(counts) == 2 else None
    found = list(zip(rows.column("__good").to_pylist(), rows.column(text).to_pylist()))
    return CompressionClassifier.fit(*([t.encode() for g, t in found if g == good] for good in (1, 0)), odds)


def score_quality(documents: DataFrame, model: CompressionClassifier, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row; a null text counts as empty."""
    schema = T.StructType([*documents.schema.fields, T.StructField(score, T.DoubleType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            scores = model.scores([(t or "").encode() for t in block.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(scores)], names=schema.names)

    return documents.mapInArrow(run, schema)
