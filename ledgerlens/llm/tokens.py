"""Byte-pair encoding by distinct words, and decoding by a table of pieces.

Text is cut into words where the tokenizer would cut it too: at white space and stops that follow other text.
Each block of documents gets a table of its distinct words, every distinct word is encoded once, and
the ids are joined back by the words' positions.  Frequent words stay in a bounded table that later
blocks of the same Python worker reuse.  The ids equal those of the ``tokenizers`` library on whole texts.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.common import text_blocks, text_buffer

_KEPT_WORDS = 200_000
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_STOP = np.isin(np.arange(256), list(b".,;:!?"))  # occur in no special token
# White space beyond ASCII, as UTF-8 bytes read as one number.
_WIDE_SPACE = np.array([int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def word_starts(data: np.ndarray) -> np.ndarray:
    """Positions of ASCII white space that follows other text, and of stops that follow an ASCII letter."""
    space = _SPACE[data]
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    odd = np.flatnonzero(data[cuts - 1] >= 0x80)
    if len(odd):
        at = cuts[odd]
        last = data[at - 1].astype(np.int64) | data[at - 2].astype(np.int64) << 8
        wide = np.isin(last, _WIDE_SPACE) | np.isin(last | np.where(at > 2, data[at - 3], 0).astype(np.int64) << 16, _WIDE_SPACE)
        cuts = np.delete(cuts, odd[wide])
    return np.concatenate([cuts, np.flatnonzero(_STOP[data[1:]] & _LETTER[data[:-1]]) + 1])


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all runs ``start .. start + length`` end to end, and where each run begins among them."""
    begins = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=begins[1:])
    return np.repeat(starts - begins[:-1], lengths) + np.arange(begins[-1]), begins


class WordEncoder:
    """Encodes blocks of texts with one tokenizer file."""

    _open: dict[tuple[str, bool], "WordEncoder"] = {}

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        self.kept: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str, plain: bool = False) -> "WordEncoder":
        """The worker's encoder for this file, opened once.  ``plain`` reads special tokens' strings as ordinary text."""
        if (path, plain) not in cls._open:
            cls._open[path, plain] = cls(path, plain)
        return cls._open[path, plain]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        found = [self.kept.get(w) for w in words]
        new = [i for i, x in enumerate(found) if x is None]
        for k in range(0, len(new), 20_000):
            part = new[k : k + 20_000]
            for i, e in zip(part, self.tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False)):
                found[i] = array("I", e.ids).tobytes()
            if len(self.kept) < _KEPT_WORDS:
                self.kept.update((words[i], found[i]) for i in part if len(words[i]) < 64)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and where each text's ids begin (one more entry for the end)."""
        data, starts = text_buffer(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(starts), np.int64)
        bound = np.zeros(len(data) + 1, bool)
        bound[word_starts(data)] = bound[starts] = True
        bounds = np.flatnonzero(bound)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        pieces = self._encode_words(words.dictionary.to_pylist())
        table = np.frombuffer(b"".join(pieces), np.uint32)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        codes = words.indices.to_numpy()
        at, begins = spread((np.cumsum(lengths) - lengths)[codes], lengths[codes])
        return table[at], begins[np.searchsorted(bounds, starts)]


def encode_documents(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace ``text`` by ``ids``, the whole text's token ids as the ``tokenizers`` library gives them.

    ``tokenizer`` is the path of a tokenizer file every executor can read.  No special tokens are added.
    Null and empty texts get an empty array; other columns and repeated rows pass through.
    """
    names = [c for c in df.columns if c != text]
    schema = T.StructType([*(df.schema[c] for c in names), T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        for block in text_blocks(batches, text):
            flat, begins = encoder.encode(block.column(text))
            lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(flat.view(np.int32)))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), lists], names=[*names, ids])

    return df.mapInArrow(run, schema)


def byte_pieces(path: str) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer file.

    Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocabulary = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = bytes(to_byte[c] for c in piece) if all(c in to_byte for c in piece) else piece.encode()
    return pieces


def decode_documents(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, decoded from ``ids`` by joining every id with its piece; a null array gives an empty text.

    The table of pieces is as large as the vocabulary, so every task holds it.
    """
    schema = T.StructType([*df.schema.fields, T.StructField(text, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = byte_pieces(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [b"".join([pieces[i] for i in x]).decode("utf-8", "replace") if x else "" for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, text])

    return df.mapInArrow(run, schema)
