r"""Training windows over conversations, with a loss mask.

A turn is written as ``<turn>role\ntext</turn>\n``.  Inside roles and texts a backslash is doubled, and both
marks (in roles also a line feed) get one in front, so any text can be read back exactly.

Turns are taken in order into windows of a token budget: prefix sums of the turns' tokens tell how many more
whole turns fit.  Each later window repeats the conversation's system turn and the last turns before it, up to a
limit.  Repeated turns are masked, so that every assistant text is learnt from once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import text_blocks
from ledgerlens.llm.tokens import WordEncoder

_TURN = re.compile(r"<turn>((?:[^\\\n]+|\\.)*+)\n((?:[^\\<]+|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<turn>", "\\<turn>").replace("</turn>", "\\</turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The turn as written, and where its text begins."""
    head = "<turn>" + escape(role).replace("\n", "\\\n") + "\n"
    return head + escape(text) + "</turn>\n", len(head)


def read_turns(window: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a window."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(window)]


class _Windows:
    """The windows of one conversation, made while its turns stream by."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system, self.context, self.new, self.begun = [], [], [], 0

    def add(self, turn: tuple[str, str, int], before: int) -> tuple | None:
        """Take the next turn (role, text, tokens), ``before`` being the prefix sum; returns the window it closes."""
        out = None
        room = self.budget - sum(t[2] for t in self.context)
        if self.new and before + turn[2] - self.begun > room:
            out = self.close()
            past, self.context = [t for t in self.context + out[1] if not any(t is s for s in self.system)], []
            left = min(self.history, self.budget - turn[2] - sum(t[2] for t in self.system))
            while past and past[-1][2] <= left:
                left -= past[-1][2]
                self.context.insert(0, past.pop())
            self.context, self.new, self.begun = self.system + self.context, [], before
        if not self.system and not self.context and not self.new and turn[0] == "system":
            self.system = [turn]
        self.new.append(turn)
        return out

    def close(self) -> tuple[list, list]:
        return self.context, self.new


def conversation_windows(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows over conversations given as rows of conv_id, turn, role and text.

    Returns conv_id, window (from 0), text, context_turns (how many turns at its start are repeated) and loss:
    the character ranges of assistant texts to learn from.  A window exceeds the budget only where the system turn
    and a single turn do.  Null roles and texts are empty; turns with equal numbers follow by role and text, and
    repeated rows are turns of their own.  A conversation streams through one task, which holds one window of it.
    """
    names = ["conv_id", "turn", "role", "text"]
    counted_schema = T.StructType([*(turns.schema[c] for c in names), T.StructField("tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            # Turns are counted as they are written, with their marks and escapes.
            turns = zip(block.column("role").to_pylist(), block.column("text").to_pylist())
            _, begins = WordEncoder.of(tokenizer).encode(pa.array([format_turn(role or "", text or "")[0] for role, text in turns], pa.string()))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(np.diff(begins))], names=counted_schema.names)

    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    summed = turns.select(*names).mapInArrow(count, counted_schema).withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    loss = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    schema = T.StructType([turns.schema["conv_id"], T.StructField("window", T.IntegerType()), T.StructField("text", T.StringType()), T.StructField("context_turns", T.IntegerType()), T.StructField("loss", loss)])

    def written(conv_id, number: int, context: list, new: list) -> dict:
        parts, ranges, at = [], [], 0
        for i, (role, text, _) in enumerate(context + new):
            turn, begins = format_turn(role, text)
            if role == "assistant" and i >= len(context):
                ranges.append({"start": at + begins, "end": at + len(turn) - len("</turn>\n")})
            parts.append(turn)
            at += len(turn)
        return {"conv_id": conv_id, "window": number, "text": "".join(parts), "context_turns": len(context), "loss": ranges}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current, windows, number = None, None, 0
        for batch in batches:
            for conv_id, role, text, tokens, so_far in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens", "before"))):
                if windows is None or conv_id != current:
                    if windows:
                        yield written(current, number, *windows.close())
                    current, windows, number = conv_id, _Windows(budget, history), 0
                if closed := windows.add((role or "", text or "", tokens), so_far):
                    yield written(conv_id, number, *closed)
                    number += 1
        if windows:
            yield written(current, number, *windows.close())

    return summed.mapInArrow(lambda batches: _batched(rows(batches), schema), schema)


def _batched(rows: Iterator[dict], schema: T.StructType, size: int = 500) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow, held = to_arrow_schema(schema), []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, arrow)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, arrow)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows, given in order, and sum each up.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of every turn), loss_chars and
    loss_sha256 (of the texts under the loss mask, read back) and formatted_chars.
    """
    schema = T.StructType([windows.schema["conv_id"], *(T.StructField(n, T.StringType() if "sha" in n else T.LongType()) for n in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        out = None
        for batch in batches:
            for w in batch.to_pylist():
                if w["window"] == 0:
                    if out:
                        yield out | {"turns_sha256": turns.hexdigest(), "loss_sha256": learnt.hexdigest()}
                    out, turns, learnt = {"conv_id": w["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}, hashlib.sha256(), hashlib.sha256()
                new = read_turns(w["text"])[w["context_turns"] :]
                turns.update("".join(f"{role}\n{text}\n" for role, text in new).encode())
                for x in w["loss"]:
                    text = unescape(w["text"][x["start"] : x["end"]])
                    learnt.update(text.encode())
                    out["loss_chars"] += len(text)
                out["n_turns"] += len(new)
                out["formatted_chars"] += len(w["text"])
        if out:
            yield out | {"turns_sha256": turns.hexdigest(), "loss_sha256": learnt.hexdigest()}

    return windows.mapInArrow(lambda batches: _batched(rows(batches), schema), schema)
