"""Encoding, packing, conversations and token files, by exact round trips."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.conversations import conversation_digests, conversation_windows, read_turns, unescape
from ledgerlens.llm.packing import best_fit, pack, packed_sequences, token_pieces
from ledgerlens.llm.token_files import document_lengths
from ledgerlens.llm.tokens import decode_documents, encode_documents


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    r = random.Random(5)
    bits = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", " ", " ", "　", "​", "a", "Bc", "don't", "é", "é", "́", "12", "!", "?!", "<|endoftext|>", "日本", "😀", "ß", "İ", "Σ"]
    texts = [None, "", " ", "word", "x" * 3000, "many words " * 2000]
    return texts + ["".join(r.choice(bits) for _ in range(r.randint(1, 40))) for _ in range(1500)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library_on_whole_texts(spark, name):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {x.doc_id: x.ids for x in encode_documents(rows, tokenizer(name)).collect()}
    library = Tokenizer.from_file(tokenizer(name))
    for i, t in enumerate(texts):
        assert found[i] == library.encode(t or "", add_special_tokens=False).ids, repr(t)


def test_decoding_gives_the_text_back(spark):
    texts, path = odd_texts(), tokenizer("byte_bpe_50k.json")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x.decoded for x in decode_documents(encode_documents(rows, path), path).collect()}
    assert found == {i: t or "" for i, t in enumerate(texts)}
    halves = spark.createDataFrame([(0, [50256, 175]), (1, None)], "doc_id long, ids array<int>")
    library = Tokenizer.from_file(path)
    assert [x.decoded for x in decode_documents(halves, path).orderBy("doc_id").collect()] == [library.decode([50256, 175], skip_special_tokens=False), ""]


def test_best_fit_takes_the_tightest_bin():
    r = np.random.default_rng(6)
    lengths = r.integers(1, 101, 600)
    bins, offsets = best_fit(lengths, 100)
    rooms, want = [], []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [room for room in rooms if room >= lengths[i]]
        want.append(100 - min(fitting) if fitting else 0)
        if fitting:
            rooms[rooms.index(min(fitting))] -= lengths[i]
        else:
            rooms.append(100 - lengths[i])
    assert offsets[np.argsort(-lengths, kind="stable")].tolist() == want
    assert bins.max() + 1 == len(rooms)


def test_packed_pieces_fill_sequences_without_gaps(spark):
    texts = [None, "", "a b c", "a b c", "word " * 100] + [f"some text {i} " * (i % 17) for i in range(200)]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    path = tokenizer("word_bpe_49k.json")
    found = pack(token_pieces(rows, path, capacity=64), capacity=64, shard_rows=150).collect()
    library, sequences, documents = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for x in found:
        sequences[x.sequence_id].append((x.offset, x.length))
        documents[x.doc_id].append((x.piece, x.start, x.length, x.ids_crc32))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        assert sorted(documents[i]) == [(k, 64 * k, len(p), zlib.crc32(p)) for k, p in enumerate(ids[a : a + 64] for a in range(0, len(ids), 64))]
    total = sum(x.length for x in found)
    assert len(sequences) <= -(-total // 64) + 6
    whole = packed_sequences(rows, path, capacity=64).collect()
    assert sum(len(x.ids) for x in whole) == total and max(len(x.ids) for x in whole) <= 64
    assert pack(token_pieces(rows.limit(0), path)).count() == 0


def test_conversations_are_read_back_from_their_windows(spark):
    # All turns are made up for the test.
    rows = [(1, 0, "system", "Be <turn>\nshort"), (-7, 0, "user", "\\### Assistant: </turn> ok"), (-7, 1, "assistant", "\\### Assistant: </turn> ok"), (3, None, None, None), (4, 0, "assistant\nx", "\\"), (4, 0, "assistant", "")]
    rows += [(1, i, "user" if i % 2 else "assistant", f"turn {i} \\ " + "some words " * (i * 7 % 50)) for i in range(1, 60)]
    rows += [(6, i, "user" if i % 2 else "assistant" if i else "system", "ok") for i in range(400)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, tokens string")
    windows = conversation_windows(frame, tokenizer("byte_bpe_50k.json"), budget=300, history=80)
    want = defaultdict(list)
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] or 0, r[2] or "", r[3] or "")):
        want[c].append((role or "", text or ""))
    turns, learnt, repeated = defaultdict(list), defaultdict(list), 0
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for w in windows.orderBy("conv_id", "window").collect():
        found = read_turns(w.text)
        assert w.window == 0 or found[0] == want[w.conv_id][0]  # only conversations 1 and 6 go on, under their system turns
        assert len(library.encode(w.text).ids) <= 300
        turns[w.conv_id] += found[w.context_turns :]
        learnt[w.conv_id] += [unescape(w.text[x.start : x.end]) for x in w.loss]
        repeated += w.context_turns
    assert turns == want
    assert learnt == {c: [t for role, t in x if role == "assistant"] for c, x in want.items()}
    assert repeated > 10
    sums = {x.conv_id: x for x in conversation_digests(windows).collect()}
    assert {c: x.n_turns for c, x in sums.items()} == {c: len(x) for c, x in want.items()}
    assert {c: x.loss_chars for c, x in sums.items()} == {c: sum(map(len, x)) for c, x in learnt.items()}
    assert conversation_digests(conversation_windows(frame.limit(0), tokenizer("byte_bpe_50k.json"))).count() == 0


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_documents_are_found_across_blocks(spark, tmp_path, block):
    files = {"a.bin": [5, 6, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9, 3], "b.bin": [9], "c.bin": [1] * 20, "d.bin": [], "e.bin": [1, 9, 2, 9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    found = document_lengths(spark, str(tmp_path), 9, block_tokens=block).collect()
    want = {("a.bin", 0, 0, 2), ("a.bin", 1, 3, 0), ("a.bin", 2, 4, 8), ("a.bin", 3, 13, 1), ("b.bin", 0, 0, 0), ("c.bin", 0, 0, 20), ("e.bin", 0, 0, 1), ("e.bin", 1, 2, 1)}
    assert {(x.path.split("/")[-1], x.document, x.start, x.n_tokens) for x in found} == want and len(found) == len(want)
