"""Plain versions of the operators, over lists held in memory, to compare with."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
from xxhash import xxh64_intdigest


def groups(n, links):
    """The least index each of n nodes can reach."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def simhash(text, words=3):
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = [b" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def without_repeats(texts, length):
    """Number of removed bytes and of removed runs, and the rest's digest, of every text."""
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        rest = bytes(b for b, g in zip(t, gone) if not g)
        out.append((int(gone.sum()), runs, hashlib.sha256(rest).hexdigest()))
    return out


def top_k(rows, queries, k, scale=256):
    vectors = {i: np.floor(np.array(v, float) * scale).astype(np.int64) for i, v in rows}
    out = defaultdict(list)
    for q in queries:
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]
        out[q] = [(i, -s) for s, i in best]
    return out
