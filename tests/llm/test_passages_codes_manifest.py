"""Known passages, vector codes and manifests, against plain versions over lists."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import manifest_proofs, row_digest
from ledgerlens.llm.passages import remove_known_passages
from ledgerlens.llm.vector_codes import compress_vectors, distances, hilbert, shortlist


def without_known(rows, length):
    first = {}
    words = [(t or "").encode().split() for _, t in rows]
    for (key, _), w in zip(rows, words):
        for i in range(len(w) - length + 1):
            window = tuple(w[i : i + length])
            first[window] = min(first.get(window, 1 << 70), 1 << 69 if key is None else key)
    out = []
    for (key, _), w in zip(rows, words):
        gone = np.zeros(len(w), bool)
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < (1 << 69 if key is None else key):
                gone[i : i + length] = True
        out.append((key, b" ".join(x for x, g in zip(w, gone) if not g).decode(), len(w), int(gone.sum())))
    return sorted(out, key=str)


def test_known_passages_equal_a_count_of_all_windows(spark):
    r = random.Random(11)

    def prose(n):
        return [f"{r.choice('abcdefg')}{r.randrange(40)}" for _ in range(n)]

    passages = [prose(40), prose(13), prose(14), ["la"] * 30, ["x", "y"] * 12]
    rows = [(0, None), (1, ""), (2, " \t\n "), (3, "word"), (4, "é\xa0b\x85c \x1cd"), (5, "same " * 13), (6, "same " * 12), (7, "same " * 5_000)]
    for i in range(80):
        words = prose(r.randint(0, 30))
        for p in r.sample(passages, r.randint(0, 3)):
            words += p[r.randint(0, 4) : len(p) - r.randint(0, 4)] + prose(r.randint(0, 20))
        rows.append((r.choice([None, 5, *range(8, 70)]), r.choice([" ", "\n", " \t"]).join(words)))
    rows += [rows[30], (90, rows[30][1]), (91, rows[30][1]), (-3, rows[40][1])] + [rows[50]] * 5
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, kept string, seed int").repartition(5)
    found = sorted(map(tuple, remove_known_passages(df).collect()), key=str)
    want = without_known(rows, 13)
    assert found == want
    assert sum(x[3] > 0 for x in want) > 30
    assert remove_known_passages(df.limit(0)).count() == 0


def test_a_hilbert_curve_moves_one_step_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = hilbert(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_a_shortlist_holds_every_nearest_entry():
    r = np.random.default_rng(5)
    for _ in range(200):
        entries, points = r.integers(-20, 20, (16, 3)), r.integers(-6, 6, (9, 3)) + r.integers(-15, 15, 3)
        near = shortlist(points.min(axis=0), points.max(axis=0), entries)
        assert set(distances(points, entries).argmin(axis=1)) <= set(near)


def plain_codes(vectors, parts, entries, rounds):
    points = np.array([[int(np.floor(4096 * float(x))) for x in v] for v in vectors], np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()

    def nearest(p):
        d = ((points[:, p, None, :] - books[p][None]) ** 2).sum(axis=2)
        return d.argmin(axis=1), d.min(axis=1)

    for _ in range(rounds):
        for p in range(parts):
            entry = nearest(p)[0]
            for e in set(entry.tolist()):
                own = points[entry == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    found = [nearest(p) for p in range(parts)]
    return [x.tolist() for x in np.stack([f[0] for f in found], 1)], sum(f[1] for f in found).tolist(), books


@pytest.mark.parametrize("rows", [3, 900])
def test_vector_codes_equal_plain_k_means(spark, rows):
    r = np.random.default_rng(6)
    points = (r.standard_normal((12, 16))[r.integers(0, 12, rows)] + 0.2 * r.standard_normal((rows, 16))).astype(np.float32)
    points[rows // 2 :: 3] = points[0]  # a large group of equal vectors
    odd = [(-1, None), (-2, [None] + [1.0] * 15), (-3, [float("nan")] * 16), (-4, [float("inf")] * 16), (-5, [])]
    table = [(i, v, "x", 1) for i, v in [*odd, *enumerate(points.tolist())]]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, code string, part int").repartition(4)
    coded, books = compress_vectors(df)
    code, error, want = plain_codes(points, 8, 16, 6)
    assert books.tolist() == want.tolist()
    found = coded.orderBy("vec_id").collect()
    assert [(x.vec_id, x.code, x.error) for x in found] == list(zip(range(rows), code, error))


def test_vectors_that_have_no_code(spark):
    df = spark.createDataFrame([(1, [1.0] * 7), (2, None)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError):
        compress_vectors(df)
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1e9] * 8)], df.schema))
    assert compress_vectors(df.where("vec_id = 2"))[0].count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def up(nodes):
    """All levels above some nodes, and each node's siblings from the lowest level up."""
    beside, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = range(at // 3 * 3, min(at // 3 * 3 + 3, len(nodes)))
            beside[i].append(([nodes[j] for j in run if j < at], [nodes[j] for j in run if j > at]))
            own[i] = at // 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def plain_proofs(rows):
    trees = defaultdict(list)
    for source, key, leaf, received in rows:
        trees[source is not None, (source or "").encode()].append((key is not None, key or 0, leaf, received))
    order = sorted(trees)
    subtrees = [up([x[2] for x in sorted(trees[s])]) for s in order]
    root, above = up([t[0] for t in subtrees])
    out = []
    for s, (subroot, beside), top in zip(order, subtrees, above):
        for (named, key, leaf, received), way in zip(sorted(trees[s]), beside):
            folded = received
            for before, after in way + top:
                folded = sha(*before, folded, *after)
            proof = sha(*(x for before, after in way + top for x in before + after))
            out.append((key if named else None, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [3, 1], [1, 2, 3, 4, 9, 10, 28, 730, 2200]])
def test_proofs_equal_those_of_whole_trees(spark, sizes):
    # Sources and received digests are made up for the test.
    r = random.Random(12)
    rows = []
    for source, n in zip([None, "", "Z", "a", "é", "web", "w", "x", "y"], sizes):
        for i in range(n):
            leaf = sha(f"{source}{i}")
            rows.append((source, r.choice([None, i, i, i // 2]), leaf, sha("other") if i % 5 == 1 else leaf))
    rows += [rows[-1]] * 3
    df = spark.createDataFrame(rows, "source string, doc_id long, leaf string, received string").repartition(5)
    found = sorted(map(tuple, manifest_proofs(df).collect()), key=str)
    assert found == plain_proofs(rows)


def test_a_manifest_of_an_empty_table(spark):
    assert manifest_proofs(spark.createDataFrame([], "source string, doc_id long, leaf string, received string")).count() == 0


def test_digest_of_a_row(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == sha("2:12", "-", "2:é")
