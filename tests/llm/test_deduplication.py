"""Groups of near-duplicates and repeated passages, against plain versions over all pairs."""

import hashlib
import os
import random

import numpy as np
import pytest
from plain import groups, simhash, without_repeats
from pyspark.sql import functions as F

from ledgerlens.llm.common import numbered_rows
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.repeats import remove_repeats
from ledgerlens.llm.simhash import covering_masks, fingerprints, near_duplicates
from ledgerlens.llm.vector_dedup import near_vectors

WORDS = "one two three four five six seven eight nine ten red blue green old new".split()


def prose(r, n):
    return " ".join(r.choice(WORDS) for _ in range(n))


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 620)] + [(7, 7), (9, 8), (8, 9), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 620)} | {8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_every_pair_within_the_distance_meets_under_a_mask():
    masks = covering_masks(2)
    assert len(masks) == 7
    assert all(any(not (1 << i | 1 << j) & m for m in masks) for i in range(64) for j in range(64))


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(1)
    texts = [None, "", " \t ", "Word", "two words", "ÉCOLE É école", "a\x1cb c\xa0d e"] + [prose(r, r.randint(3, 60)) for _ in range(30)]
    base = prose(r, 400)
    texts += [base, base, base.upper(), base + " end"] + [base.replace("red blue", "red new", i) for i in range(1, 5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = fingerprints(rows)
    want = [simhash(t) for t in texts]
    assert {x.doc_id: x.fingerprint % 2**64 for x in prints.collect()} == dict(enumerate(want))
    # Chains of fingerprints a bit or two apart, made up for the test.
    want += [want[10] ^ 1 << 63, want[10] ^ 1 << 63 ^ 3, want[12] ^ 5, want[12] ^ 5 ^ 1 << 40, want[12] ^ 21 ^ 1 << 40, want[14] ^ 7]
    want += [int(np.uint64(want[20]) ^ np.uint64(1 << i)) for i in range(64)]
    prints = spark.createDataFrame([(i, f - (f >> 63 << 64)) for i, f in enumerate(want)], "doc_id long, fingerprint long")
    pairs = [(i, j) for i in range(len(want)) for j in range(i) if (want[i] ^ want[j]).bit_count() <= 2]
    assert {x.doc_id: x.component_id for x in near_duplicates(prints).collect()} == dict(enumerate(groups(len(want), pairs)))


def test_simhash_groups_hold_through_rows_without_a_key(spark):
    rows = [(7, 0), (None, 3), (4, 15), (None, 1 << 40), (None, 3 << 40), (9, -1), (None, 0xFFFF << 20)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert {x.fingerprint: x.component_id for x in found} == {0: 4, 3: 4, 15: 4, 1 << 40: 4, 3 << 40: 4, -1: 9, 0xFFFF << 20: None}


def test_simhash_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, fingerprint string")
    assert near_duplicates(fingerprints(empty)).count() == 0


@pytest.mark.parametrize("crowded", [5_000, 1])
def test_repeats_equal_a_count_of_all_substrings(spark, crowded):
    r = random.Random(2)
    passages = [prose(r, 30), prose(r, 12), "é" * 40]
    texts = [None, "", "short", "la " * 60, "ab" * 45, prose(r, 40)] + [passages[0]] * 2
    for i in range(40):
        parts = [prose(r, r.randint(0, 25))]
        for p in r.sample(passages, r.randint(0, 3)):
            parts += [p[r.randint(0, 9) :], prose(r, r.randint(0, 20))]
        texts.append(r.choice(["", " "]).join(parts))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(5)
    found = {x.doc_id: x for x in remove_repeats(rows, length=50, reach=20, crowded=crowded).collect()}
    want = without_repeats(texts, 50)
    assert [(found[i].n_removed, found[i].n_spans, hashlib.sha256(found[i].kept).hexdigest()) for i in range(len(texts))] == want
    assert sum(w[0] > 0 for w in want) > 20


@pytest.mark.parametrize("crowded", [5_000, 1])
def test_repeats_are_found_whatever_the_ids(spark, crowded):
    r = random.Random(8)
    passages = [prose(r, 30), prose(r, 20)]
    texts = [f"{prose(r, r.randint(0, 25))} {r.choice(passages)[r.randint(0, 9):]} {prose(r, r.randint(0, 20))}" for _ in range(30)]
    texts += [prose(r, 40) for _ in range(10)] + [texts[0]] * 2
    # A third of the ids is null and the others stand for several texts each, made up for the test.
    rows = spark.createDataFrame([(i % 3 and i % 5 or None, i, t) for i, t in enumerate(texts)], "doc_id long, n int, text string").repartition(5)
    found = {x.n: x for x in remove_repeats(rows, length=50, reach=20, crowded=crowded).collect()}
    assert [(found[i].n_removed, found[i].n_spans, hashlib.sha256(found[i].kept).hexdigest()) for i in range(len(texts))] == without_repeats(texts, 50)


def test_repeats_of_an_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_groups_equal_a_comparison_of_all_pairs(spark):
    r = np.random.default_rng(3)
    centres = r.standard_normal((40, 16))
    points = [(c + 0.12 * r.standard_normal(16)).tolist() for c in centres for _ in range(r.integers(1, 12))]
    points += [points[0]] * 4 + [[2 * x for x in points[5]]]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, []]
    rows = spark.createDataFrame([(i, p, "x") for i, p in enumerate(points + odd)], "vec_id long, embedding array<double>, v string")
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = groups(len(points), zip(*np.nonzero(near))) + list(range(len(points), len(points) + len(odd)))
    want = {i: ((int(near[i].sum()) - 1 if i < len(points) else 0), int(c), i == c) for i, c in enumerate(root)}
    assert {x.vec_id: (x.n_links, x.component_id, x.kept) for x in near_vectors(rows).collect()} == want


def test_vectors_in_several_leaves_and_blocks(spark, monkeypatch):
    from ledgerlens.llm import vector_dedup

    monkeypatch.setattr(vector_dedup, "LEAF_ROWS", 60)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 25)
    r = np.random.default_rng(4)
    points = np.repeat(r.standard_normal((50, 32)), 12, axis=0) + 0.1 * r.standard_normal((600, 32))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = np.array([x.n_links for x in near_vectors(rows).orderBy("vec_id").collect()])
    assert (found <= want).all()
    assert found.sum() >= 0.95 * want.sum()


def test_vectors_of_an_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_row_numbers_hold_for_files_and_other_tables(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "source").where("doc_id > 3")
    for table, stored in [(files, False), (files.union(files), True), (files.withColumn("x", F.explode(F.array(F.lit(1), F.lit(2)))), True)]:
        rows = numbered_rows(table)
        assert rows.columns == [*table.columns, "__row"]
        assert rows.select("__row").distinct().count() == table.count()
        assert ("ledgerlens-tmp" in rows.inputFiles()[0]) == stored
