"""Top-k search against all pairs, shards against their laws, and the classifier on held-out texts."""

import random
from collections import defaultdict

import numpy as np
import pytest
from plain import top_k as plain_top_k
from pyspark.sql import functions as F

from ledgerlens.llm.quality import fit_quality, score_quality
from ledgerlens.llm.sharding import Permutation, shuffle_into_shards
from ledgerlens.llm.topk import top_k


@pytest.mark.parametrize("shard_rows", [32_768, 90])
def test_top_k_equals_all_pairs(spark, shard_rows):
    r = np.random.default_rng(7)
    points = np.repeat(r.standard_normal((60, 8)), 10, axis=0) + 0.2 * r.standard_normal((600, 8))
    points[100:140] = points[100]  # ties
    rows = list(enumerate(points.round(2).tolist()))
    odd = [(1000, None), (1010, [None] + [1.0] * 7), (1020, [float("nan")] * 8), (1030, [float("-inf")] * 8), (1040, [])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd + rows[:3]], "vec_id long, embedding array<double>, score int")
    found = defaultdict(dict)
    for x in top_k(frame, F.col("vec_id") % 10 == 0, 5, shard_rows=shard_rows).collect():
        found[x.query_id][x.rank] = (x.vec_id, x.score)
    want = plain_top_k(rows, [i for i, _ in rows if i % 10 == 0], 5)
    assert {q: [x[i] for i in range(1, 6)] for q, x in found.items()} == want


def test_top_k_of_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, [-1.0, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(x) for x in top_k(rows, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 0)]
    assert top_k(rows.limit(0), F.col("vec_id") == 0, 5).count() == 0
    assert top_k(rows.limit(1), F.col("vec_id") == 0, 5).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 5, 1000, 4097])
def test_a_permutation_and_its_inverse(rows):
    order = Permutation(rows, seed=3)
    places = order.place(np.arange(rows))
    assert sorted(places) == list(range(rows))
    assert order.number(places).tolist() == list(range(rows))
    assert rows < 1000 or (places != Permutation(rows, seed=4).place(np.arange(rows))).mean() > 0.9


def test_shards_differ_by_one_row_and_have_no_gaps(spark):
    rows = [(i * 7 % 501, "x") for i in range(500)] + [(3, "x")] * 300 + [(None, None)] * 3
    frame = spark.createDataFrame(rows, "doc_id long, slots string")
    found = shuffle_into_shards(frame.repartition(7), 16, ["doc_id"]).collect()
    slots = defaultdict(list)
    for x in found:
        slots[x.shard].append(x.slot)
    assert len(found) == 803 and set(map(len, slots.values())) == {50, 51}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shuffle_into_shards(frame.repartition(3), 16, ["doc_id"]).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert shuffle_into_shards(frame.limit(0), 16, ["doc_id"]).count() == 0


def test_the_classifier_tells_unseen_texts_apart(spark):
    r = random.Random(8)
    words = ["".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 7))) for _ in range(800)]

    def text(good):
        body = " ".join(r.choice(words) for _ in range(r.randint(30, 200)))
        return body + "." if good else body.upper().replace(" ", "!! ")

    rows = [(i, text(i % 3), i) for i in range(900)] + [(900, None, 0), (901, "", 0), (902, "a word " * 20_000, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(901, None)], "doc_id long, quality int")
    model = fit_quality(documents, labels, "quality", may_learn=F.col("doc_id") % 4 != 2)
    scores = {x.doc_id: x.score for x in score_quality(documents, model).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())
    unseen = [i for i in range(900) if i % 4 == 2]
    assert np.mean([(scores[i] >= 0.7) == (i % 3 > 0) for i in unseen]) > 0.97


def test_the_classifier_without_labels(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = fit_quality(documents, spark.createDataFrame([], "doc_id long, quality int"), "quality")
    assert [x.score for x in score_quality(documents, model).collect()] == [0.5, 0.5]
