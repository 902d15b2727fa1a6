"""Stages of the corpus pipeline.  All documents are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from corpus_pipeline import cut_repeats, keep_good, keep_one_of_each_group, pack_sequences

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, n_bytes int"


def words(r, n):
    return " ".join(f"{r.choice('abcdefgh')}{r.randrange(500)}" for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "xx", None, len(t or ""), "own", 7) for i, t in rows], SCHEMA).repartition(4)


def test_every_group_keeps_one_document_whatever_the_ids(spark):
    r = random.Random(7)
    a, b, c, d, e, f = (words(r, 80) for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (5, c), (3, c), (None, c), (3, d), (3, e), (3, e.upper()), (1, e), (7, f), (7, f)]
    docs = table(spark, rows)
    found = keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    want = [(None, a), (None, b), (3, c), (3, d), (1, e), (7, f)]
    assert sorted(((x.doc_id, x.text) for x in found.collect()), key=str) == sorted(want, key=str)


def test_repeats_are_cut_and_other_columns_stay(spark):
    r = random.Random(9)
    passage, a, b, c = words(r, 150), words(r, 90), words(r, 90), words(r, 90)
    docs = table(spark, [(1, f"{a}|{passage}"), (2, f"{b}#{passage}~{a[:300]}"), (3, c), (4, None), (4, "")])
    found = cut_repeats(spark, docs, "")
    assert found.schema == docs.schema
    assert sorted((x.doc_id, x.text, x.n_chars, x.kept, x.n_bytes) for x in found.collect()) == sorted(
        (i, t, len(t), "own", 7) for i, t in [(1, f"{a}|"), (2, f"{b}#~{a[:300]}"), (3, c), (4, ""), (4, "")]
    )


def test_packing_places_every_document(spark):
    r = random.Random(10)
    found = pack_sequences(spark, table(spark, [(i, words(r, 400)) for i in range(12)] + [(99, None)]), "").collect()
    assert {x.doc_id for x in found} == {*range(12), 99}


@pytest.mark.parametrize("stage", [keep_one_of_each_group, cut_repeats, pack_sequences])
def test_stages_take_an_empty_table(spark, stage):
    assert stage(spark, table(spark, [(1, "x")]).limit(0), "").count() == 0


def test_the_whole_pipeline_on_a_small_corpus(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    good = keep_good(spark, docs, base)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    packed = corpus_pipeline.run(spark, base)
    used = packed.groupBy("sequence_id").sum("length").collect()
    assert 0 < len(used) < docs.count() and all(x[1] <= 4096 for x in used)
