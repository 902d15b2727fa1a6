"""From raw documents to packed training sequences: filter, deduplicate, cut repeats out, pack.

Each stage takes (spark, docs, base_dir), docs being the table that the stage before it left, and returns a
DataFrame.  ``run`` stores every stage's result as Parquet and reads it again, so a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import numbered_rows, prepare, read_table
from ledgerlens.llm.jobs import ACCEPTED, held_out, tokenizer_file
from ledgerlens.llm.packing import pack, token_pieces
from ledgerlens.llm.quality import fit_quality, score_quality
from ledgerlens.llm.repeats import texts_without_repeats
from ledgerlens.llm.simhash import fingerprints, near_duplicates
from ledgerlens.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    prepare(spark)
    model = fit_quality(docs, read_table(spark, base_dir, "labels"), "quality", may_learn=~held_out())
    return score_quality(docs, model, score="__score").where(F.col("__score") >= ACCEPTED).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the least doc_id.

    Only texts make a group, so different texts all stay where they share a doc_id or have none.  Within a group a
    null doc_id comes last, and of equal ones a single row stays.
    """
    prepare(spark)
    rows = numbered_rows(docs)
    groups = near_duplicates(materialize(fingerprints(rows, "__row", also=("doc_id",)), "prints"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first")
    kept = materialize(groups.groupBy("component_id").agg(first).select("first.__row"), "kept")
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the passages of 400 bytes or more that occur more than once."""
    prepare(spark)
    return texts_without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    prepare(spark)
    return pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality filter", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), "corpus")
    return docs
