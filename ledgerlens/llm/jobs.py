"""Jobs over stored tables: each reads ``<base_dir>/<table>.parquet`` and sums its operator's output up per row."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import prepare, read_table
from ledgerlens.llm.packing import pack, token_pieces
from ledgerlens.llm.passages import remove_known_passages
from ledgerlens.llm.quality import fit_quality, score_quality
from ledgerlens.llm.repeats import remove_repeats
from ledgerlens.llm.sharding import shuffle_into_shards
from ledgerlens.llm.simhash import fingerprints, near_duplicates
from ledgerlens.llm.tokens import decode_documents, encode_documents
from ledgerlens.llm.topk import top_k
from ledgerlens.llm.vector_codes import compress_vectors
from ledgerlens.llm.vector_dedup import near_vectors
from ledgerlens.session import materialize, ship_package


ACCEPTED = 0.7  # the least quality score of a document worth keeping


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of all documents whose labels are for testing only."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, base_dir, "documents")


def best_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding."""
    ship_package(spark)
    return top_k(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    prints = materialize(fingerprints(_documents(spark, base_dir)), "prints")
    found = near_duplicates(prints)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return pack(token_pieces(_documents(spark, base_dir), tokenizer_file("word_bpe_49k.json")))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of 16 and slot in it, in a reproducible random order."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, base_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(rows, 16, ["doc_id"]).withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")

    @F.pandas_udf("string")
    def digest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: hashlib.sha256(x.astype("<u4").tobytes()).hexdigest())

    coded = decode_documents(encode_documents(_documents(spark, base_dir).select("doc_id", "text"), path), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere over 400 bytes, and a digest of the rest."""
    prepare(spark)
    found = remove_repeats(_documents(spark, base_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's links to others with a cosine of at least 0.9, and its group."""
    ship_package(spark)
    return near_vectors(read_table(spark, base_dir, "embeddings"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labels outside a held-out quarter."""
    documents = _documents(spark, base_dir).select("doc_id", "text")
    model = fit_quality(documents, read_table(spark, base_dir, "labels"), "quality", may_learn=~held_out())
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def documents_without_known_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document an earlier one holds in the same passage of 13 words, and a digest of the rest."""
    prepare(spark)
    found = remove_known_passages(_documents(spark, base_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's code of eight parts, its error, and the error of all embeddings with its label."""
    ship_package(spark)
    coded, codebooks = compress_vectors(read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = materialize(coded, "codes")
    by_label = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of"])).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
