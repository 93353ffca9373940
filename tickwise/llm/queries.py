"""The operators over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (byte_bpe, divergence, ngram_join, packing, quality, rank_bpe, secrets, sentence_pieces, substring_dedup,
                          vector_dedup, vector_search)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, to plan training budgets."""
    return byte_bpe.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, checked by decoding them."""
    return sentence_pieces.encode_texts(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold credentials."""
    return secrets.secret_digests(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1,024."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return vector_search.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vectors of a label nearly repeat others, and which one of each group to keep."""
    return vector_dedup.link_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of 20 words from earlier ones."""
    return substring_dedup.repeat_digests(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is accepted."""
    rows = quality.assess(_table(spark, tables_dir, "documents").select("doc_id", "lang", "text"),
                          _table(spark, tables_dir, "labels"), keep_text=False)
    return rows.select("doc_id", "lang", F.col("_perplexity").alias("perplexity"), F.col("_accepted").alias("accepted"))


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    file = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = rank_bpe.encode_texts(_table(spark, tables_dir, "documents"), file).drop("starts")
    return rank_bpe.decode_ids(encoded, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the words that set each one off."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"))
