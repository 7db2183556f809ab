"""The operators applied to the tables of a data folder with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (byte_bpe, decontaminate, embedding_dedup, hidden_markov, language_id,
                        minhash_dedup, mixing, secret_scan, substring_dedup, token_counts)
from quarry.operators.rows import with_row_number
from quarry.tables import read_table, written


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    ranks = token_counts.piece_ranks(vocabulary("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), ranks)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the credentials in every document."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(places(base), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to three quarters or more."""
    return minhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def in_fold(folds: int, fold: int) -> F.Column:
    """Whether the checksum of the document id puts a document into ``fold`` of ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language_id.fit_profiles(docs.where(~in_fold(4, 2)))
    return language_id.identify(docs, profiles).select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, whole or slightly edited."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token identifiers and of the text decoded from them."""
    return token_digests(read_table(spark, data_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs`` with the multilingual byte vocabulary and digest both results."""
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under word frequencies and under a hidden Markov model; a tenth is held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = hidden_markov.score(docs, docs.where(~in_fold(10, 0)))
    return scores.select("doc_id", in_fold(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine similarity of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document's passage, and a digest of the rest."""
    return substring_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes, three repetitions at most.

    The sources weigh 5, 2 and 1 by turns in the order of their names, the missing name last.
    """
    docs = written(mixing.measure(read_table(spark, data_dir, "documents")).drop("text"), "document-sizes")
    names = docs.select(F.isnull("source").alias("missing"), "source").distinct()
    turn = F.pmod(F.col("row_number") - 1, F.lit(3))
    weights = with_row_number(names, ["missing", "source"]).select("source", F.when(turn == 0, 5).when(turn == 1, 2).otherwise(1).alias("weight"))
    return mixing.take(docs, mixing.plan_sources(docs, weights)).select("doc_id", "size", "source_size", "target", "taken")
