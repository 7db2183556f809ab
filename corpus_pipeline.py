"""From raw documents to token identifiers for training, in stages that each write a table.

    run(spark, "/path/to/tables")

applies ``STAGES`` to the ``documents`` table. A stage takes (spark, docs, sf_dir) and
returns a DataFrame; the next one reads it back from Parquet, so a failed run loses one
stage at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontaminate, language_id, minhash_dedup, queries, secret_scan
from quarry.llm.tables import drop_keys, with_distinct_ids
from quarry.tables import read_table, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found: those without a letter, or all if none has a label to learn from."""
    return language_id.keep_identified(docs, language_id.fit_profiles(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows with the same doc_id and different texts are different documents. Of rows equal in
    both, as after a second delivery, one stays.
    """
    rows, repeated = with_distinct_ids(docs)
    found = minhash_dedup.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"))
    copies = written(found.where("not kept").select(F.col("doc_id").alias("row_id")).distinct(), "copies")
    rest = drop_keys(rows, copies, "row_id")
    if repeated:
        rest = rest.where("row_id >= 0").unionAll(rest.where("row_id < 0").dropDuplicates(["row_id"]))
    return rest.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token identifiers of each document, with their number."""
    ranks = byte_bpe.read_ranks(queries.vocabulary("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", hide_secrets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``, each to what the one before has kept."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
