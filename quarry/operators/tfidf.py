"""Term statistics and TF-IDF, exact-vocabulary and hashed.

Inputs are DataFrames of documents ``(id, text)`` holding one row per document. The
per-document steps (tokenize, count terms) work inside the document's row, so a task
holds one document's words at a time; only the per-word statistics shuffle, and they
aggregate partially per task, so very common words never pile up in one task. The vocabulary (top ``k``)
and the slot weights (``num_slots`` rows) are bounded by their parameters, which is
what makes broadcasting them safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import slot as slot_of
from quarry.functions.text import clean_tokens, counted, smooth_idf, whitespace_tokens
from quarry.operators.rows import top_k


def token_positions(docs: DataFrame, id_col: str, text: str, tokenizer=clean_tokens,
                    token_col: str = "word") -> DataFrame:
    """One row per token: ``id, position`` (0-based) and the token."""
    return (docs.select(id_col, F.posexplode(tokenizer(F.col(text))).alias("position", token_col))
            .withColumn("position", F.col("position").cast("int")))


def term_frequency(docs: DataFrame, id_col: str, text: str, mode: str = "count",
                   tokenizer=clean_tokens) -> DataFrame:
    """Weight of each word in each document: ``id, word, tf``.

    ``mode="count"`` gives raw occurrence counts; ``mode="binary"`` gives 1 for every
    word present, whatever its count.
    """
    words = docs.select(id_col, F.explode(counted(tokenizer(F.col(text)))).alias("_w"))
    tf = words.select(id_col, F.col("_w.item").alias("word"), F.col("_w.count").alias("tf"))
    if mode == "binary":
        tf = tf.withColumn("tf", F.lit(1).cast("bigint"))
    elif mode != "count":
        raise ValueError(f"unknown term frequency mode: {mode}")
    return tf


def document_frequency(docs: DataFrame, id_col: str, text: str, tokenizer=clean_tokens) -> DataFrame:
    """Number of documents containing each word: ``word, df``.

    Duplicate words are removed inside each document first, so counting rows per word
    is exact without a distinct aggregation.
    """
    words = docs.select(F.explode(F.array_distinct(tokenizer(F.col(text)))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def word_frequency(docs: DataFrame, id_col: str, text: str, tokenizer=clean_tokens) -> DataFrame:
    """Occurrences and document counts of every word: ``word, occurrences, reviews``."""
    tf = term_frequency(docs, id_col, text, tokenizer=tokenizer)
    return tf.groupBy("word").agg(F.sum("tf").cast("bigint").alias("occurrences"),
                                  F.count(F.lit(1)).alias("reviews"))


def top_vocabulary(doc_freq: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words found in the most documents, ties by word: ``rank, word, df``."""
    return top_k(doc_freq, [F.col("df").desc(), F.col("word").asc()], k).select("rank", "word", "df")


def document_count(docs: DataFrame) -> Column:
    """Number of documents as a lazy scalar, including those without tokens."""
    return docs.agg(F.count(F.lit(1))).scalar()


def vocabulary_idf(docs: DataFrame, id_col: str, text: str, k: int = 100) -> DataFrame:
    """The top-``k`` vocabulary with smoothed IDF: ``word, df, idf``."""
    vocab = top_vocabulary(document_frequency(docs, id_col, text), k)
    return vocab.select("word", "df", smooth_idf(document_count(docs), F.col("df")).alias("idf"))


def tfidf(docs: DataFrame, id_col: str, text: str, k: int = 100, mode: str = "count",
          idf: DataFrame | None = None) -> DataFrame:
    """TF-IDF of the vocabulary words present in each document: ``id, word, tf, tf_idf``.

    The vocabulary has at most ``k`` rows, so it is broadcast to the join. A vocabulary
    already computed (``word, idf``) can be passed in as ``idf``.
    """
    idf = idf if idf is not None else vocabulary_idf(docs, id_col, text, k)
    tf = term_frequency(docs, id_col, text, mode).join(F.broadcast(idf.select("word", "idf")), "word")
    return tf.select(id_col, "word", "tf", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def collected_vocabulary(docs: DataFrame, id_col: str, text: str, k: int = 100) -> dict[str, float]:
    """The IDF of each vocabulary word, at most ``k``, in rank order."""
    vocab = vocabulary_idf(docs, id_col, text, k).orderBy(F.col("df").desc(), "word").collect()
    return {r["word"]: r["idf"] for r in vocab}


def weighted_words(docs: DataFrame, id_col: str, text: str, idf: dict[str, float], mode: str = "count") -> DataFrame:
    """The vocabulary words of each document in its one row: ``id, words``, an array of ``word, tf, tf_idf``."""
    if mode not in ("count", "binary"):
        raise ValueError(f"unknown term frequency mode: {mode}")
    weights = F.create_map(*(F.lit(x) for pair in idf.items() for x in pair)).cast("map<string,double>")
    tf = lambda w: w["count"] if mode == "count" else F.lit(1).cast("bigint")
    words = F.transform(counted(clean_tokens(F.col(text))), lambda w: F.struct(
        w["item"].alias("word"), tf(w).alias("tf"), (tf(w) * weights[w["item"]]).alias("tf_idf")))
    return docs.select(id_col, F.filter(words, lambda w: w["tf_idf"].isNotNull()).alias("words"))


def widen_words(weighted: DataFrame, id_col: str, words: Sequence[str], fill: float | None = None) -> DataFrame:
    """Rows of :func:`weighted_words` with one column per word, NULL (or ``fill``) where it is absent."""
    found = weighted.select(id_col, F.map_from_entries(F.transform("words", lambda w: F.struct(w["word"], w["tf_idf"]))).alias("_found"))
    out = found.select(id_col, *(F.col("_found")[word].alias(word) for word in words))
    return out if fill is None else out.fillna(fill, subset=list(words))


def tfidf_matrix(docs: DataFrame, id_col: str, text: str, k: int = 100, mode: str = "count",
                 fill: float | None = None) -> DataFrame:
    """TF-IDF of the vocabulary words as a matrix (see :func:`widen_words`)."""
    idf = collected_vocabulary(docs, id_col, text, k)
    return widen_words(weighted_words(docs, id_col, text, idf, mode), id_col, list(idf), fill)


# ---------------------------------------------------------------- hashed features

def slot_counts(text: Column, num_slots: int = 1000, tokenizer=whitespace_tokens) -> Column:
    """Tokens of a text in each slot that it uses, as ``array<struct<item, count>>`` by slot."""
    return counted(F.transform(tokenizer(text), lambda token: slot_of(token, num_slots)))


def hashing_tf(docs: DataFrame, id_col: str, text: str, num_slots: int = 1000,
               tokenizer=whitespace_tokens) -> DataFrame:
    """Token counts hashed into ``num_slots`` slots: ``id, slot, tf`` (double).

    A token's slot is ``h(token) mod num_slots``; collisions add up. Documents with
    NULL text are left out.
    """
    found = docs.where(F.col(text).isNotNull()).select(id_col, F.explode(slot_counts(F.col(text), num_slots, tokenizer)).alias("_s"))
    return found.select(id_col, F.col("_s.item").alias("slot"), F.col("_s.count").cast("double").alias("tf"))


def fit_slot_idf(tf: DataFrame, id_col: str, n_docs: Column, num_slots: int = 1000) -> DataFrame:
    """Smoothed IDF of every slot from hashed term frequencies: ``slot, df, idf``.

    ``n_docs`` is the number of fitting documents; slots no document uses get df 0.
    """
    spark = tf.sparkSession
    df = tf.groupBy("slot").agg(F.count(F.lit(1)).alias("df"))
    slots = spark.range(num_slots).select(F.col("id").cast("int").alias("slot"))
    full = slots.join(df, "slot", "left").withColumn("df", F.coalesce(F.col("df"), F.lit(0)).cast("bigint"))
    return full.select("slot", "df", smooth_idf(n_docs, F.col("df")).alias("idf"))
