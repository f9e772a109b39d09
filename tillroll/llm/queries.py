"""The operators applied to a folder of Parquet tables: ``documents``, ``benchmark``, ``embeddings`` and ``pages``.

Each function takes a session and the folder and returns its whole result, in most cases a row
for each row of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    bpe,
    centroids,
    embedding_dedup,
    language_id,
    language_model,
    lexical_search,
    line_dedup,
    mixing,
    near_dedup,
    passage_dedup,
    text_quality,
    url_filter,
)

#: Which web addresses are let through or blocked whatever their spelling.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is held out: a fixed share of doc_ids by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one that is kept."""
    return near_dedup.near_duplicates(_documents(spark, data_dir))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines found in ten documents or more are dropped."""
    return line_dedup.line_counts(_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model that learned from six sevenths of them."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(F.col("doc_id"), 7, 2)
    scored = language_model.score(docs, language_model.learn(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labels of two thirds of them."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(F.col("doc_id"), 3, 1)
    likelihoods = language_id.learn(docs.where(~held_out).select("text", "lang"))
    return language_id.identify(docs.select("doc_id", "text"), likelihoods).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a sample of half the tokens with flattened source, language and form shares keeps."""
    docs = _documents(spark, data_dir).withColumn("topic", mixing.text_form(F.col("text")))
    return mixing.calibrate(docs, share=0.5).select("doc_id", "source", "lang", "topic", "tokens", "probability", "kept", "raked")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return bpe.token_digests(_documents(spark, data_dir), bpe.Vocabulary.load())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages that an earlier one has are removed."""
    left = passage_dedup.drop_repeated_passages(_documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each vector belongs to, and its number of links."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is let through, by rule or by its spelling."""
    return url_filter.judge(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's words and repetitions, and whether the quality rules keep it."""
    return text_quality.judge(_documents(spark, data_dir)).drop("common_lines")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return lexical_search.search(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector among eight, with its distance from the centroid."""
    return centroids.cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
