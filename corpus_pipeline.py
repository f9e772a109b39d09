"""From raw documents to tokens for training: five stages, each written before the next one reads it.

    run(spark, "/data/corpus")

reads ``documents.parquet`` (doc_id, text, lang, source, n_chars) in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import work_dir
from tillroll.llm import bpe, language_id, line_dedup, mixing, near_dedup

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language, the largest one of a mixture; texts without letters go.

    Without a labelled document nothing can be learned, and every language is unknown.
    """
    found = language_id.identify(docs, language_id.learn(docs.select("text", "lang")))
    return found.where(language_id.has_letter(F.col("text"))).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave lines that ten documents or more have in common only in the first; documents with nothing else go."""
    cut = line_dedup.drop_shared_lines(docs, keep_first=True)
    own = (F.col("n_dropped") == 0) | (F.btrim("text", F.lit(line_dedup.SPACE)) != "")
    return cut.where(own).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half of the tokens so that large sources, languages and forms of text weigh less than they did."""
    return mixing.calibrate(docs.withColumn("topic", mixing.text_form(F.col("text"))), share=0.5).where("kept").select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the text as it decodes from them."""
    return bpe.encode(docs.select(*COLUMNS), bpe.Vocabulary.load(), decoded="text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop shared lines", drop_shared_lines),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's rows."""
    out, docs = work_dir(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
