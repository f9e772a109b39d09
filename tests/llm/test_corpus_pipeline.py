"""Stages of the corpus pipeline one after the other, on texts made up here."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, lines: int = 6) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(lines))


def test_a_text_with_many_copies_stays_once(spark):
    copied = prose(0)
    texts = [prose(i) for i in range(1, 20)] + [copied] * 15
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("identify languages", "drop shared lines", "drop near-duplicates"):
        docs = stages[name](spark, docs, "")
    assert sorted(r.text for r in docs.collect()) == sorted(set(texts))


def test_mixed_and_unlabelled_texts_stay(spark):
    spelling = {"xx": "abcd", "yy": "mnop", "zz": "stuv"}

    def text(lang: str, seed: int) -> str:
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(rng.choices(spelling[lang], k=5)) for _ in range(60))

    rows = [(i, text(lang, i), lang, "web", 1) for i in range(20) for lang in spelling]
    mixed = (99, " ".join(text(lang, 99) for lang in spelling), None, "web", 1)
    docs = spark.createDataFrame([*rows, mixed, (100, "12 .. 3", None, "web", 1)], SCHEMA)
    assert corpus_pipeline.identify_languages(spark, docs, "").where("doc_id >= 99").count() == 1
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) lang", "source", "n_chars")
    assert {r.lang for r in corpus_pipeline.identify_languages(spark, unlabelled, "").collect()} == {"und"}


def test_whole_run_from_documents_to_tokens(spark, tmp_path):
    texts = [prose(i) for i in range(40)] + [prose(0), None, "", " \n", "12 .. 3", prose(50, 4_000)]
    docs = spark.createDataFrame([(i, t, "en" if i % 3 else None, f"site {i % 2}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    docs.withColumn("ids", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == ["doc_id", "lang", "source", "n_chars", "ids", "text", "n_tokens"]
    rows = tokens.collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 5
    for r in rows:
        assert r.text == texts[r.doc_id] and r.n_tokens == len(r.ids) > 0
    assert not {r.doc_id for r in rows} & {40, 41, 42, 43, 44}, "copies and texts without letters go"


def test_whole_run_without_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
