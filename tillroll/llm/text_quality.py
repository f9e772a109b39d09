"""Quality rules for texts, above all the frequency of their lines across documents.

Navigation, notices and other boilerplate are lines that many documents of one host share.
Every line is hashed in normal form, and the distinct documents that hold it are counted per
host.  Lines above the limit go, and a document that loses most of its words goes with them.
Simple counts of words, symbols and repetition within the text reject others before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint_root
from .batches import lists, slices
from .hot_keys import join_by_counted_keys

#: A line is common if at least this many distinct documents of a host hold it.
COMMON = 10
#: Documents whose other lines hold less than this share of their words are depleted.
LEAST_LEFT = 0.3
#: Fewest words of a document, and the largest percentage of them in repeated three-word windows.
FEWEST_WORDS, MOST_REPEATED = 50, 50

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs more than once."""
    if len(words) < 4:
        return 0
    number = dict(zip(dict.fromkeys(words), count()))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    _, pairs = np.unique(ids[:-2] * len(number) + ids[1:-1], return_inverse=True)
    _, window, times = np.unique(pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[window] > 1)
    covered = np.zeros(len(words), bool)
    for offset in range(3):
        covered[at + offset] = True
    return int(covered.sum())


def _measure(text: str) -> tuple[tuple[int, ...], list[int], list[int]]:
    """The counts of a text, and for each line its hash in normal form and its number of words."""
    data = text.encode()
    lines = data.split(b"\n")
    split = [line.split() for line in lines]  # bytes part at ASCII white space only
    words = list(chain.from_iterable(split))
    filled = [line for line, own in zip(lines, split, strict=True) if own]
    counts = (
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated_words(words),
    )
    # Lower case and single blanks; the shift makes the hash fit a signed column.
    return counts, [xxhash.xxh3_64_intdigest(b" ".join(own).lower()) >> 1 for own in split], list(map(len, split))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [_measure(text or "") for text in batch.column("text").to_pylist()]
        sizes = [len(hashes) for _, hashes, _ in rows]
        counts = [pa.array(c, pa.int64()) for c in zip(*(r[0] for r in rows), strict=True)]
        hashes, words = (lists(np.fromiter(chain.from_iterable(r[i] for r in rows), np.int64), np.array(sizes)) for i in (1, 2))
        columns = [batch.column(c) for c in ("doc_id", "host", "text_key")]
        yield pa.RecordBatch.from_arrays([*columns, *counts, hashes, words], ["doc_id", "host", "text_key", *_COUNTS, "line_hashes", "line_words"])


def _named(docs: DataFrame, host: str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text",
    )


def fails_base_rules() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def judge(docs: DataFrame, host: str = "source", common: int = COMMON, least_left: float = LEAST_LEFT) -> DataFrame:
    """Counts, verdict and common lines of each document, a row for each row of ``docs``.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, n_common_words and common_lines, the places of the lines that at least ``common``
    documents of the same ``host`` hold.  Documents with equal texts count as one, so copies alone
    don't make a line common.  ``kept`` is false if the base rules fail or if less than
    ``least_left`` of the words are in other lines.

    A null or empty text has no words and fails.  Null and empty hosts are one host.  Blank lines
    are never common.  Other columns are not used.
    """
    return _judged(docs, host, common, least_left).drop("host", "text_key")


def _judged(docs: DataFrame, host: str, common: int, least_left: float) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    measured = _named(docs, host).mapInArrow(_measured, f"doc_id long, host string, text_key long, {counts}, line_hashes array<long>, line_words array<long>").checkpoint()
    per_line = F.arrays_zip(F.col("line_hashes").alias("line"), F.col("line_words").alias("words"))
    lines = measured.select("doc_id", "host", "text_key", F.posexplode(per_line).alias("place", "of")).select(
        "doc_id", "host", "text_key", "place", F.col("of.line").alias("line"), F.col("of.words").alias("words")
    ).where("words > 0")
    # Counted by text first, so that a line of a whole host is added up on many tasks.
    texts = lines.groupBy("host", "line", "text_key").agg(F.count(F.lit(1)).alias("rows"))
    shared = texts.groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts"), F.sum("rows").alias("rows")).where(F.col("texts") >= common).drop("texts").checkpoint()
    found = join_by_counted_keys(lines, shared, ["host", "line"], "rows", shared.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
    # Rows that repeat a document have the same lines, so each place counts once.
    lost = found.groupBy("doc_id", "host", "text_key").agg(F.collect_set(F.struct("place", "words")).alias("lost"))
    both = measured.drop("line_hashes", "line_words").alias("m").join(
        lost.alias("l"), F.expr("m.doc_id <=> l.doc_id and m.host = l.host and m.text_key = l.text_key"), "left"
    ).select("m.*", "lost")
    common_words = F.coalesce(F.aggregate("lost", F.lit(0).cast("long"), lambda total, line: total + line["words"]), F.lit(0))
    left = F.col("n_words") - F.col("n_common_words")
    return both.withColumn("n_common_words", common_words).select(
        "doc_id", *_COUNTS, fails_base_rules().alias("base_failed"), (~fails_base_rules() & (left >= least_left * F.col("n_words"))).alias("kept"),
        "n_common_words", F.coalesce(F.array_sort("lost.place"), F.array().cast("array<int>")).alias("common_lines"), "host", "text_key",
    )


def clean(docs: DataFrame, host: str = "source", common: int = COMMON, least_left: float = LEAST_LEFT) -> DataFrame:
    """The documents that ``judge`` keeps, without their common lines; all columns stay.

    Repeated rows all stay; documents that only share a doc_id are judged by themselves.
    """
    judged = _judged(docs, host, common, least_left).where("kept").select(
        F.col("doc_id").alias("judged_id"), F.col("host").alias("judged_host"), F.col("text_key").alias("judged_key"), "common_lines"
    ).distinct()
    judged = judged.select(F.struct("*").alias("__judged"))
    same = (
        docs["doc_id"].cast("long").eqNullSafe(F.col("__judged.judged_id"))
        & (F.coalesce(docs[host].cast("string"), F.lit("")) == F.col("__judged.judged_host"))
        & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("__judged.judged_key"))
    )
    lines = F.filter(F.split("text", "\n", -1), lambda line, place: ~F.array_contains("__judged.common_lines", place))
    return docs.join(judged, same).withColumn("text", F.array_join(lines, "\n")).drop("__judged")
