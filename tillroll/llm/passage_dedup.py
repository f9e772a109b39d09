"""Remove long passages that an earlier document already has.

Phrases of 16 words are sampled from each text so that any 50 words in a row hold one: the
same one wherever they stand.  Phrases found in several texts are confirmed as recurring.
Each task then compiles the phrases of its own documents into an Aho-Corasick automaton and
streams the documents through it, a letter per word, to locate every occurrence.  The windows
of 50 words around the occurrences are compared by their hashes, and a window that starts in
an earlier document is removed.

Texts that are equal as a whole are searched once.  The automata are sharded with the
documents, so their number grows with the corpus and their size does not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import checkpoint_root
from .batches import slices

WINDOW = 50
PHRASE = 16
_STARTS = WINDOW - PHRASE + 1  # phrases in a window


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` words in a row, put together from runs of 1, 2, 4 ... words."""
    n = len(words) - length + 1
    total, at, size, run = np.zeros(n, np.uint64), 0, 1, words
    while size <= length:
        if length & size:
            total = (total ^ (total >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + run[at:at + n]
            at += size
        run = (run[:-size] ^ (run[:-size] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + run[size:]
        size *= 2
    return total ^ (total >> np.uint64(31))


def _letters(words: np.ndarray) -> str:
    """An ASCII letter for each word."""
    return (words % np.uint64(126) + np.uint64(1)).astype(np.uint8).tobytes().decode("ascii")


def _sample(words: np.ndarray) -> list[str]:
    """Of every window, the phrase with the smallest hash."""
    if len(words) < WINDOW:
        return []
    phrases = _runs(words, PHRASE)
    least, size = phrases, 1
    while 2 * size <= _STARTS:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = _STARTS - size
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    letters = _letters(words)
    _, at = np.unique(phrases, return_index=True)
    at = at[np.isin(phrases[at], least)]
    return [letters[i:i + PHRASE] for i in at.tolist()]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=4 << 20):
        texts = batch.column("text").to_pylist()
        words = [t.split() for t in texts]  # on bytes: ASCII white space only
        phrases = [list(dict.fromkeys(_sample(_hashes(w)))) for w in words]
        keys = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(w) for w in words], pa.int32()), pa.array(keys, pa.binary()), pa.array(phrases, pa.list_(pa.string()))],
            ["doc_id", "text_hash", "n_words", "text_key", "phrases"],
        )


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the distinct windows of each document that hold a recurring phrase."""
    for batch in slices(batches, limit=4 << 20):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in set(batch.column("phrases").flatten().to_pylist()):
            automaton.add_word(phrase)
        automaton.make_automaton()
        found, sizes = [], []
        for text in batch.column("text").to_pylist():
            words = _hashes(text.split())
            last = np.fromiter((end for end, _ in automaton.iter(_letters(words))), np.int64)
            # A phrase from word p on is in the windows that start at p - 34 to p.
            edges = np.zeros(len(words) + 1, np.int64)
            starts = last - (PHRASE - 1)
            np.add.at(edges, np.maximum(starts - (_STARTS - 1), 0), 1)
            np.add.at(edges, starts + 1, -1)
            held = np.flatnonzero(np.cumsum(edges)[:max(0, len(words) - WINDOW + 1)])
            found.append(np.unique(_runs(words, WINDOW)[held]) if len(held) else np.empty(0, np.uint64))
            sizes.append(len(found[-1]))
        ids = [pa.array(np.repeat(batch.column(c).to_numpy(zero_copy_only=False), sizes)) for c in ("doc_id", "text_hash")]
        out = pa.RecordBatch.from_arrays([*ids, pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "text_hash", "window"])
        yield from (out.slice(i, 100_000) for i in range(0, out.num_rows, 100_000))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and ``windows``: hashes of its 50 words in a row that also start in a smaller doc_id.

    For a text that a smaller doc_id has as a whole, ``windows`` is null: all are repeated.
    ``docs`` has doc_id, text as bytes and text_hash.
    """
    sketches = docs.mapInArrow(_sketch, "doc_id long, text_hash long, n_words int, text_key binary, phrases array<string>").where(F.col("n_words") >= WINDOW).checkpoint()
    first = sketches.groupBy("text_key").agg(F.min_by(F.struct("doc_id", "text_hash", "phrases"), "doc_id").alias("first")).select("text_key", "first.*")
    sampled = first.select("doc_id", "text_hash", F.explode("phrases").alias("phrase"))
    recurring = sampled.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("phrase")
    wanted = sampled.join(recurring, "phrase").groupBy("doc_id", "text_hash").agg(F.collect_list("phrase").alias("phrases"))
    # Not written out: in one plan with its caller, this join and the caller's share one shuffle of the texts.
    windows = docs.join(wanted, ["doc_id", "text_hash"]).mapInArrow(_locate, "doc_id long, text_hash long, window long")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest").drop("latest")
    parts = windows.join(earliest, "window").where("doc_id > earliest").groupBy("doc_id", "text_hash").agg(F.collect_list("window").alias("windows"))
    copies = sketches.select("doc_id", "text_hash", "text_key").join(first.select("text_key", F.col("doc_id").alias("earliest")), "text_key").where("doc_id > earliest")
    return parts.unionByName(copies.select("doc_id", "text_hash", F.lit(None).cast("array<long>").alias("windows")).distinct())


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text, n_words and n_removed, with the words left joined by single spaces.

    A word goes when any window of 50 words over it also starts in a document with a smaller
    doc_id, judged on the texts as they come.  Words are runs of anything but ASCII white space,
    compared as they are.  A null or empty text has no words, and shorter texts lose none.  Rows
    that share a doc_id are no repetitions of each other.  Other columns are not used.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), text.cast("binary").alias("text"), F.xxhash64(text).alias("text_hash"))
    marked = docs.join(repeated_windows(docs).withColumn("marked", F.lit(True)), ["doc_id", "text_hash"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=4 << 20):
            texts, counts, removed = [], [], []
            repeated, ends = batch.column("windows").flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(batch.column("windows")), 0))
            for text, hit, end, before in zip(batch.column("text").to_pylist(), batch.column("marked").to_pylist(), ends, [0, *ends[:-1]], strict=True):
                words = text.split()
                counts.append(len(words))
                if hit and before == end:
                    words = []
                elif hit:
                    begin = np.zeros(len(words), np.int64)
                    begin[:len(words) - WINDOW + 1] = np.isin(_runs(_hashes(words), WINDOW).view(np.int64), repeated[before:end])
                    covered = np.cumsum(begin)
                    covered[WINDOW:] -= covered[:-WINDOW].copy()  # windows that began at most 49 words before
                    words = [w for w, n in zip(words, covered.tolist(), strict=True) if not n]
                texts.append(b" ".join(words).decode())
                removed.append(counts[-1] - len(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], out.names)

    out = T.StructType.fromDDL("doc_id long, text string, n_words long, n_removed long")
    return marked.mapInArrow(run, out).withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))
