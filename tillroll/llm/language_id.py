"""Tell a document's languages as a mixture of known ones.

Each language has smoothed likelihoods of byte trigrams, learned from labelled documents.
A document is taken as a mixture: every word's trigrams come from one language, and
expectation-maximisation estimates how the words are shared between languages.  Languages
are added one at a time as long as the likelihood gains more than the penalty for one more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import slices

#: Distinct labelled texts per language that the likelihoods are learned from, at most.
SAMPLE = 20_000
#: Trigrams fall into this many classes by their hash.
CLASSES = 1 << 16
#: Trigram observations that smoothing adds in all.
SMOOTHING = 500.0
STEPS = 12
#: A further language must gain this much log-likelihood per unit of log(words).
PENALTY = 3.0
UNKNOWN = "und"

_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Digits and ASCII punctuation say nothing about the language.
_LOWER[[b for b in range(33, 127) if not chr(b).isalpha()]] = 32
_SPACE = _SPACE | (_LOWER == 32)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _trigrams(text: np.ndarray) -> np.ndarray:
    """The class of the trigram ending at each byte; all white space and punctuation count as one byte."""
    letters = np.where(_SPACE[text], np.uint8(32), _LOWER[text]).astype(np.uint32)
    code = letters.copy()
    code[1:] += letters[:-1] << np.uint32(8)
    code[2:] += letters[:-2] << np.uint32(16)
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, each after a space, and where each begins."""
    texts = [b" " + t for t in column.cast(pa.binary()).to_pylist()]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def learn(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Log-likelihoods of the trigram classes by language, from ``text`` and ``lang``.

    Rows without a text or language are left out.  Of each language, the ``sample`` distinct
    texts with the smallest hashes count, about so many and each of them once.
    """
    known = labelled.select("lang", "text").where("lang is not null").where(has_letter(F.col("text")))
    sizes = known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().withColumnRenamed("lang", "size_of")
    # The hash is even over all distinct texts, so a share of its range is a sample of a known size.
    share = F.least(F.lit(1.0), F.lit(float(sample)) / F.col("count"))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    chosen = known.join(F.broadcast(sizes), F.col("lang") == F.col("size_of")).where(draw < share).select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                text, _ = _bytes(batch.column("text").filter(pa.array(langs == lang)))
                counts[lang] = counts.get(lang, 0) + np.bincount(_trigrams(text), minlength=CLASSES)
        if counts:
            yield pa.RecordBatch.from_pydict({"lang": list(counts), "counts": [c.astype(np.int64) for c in counts.values()]})

    parts = chosen.mapInArrow(count, "lang string, counts array<long>")
    summed = (
        parts.select("lang", F.posexplode("counts").alias("class", "n")).where("n > 0").groupBy("lang", "class").agg(F.sum("n").alias("n"))
        .groupBy("lang").agg(F.collect_list("class").alias("class"), F.collect_list("n").alias("n"))
    )
    likelihoods = {}
    for row in summed.collect():  # at most CLASSES numbers a language
        n = np.zeros(CLASSES)
        n[row["class"]] = row["n"]
        likelihoods[row["lang"]] = np.log((n + SMOOTHING / CLASSES) / (n.sum() + SMOOTHING)).astype(np.float32)
    return dict(sorted(likelihoods.items()))


def _mixtures(words: np.ndarray, docs: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each document.

    words: log-likelihoods, a row per word; docs: each document's first word; langs: which
    languages each document may use.
    """
    sizes = np.diff(np.append(docs, len(words)))
    peak = words.max(axis=1)
    odds = np.exp(words - peak[:, None])
    shares = langs / langs.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        mine = odds * np.repeat(shares, sizes, axis=0)
        total = mine.sum(axis=1, keepdims=True) + 1e-30
        shares = np.add.reduceat(mine / total, docs, axis=0) / sizes[:, None]
    fit = np.log((odds * np.repeat(shares, sizes, axis=0)).sum(axis=1) + 1e-30) + peak
    return shares, np.add.reduceat(fit, docs)


def _choose(words: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Language shares of each document over the set of languages that penalised likelihood selects."""
    n_langs = words.shape[1]
    sizes = np.diff(np.append(docs, len(words)))
    alone = np.add.reduceat(words, docs, axis=0, dtype=np.float64)
    chosen = np.zeros((len(docs), n_langs))
    chosen[np.arange(len(docs)), alone.argmax(axis=1)] = 1
    shares, fit = chosen.copy(), alone.max(axis=1)
    rest = np.arange(len(docs))
    for _ in range(n_langs - 1):
        # The next candidate: the language that the most words prefer to those already chosen.
        rows = np.concatenate([np.arange(docs[d], docs[d] + sizes[d]) for d in rest])
        starts = np.cumsum([0, *sizes[rest][:-1]])
        own = np.where(np.repeat(chosen[rest], sizes[rest], axis=0) > 0, words[rows], -np.inf).max(axis=1)
        gain = np.add.reduceat(np.maximum(words[rows] - own[:, None], 0), starts, axis=0)
        wider = chosen[rest].copy()
        wider[np.arange(len(rest)), np.where(wider > 0, -1, gain).argmax(axis=1)] = 1
        new_shares, new_fit = _mixtures(words[rows], starts, wider)
        better = new_fit - fit[rest] > PENALTY * np.log(sizes[rest] + 1)
        rest, new_shares, new_fit, wider = rest[better], new_shares[better], new_fit[better], wider[better]
        shares[rest], fit[rest], chosen[rest] = new_shares, new_fit, wider
        if not len(rest):
            break
    return shares


def identify(docs: DataFrame, likelihoods: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred, the language with the largest share, score, that share, and languages, all shares.

    A null text or one without a letter gets ``und``, score 0 and no languages; so does every
    text when no language was learned.  Ties go to the first language in alphabetical order.
    Each row is judged by its own text.  Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "languages", "lettered").withColumn("lettered", has_letter(F.col("text")))
    names = list(likelihoods)
    shared = docs.sparkSession.sparkContext.broadcast(np.stack(list(likelihoods.values()), axis=1) if names else None)
    out = T.StructType([f for f in docs.schema.fields if f.name != "lettered"])
    out = T.StructType([*out.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("languages", T.MapType(T.StringType(), T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in slices(batches, limit=1 << 19):
            judged = np.flatnonzero(batch.column("lettered").to_numpy(zero_copy_only=False)) if names else np.empty(0, int)
            pred, score, languages = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), [{}] * batch.num_rows
            if len(judged):
                text, starts = _bytes(batch.column("text").take(pa.array(judged)))
                space = _SPACE[text]
                first = np.flatnonzero(space & ~np.append(space[1:], True) | np.isin(np.arange(len(text)), starts[:-1]))
                words = np.add.reduceat(table[_trigrams(text)], first, axis=0)
                shares = _choose(words, np.searchsorted(first, starts[:-1]))
                for row, best, own in zip(judged.tolist(), shares.argmax(axis=1).tolist(), shares, strict=True):
                    pred[row], score[row] = names[best], min(1.0, own[best])
                    languages[row] = {names[i]: float(own[i]) for i in np.flatnonzero(own > 0)}
            made = {"lang_pred": pa.array(pred), "score": pa.array(score), "languages": pa.array([list(x.items()) for x in languages], pa.map_(pa.string(), pa.float64()))}
            yield pa.RecordBatch.from_arrays([made[n] if n in made else batch.column(n) for n in out.names], out.names)

    return docs.mapInArrow(run, out)
