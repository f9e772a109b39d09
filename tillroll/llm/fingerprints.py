"""Fingerprints of texts that stay alike when a part of the text changes.

Context-triggered piecewise hashing: a rolling hash over seven bytes cuts a text into chunks
wherever it hits a fixed remainder, so a change moves no cut far from it.  Each chunk becomes
one letter, and the letters are the fingerprint.  Chunks grow with the text: a fingerprint
holds the letters for a block size and for twice that size, so texts whose block sizes are
equal or differ by a factor of two can be compared.  Likeness is the edit distance of the letters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import checkpoint_root
from .batches import slices

#: Smallest mean chunk length in bytes, and the number of chunks that a block size is chosen for.
SMALLEST_BLOCK, CHUNKS = 4, 64
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Fingerprints without this many letters in a row in common are unlike; chance rarely gives as many.
COMMON_RUN = 4

_ROLL = [np.uint32(pow(0x01000193, i, 1 << 32)) for i in range(7)]


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the seven bytes up to each byte."""
    data = data.astype(np.uint32)
    total = data * _ROLL[0]
    for back, factor in enumerate(_ROLL[1:], 1):
        total[back:] += data[:-back] * factor
    return (total ^ (total >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(8)


def _letters(data: bytes, rolled: np.ndarray, block: int) -> str:
    cuts = (np.flatnonzero(rolled % np.uint32(block) == block - 1) + 1).tolist()
    if not cuts or cuts[-1] != len(data):
        cuts.append(len(data))
    start, out = 0, []
    for end in cuts:
        out.append(LETTERS[zlib.crc32(data[start:end]) & 63])
        start = end
    return "".join(out)


def fingerprint(text: str) -> str:
    """``block:letters:letters at twice the block``; a text without characters has no letters."""
    data = text.encode()
    if not data:
        return f"{SMALLEST_BLOCK}::"
    rolled = _rolling(np.frombuffer(data, np.uint8))
    block = SMALLEST_BLOCK
    while block * CHUNKS < len(data):
        block *= 2
    letters = _letters(data, rolled, block)
    while block > SMALLEST_BLOCK and len(letters) < CHUNKS // 2:  # too few cuts at this size
        block //= 2
        letters = _letters(data, rolled, block)
    return f"{block}:{letters}:{_letters(data, rolled, 2 * block)}"


def _common(a: str, b: str) -> int:
    """Length of the longest common subsequence, a bit for each letter of ``a``."""
    where: dict[str, int] = {}
    for i, letter in enumerate(a):
        where[letter] = where.get(letter, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for letter in b:
        hit = row & where.get(letter, 0)
        row = (row + hit | row - hit) & every
    return len(a) - row.bit_count()


def _alike(a: str, b: str) -> float:
    if a == b:
        return 1.0 if a else 0.0
    run = min(COMMON_RUN, len(a), len(b))
    if not run or {a[i:i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i:i + run] for i in range(len(b) - run + 1)):
        return 0.0
    # Insertions and deletions cost 1 and a replacement 2, so the distance is len(a) + len(b) - 2 common.
    return 2 * _common(a, b) / (len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """From 0, unlike, to 1, equal; 0 where the block sizes don't fit together or only one text is empty."""
    if one == other:
        return 1.0
    (a, a1, a2), (b, b1, b2) = one.split(":"), other.split(":")
    if a == b:
        return max(_alike(a1, b1), _alike(a2, b2))
    if int(a) == 2 * int(b):
        return _alike(a1, b2)
    if int(b) == 2 * int(a):
        return _alike(a2, b1)
    return 0.0


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column under the name that ``columns`` gives it.

    A null text counts as empty.  Each row stands by itself; existing columns of the new names
    are replaced.
    """
    docs = docs.drop(*columns.values())
    out = T.StructType([*docs.schema.fields, *(T.StructField(name, T.StringType()) for name in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns))):
            made = [pa.array([fingerprint(t or "") for t in batch.column(c).to_pylist()], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], out.names)

    return docs.mapInArrow(run, out)


def _likenesses(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([likeness(a, b) if a is not None and b is not None else None for a, b in zip(one, other, strict=True)], dtype="float64")


def likeness_of(one: str, other: str) -> Column:
    """Likeness of two fingerprint columns; null where either is null."""
    return F.pandas_udf(_likenesses, T.DoubleType())(one, other)


def compare_versions(versions: DataFrame) -> DataFrame:
    """How alike each document is to an edited version of it and to another document, by fingerprints alone.

    ``versions`` has doc_id, text, edited and other_id, the doc_id of the other document; no doc_id
    occurs twice.  Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_other.  A null text counts as empty.  A document whose other_id is missing
    from ``versions`` has a null near_other.  Texts are read once, and only fingerprints are shuffled.
    """
    checkpoint_root(versions.sparkSession)
    made = add_fingerprints(versions.select("doc_id", "other_id", "text", "edited"), {"text": "fingerprint", "edited": "edited_fingerprint"})
    length, digest = F.length(F.coalesce("text", F.lit(""))).cast("long"), F.sha2(F.coalesce("edited", F.lit("")), 256)
    made = made.select("doc_id", "other_id", length.alias("n_chars"), digest.alias("edited_sha256"), "fingerprint", "edited_fingerprint").checkpoint()
    others = made.select(F.col("doc_id").alias("other_id"), F.col("fingerprint").alias("other_fingerprint"))
    return made.join(others, "other_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness_of("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness_of("fingerprint", "other_fingerprint").alias("near_other"),
    )
