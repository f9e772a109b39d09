"""Drop lines that many documents share.

Every line becomes a 128-bit hash with its document and position.  The hashes are range
partitioned and sorted by document and position, so the first occurrence of a line in each
document can be counted in one pass, and the line of a third of all documents is spread
over many tasks because its range is cut between documents.  A run of equal hashes that
crosses a cut is settled afterwards from a few rows per partition.  What comes back is a
small compressed bitmap per document; no text is sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import checkpoint_root
from .batches import slices

SPACE = " \t\n\x0b\x0c\r"
_FOUND = "h1 long, h2 long, doc_id long, text_key long, line int, docs int"
_OUT_ROWS = 20_000


def _keyed(docs: DataFrame) -> DataFrame:
    """A document is a doc_id with a text: repeated rows are one, and rows that only share the id are not."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("text_key", F.xxhash64(text))


def _lines(docs: DataFrame) -> DataFrame:
    lines = _keyed(docs).select("doc_id", "text_key", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("line", "content"))
    key = F.translate(F.btrim("content", F.lit(SPACE)), ascii_uppercase, ascii_lowercase)
    return lines.withColumn("key", key).where("key <> ''").select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "text_key", "line")


def _shared(min_docs: int, keep_first: bool):
    """Streams sorted lines and returns those found in at least ``min_docs`` documents.

    A partition's first and last run of equal lines may go on in another partition.  Where
    such a run has too few documents here, its rows (of fewer than ``min_docs`` documents) are
    returned with their hash, to be settled later.  Each such run also gives one row without a
    document that tells how many documents it has here.  With ``keep_first`` the lines of a
    run's first document are not returned, or only with their hash where the run may have begun
    in another partition or go on there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        first = line = document = None
        docs, lead, held = 0, [], []

        def over(at_end: bool) -> None:
            if line is not None and (at_end or line == first):
                out.extend((*line, *row, None) for row in lead + held)
                out.append((*line, None, None, None, min(docs, min_docs)))

        for batch in batches:
            for h1, h2, *row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                if (h1, h2) != line:
                    over(at_end=False)
                    line, document, docs, lead, held = (h1, h2), None, 0, [], []
                    first = first or line
                if row[:2] != document:  # the line's first occurrence in this document
                    document = row[:2]
                    docs += 1
                (lead if keep_first and docs == 1 else held).append(row)
                if docs >= min_docs:
                    out.extend((None, None, *row, None) for row in held)
                    held = []
            if len(out) >= _OUT_ROWS:
                yield _batch(out)
                out = []
        over(at_end=True)
        yield _batch(out)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.int32()] * 2
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["h1", "h2", "doc_id", "text_key", "line", "docs"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column("lines").to_pylist():
            keep = np.ones(8 * (max(lines) // 8 + 1), bool)  # whole bytes, so that no padding drops lines
            keep[lines] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(maps, pa.binary())], ["doc_id", "text_key", "keep"])


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """doc_id, text_key and ``keep`` for the documents that lose lines found in ``min_docs`` documents or more.

    ``keep`` is a zlib-compressed bitmap with a bit per line; the last bits, after the last
    dropped line, all stand for kept lines.  Lines are compared without the ASCII white space
    around them and with A-Z in lower case.  Blank lines always stay.  With ``keep_first`` a
    shared line also stays in the document with the smallest doc_id that holds it.
    """
    checkpoint_root(docs.sparkSession)
    order = ["h1", "h2", "doc_id", "text_key"]
    found = _lines(docs).repartitionByRange(*order).sortWithinPartitions(*order, "line").mapInArrow(_shared(min_docs, keep_first), _FOUND).checkpoint()
    first = F.min(F.when(F.col("line").isNotNull(), F.struct("doc_id", "text_key")))
    across = found.where("h1 is not null").groupBy("h1", "h2").agg(F.sum("docs").alias("in_docs"), first.alias("first")).where(F.col("in_docs") >= min_docs)
    late = found.where("h1 is not null and line is not null").join(across, ["h1", "h2"])
    if keep_first:
        late = late.where(~F.struct("doc_id", "text_key").eqNullSafe(F.col("first")))
    late = late.select(*found.columns)
    lost = found.where("h1 is null").unionByName(late).groupBy("doc_id", "text_key").agg(F.collect_list("line").alias("lines"))
    return lost.mapInArrow(_bitmaps, "doc_id long, text_key long, keep binary")


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, with n_lines and n_dropped.

    A null or empty text has one blank line and becomes empty.  Rows with the same doc_id and
    text are one document when documents are counted, and each of them loses the lines.  With
    ``keep_first`` the document with the smallest doc_id among those that hold a line keeps it,
    so that no line is lost from the corpus.
    Existing columns named n_lines or n_dropped are replaced; all others stay.
    """
    docs = docs.drop("n_lines", "n_dropped", "text_key", "keep")
    bitmaps = keep_bitmaps(docs, min_docs, keep_first).withColumnsRenamed({"doc_id": "cut_id", "text_key": "cut_key"})
    keyed = _keyed(docs)
    both = keyed.join(bitmaps, keyed["doc_id"].eqNullSafe(bitmaps["cut_id"]) & (keyed["text_key"] == bitmaps["cut_key"]), "left").drop("cut_id", "cut_key", "text_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts, dropped = [], [], []
            for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist(), strict=True):
                lines = (text or "").split("\n")
                stay = lines
                if keep is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].tolist()
                    stay = [*compress(lines, bits), *lines[len(bits):]]
                texts.append("\n".join(stay))
                counts.append(len(lines))
                dropped.append(len(lines) - len(stay))
            made = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([made[n] if n in made else batch.column(n) for n in schema.names], schema.names)

    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return both.mapInArrow(run, schema)


def line_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Per document, its lines, the dropped ones and a SHA-256 digest of the text that is left."""
    left = drop_shared_lines(docs.select("doc_id", "text"), min_docs)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
