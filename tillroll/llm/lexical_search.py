"""Ranked lexical search over posting lists with range-maximum tables.

Documents are dealt into chunks.  In a chunk every search term has a posting list of documents
with the term's impact on their score, and a sparse table that gives the largest impact within
any range of documents.  The sum of these maxima over an item's terms bounds the score of every
document in a range.  The search starts with the whole chunk and always goes on with the ranges
of the highest bounds: each is split at the document of its largest impact, which is scored, and
ends once no range is left that could hold a document for the ranking.  All documents are ranked,
but few are scored.

Texts are read once, for the postings of the terms that the items use.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint_root
from .batches import id_and_text, lists, slices

#: Ranked documents for each item.
TOP = 20
#: Text bytes of the items that are searched at once, which bounds what every task receives.
BLOCK_BYTES = 1 << 20
#: Postings of a chunk: a task holds about 100 bytes for each.
CHUNK_POSTINGS = 1_000_000
#: Ranges that are split at once.
STEP = 48

#: ASCII letters in lower case, digits and bytes of other characters stay; all else parts terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Terms in their order: runs of ASCII letters and digits and of characters beyond ASCII, A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def _item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """(item_id, term counts) of all items, in lists of bounded size."""
    grouped = items.groupBy("item_id").agg(F.array_sort(F.collect_set("text")).alias("texts"))
    block, size = [], 0
    for item_id, texts in grouped.toLocalIterator():
        data = "\n".join(texts).encode()
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item_id, Counter(terms_of(data))))
        size += len(data)
    if block:
        yield block


def _postings(number: dict[bytes, int]):
    """Of each document: its number of terms, and the numbers and counts of the searched ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, lengths = [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                counts = Counter(map(number.get, words))
                counts.pop(None, None)
                found.append(counts)
                lengths.append(len(words))
            sizes = np.array([len(c) for c in found], np.int64)
            terms, counts = (np.fromiter((v for c in found for v in part(c)), np.int32, sizes.sum()) for part in (dict.keys, dict.values))
            columns = batch.column("doc_id"), pa.array(lengths, pa.int64()), lists(terms, sizes), lists(counts, sizes)
            yield pa.RecordBatch.from_arrays(list(columns), ["doc_id", "length", "terms", "counts"])

    return run


class _Chunk:
    """Posting lists of some documents, one after the other, with range-maximum tables over all of them."""

    def __init__(self, doc_ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        self.doc_ids, self.count = doc_ids, len(doc_ids)
        keys = term.astype(np.int64) * self.count + doc
        order = np.argsort(keys)
        self.keys, self.impact = keys[order], impact[order].astype(np.int32)
        # Row i: the place of the largest impact among the 2^i postings from each place on.
        rows = [np.arange(len(keys), dtype=np.int32)]
        longest = int(np.bincount(term).max()) if len(term) else 0
        while 2 << (len(rows) - 1) <= longest:
            one, span = rows[-1], 1 << (len(rows) - 1)
            ahead = np.append(one[span:], one[len(one) - span:])
            rows.append(np.where(self.impact[ahead] > self.impact[one], ahead, one))
        self.table = np.stack(rows)

    def highest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the largest impact among postings ``start`` to ``end``; 0 where there are none."""
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        one = self.table[level, np.minimum(start, len(self.keys) - 1)]
        two = self.table[level, np.maximum(end - (1 << level), 0)]
        place = np.where(self.impact[two] > self.impact[one], two, one)
        return place, np.where(end > start, self.impact[place], 0).astype(np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, best: list[tuple[int, int]]) -> None:
        """Put this chunk's documents in their places of ``best``, sorted (-score, doc_id) of at most ``top``."""
        if not len(self.keys) or not len(terms):
            return
        base = terms * self.count

        def ranges(first, start, end):
            place, value = self.highest(start, end)
            return first, start, end, place, value * weights, value @ weights

        ends = np.searchsorted(self.keys, np.stack([base, base + self.count]))
        open_ranges = ranges(np.zeros(1, np.int64), ends[:1], ends[1:])
        while True:
            first, *_, bound = open_ranges
            hopeful = bound > 0
            if len(best) == top:
                score, doc_id = -best[-1][0], best[-1][1]
                hopeful &= (bound > score) | (bound == score) & (self.doc_ids[first] < doc_id)
            # Documents are in order of their ids, so of equal bounds the first range goes first.
            order = np.flatnonzero(hopeful)
            order = order[np.lexsort((first[order], -bound[order]))]
            if not len(order):
                return
            now, later = order[:STEP], order[STEP:]
            first, start, end, place, value, _ = (column[now] for column in open_ranges)
            split = self.keys[place[np.arange(len(now)), value.argmax(axis=1)]] % self.count
            keys = base + split[:, None]
            at = np.searchsorted(self.keys, keys)
            posting = np.minimum(at, len(self.keys) - 1)
            hit = self.keys[posting] == keys
            for score, doc_id in zip(((self.impact[posting] * hit) @ weights).tolist(), self.doc_ids[split].tolist(), strict=True):
                if score > 0:
                    insort(best, (-score, doc_id))
            del best[top:]
            halves = ranges(np.concatenate([first, np.minimum(split + 1, self.count - 1)]), np.concatenate([start, at + hit]), np.concatenate([at, end]))
            open_ranges = tuple(np.concatenate([old[later], new]) for old, new in zip(open_ranges, halves, strict=True))


def _best(items: list[tuple[np.ndarray, np.ndarray]], per_document: tuple[int, int], top: int):
    """The highest-scoring documents of a partition for each item; ``per_document``: documents and their terms."""
    documents, terms_in_all = per_document

    def chunk_of(parts: list[pa.RecordBatch]) -> _Chunk:
        rows = pa.Table.from_batches(parts).combine_chunks().sort_by("doc_id")
        terms, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
        doc = np.repeat(np.arange(rows.num_rows), terms.value_lengths().to_numpy())
        length = rows.column("length").to_numpy()
        often = counts.flatten().to_numpy().astype(np.int64)
        long = 100 - 25 + 25 * length * documents // terms_in_all
        return _Chunk(rows.column("doc_id").to_numpy(), doc, terms.flatten().to_numpy(), 1_000_000_000 * often // (1000 * often + 12 * long[doc]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        parts, size = [], 0

        def search() -> None:
            chunk = chunk_of(parts)
            for (terms, weights), ranked in zip(items, best, strict=True):
                chunk.search(terms, weights, top, ranked)

        for batch in batches:
            parts.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= CHUNK_POSTINGS:
                search()
                parts, size = [], 0
        if parts:
            search()
        rows = [(i, doc_id, -score) for i, ranked in enumerate(best) for score, doc_id in ranked]
        columns = zip(*rows, strict=True) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, block: list[tuple], item_type: str, top: int) -> DataFrame:
    spark = docs.sparkSession
    number = {term: i for i, term in enumerate(sorted({t for _, counts in block for t in counts}))}
    postings = docs.mapInArrow(_postings(number), "doc_id long, length long, terms array<int>, counts array<int>").where("length > 0").checkpoint()
    documents, terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(1))).first()
    weights = np.zeros(len(number), np.int64)
    for term, holders in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    items = []
    for _, counts in block:
        own = np.array([number[t] for t in counts], np.int64)
        items.append((own, weights[own] * np.array(list(counts.values()), np.int64)))
    ranked = postings.mapInArrow(_best(items, (documents, terms), top), "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item long, item_id {item_type}")
    return ranked.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` documents for each item, the best one first.

    A document scores for each of the item's terms, repeats included: more for rare terms, for
    terms that it has often and in short documents.  Only documents with a score above 0 are
    ranked; equal scores go by ascending doc_id.  A null or empty text has no terms, and such an
    item has no rows.  Rows of ``items`` with the same item_id are one item with all their
    distinct texts.  Repeated rows of ``docs`` are ranked one by one; rows without a doc_id are
    left out.  Other columns are not used.
    """
    checkpoint_root(docs.sparkSession)
    item_type = items.schema["item_id"].dataType.simpleString()
    docs, found = id_and_text(docs.where("doc_id is not null"), as_bytes=True), None
    for block in _item_blocks(items.select("item_id", "text")):
        part = _search_block(docs, block, item_type, top)
        found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long") if found is None else found
