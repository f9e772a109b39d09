"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its five-word shingles.  One permutation scatters the shingles over
a circle of 2**32 places; a second one, turned by one place for each coordinate, gives all
coordinates of the signature.  Documents whose signatures agree in a band share a bucket.

Documents with equal sets are one node from the start.  In each bucket every node is first
compared with the smallest one, which connects nearly all that belongs together.  Where a
bucket still has nodes of several groups, those outside its largest one are compared with all
others in it, in blocks of bounded size.  Every comparison counts the whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint_root
from .batches import id_and_text, lists, slices
from .components import components

WORDS = 5
#: At a similarity of 0.75, a pair misses all 32 bands of 4 coordinates once in 190,000 times.
BANDS, ROWS = 32, 4
#: Similarity in percent from which documents are linked.
SIMILAR = 75
#: Documents on either side of a block of comparisons.
BLOCK = 1000

_WEIGHTS = [np.uint64(w) for w in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93)]


def _permute(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(first)
    x ^= x >> np.uint32(13)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; of fewer words, one for all of them."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    total = hashes[:n] * _WEIGHTS[0]
    for i in range(1, WORDS):
        total ^= total >> np.uint64(29)
        total += hashes[i:i + n] * _WEIGHTS[i]
    return np.unique(total)


def signatures(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of coordinates for each set; ``flat`` holds the sets end to end, none of them empty."""
    places = _permute((flat >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    out = np.empty((BANDS * ROWS, len(starts)), np.uint32)
    for turn in range(len(out)):
        out[turn] = np.minimum.reduceat(_permute(places + np.uint32(turn), 0x7FEB352D, 0x846CA68B), starts)
    return out.T


def _buckets(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature, different between bands."""
    parts = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(ROWS):
        key = (key ^ parts[:, :, i]) * _WEIGHTS[i]
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=1 << 20):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        buckets = np.empty((0, BANDS), np.int64)
        if len(full):
            buckets = _buckets(signatures(np.concatenate(sets), np.cumsum(np.append(0, sizes[full][:-1]))))
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(keys, pa.binary()), lists(buckets.ravel(), np.where(sizes > 0, BANDS, 0))],
            ["doc_id", "n_shingles", "set_key", "buckets"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]))], ["node", "shingles"])


def _similar(common, size, other):
    return 100 * common >= SIMILAR * (size + other - common)


def _compare_block(rows: pa.Table) -> pa.Table:
    """Links between the block's askers and its other members, at most one per asker and group."""
    nodes, groups, asks = (rows.column(c).to_numpy() for c in ("node", "group", "asks"))
    sets = rows.column("shingles").combine_chunks()
    starts = sets.offsets.to_numpy()
    _, places = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    starts = starts - starts[0]
    sizes = np.diff(starts)
    found: dict[tuple[int, int], int] = {}
    for i in np.flatnonzero(asks):
        mark = np.zeros(len(places), np.int32)
        mark[places[starts[i]:starts[i + 1]]] = 1
        common = np.add.reduceat(mark[places], starts[:-1])
        for j in np.flatnonzero(_similar(common, sizes[i], sizes) & (groups != groups[i])):
            found.setdefault((int(nodes[i]), int(groups[j])), int(nodes[j]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array(list(found.values()), pa.int64())})


def _between_groups(members: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that are still missing between nodes of different groups in the same bucket."""
    placed = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    by_group = placed.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
    mixed = by_group.groupBy("bucket").agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.max_by("group", F.struct("n", "group")).alias("largest"), F.max("n").alias("in_largest"))
    # Of two nodes, one is the smallest, so they have been compared.
    mixed = mixed.where("groups > 1 and n > 2")
    rows = placed.join(mixed, "bucket").join(sets, "node").withColumn("asks", F.col("group") != F.col("largest"))
    ask_blocks = F.ceil((F.col("n") - F.col("in_largest")) / BLOCK).cast("int")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")

    def mine(count: Column) -> Column:
        return F.pmod(F.xxhash64("node"), count).cast("int")

    cells = "bucket", "ask_block", "block"
    columns = "node", "group", "shingles"
    asking = rows.where("asks").select(*columns, F.lit(True).alias("asks"), "bucket", mine(ask_blocks).alias("ask_block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    asked = rows.select(*columns, F.lit(False).alias("asks"), "bucket", F.explode(F.sequence(F.lit(0), ask_blocks - 1)).alias("ask_block"), mine(blocks).alias("block"))
    return asking.unionByName(asked).groupBy(*cells).applyInArrow(_compare_block, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked from a similarity of 0.75; component_id is the smallest doc_id that
    links reach, and only that document is kept.  Null and empty texts and texts of white
    space have no shingles and are linked with nothing.  Rows that share a doc_id share their
    links, and are kept together.  Rows without a doc_id join the group of an equal text; those
    that only equal each other have no component_id and are kept.  Columns other than doc_id and
    text are not used.
    """
    checkpoint_root(docs.sparkSession)
    texts = id_and_text(docs, as_bytes=True)
    sketches = texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, buckets array<long>").checkpoint()
    classes = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    members = classes.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same")).where("n > 1")
    # Close copies meet in many bands; one bucket of each set of nodes is enough.
    shared = shared.groupBy("n", "same").agg(F.min("bucket").alias("bucket"), F.first("least").alias("least"))
    members = members.join(shared.select("bucket", "least"), "bucket").checkpoint()

    pairs = members.where("node <> least").select("node", "least").distinct()
    sets = texts.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(_sets, "node long, shingles array<long>").checkpoint()
    one, other = sets.withColumnRenamed("shingles", "one"), sets.select(F.col("node").alias("least"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("one", "other"))
    links = pairs.join(one, "node").join(other, "least").where(_similar(common, F.size("one"), F.size("other"))).select(F.col("node").alias("a"), F.col("least").alias("b")).checkpoint()
    groups = components(links)
    missing = _between_groups(members.drop("least"), sets, groups)
    # Groups stand for the links they came from, as stars, so that only new links take rounds.
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(missing))

    named = classes.select("set_key", "node").join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return sketches.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
