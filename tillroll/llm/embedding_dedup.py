"""Near-duplicate vectors by cosine similarity within the cells of a spherical k-means.

K-means with cosine distance, fitted on a sample, gives cell centres; centres close to an
earlier one are left out, so that a crowd of near copies isn't cut up between cells.  Every
vector has a home cell and also visits the cells whose border is near.  Of two similar vectors
on both sides of a border, one is at most half as far from it as they are apart across it.  Only
a small part of a difference in many dimensions points that way: in proportion to 1 over the root
of their number.  Visits reach four times as far as that, however many cells there are.  Within a cell, cosines are matrix products of blocks of bounded size.
Equal vectors are compared once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint_root
from .components import components

SIMILAR = 0.9
#: Vectors in the sample for each centre; there are as many centres as the root of the vectors.
SAMPLE_PER_CENTRE = 50
#: Centres with a higher cosine to an earlier one are left out.
CENTRES_APART = 0.8
#: Largest distance of two similar unit vectors, with room for rounding.
APART = (2 - 2 * SIMILAR) ** 0.5 + 1e-6
#: How many usual parts of a difference across a border visits reach.
DEVIATIONS = 4
BLOCK = 2048


def usable(vector: Column) -> Column:
    """Whether a vector is finite throughout and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # no square under- or overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Unit centres for ``count`` vectors of equal length, from a hashed sample of them."""
    k = max(1, round(count ** 0.5))
    share = min(1.0, SAMPLE_PER_CENTRE * k / count)
    draw = F.shiftrightunsigned(F.xxhash64("vector"), 11) / F.lit(float(1 << 53))
    top = F.array_max(F.transform("vector", lambda x: F.abs(x).cast("double")))
    scaled = F.transform("vector", lambda x: x / top)
    sample = vectors.where(draw <= share).select(array_to_vector(scaled).alias("features")).repartition(max(1, SAMPLE_PER_CENTRE * k // 5000)).cache()
    try:
        if not sample.count():
            sample = vectors.limit(1).select(array_to_vector(scaled).alias("features"))
        centres = _unit(np.array(KMeans(k=k, distanceMeasure="cosine", maxIter=6, seed=1).fit(sample).clusterCenters())) if k > 1 else np.ones((1, len(sample.first()[0])))
    finally:
        sample.unpersist()
    kept: list[int] = []
    for i, centre in enumerate(centres):
        if not kept or (centres[kept] @ centre).max() < CENTRES_APART:
            kept.append(i)
    return centres[kept]


def reach(dims: int) -> float:
    """How near a cell's border has to be for a visit: half the way across it that similar vectors are apart."""
    return APART / 2 * min(1.0, DEVIATIONS / dims ** 0.5)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _place(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                cosines = _unit(_matrix(part.column("vector"))) @ centres.T
                home = cosines.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
                near = cosines.max(axis=1, keepdims=True) - cosines <= reach(centres.shape[1]) * apart
                near[np.arange(len(home)), home] = False
                cells = [[h, *np.flatnonzero(others).tolist()] for h, others in zip(home.tolist(), near, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells, pa.list_(pa.int32()))], [*part.schema.names, "cells"])

    return run


def _smallest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n items the first that the links a-b reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        if (low == label[a]).all() and (low == label[b]).all():
            return label
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)


def _compare(rows: pa.Table) -> pa.Table:
    """Of a block: how many vectors each one is linked to, and links that join what is connected.

    Residents ask all that are in the cell.  A visitor counts the residents that don't come to
    its own home, where it would count them itself.
    """
    rows = rows.sort_by("node")
    asks = rows.column("asks").to_numpy(zero_copy_only=False)
    node, copies = (rows.column(c).to_numpy() for c in ("node", "copies"))
    vectors, cells = _unit(_matrix(rows.column("vector"))), rows.column("cells").combine_chunks()
    sizes, cells = cells.value_lengths().to_numpy(), cells.flatten().to_numpy()
    home, visits = cells[np.cumsum(sizes) - sizes], np.repeat(np.arange(len(node)), sizes) << 32 | cells
    ask, other = np.flatnonzero(asks), np.flatnonzero(~asks)
    a, b = np.nonzero(vectors[ask] @ vectors[other].T >= SIMILAR) if len(ask) and len(other) else (np.empty(0, int),) * 2
    a, b = ask[a], other[b]
    a, b = a[node[a] != node[b]], b[node[a] != node[b]]
    links = np.bincount(a, copies[b], len(node))
    unseen = ~np.isin(a << 32 | home[b], visits)
    links += np.bincount(b[unseen], copies[a[unseen]], len(node))
    first = _smallest(a, b, len(node))
    out = np.flatnonzero((links > 0) | (first != np.arange(len(node))))
    return pa.table({"node": node[out], "least": node[first[out]], "links": links[out].astype(np.int64)})


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """Per row of ``embeddings``: vec_id, n_links, component_id and kept.

    n_links is the number of other vectors found with a cosine of at least 0.9, component_id the
    smallest vec_id that links reach; only that vector is kept.  Vectors that are null, empty,
    zero or not finite throughout are linked with nothing, and vectors only with others of their
    length.  Rows that repeat a vec_id count as vectors of their own.  Other columns are not used.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).withColumn("ok", usable(F.col("vector")))
    keys = [F.when(F.col("ok"), F.xxhash64(*salt, "vector")).alias(k) for k, salt in (("h1", []), ("h2", [F.lit(1)]))]
    rows = rows.select("vec_id", "vector", *keys)
    distinct = rows.where("h1 is not null").groupBy("h1", "h2").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).checkpoint()
    found = None
    for length, count in distinct.groupBy(F.size("vector")).count().collect():  # a row for each length of vector
        vectors = distinct.where(F.size("vector") == length).select("node", "copies", "vector")
        part = _links(vectors, fit_centres(vectors, count))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = embeddings.sparkSession.createDataFrame([], "node long, least long, links long")
    found = found.checkpoint()
    groups = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.select("h1", "h2", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    named = named.select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.select("vec_id", "h1", "h2").join(named, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.mapInArrow(_place(centres), f"node long, copies long, vector {kind}, cells array<int>")
    everywhere = placed.select("*", F.posexplode("cells").alias("visit", "cell"))
    sizes = everywhere.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("visit") == 0, 1)).alias("residents")).where("residents > 0")
    blocks, ask_blocks = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("n", "residents"))

    def mine(count: Column) -> Column:
        return F.pmod(F.xxhash64("node"), count).cast("int")

    rows = everywhere.join(F.broadcast(sizes), "cell")  # a row for each centre at most
    columns = "node", "copies", "vector", "cells", "cell"
    asking = rows.where("visit = 0").select(*columns, F.lit(True).alias("asks"), mine(ask_blocks).alias("ask_block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    asked = rows.select(*columns, F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), ask_blocks - 1)).alias("ask_block"), mine(blocks).alias("block"))
    return asking.unionByName(asked).groupBy("cell", "ask_block", "block").applyInArrow(_compare, "node long, least long, links long")
