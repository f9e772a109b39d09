"""K-means on whole numbers with a search that skips most centroids.

Equal-average equal-variance nearest-neighbour search: centroids are sorted by the mean of their
components.  A vector starts at the centroids whose mean is nearest to its own and goes outward.
The squared distance of two vectors is at least their number of components times the squared
difference of their means, so the search ends once that exceeds the best distance found; adding
the squared difference of their deviations rejects single centroids on the way.  What is left is
compared exactly, in whole numbers, so results don't depend on partitions or rounding.

Each round is one pass over the vectors, which returns a few sums per centroid and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components become floor(SCALE * x).
SCALE = 1024
#: Vectors with a larger whole component are left out: distances of others fit in 64 bits.
LARGEST = 1 << 27
ROWS = 8192


def _whole(batch: pa.RecordBatch, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors of a batch, and their whole components."""
    column = batch.column("vector")
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dims), False).to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(rows)).flatten()
    # A null component becomes not-a-number, which is left out with the other odd ones.
    values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), dims)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(SCALE * values)
        fine = (np.abs(scaled) <= LARGEST).all(axis=1)
    return rows[fine], scaled[fine].astype(np.int64)


class Centroids:
    """Whole-number centroids, numbered as given and kept in the order of their component sums."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors.sum(axis=1), kind="stable")
        self.sorted = vectors[self.order]
        self.sums, self.spreads = _features(self.sorted)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid; of equal ones the smallest number."""
        sums, spreads = _features(points)
        dims, count = points.shape[1], len(self.order)
        best = np.full(len(points), np.iinfo(np.int64).max)
        number = np.full(len(points), count)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        active = np.arange(len(points))
        while len(active):
            below, above = left[active], right[active]
            to_left = np.where(below >= 0, np.abs(sums[active] - self.sums[np.maximum(below, 0)]), np.inf)
            to_right = np.where(above < count, np.abs(self.sums[np.minimum(above, count - 1)] - sums[active]), np.inf)
            gap = np.minimum(to_left, to_right)
            going = _below(gap * gap / dims, best[active])
            active, gap = active[going], gap[going]
            leftward = (to_left <= to_right)[going]
            place = np.where(leftward, left[active], right[active])
            left[active] -= leftward
            right[active] += ~leftward
            apart = spreads[active] - self.spreads[place]
            near = _below(gap * gap / dims + apart * apart, best[active])
            asked, place = active[near], place[near]
            difference = points[asked] - self.sorted[place]
            distance = np.einsum("ij,ij->i", difference, difference)
            name = self.order[place]
            better = (distance < best[asked]) | (distance == best[asked]) & (name < number[asked])
            best[asked[better]], number[asked[better]] = distance[better], name[better]
        return number, best


def _features(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component sum and deviation (the distance from the vector of equal means) of each vector."""
    values = vectors.astype(np.float64)
    sums = values.sum(axis=1)
    return sums, np.linalg.norm(values - sums[:, None] / vectors.shape[1], axis=1)


def _below(bound: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Whether a distance with this lower bound may be as small as the best: rounding never rejects one."""
    return bound * (1 - 1e-9) - 1 <= best


def _sums(centroids: Centroids):
    """A task's vectors per centroid: their number, summed distance and component sums."""
    count, dims = centroids.vectors.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, dims + 2), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                _, points = _whole(batch.slice(start, ROWS), dims)
                cluster, distance = centroids.nearest(points)
                order = np.argsort(cluster, kind="stable")
                present, first = np.unique(cluster[order], return_index=True)
                if len(present):
                    rows = np.column_stack([np.ones(len(points), np.int64), distance, points])[order]
                    total[present] += np.add.reduceat(rows, first)
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])], ["cluster", "place", "total"])

    return run


def _totals(vectors: DataFrame, centroids: Centroids) -> np.ndarray:
    """Of each centroid: number of vectors, summed distance, component sums."""
    sums = vectors.select("vector").mapInArrow(_sums(centroids), "cluster long, place long, total long")
    total = np.zeros((len(centroids.vectors), centroids.vectors.shape[1] + 2), np.int64)
    for cluster, place, value in sums.groupBy("cluster", "place").agg(F.sum("total")).collect():  # a row for each component of a centroid
        total[cluster, place] = value
    return total


def _starts(vectors: DataFrame, count: int, dims: int, seed: int) -> np.ndarray:
    """The usable vectors with the smallest hash of seed and vec_id, in the order of the hashes."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, points = _whole(batch, dims)
            yield pa.RecordBatch.from_arrays([batch.column("draw").take(pa.array(rows)), pa.array(list(points), pa.list_(pa.int64()))], ["draw", "point"])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(draw.alias("draw"), "vector").mapInArrow(usable, "draw string, point array<long>").orderBy("draw", "point").limit(count).collect()
    return np.array([r["point"] for r in rows], np.int64).reshape(len(rows), dims)


def cluster(embeddings: DataFrame, k: int = 8, dims: int = 64, rounds: int = 10, seed: int = 3) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every usable vector.

    Usable are vectors with ``dims`` components, none of them null, not finite or beyond 131,072
    in size; the others have no row.  The first centroids are ``k`` vectors drawn by a hash of
    vec_id (all of them if there are fewer).  Each round assigns every vector to the nearest
    centroid and moves centroids to the floor of their vectors' mean; one without vectors stays.
    Distances are squared; cluster_inertia and inertia sum them over the cluster and over all.
    Repeated rows count as vectors of their own.  Other columns are not used.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    centres = _starts(vectors, k, dims, seed)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if not len(centres):
        empty = vectors.sparkSession.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
        return empty
    for _ in range(rounds):
        total = _totals(vectors, Centroids(centres))
        size = total[:, :1]
        moved = np.where(size > 0, total[:, 2:] // np.maximum(size, 1), centres)
        if (moved == centres).all():  # later rounds would change nothing
            break
        centres = moved
    final = Centroids(centres)
    inertias = _totals(vectors, final)[:, 1].tolist()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                rows, points = _whole(part, dims)
                number, distance = final.nearest(points)
                yield pa.RecordBatch.from_arrays([part.column("vec_id").take(pa.array(rows)), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    about = vectors.sparkSession.createDataFrame(
        [(i, inertia, sum(inertias), digest) for i, (inertia, digest) in enumerate(zip(inertias, digests, strict=True))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return vectors.mapInArrow(assign, schema).join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
