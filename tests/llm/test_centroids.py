"""K-means on whole numbers against all distances, on vectors made up here."""

import hashlib
import math

import numpy as np
import pytest

from tillroll.llm import centroids


def plain_clusters(rows, k, dims, rounds, seed=3):
    whole = [
        (vec_id, [math.floor(1024 * x) for x in v]) for vec_id, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 131_072 for x in v)
    ]
    draws = sorted((hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest(), v) for i, v in whole)
    centres = [v for _, v in draws[:k]]
    for turn in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in whole]
        if turn < rounds:
            for n in range(len(centres)):
                members = [v for (_, v), (_, own) in zip(whole, found) if own == n]
                if members:
                    centres[n] = [sum(x) // len(members) for x in zip(*members)]
    sums = [sum(d for d, own in found if own == n) for n in range(len(centres))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, n, d, sums[n], sum(sums), digests[n]) for (i, _), (d, n) in zip(whole, found)]


def clusters(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, cluster string")
    return sorted(map(tuple, centroids.cluster(table.repartition(3), **options).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 5)) + rng.integers(-3, 3, size=(300, 1))
    rows = [(i, v) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    odd = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] + [0.0] * 4, [1e30] * 5, [0.0] * 5]
    return rows + list(enumerate(odd, 1000)) + rows[:20]


@pytest.mark.parametrize("k,rounds", [(1, 2), (8, 10), (40, 3)])
def test_clusters_as_with_all_distances(spark, rows, k, rounds):
    assert clusters(spark, rows, k=k, dims=5, rounds=rounds) == sorted(plain_clusters(rows, k, 5, rounds), key=str)


def test_few_or_no_vectors(spark):
    assert clusters(spark, [], dims=5) == clusters(spark, [(1, None)], dims=5) == []
    two = [(1, [1.0, 2.0]), (2, [1.0, 2.0])]  # equal centroids: the smaller number wins and the other stays empty
    assert clusters(spark, two, dims=2) == sorted(plain_clusters(two, 8, 2, 10), key=str)


def test_nearest_of_many_centroids():
    rng = np.random.default_rng(5)
    centres, points = rng.integers(-50, 50, size=(500, 3)), rng.integers(-60, 60, size=(2000, 3))
    number, distance = centroids.Centroids(centres).nearest(points)
    every = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
