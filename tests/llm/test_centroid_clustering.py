from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from balancete.llm.centroid_clustering import cluster_vectors, distances, to_planes

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_kmeans(vectors: dict[int, list[int]], clusters: int, rounds: int):
    """One vector at a time, in whole numbers; the first vectors by identifier are the first centroids."""
    centroids = [vectors[i] for i in sorted(vectors)[:clusters]]

    def nearest(vector):
        far = [sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids]
        return min(far), far.index(min(far))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for vector in vectors.values():
            groups[nearest(vector)[1]].append(vector)
        centroids = [[sum(column) // len(group) for column in zip(*group)] if group else c for group, c in zip(groups, centroids)]
    return {i: nearest(vector)[::-1] for i, vector in vectors.items()}, centroids


def test_planes_give_exact_distances_of_small_and_large_numbers():
    chance = np.random.default_rng(3)
    for size, planes in ((1000, 11), (2**21, 22), (2**40, 41)):
        left, right = (chance.integers(-size, size, (n, 64)) for n in (50, 7))
        found = distances(to_planes(left, planes), to_planes(right, planes))
        real = [[sum((int(a) - int(b)) ** 2 for a, b in zip(x, y)) for y in right] for x in left]
        assert [[int(d) for d in row] for row in found] == real


def test_same_clusters_as_one_vector_at_a_time(spark):
    chance = random.Random(4)
    centres = [[chance.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + chance.gauss(0, 0.7) for x in centres[i % 5]], "taken") for i in range(300)]
    rows += [(1000 + i, rows[0][1], None) for i in range(5)]  # ties
    odd = [None, [], [1.0] * 63, [1.0] * 65, [1.0] * 63 + [None], [math.nan] * 64, [1.0] * 63 + [math.inf], [1e300] * 64]
    rows += [(2000 + i, vector, "odd") for i, vector in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found, centroids = cluster_vectors(table, F.col("vec_id"), clusters=6, rounds=4)
    whole = {i: [math.floor(1024 * x) for x in vector] for i, vector, _ in rows if i < 2000}
    expected, expected_centroids = plain_kmeans(whole, 6, 4)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centroids == expected_centroids


def test_large_components_repeated_rows_few_vectors_and_an_empty_table(spark):
    rows = [(1, [1e7] * 64, ""), (1, [1e7] * 64, ""), (None, [-1e7] * 64, "")]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id"), clusters=2, rounds=1)
    # All were as near to the first centroid as to the second; the last distance doesn't fit a long.
    assert sorted((r.id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 0, None), (1, 1, 0), (1, 1, 0)]
    assert centroids == [[1024 * 10**7 // 3] * 64, [1024 * 10**7] * 64]
    found, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id"))
    assert found.count() == 0 and centroids == []
