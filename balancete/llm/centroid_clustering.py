"""k-means on whole numbers, with distances from bit planes.

Components are scaled to whole numbers. The lowest bits of a vector's 64
components make one 64-bit word, the next bits another, and so on: its bit
planes. The dot product of two vectors is then the number of bits that each pair
of their planes has in common, weighted with the planes' powers of two. All
results are exact, so they don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from balancete.llm.tables import read_table
from balancete.plans.workspace import checkpoint_root
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

COMPONENTS = 64
ROWS = 1024  # vectors compared at a time
LARGEST = 2.0**62  # scaled components must lie within this
EXACT_PLANES = 22  # up to so many planes, all sums are exact in double precision


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane stands for; the last plane holds the signs (two's complement)."""
    powers = [1 << plane for plane in range(planes - 1)] + [-(1 << (planes - 1))]
    return np.array(powers, float if planes <= EXACT_PLANES else object)


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of each row of whole numbers, as an array of (rows, planes) words."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, both given as bit planes."""
    one = weights(vectors.shape[1])
    pairs = np.outer(one, one).ravel()

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common = np.bitwise_count(a[:, :, None] & b[:, None, :])
        return common.reshape(len(a), -1).astype(pairs.dtype) @ pairs

    found = np.empty((len(vectors), len(centroids)), pairs.dtype)
    squares = dot(centroids, centroids)
    for start in range(0, len(vectors), ROWS):
        some = vectors[start : start + ROWS]
        own = dot(some, some)
        for number, centroid in enumerate(centroids):
            found[start : start + ROWS, number] = own - 2 * dot(some, centroid[None]) + squares[number]
    return found


def _planes_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)


def _split(planes: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("values").flatten().to_numpy().reshape(-1, COMPONENTS)
            words = to_planes(values, planes).view(np.int64)
            rows = pa.FixedSizeListArray.from_arrays(pa.array(words.ravel()), planes).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "planes": rows})

    return split


def _sums(centroids: np.ndarray):
    """Per task: how many vectors are nearest to each centroid, and the sums of their components."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones = np.zeros((len(centroids), centroids.shape[1], COMPONENTS), np.int64)
        sizes = np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _planes_of(batch)
            for start in range(0, len(vectors), ROWS):
                some = vectors[start : start + ROWS]
                nearest = distances(some, centroids).argmin(axis=1)
                bits = np.unpackbits(some.view(np.uint8).reshape(*some.shape, 8), axis=2, bitorder="little")
                for number in np.unique(nearest):
                    members = bits[nearest == number]
                    ones[number] += members.sum(axis=0, dtype=np.int64)
                    sizes[number] += len(members)
        powers = [int(weight) for weight in weights(centroids.shape[1])]
        for number in np.flatnonzero(sizes).tolist():
            totals = [sum(p * int(n) for p, n in zip(powers, column)) for column in ones[number].T]
            yield pa.RecordBatch.from_pydict(
                {
                    "cluster": pa.array([number] * COMPONENTS, pa.int32()),
                    "place": pa.array(range(COMPONENTS), pa.int32()),
                    "size": pa.array([int(sizes[number])] * COMPONENTS, pa.int64()),
                    "total": pa.array([str(total) for total in totals]),
                }
            )

    return sums


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(_planes_of(batch), centroids)
            least = [int(distance) for distance in found.min(axis=1)]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "cluster": pa.array(found.argmin(axis=1), pa.int32()),
                    "distance": pa.array([d if d < 2**63 else None for d in least], pa.int64()),
                }
            )

    return assign


def cluster_vectors(
    vectors: DataFrame,
    start_order: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
) -> tuple[DataFrame, list[list[int]]]:
    """The cluster of each vector, and the final centroids.

    Components are rounded down to multiples of ``1 / scale``; centroids and
    distances are in these units. The first vectors by ``start_order`` are the
    first centroids, so fewer vectors than ``clusters`` give fewer clusters.
    Each round assigns every vector to its nearest centroid (the first of equally near ones) and
    replaces each centroid by the mean of its vectors, rounded down; one without
    vectors stays.

    Returns ``id``, ``cluster`` and the squared ``distance`` for each row with a
    usable vector: 64 components, none null, infinite or not a number, or as
    large as 2^62 when scaled. Repeated rows count each time. A distance that
    doesn't fit a long is null.
    """
    checkpoint_root(vectors.sparkSession)
    kept = (
        vectors.select(F.col(id_column).alias("id"), start_order.alias("place"), F.col(vector_column).alias("vector"))
        .filter(F.size("vector") == COMPONENTS)
        .filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST)))
        .select("id", "place", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("values"))
    )
    span = Observation()
    largest = F.max(F.array_max(F.transform("values", lambda x: F.greatest(x, -x - 1))))
    first = kept.observe(span, largest.alias("largest")).orderBy(F.asc_nulls_last("place"), "values").limit(clusters)
    first = np.array([row["values"] for row in first.collect()], np.int64)
    kind = dict(vectors.dtypes)[id_column]
    assigned = f"id {kind}, cluster int, distance long"
    if not len(first):
        return vectors.sparkSession.createDataFrame([], assigned), []
    planes = int(span.get["largest"]).bit_length() + 1
    words = kept.select("id", "values").mapInArrow(_split(planes), f"id {kind}, planes array<long>").checkpoint()
    centroids = first
    for _ in range(rounds):
        sums = words.mapInArrow(_sums(to_planes(centroids, planes)), "cluster int, place int, size long, total string")
        means = sums.groupBy("cluster", "place").agg(
            F.sum("size").alias("size"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
        )
        centroids = centroids.copy()
        for row in means.collect():  # as many rows as the centroids have components
            centroids[row.cluster, row.place] = int(row.total) // row["size"]
    found = words.select("id", "planes").mapInArrow(_assign(to_planes(centroids, planes)), assigned)
    return found, centroids.tolist()


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the ``embeddings`` table, with the inertia and a digest of each centroid.

    The first centroids are the vectors with the smallest digests of a seed and
    their identifier.
    """
    seeded = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), seeded)
    found = found.checkpoint()
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    named = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own"))
    inertia = sums.join(named, "cluster").select(
        "cluster",
        F.col("own").try_cast("long").alias("cluster_inertia"),
        F.lit(sums.agg(F.sum("own")).first()[0]).cast("decimal(38,0)").try_cast("long").alias("inertia"),
        "centroid_sha256",
    )
    return found.join(F.broadcast(inertia), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
