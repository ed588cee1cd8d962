"""K-means over embeddings in integer arithmetic, so results are independent of partitioning.

Each iteration is a single scan: tasks find each vector's nearest centroid with ``centroid_search``
and sum the vectors per cluster. Only these partial sums are shuffled, regardless of cluster size,
and only the centroids are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    lit,
    posexplode,
    sha2,
    transform,
)

from aeromart.llm.centroid_search import (
    find_nearest_centroids,
    upcast_to_avoid_overflow,
)
from aeromart.llm.workspace import workspace
from aeromart.sources.literals import create_literal_df
from aeromart.sources.scratch import materialize

MAX_CENTROID_COMPONENTS = 2**20
"""Size limit for the centroids, which are collected to the driver and sent to every task."""

Centroids = list[list[int]]


@dataclass(frozen=True)
class KMeans:
    """K-means parameters. Each component x is quantized to the integer floor(``scale`` * x).

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.
    """

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions) < 1:
            raise ValueError("There must be at least one cluster and one dimension.")
        if self.clusters * self.dimensions > MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"Centroids may have {MAX_CENTROID_COMPONENTS} components in all."
            )


@dataclass(frozen=True)
class Clustering:
    """The ``centroids``, and each vector's ``vec_id``, ``cluster`` and squared ``distance``."""

    centroids: Centroids
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return ``centroid``, ``size``, ``cluster_inertia`` and total ``inertia`` per cluster."""
        distance = coalesce(col("distance").cast("decimal(20, 0)"), expr(f"{2**63}BD"))
        stats = (
            self.assignments.groupBy("cluster")
            .agg(count("*"), F.sum(distance))
            .collect()
        )
        sizes = {cluster: size for cluster, size, _ in stats}
        inertias = {cluster: int(inertia) for cluster, _, inertia in stats}
        total_inertia = _long_or_none(sum(inertias.values()))
        summaries = [
            {
                "cluster": cluster,
                "centroid": centroid,
                "size": sizes.get(cluster, 0),
                "cluster_inertia": _long_or_none(inertias.get(cluster, 0)),
                "inertia": total_inertia,
            }
            for cluster, centroid in enumerate(self.centroids)
        ]
        schema = "cluster int, centroid array<long>, size long, cluster_inertia long, inertia long"
        return create_literal_df(self.assignments.sparkSession, summaries, schema)


def cluster_embeddings(embeddings: DataFrame, k_means: KMeans = KMeans()) -> Clustering:
    """Run k-means on rows with a ``vec_id`` and an ``embedding``.

    Each vector is assigned to its nearest centroid, with ties broken by lowest index. Each centroid
    is updated to the floored mean of its vectors, or left unchanged if its cluster is empty. The
    number of clusters is capped at the number of vectors, so empty input produces no clusters.

    An embedding is dropped if it is null, has the wrong length, or has a null or non-finite
    component. Null ids and duplicate rows are kept. When choosing initial centroids, null ids sort
    last and rows with the same id are ordered by their components. Other columns are ignored.
    Scaled components are limited to 64 bits. A distance or inertia that overflows 64 bits is
    reported as null, but assignments remain exact.
    """
    with workspace(embeddings.sparkSession) as persist_result:
        vectors = materialize(_quantize_embeddings(embeddings, k_means))
        centroids = _initialise_centroids(vectors, k_means)
        for _ in range(k_means.rounds):
            previous, centroids = centroids, _update_centroids(centroids, vectors)
            if centroids == previous:
                break
        return Clustering(
            centroids, persist_result(_assign_clusters(vectors, centroids))
        )


def assign_embeddings(
    embeddings: DataFrame, centroids: Centroids, scale: int = KMeans.scale
) -> Clustering:
    """Assign new embeddings to the clusters of an earlier run that used the same ``scale``.

    This is a single scan with no shuffle, and the centroids are not updated. Ties, invalid
    embeddings and other edge cases are handled as in ``cluster_embeddings``.

    Raises:
        ValueError: If there are no centroids, or if their lengths differ.
    """
    if len({len(centroid) for centroid in centroids}) != 1:
        raise ValueError("There must be centroids, and all of one length.")
    k_means = KMeans(clusters=len(centroids), dimensions=len(centroids[0]), scale=scale)
    return Clustering(
        centroids,
        _assign_clusters(_quantize_embeddings(embeddings, k_means), centroids),
    )


def _quantize_embeddings(embeddings: DataFrame, k_means: KMeans) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return embeddings.where(
        (F.size(components) == k_means.dimensions) & is_finite
    ).select(
        col("vec_id").cast("long").alias("vec_id"),
        transform(components, lambda x: floor(x * k_means.scale)).alias("vector"),
    )


def _initialise_centroids(vectors: DataFrame, k_means: KMeans) -> Centroids:
    sample_key = sha2(
        concat(lit(f"{k_means.seed}:"), col("vec_id").cast("string")), 256
    )
    # Materialize first: collecting the limit directly would send every task's top-k to the driver.
    candidates = vectors.select(sample_key.alias("lot"), "vector")
    sampled = materialize(
        candidates.orderBy(asc_nulls_last("lot"), "vector").limit(k_means.clusters)
    )
    ranked = sorted(
        sampled.collect(), key=lambda row: (row.lot is None, row.lot, row.vector)
    )
    return [row.vector for row in ranked]


def _update_centroids(centroids: Centroids, vectors: DataFrame) -> Centroids:
    """Run one k-means iteration. A 1 is appended to each vector, which sums to the cluster size."""

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            matrix = _to_matrix(batch)
            clusters = find_nearest_centroids(matrix, centroids).clusters
            order = np.argsort(clusters)
            cluster_ids, starts = np.unique(clusters[order], return_index=True)
            (augmented,) = upcast_to_avoid_overflow(
                np.insert(matrix[order], matrix.shape[1], 1, axis=1)
            )
            for cluster, sums in zip(
                cluster_ids.tolist(), np.add.reduceat(augmented, starts)
            ):
                totals[cluster] = totals.get(cluster, 0) + sums.astype(object)
        sums = pa.array(
            [total.tolist() for total in totals.values()],
            pa.list_(pa.decimal128(38, 0)),
        )
        yield pa.record_batch(
            {"cluster": pa.array(list(totals), pa.int32()), "sums": sums}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_by_cluster, "cluster int, sums array<decimal(38, 0)>"
    )
    components = partial_sums.select(
        "cluster", posexplode("sums").alias("place", "sum")
    )
    component_sums = components.groupBy("cluster", "place").agg(F.sum("sum")).collect()
    totals = {
        (cluster, position): int(total) for cluster, position, total in component_sums
    }

    def compute_mean(cluster: int, centroid: list[int]) -> list[int]:
        size = totals.get((cluster, len(centroid)))
        return (
            [totals[cluster, p] // size for p in range(len(centroid))]
            if size
            else centroid
        )

    return [
        compute_mean(cluster, centroid) for cluster, centroid in enumerate(centroids)
    ]


def _assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = find_nearest_centroids(_to_matrix(batch), centroids)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": pa.array(matches.clusters, pa.int32()),
                    "distance": pa.array(
                        map(_long_or_none, matches.distances.tolist()), pa.int64()
                    ),
                }
            )

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _long_or_none(value: int) -> int | None:
    return value if value < 2**63 else None
