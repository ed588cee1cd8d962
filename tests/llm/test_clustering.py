"""Test k-means clustering and pruned nearest-centroid search against a brute-force reference."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromart.llm.centroid_search import find_nearest_centroids
from aeromart.llm.clustering import KMeans, assign_embeddings, cluster_embeddings
from tests.llm.corpora import with_clashing_columns
from tests.support.comparison import sort_rows, rows


def nearest_centroid(vector, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_k_means(records, k_means):
    def is_valid(vector):
        finite = [x for x in vector or [] if x is not None and math.isfinite(x)]
        return len(finite) == len(vector or []) == k_means.dimensions

    def sampling_key(entry):
        key, vector = entry
        hash_input = f"{k_means.seed}:{key}".encode()
        return "z" if key is None else hashlib.sha256(hash_input).hexdigest(), vector

    quantized = [
        (k, [math.floor(k_means.scale * x) for x in v])
        for k, v in records
        if is_valid(v)
    ]
    centroids = [
        vector for _, vector in sorted(quantized, key=sampling_key)[: k_means.clusters]
    ]
    for _ in range(k_means.rounds):
        clusters = [[] for _ in centroids]
        for _, vector in quantized:
            clusters[nearest_centroid(vector, centroids)[0]].append(vector)
        means = [
            [sum(column) // len(members) for column in zip(*members)]
            for members in clusters
        ]
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    return centroids, sort_rows(
        (key, *nearest_centroid(vector, centroids)) for key, vector in quantized
    )


def embeddings(spark, records):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    vectors = (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", "1 vector", "2 cluster")
    )
    return with_clashing_columns(vectors)


@st.composite
def vectors_and_centroids(draw):
    dims = draw(st.integers(1, 5))
    bound = draw(st.sampled_from([1, 3, 50, 2**26, 2**63 - 1]))
    vector = st.lists(st.integers(-bound, bound), min_size=dims, max_size=dims)
    return [draw(st.lists(vector, min_size=1, max_size=12)) for _ in range(2)]


@given(vectors_and_centroids())
@settings(max_examples=500, deadline=None)
def test_pruned_search_matches_brute_force(case):
    vectors, centroids = case
    matches = find_nearest_centroids(np.array(vectors), centroids)
    actual = list(zip(matches.clusters.tolist(), matches.distances.tolist()))
    assert actual == [nearest_centroid(vector, centroids) for vector in vectors]


@pytest.mark.parametrize(
    "direction", [[1, 1, 1, 1], [1, -1, 1, -1]], ids=["mean", "deviation"]
)
def test_each_bound_prunes_most_distance_computations(direction):
    centroids = np.outer(np.arange(100) * 50, direction)
    query_vectors = centroids[:3] + [1, 0, 0, -1]
    matches = find_nearest_centroids(query_vectors, centroids.tolist())
    assert matches.clusters.tolist() == [0, 1, 2] and matches.measured.max() <= 3


def test_clustering_handles_invalid_rows_ties_and_duplicate_vectors(shuffling_spark):
    rng = random.Random(5)
    k_means = KMeans(clusters=9, dimensions=3, scale=2)
    records = [(n, [rng.uniform(-2, 2) for _ in range(3)]) for n in range(200)]
    records += [(n, [0.5, -0.25, 1.0]) for n in range(200, 330)] + records[:3]
    records += [(None, [1.0, 1.0, 1.0]), (4, [9.0, 9.0, -9.0]), (400, None), (401, [])]
    records += [
        (402, [1.0] * 4),
        *[(403, [0.0, x, 0.0]) for x in (None, math.nan, -math.inf)],
    ]
    clustering = cluster_embeddings(embeddings(shuffling_spark, records), k_means)

    centroids, assignments = reference_k_means(records, k_means)
    assert (clustering.centroids, rows(clustering.assignments)) == (
        centroids,
        assignments,
    )
    cluster_distances = [
        [d for _, cluster, d in assignments if cluster == i] for i in range(9)
    ]
    assert rows(clustering.clusters()) == [
        (
            cluster,
            centroids[cluster],
            len(dists),
            sum(dists),
            sum(map(sum, cluster_distances)),
        )
        for cluster, dists in enumerate(cluster_distances)
    ]


@pytest.mark.parametrize("count", [0, 1, 4])
def test_fewer_vectors_than_clusters(spark, count):
    records = [(None, [3.0]), (1, [1.0]), (2, [1.0]), (None, [2.0])][:count]
    k_means = KMeans(dimensions=1)
    clustering = cluster_embeddings(embeddings(spark, records), k_means)
    assert (clustering.centroids, rows(clustering.assignments)) == reference_k_means(
        records, k_means
    )


def test_assignments_are_exact_when_distances_overflow_int64(spark):
    k_means = KMeans(clusters=2, dimensions=2, scale=1)
    records = [(n, [2.0**62 * (n % 2), -(2.0**40) * (n % 3)]) for n in range(12)]
    clustering = cluster_embeddings(embeddings(spark, records), k_means)
    centroids, assignments = reference_k_means(records, k_means)
    assert clustering.centroids == centroids
    expected = [
        (key, cluster, d if d < 2**63 else None) for key, cluster, d in assignments
    ]
    assert rows(clustering.assignments) == expected
    assert rows(clustering.clusters(), "inertia") == [(None,)] * 2


def test_assigns_new_embeddings_to_existing_clusters(spark):
    centroids = [[2, 0], [0, 0], [0, 0], [-7, 9]]
    valid = [(n or None, [n / 2 - 3, n % 5 / 2]) for n in range(12)] * 2
    records = [
        *valid,
        (20, None),
        (21, [1.0]),
        (22, [math.nan, 0.0]),
        (23, [None, 0.0]),
    ]
    assignments = assign_embeddings(
        embeddings(spark, records), centroids, scale=2
    ).assignments
    expected = [
        (key, *nearest_centroid([math.floor(2 * x) for x in v], centroids))
        for key, v in valid
    ]
    assert rows(assignments) == sort_rows(expected)
    with pytest.raises(ValueError, match="must be centroids"):
        assign_embeddings(embeddings(spark, records), [])
