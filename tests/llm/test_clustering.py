"""Test k-means with incremental dot products against a reference that recomputes all distances in each iteration."""

import hashlib
import math

import numpy as np
import pytest

from lakeloom.llm.clustering import cluster_vectors, update_dot_products
from lakeloom.llm.jobs import embedding_clusters
from tests.llm.support import with_clashing_columns
from tests.support import row_multiset, make_df, table_rows

SCHEMA = "vec_id long, embedding array<double>"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clustering(rows, clusters, steps, seed):
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    shuffled_points = sorted(
        points, key=lambda row: (row[0] is None, digest(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [point for _, point in shuffled_points[:clusters]]

    def find_nearest_centroid(point):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    for _ in range(steps):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for cluster_id in set(labels):
            cluster_points = [
                point
                for (_, point), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(cluster_points) for values in zip(*cluster_points)
            ]
    return [
        (vec_id, *reversed(find_nearest_centroid(point))) for vec_id, point in points
    ], centroids


def test_dot_product_update_uses_only_changed_components():
    rng = np.random.default_rng(0)
    points = rng.integers(-999, 999, (50, 16))
    centroids = rng.integers(-999, 999, (4, 16))
    delta = np.zeros_like(centroids)
    delta[1, [3, 7]], delta[3, 0] = (5, -2), 1
    dot_products = points @ centroids.T
    expected = points @ (centroids + delta).T
    points[:, 8:] = 0
    assert update_dot_products(dot_products, points, delta) == 3 and np.array_equal(
        dot_products, expected
    )


def test_sample_clusters_match_reference(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in table_rows(sample_dir, "embeddings")
    ]
    members, centroids = reference_clustering(rows, clusters=8, steps=10, seed=3)
    inertias = [
        sum(distance for _, label, distance in members if label == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    assert row_multiset(embedding_clusters(spark, sample_dir)) == row_multiset(
        (vec_id, label, distance, inertias[label], sum(inertias), digests[label])
        for vec_id, label, distance in members
    )


@pytest.mark.parametrize("steps", [0, 3])
def test_handles_ties_empty_clusters_and_negative_means(spark, steps):
    rows = list(
        enumerate((np.random.default_rng(1).integers(-2, 1, (90, 2)) / 1024).tolist())
    )
    members, centroids = reference_clustering(rows, clusters=7, steps=steps, seed=0)
    result = cluster_vectors(make_df(spark, SCHEMA, rows).repartition(3), 2, 7, steps)
    assert len({label for _, label, _ in members}) < 7
    assert (
        row_multiset(result.members) == row_multiset(members)
        and result.centroids.tolist() == centroids
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [0.0, -0.0]),
        (1, [0.0, -0.0]),
        (1, [7e5, -7e5]),
        (None, [-7e5, 7e5]),
        (2, [-1e-9, 0.3]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [*valid_rows, (3, [1e300, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_clashing_columns(
        make_df(spark, SCHEMA, rows), "point", "values", "cluster", "dots"
    )
    for clusters in (2, 9):
        expected = [
            *reference_clustering(valid_rows, clusters, 10, 0)[0],
            (3, None, None),
        ]
        assert row_multiset(
            cluster_vectors(vectors_df, 2, clusters).members
        ) == row_multiset(expected)
    empty_result = cluster_vectors(vectors_df.limit(0), 2, 2)
    assert empty_result.members.isEmpty() and empty_result.centroids.shape == (0, 2)
    with pytest.raises(ValueError):
        cluster_vectors(vectors_df, 4096, 4096)
