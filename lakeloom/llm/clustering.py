"""k-means on integer vectors, with incremental updates to the distance matrix.

Each vector is stored with its dot product with every centroid. When the centroids move, the dot products are updated
using only the changed components, then used to find the nearest centroid. All arithmetic is on integers, so no
rounding error accumulates and the result is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.frames import named
from lakeloom.session import new_scratch_path

# Limits the size of the centroids and their running sums, which must fit on a single machine.
MAX_CENTROID_VALUES = 1 << 22
# Squared distances between vectors up to this squared norm cannot overflow int64.
MAX_SQUARED_NORM = 2.0**60

_STATE_SCHEMA = "id long, point array<int>, length long, dots array<long>, former int, cluster int, distance long"


class ClusteringResult(NamedTuple):
    """Cluster assignments (``vec_id``, ``cluster``, squared ``distance``) and integer centroids, one per row."""

    members: DataFrame
    centroids: np.ndarray


def _quantize_vectors(
    df: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int
) -> DataFrame:
    """Return the ``id`` and quantized ``point`` of each valid vector. ``point`` is null if the norm is too large."""
    cast_df = df.select(
        named(id_col).cast("long").alias("id"),
        named(vector_col).cast("array<double>").alias("values"),
    )
    valid_df = cast_df.filter(
        (F.size("values") == dimensions)
        & F.forall("values", lambda x: F.abs(x) < float("inf"))
    )
    within_norm_limit = (
        F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x)
        <= MAX_SQUARED_NORM / scale**2
    )
    point = F.transform("values", lambda x: F.floor(x * scale).cast("int"))
    return valid_df.select("id", F.when(within_norm_limit, point).alias("point"))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().astype(np.int64).reshape(len(list_array), -1)


def update_dot_products(
    dot_products: np.ndarray, points: np.ndarray, centroid_deltas: np.ndarray
) -> int:
    """Update ``dot_products`` in place for ``centroid_deltas`` and return the number of multiplications per point."""
    for cluster in np.flatnonzero(centroid_deltas.any(axis=1)):
        changed_dims = np.flatnonzero(centroid_deltas[cluster])
        dot_products[:, cluster] += (
            points[:, changed_dims] @ centroid_deltas[cluster, changed_dims]
        )
    return np.count_nonzero(centroid_deltas)


def _reassign_clusters(
    state_df: DataFrame, centroids: np.ndarray, centroid_deltas: np.ndarray
) -> DataFrame:
    """Reassign vectors after the centroids move by ``centroid_deltas``, saving the previous cluster in ``former``."""
    update_broadcast = state_df.sparkSession.sparkContext.broadcast(
        (centroid_deltas, (centroids**2).sum(axis=1))
    )

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deltas, centroid_squared_norms = update_broadcast.value
        for batch in filter(len, batches):
            dot_products = _to_matrix(batch["dots"])
            update_dot_products(dot_products, _to_matrix(batch["point"]), deltas)
            distances = (
                batch["length"].to_numpy()[:, None]
                - 2 * dot_products
                + centroid_squared_norms
            )
            updated_columns = {
                "dots": pa.FixedSizeListArray.from_arrays(
                    dot_products.ravel(), len(deltas)
                ).cast(pa.list_(pa.int64())),
                "former": batch["cluster"],
                "cluster": distances.argmin(axis=1).astype(np.int32),
                "distance": distances.min(axis=1),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("id", "point", "length")}
                | updated_columns
            )

    return state_df.select("id", "point", "length", "dots", "cluster").mapInArrow(
        reassign, _STATE_SCHEMA
    )


def _compute_cluster_deltas(state_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Return each cluster's net change from reassigned vectors: its size first, then the sum of each component."""
    signs_sql = "inline(array(struct(cluster, 1L AS sign), struct(former AS cluster, -1L AS sign)))"
    reassigned_df = (
        state_df.filter("former IS DISTINCT FROM cluster")
        .selectExpr("point", signs_sql)
        .filter("cluster IS NOT NULL")
    )
    exploded_df = reassigned_df.selectExpr(
        "cluster", "sign", "posexplode(concat(array(1), point)) AS (place, value)"
    )
    net_changes = (
        exploded_df.groupBy("cluster", "place")
        .agg(F.sum(F.expr("sign * value")).alias("net"))
        .toArrow()
    )
    deltas = np.zeros(shape, np.int64)
    deltas[net_changes["cluster"].to_numpy(), net_changes["place"].to_numpy()] = (
        net_changes["net"].to_numpy()
    )
    return deltas


def cluster_vectors(
    df: DataFrame,
    dimensions: int,
    num_clusters: int,
    max_iter: int = 10,
    scale: int = 1024,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ClusteringResult:
    """Run k-means eagerly on all vectors, after quantizing each component x to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:id``, in hash order. Each iteration
    assigns every vector to its nearest centroid, breaking ties by lowest index, and sets each centroid to its cluster's
    mean, rounded down. Empty clusters keep their centroid. The result is the assignment after the last iteration.
    Vectors are never shuffled, and each iteration's state is written to shared storage, alternating between two tables.

    Vectors that are null, have the wrong dimension, or contain null or non-finite values are dropped. Those whose
    squared norm after scaling exceeds :data:`MAX_SQUARED_NORM` get a null cluster and distance. Rows with null or
    duplicate ids are all included; null ids sort last during initialization. With fewer vectors than ``num_clusters``,
    each gets its own centroid, so empty input produces no centroids and no rows. Other columns are ignored.
    """
    if (
        min(dimensions, num_clusters, scale) < 1
        or max_iter < 0
        or dimensions * num_clusters > MAX_CENTROID_VALUES
    ):
        raise ValueError(
            f"Counts are positive, and the centroids have at most {MAX_CENTROID_VALUES} values in all"
        )
    spark = df.sparkSession
    scratch_dir = new_scratch_path(df.sparkSession, "clusters")

    def checkpoint(intermediate_df: DataFrame, name: object) -> DataFrame:
        intermediate_df.write.parquet(f"{scratch_dir}/{name}", mode="overwrite")
        return spark.read.schema(intermediate_df.schema).parquet(
            f"{scratch_dir}/{name}"
        )

    quantized_df = checkpoint(
        _quantize_vectors(df, id_col, vector_col, dimensions, scale), "points"
    )
    points_df = quantized_df.filter("point IS NOT NULL")
    unassigned_df = quantized_df.filter("point IS NULL").selectExpr(
        "id AS vec_id", "int(NULL) cluster", "bigint(NULL) distance"
    )
    sample_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    seed_rows = points_df.orderBy(sample_key.asc_nulls_last(), "point").take(
        num_clusters
    )
    centroids = np.array([row.point for row in seed_rows], np.int64).reshape(
        -1, dimensions
    )
    if not seed_rows:
        return ClusteringResult(unassigned_df, centroids)

    # Treat the initial assignment as a regular update from all-zero centroids.
    squared_norm_sql = (
        "aggregate(point, 0L, (total, x) -> total + bigint(x) * x) AS length"
    )
    state_df = points_df.selectExpr(
        "*",
        squared_norm_sql,
        f"array_repeat(0L, {len(seed_rows)}) AS dots",
        "int(NULL) AS cluster",
    )
    state_df = checkpoint(_reassign_clusters(state_df, centroids, centroids), 0)
    totals = np.zeros((len(seed_rows), 1 + dimensions), np.int64)
    for iteration in range(1, max_iter + 1):
        totals += _compute_cluster_deltas(state_df, totals.shape)
        sizes, sums = totals[:, :1], totals[:, 1:]
        centroid_deltas = np.where(
            sizes > 0, sums // np.maximum(sizes, 1) - centroids, 0
        )
        if not centroid_deltas.any():
            break
        centroids = centroids + centroid_deltas
        state_df = checkpoint(
            _reassign_clusters(state_df, centroids, centroid_deltas), iteration % 2
        )
    return ClusteringResult(
        state_df.selectExpr("id AS vec_id", "cluster", "distance").union(unassigned_df),
        centroids,
    )
