"""Connected components and shortest paths. Both take O(log n) iterations for paths of any length n."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.joins import join_lookup
from lakeloom.session import materialize

# Number of Arrow batches a task holds in memory at once: one million edges at the default batch size.
_BATCHES_PER_BLOCK = 100


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    src, dst = (F.col(name) for name in edges.columns)
    endpoints = F.least(src, dst).alias("node"), F.greatest(src, dst).alias("other")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _compute_contraction_mapping(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to a ``component``: the lowest-ranked node reachable within any single block of edges.

    Nodes are ranked by a different hash in each iteration, so no ordering of IDs along a path can slow convergence.
    """

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
            ends = pa.concat_tables(
                block.select([i, i + 2]).rename_columns(["id", "rank"]) for i in (0, 1)
            )
            nodes = (
                ends.group_by(["rank", "id"])
                .aggregate([])
                .sort_by([("rank", "ascending"), ("id", "ascending")])
            )
            node_indices = pc.index_in(ends["id"], nodes["id"]).to_numpy()
            roots = nodes.take(
                _label_local_components(*np.split(node_indices, 2), len(nodes))
            )
            yield from pa.table(
                {"node": nodes["id"], "id": roots["id"], "rank": roots["rank"]}
            ).to_batches()

    id_type = dict(edges.dtypes)["node"]
    ranked = edges.withColumns(
        {
            f"{name}_rank": F.xxhash64(name, F.lit(iteration))
            for name in ("node", "other")
        }
    )
    local_roots = ranked.mapInArrow(
        contract_blocks, f"node {id_type}, id {id_type}, rank long"
    )
    return local_roots.groupBy("node").agg(F.min_by("id", "rank").alias("component"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another in a two-column edge list.

    A component is identified by one of its nodes. Each iteration contracts every node into its lowest-ranked local
    root and drops the resulting self-loops, so the graph shrinks by a constant factor per iteration
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Edges are partitioned by both
    endpoints, so a high-degree node is spread over many blocks and only one row per block is aggregated for it.
    """
    edges = materialize(_deduplicate_edges(input_edges))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_compute_contraction_mapping(edges, len(mappings)))
        contracted = join_lookup(edges, mapping.toDF("node", "start"), ["node"])
        contracted = join_lookup(
            contracted, mapping.toDF("other", "end"), ["other"]
        ).select("start", "end")
        edges = materialize(_deduplicate_edges(contracted))
        mappings.append(mapping)

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = join_lookup(
            mapping, components.toDF("component", "final"), ["component"]
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def group_by_shared_values(
    members: DataFrame, values: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    """Group the members that are connected through shared values.

    ``members`` has a single unique ID column; ``values`` has that column plus the value columns. Each member gets
    its group's minimum ID and size. Members that share a value are linked to the one with the minimum ID rather
    than pairwise, so a frequent value costs only one edge per member.
    """
    (id_col,) = members.columns
    value_columns = [name for name in values.columns if name != id_col]
    distinct_values = values.distinct()
    hubs = distinct_values.groupBy(*value_columns).agg(
        F.min(id_col).alias("_hub"), F.count("*").alias("_holders")
    )
    edges = join_lookup(
        distinct_values, hubs.filter("_holders > 1"), value_columns, "inner"
    ).select(id_col, "_hub")
    components = materialize(connected_components(edges)).toDF(id_col, "_component")
    groups = components.groupBy("_component").agg(
        F.min(id_col).alias(group_col), F.count("*").alias(size_col)
    )
    member_groups = join_lookup(components, groups, ["_component"]).drop("_component")
    return members.join(member_groups, id_col, "left").select(
        id_col,
        F.coalesce(group_col, id_col).alias(group_col),
        F.coalesce(size_col, F.lit(1)).alias(size_col),
    )


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the shortest path length as ``depth`` for each pair of distinct nodes connected by directed ``edges``.

    Cycles are allowed. Each iteration extends the longest known paths by all known paths, doubling the depth covered.
    """
    columns = edges.columns
    paths = materialize(
        edges.toDF("start", "end")
        .filter("start != end")
        .distinct()
        .withColumn("depth", F.lit(1))
    )
    max_depth = 1
    while not (frontier := paths.filter(F.col("depth") == max_depth)).isEmpty():
        extended_paths = (
            frontier.select("start", F.col("end").alias("via"))
            .join(paths.toDF("via", "end", "depth"), "via")
            .filter("start != end")
            .select("start", "end", F.col("depth") + max_depth)
        )
        paths = materialize(
            paths.union(extended_paths)
            .groupBy("start", "end")
            .agg(F.min("depth").alias("depth"))
        )
        max_depth *= 2
    return paths.toDF(*columns, "depth")
