"""Nearest neighbours by Euclidean distance, with one vantage-point tree per shard.

A node splits its points at the median distance from one of them (Yianilos, 1993). By the triangle inequality, a
query's distance to that point bounds its distance to everything on either side. A side is skipped if the bound,
times a relaxation factor, exceeds the distance of the last neighbour found so far.

Shards are made in the same spirit: a vector goes to the cell of the nearest of a few top-level vantage points. A query
searches its own cell first, and is then sent only to the cells that the triangle inequality cannot rule out.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lakeloom.llm.frames import named, store
from lakeloom.operators.joins import join_lookup

# A tree's arrays are stored alongside its vectors: entry n is in the row with the n-th id.
_TREE_COLUMNS = "layout long, vantage long, inner_radius double, outer_radius double"
# Bounds are loosened by this share, so that rounding never decides what is skipped.
_DISTANCE_TOLERANCE = 1e-9
# Bounds the components of all top-level vantage points, which every task holds, and their distances to a run of rows.
MAX_VANTAGE_VALUES = 1 << 22
_CELL_KEYS = ["dimensions", "cell"]


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in arrays. Node n has the children 2n + 1 (inside) and 2n + 2 (outside)."""

    ids: np.ndarray  # rising, so that the earlier of two rows wins a tie
    points: np.ndarray
    layout: (
        np.ndarray
    )  # the rows in the order of the leaves; every node halves its stretch of them
    vantages: np.ndarray  # per inner node, the row of its vantage point
    radii: (
        np.ndarray
    )  # per inner node, the greatest distance inside and the least outside

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> VantageTree:
        layout = np.arange(len(ids))
        inner_nodes = (1 << ((len(ids) - 1) // leaf_rows).bit_length()) - 1
        vantages = np.zeros(inner_nodes, np.int64)
        radii = np.zeros((inner_nodes, 2))
        stretches = [layout]
        for node in range(inner_nodes):
            rows = stretches[node]
            # The last row is the farthest from the parent's vantage point, and outlying points split best.
            vantages[node] = rows[-1]
            distances = np.linalg.norm(points[rows] - points[rows[-1]], axis=1)
            order = np.argsort(distances, kind="stable")
            half = len(rows) // 2
            rows[:] = rows[order]
            radii[node] = distances[order[half - 1 : half + 1]]
            stretches += [rows[:half], rows[half:]]
        return cls(ids, points, layout, vantages, radii)


class TreeSearch:
    """The search of one tree for a block of queries, which move through it together."""

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self._tree = tree
        self._ids = ids
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        self._distances = np.full((len(ids), k), np.inf)
        self._rows = np.full((len(ids), k), len(tree.ids))
        self._home = np.zeros(len(ids), np.int64)
        self.comparisons = 0

    def run(self) -> pa.Table:
        """``query_id``, ``vec_id`` and ``score`` of each query's nearest rows."""
        everyone = np.arange(len(self._ids))
        self._descend(0, self._tree.layout, everyone)
        self._explore(0, self._tree.layout, everyone, np.zeros(len(everyone)))
        asking, place = np.nonzero(self._rows < len(self._tree.ids))
        found = self._tree.ids[self._rows[asking, place]]
        return pa.table(
            {
                "query_id": self._ids[asking],
                "vec_id": found,
                "score": self._distances[asking, place],
            }
        )

    def _to_vantage(self, node: int, asking: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            self._queries[asking] - self._tree.points[self._tree.vantages[node]], axis=1
        )

    def _descend(self, node: int, rows: np.ndarray, asking: np.ndarray) -> None:
        """Scan the leaf that each query falls into, which gives it a first radius."""
        if node >= len(self._tree.vantages):
            self._home[asking] = node
            self._scan(rows, asking)
        elif len(asking):
            inside = self._to_vantage(node, asking) <= self._tree.radii[node].mean()
            self._descend(2 * node + 1, rows[: len(rows) // 2], asking[inside])
            self._descend(2 * node + 2, rows[len(rows) // 2 :], asking[~inside])

    def _explore(
        self, node: int, rows: np.ndarray, asking: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Scan every other leaf that the queries' lower ``bounds`` on its distance do not rule out."""
        hopeful = ~(bounds * self._relaxation > self._distances[asking, -1])
        asking, bounds = asking[hopeful], bounds[hopeful]
        if node >= len(self._tree.vantages):
            self._scan(rows, asking[self._home[asking] != node])
        elif len(asking):
            distances, (inner, outer) = (
                self._to_vantage(node, asking),
                self._tree.radii[node],
            )
            slack = _DISTANCE_TOLERANCE * (distances + outer)
            self._explore(
                2 * node + 1,
                rows[: len(rows) // 2],
                asking,
                np.fmax(bounds, distances - inner - slack),
            )
            self._explore(
                2 * node + 2,
                rows[len(rows) // 2 :],
                asking,
                np.fmax(bounds, outer - distances - slack),
            )

    def _scan(self, rows: np.ndarray, asking: np.ndarray) -> None:
        """One matrix product finds the rows that may be near enough; only those are measured exactly."""
        self.comparisons += len(rows) * len(asking)
        queries = self._queries[asking]
        points = self._tree.points[rows]
        norms = (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)
        too_far = (
            norms * (1 - _DISTANCE_TOLERANCE) - 2 * queries @ points.T
            > self._distances[asking, -1:] ** 2
        )
        query, point = np.nonzero(
            ~too_far & (self._ids[asking, None] != self._tree.ids[rows])
        )
        if not len(query):
            return
        squares = np.zeros(len(query))
        for query_values, point_values in zip(queries.T, points.T):
            squares += (query_values[query] - point_values[point]) ** 2

        improved = np.unique(asking[query])
        owners = np.concatenate([np.repeat(improved, self._k), asking[query]])
        distances = np.concatenate(
            [self._distances[improved].ravel(), np.sqrt(squares)]
        )
        found = np.concatenate([self._rows[improved].ravel(), rows[point]])
        order = np.lexsort((found, distances, owners))
        best = order[
            np.searchsorted(owners[order], improved)[:, None] + np.arange(self._k)
        ]
        self._distances[improved], self._rows[improved] = distances[best], found[best]


@dataclass(frozen=True)
class VantageCells:
    """The top-level vantage ``points`` of one length. A cell has its point's id, and its vectors within a radius."""

    ids: np.ndarray
    points: np.ndarray
    radii: np.ndarray

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distance from each vector to each point, and by how much rounding may have changed it."""
        norms = (vectors**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1)
        return np.sqrt(np.maximum(norms - 2 * vectors @ self.points.T, 0)), np.sqrt(
            _DISTANCE_TOLERANCE * norms
        )

    def place(self, rows: pa.Table) -> pa.Table:
        """Add each vector's ``cell`` and its distance ``to_vantage``."""
        distances, _ = self._distances(_to_matrix(rows))
        placed = rows.append_column("cell", [self.ids[distances.argmin(axis=1)]])
        return placed.append_column("to_vantage", [distances.min(axis=1)])

    def route(self, queries: pa.Table) -> pa.Table:
        """Each query once for every ``cell`` but its ``home`` that may have a vector within its ``reach``."""
        distances, errors = self._distances(_to_matrix(queries))
        slack = (
            4 * errors.max(axis=1, keepdims=True)
            + math.sqrt(_DISTANCE_TOLERANCE) * self.radii
        )
        # A cell's vectors are within its radius, and no nearer to any other point than to their own.
        bounds = (
            np.maximum(
                distances - self.radii,
                (distances - distances.min(axis=1, keepdims=True)) / 2,
            )
            - slack
        )
        is_home = queries["home"].to_numpy()[:, None] == self.ids
        query, cell = np.nonzero(
            ~(bounds > queries["reach"].to_numpy()[:, None]) & ~is_home
        )
        return pa.table({"id": queries["id"].take(query), "cell": self.ids[cell]})


def _prepare_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    rows = vectors.select(
        named(vec_id).cast("long").alias("id"), named(vector).alias("vector")
    )
    finite = F.forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    rows = rows.filter(
        F.isnotnull("id") & finite & F.exists("vector", lambda value: value != 0)
    )
    return store(
        rows.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _map_batches_with_cells(
    rows: DataFrame,
    vantages: list[Row],
    work: Callable[[VantageCells, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to short runs of rows of one length. Rows of a length without vantage points are passed over."""
    by_length = defaultdict(list)
    for vantage in vantages:
        by_length[len(vantage.vector)].append(
            (vantage.id, np.array(vantage.vector, np.float64), vantage.radius)
        )
    cells = {
        length: VantageCells(*map(np.array, zip(*found)))
        for length, found in by_length.items()
    }
    shipped = rows.sparkSession.sparkContext.broadcast(cells)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            for length in table["dimensions"].unique().to_pylist():
                own = shipped.value[length]
                same = table.filter(pc.field("dimensions") == length)
                step = max(1, MAX_VANTAGE_VALUES // len(own.ids))
                for start in range(0, len(same), step):
                    yield from work(own, same.slice(start, step)).to_batches()

    return rows.filter(F.col("dimensions").isin(list(cells))).mapInArrow(apply, schema)


def _assign_cells(rows: DataFrame, vantages: list[Row]) -> DataFrame:
    """Store the rows with their ``cell`` and distance ``to_vantage``. A length without vantage points has one cell."""
    placed = _map_batches_with_cells(
        rows,
        vantages,
        VantageCells.place,
        f"{rows.schema.toDDL()}, cell long, to_vantage double",
    )
    others = rows.filter(
        ~F.col("dimensions").isin({len(vantage.vector) for vantage in vantages})
    )
    return store(placed.union(others.selectExpr("*", "0L", "double(NULL)")))


def _assign_hash_partitions(
    rows: DataFrame, part: str, rows_per_part: int
) -> DataFrame:
    """Add ``part``, which deals the rows of each cell out evenly by a hash of their id."""
    parts = rows.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / rows_per_part).alias("parts")
    )
    return (
        join_lookup(rows, parts, _CELL_KEYS)
        .withColumn(part, F.pmod(F.xxhash64("id"), "parts"))
        .drop("parts")
    )


def _replicate_across_partitions(
    rows: DataFrame, others: DataFrame, part: str
) -> DataFrame:
    """Repeat each row for every ``part`` of the ``others`` in its cell."""
    last = others.groupBy(*_CELL_KEYS).agg(F.max(part).alias(part))
    return join_lookup(rows, last, _CELL_KEYS, "inner").withColumn(
        part, F.explode(F.sequence(F.lit(0), part))
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _build_shard_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    shard = shard.sort_by("id")
    tree = VantageTree.build(shard["id"].to_numpy(), _to_matrix(shard), leaf_rows)
    names = (column.split()[0] for column in _TREE_COLUMNS.split(","))
    for name, values in zip(
        names, map(pa.array, (tree.layout, tree.vantages, *tree.radii.T))
    ):
        shard = shard.append_column(
            name,
            pa.concat_arrays([values, pa.nulls(len(shard) - len(values), values.type)]),
        )
    return shard


def _load_shard_tree(shard: pa.Table) -> VantageTree:
    shard = shard.sort_by("id")
    nodes = shard.select(["vantage", "inner_radius", "outer_radius"]).drop_null()
    vantages, *radii = (column.to_numpy() for column in nodes.columns)
    ids = shard["id"].to_numpy()
    layout = shard["layout"].to_numpy()
    return VantageTree(ids, _to_matrix(shard), layout, vantages, np.column_stack(radii))


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 8192,
    leaf_rows: int = 64,
) -> DataFrame:
    """Index every vector, now. The result has a row per vector and can be saved as a table.

    The top-level vantage points are a sample by hash, two for every ``shard_rows`` vectors and at most
    :data:`MOST_VANTAGE_VALUES` components in all. A large cell is dealt into several shards by id, so a crowd of equal
    vectors makes none larger.

    Vectors that are null, empty or zero, that hold a null or non-finite value, or whose id is null take no part. Of
    vectors that share an id the greatest counts. Other columns are ignored.
    """
    if shard_rows < 1 or leaf_rows < 2:
        raise ValueError("A shard has at least one row, and a leaf room for two")

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard_tree(shard, leaf_rows)

    rows = _prepare_vectors(vectors, vec_id, vector)
    count, longest = rows.agg(F.count("*"), F.max("dimensions")).first()
    wanted = min(2 * count // shard_rows, MAX_VANTAGE_VALUES // (longest or 1))
    vantages = (
        rows.orderBy(F.xxhash64("id", F.lit(1)), "id")
        .selectExpr("id", "vector", "0D AS radius")
        .take(wanted)
    )
    shards = _assign_hash_partitions(_assign_cells(rows, vantages), "shard", shard_rows)
    schema = f"{shards.schema.toDDL()}, {_TREE_COLUMNS}"
    return store(shards.groupBy(*_CELL_KEYS, "shard").applyInArrow(build, schema))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    relaxation: float = 2.0,
    block_rows: int = 8192,
) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``query_id``, ``rank`` from 1, ``vec_id`` and the distance ``score``.

    With ``relaxation`` 1 the search is exact. A greater factor skips more of each tree, and the neighbour at any rank
    is then at most that many times as far as the true one. Scores are always exact, and ties go to the smaller id.
    Each task searches one shard for about ``block_rows`` of the queries sent to it, so both sides may be of any size.

    A query never finds its own id, and only finds vectors of its length; with fewer than ``k`` it gets them all.
    Odd queries are treated as :func:`build_index` treats odd vectors, and empty tables give an empty result.
    """
    if k < 1 or relaxation < 1 or block_rows < 1:
        raise ValueError("k, relaxation and block_rows are at least 1")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        return TreeSearch(
            _load_shard_tree(shard),
            block["id"].to_numpy(),
            _to_matrix(block),
            k,
            relaxation,
        ).run()

    def search_cells(visits: DataFrame) -> DataFrame:
        blocks = _assign_hash_partitions(visits, "block", block_rows)
        sides = _replicate_across_partitions(
            index, blocks, "block"
        ), _replicate_across_partitions(blocks, index, "shard")
        shards, askers = (side.groupBy(*_CELL_KEYS, "shard", "block") for side in sides)
        return shards.cogroup(askers).applyInArrow(
            search, "query_id long, vec_id long, score double"
        )

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )

    radii = index.groupBy(F.col("cell").alias("id")).agg(
        F.max("to_vantage").alias("radius")
    )
    vantages = sorted(
        index.select("id", "vector")
        .join(radii.filter("radius IS NOT NULL"), "id")
        .collect()
    )
    asking = _assign_cells(_prepare_vectors(queries, vec_id, vector), vantages).drop(
        "to_vantage"
    )
    at_home = store(best(search_cells(asking)))
    reaches = at_home.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", f"score / {relaxation}D AS reach"
    )
    informed = (
        asking.withColumnRenamed("cell", "home")
        .join(reaches, "id", "left")
        .fillna(math.inf, "reach")
    )
    routes = store(
        _map_batches_with_cells(
            informed, vantages, VantageCells.route, "id long, cell long"
        )
    )
    return best(
        at_home.drop("rank").union(search_cells(routes.join(asking.drop("cell"), "id")))
    )
