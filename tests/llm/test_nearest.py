"""Test vantage-point tree search against a brute-force nearest-neighbour reference."""

import math
from unittest import mock

import numpy as np
import pytest

from lakeloom.llm.frames import store
from lakeloom.llm.jobs import embedding_neighbours
from lakeloom.llm.nearest import TreeSearch, VantageTree, build_index, search_index
from tests.llm.support import with_clashing_columns
from tests.support import row_multiset, make_df, table_rows

SCHEMA = "vec_id long, embedding array<double>"


def nearest(vectors, query_ids, k=10):
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        }
        squared_distances = {
            vec_id: np.cumsum(np.subtract(query, vector) ** 2)[-1]
            for vec_id, vector in candidates.items()
        }
        neighbours = sorted(
            (math.sqrt(squared), vec_id)
            for vec_id, squared in squared_distances.items()
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(neighbours[:k], 1)
        )


def test_unrelaxed_search_is_exact_across_shards_and_blocks_with_ties(spark):
    points = np.random.default_rng(0).integers(1, 7, (900, 3)) / 10
    points[:300] = 0.3
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, SCHEMA, vectors.items())
    index_df = build_index(vectors_df, shard_rows=250, leaf_rows=4)
    result_df = search_index(
        index_df, vectors_df.filter("vec_id % 9 = 0"), relaxation=1, block_rows=40
    )
    assert row_multiset(result_df) == row_multiset(nearest(vectors, range(0, 900, 9)))
    shard_sizes = [
        size for *_, size in index_df.groupBy("cell", "shard").count().collect()
    ]
    assert sum(shard_sizes) == 900 and len(shard_sizes) >= 4 and max(shard_sizes) <= 275


def test_search_on_clustered_vectors_is_exact_and_probes_few_cells(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20, 16))[np.arange(4000) // 200] + 0.05 * rng.normal(
        size=(4000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    stored_dfs = []
    vectors_df = make_df(spark, SCHEMA, vectors.items())
    index_df = build_index(vectors_df, shard_rows=100, leaf_rows=8)
    with mock.patch(
        "lakeloom.llm.nearest.store",
        lambda df: stored_dfs.append(store(df)) or stored_dfs[-1],
    ):
        result_df = search_index(
            index_df, vectors_df.filter("vec_id % 100 = 0"), relaxation=1
        )
    assert row_multiset(result_df) == row_multiset(
        nearest(vectors, range(0, 4000, 100))
    )
    assert (
        index_df.select("cell").distinct().count() == 80
        and 0 < stored_dfs[-1].count() / 40 < 6
    )


def test_higher_relaxation_prunes_more_within_approximation_bound():
    points = np.random.default_rng(1).normal(size=(6000, 5))
    ids = np.arange(6000)
    tree = VantageTree.build(ids, points, leaf_rows=16)
    searches = [
        TreeSearch(tree, ids[:100], points[:100], 10, relaxation)
        for relaxation in (1, 3)
    ]
    exact, relaxed = (search.run()["score"].to_numpy() for search in searches)
    assert 2 * searches[1].comparisons < searches[0].comparisons < 0.3 * 100 * 6000
    assert np.all(exact <= relaxed) and np.all(relaxed <= 3 * exact)


def test_recall_and_scores_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table_rows(sample_dir, "embeddings")
    }
    expected = {
        (row[0], *row[2:])
        for row in nearest(vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
    }
    actual = {
        (row.query_id, row.vec_id, row.score)
        for row in embedding_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize("shard_rows", [3, 8192])
def test_handles_edge_case_vectors(spark, shard_rows):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [4.0, 4.0],
        4: [1.0, 2.0, 3.0],
        -5: [1e9, 1e9],
        6: [1e9, 1e9 + 1],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (3, [3.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, SCHEMA, rows), "shard", "vector", "score"
    )
    index_df = build_index(vectors_df, shard_rows=shard_rows)
    assert row_multiset(search_index(index_df, vectors_df)) == row_multiset(
        nearest(valid_vectors, valid_vectors)
    )
    assert search_index(index_df, vectors_df.limit(0)).isEmpty()
    assert search_index(build_index(vectors_df.limit(0)), vectors_df).isEmpty()
