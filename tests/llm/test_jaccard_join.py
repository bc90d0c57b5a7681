"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations
from unittest import mock

import pytest

from lakeloom.llm import jaccard_join
from lakeloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from lakeloom.llm.jobs import near_duplicate_groups
from lakeloom.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    query_row_multiset,
    with_clashing_columns,
    split_words,
)
from tests.support import row_multiset, make_df


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    )


def reference_similar_pairs(sets, threshold):
    pairs = ((a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] & sets[b])
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def reference_components(texts, width=5, threshold=0.75):
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b, _ in reference_similar_pairs(shingle_sets, threshold):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return row_multiset(zip(range(len(texts)), map(len, shingle_sets), labels))


def generate_near_duplicates(seed):
    """Generate groups of texts by making small edits to earlier ones, so many pairs fall near the threshold."""
    rng = random.Random(seed)
    texts = [
        generate_prose(group_id, rng.randint(3, 70)).split() for group_id in range(12)
    ]
    for edit_id in range(250):
        words, start = list(rng.choice(texts)), rng.randrange(70)
        words[start : start + rng.randrange(3)] = [f"w{edit_id}"] * rng.randrange(3)
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    assert row_multiset(near_duplicate_groups(spark, sample_dir)) == query_row_multiset(
        sample_dir, NEAR_DUPLICATE_GROUPS_SQL
    )


@pytest.mark.parametrize(("width", "threshold", "orders"), [(5, 0.75, 3), (2, 0.9, 5)])
def test_components_match_reference(spark, width, threshold, orders):
    long_text = generate_prose(99, 30_000)
    boundary_texts = ["a b c d e f g", "A B\tc d e f g h", "a b c d e f g h i j"]
    texts = [
        *generate_near_duplicates(width),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "É x",
        "é x",
        long_text,
        long_text[9000:],
        "z " * 9,
    ]
    result_df = jaccard_components(
        documents(spark, texts), width=width, threshold=threshold, orders=orders
    )
    assert row_multiset(result_df) == reference_components(texts, width, threshold)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicates(3)
    shingle_sets = [shingles(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    pairs_df, members_df = jaccard_pairs(documents(spark, texts))
    assert row_multiset(pairs_df) == row_multiset(
        pair
        for pair in reference_similar_pairs(shingle_sets, 0.75)
        if set(pair[:2]) <= set(canonical_ids)
    )
    assert row_multiset(members_df) == row_multiset(enumerate(canonical_ids))


def test_large_near_duplicate_groups_need_few_comparisons_per_document(spark):
    base_text = generate_prose(1, 200)
    near_duplicates = [
        f"{text} note{n}"
        for text in (base_text, base_text + generate_prose(2, 75))
        for n in range(1500)
    ]
    comparison_counts = []
    original_verified = jaccard_join._ShingleIndex.verified

    def count_comparisons(index, candidates_df):
        comparison_counts.append(candidates_df.toDF("a", "b").distinct().count())
        return original_verified(index, candidates_df)

    with mock.patch.object(jaccard_join._ShingleIndex, "verified", count_comparisons):
        result_df = jaccard_components(
            documents(spark, near_duplicates + [generate_prose(3, 50)] * 1500)
        )
    assert row_multiset(result_df.groupBy("component_id").count()) == row_multiset(
        [(0, 1500), (1500, 1500), (3000, 1500)]
    )
    assert sum(comparison_counts) < 5 * len(near_duplicates)


def test_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    text_a = generate_prose(1, 60)
    text_b = generate_prose(2, 60)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, generate_prose(3, 900)),
        (6, f"{text_a} more"),
        (None, text_a),
    ]
    rows += [(7, text_a), (7, text_b), (8, text_b), (9, None)]
    docs_df = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows), "component_id", "later"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        row for row in rows if row[0] not in (6, 8)
    )


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
