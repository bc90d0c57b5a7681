"""Line deduplication, against comparing each line with every earlier one."""

import math
import random
import re
from contextlib import ExitStack
from unittest import mock

import pytest

from lakeloom.llm import line_dedup
from lakeloom.llm.frames import tuned
from lakeloom.llm.line_dedup import remove_similar_lines
from lakeloom.llm.similarity import JaccardBound
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import row_multiset, final_plan, make_df, table_rows


def reference_line_dedup(texts, threshold=0.8):
    earlier, rows = set(), []
    for doc_id, text in enumerate(texts):
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            words = frozenset(split_words(line.lower()))
            if not words or not any(
                len(words & other) / len(words | other) >= threshold
                for other in earlier
            ):
                kept.append(line)
            earlier.add(words)
        rows.append((doc_id, text and "\n".join(kept), len(lines) - len(kept)))
    return row_multiset(rows)


def generate_near_duplicate_lines(seed):
    """Documents of short and long lines over a small vocabulary, most of which are edits of another line."""
    make = random.Random(seed)
    vocabulary = generate_prose(seed, 400).split()
    sizes = make.choices([1, 4, 9, 30, 75, 200], k=80)
    lines = [
        make.choices(vocabulary[: make.choice([9, 400])], k=size) for size in sizes
    ]
    for _ in range(500):
        words = make.choice(lines)
        change = 1 + len(words) // 8
        lines.append(
            words[make.randint(0, change) :]
            + make.choices(vocabulary, k=make.randint(0, change))
        )
    make.shuffle(lines)
    return [
        "\n".join(make.choice(" \t").join(words) for words in lines[at : at + 5])
        for at in range(0, len(lines), 5)
    ]


@pytest.mark.parametrize(
    ("threshold", "crowded_level", "scale_bits"),
    [(0.8, 7, 27), (0.6, -2, 27), (0.8, 7, 12)],
)
def test_agrees_with_comparing_all_lines(spark, threshold, crowded_level, scale_bits):
    long = generate_prose(7, 20_000)
    texts = [
        *generate_near_duplicate_lines(crowded_level),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d\nD C b a e\r\n\na b c f",
        long,
        long[999:],
    ]
    with mock.patch.multiple(
        line_dedup, _CROWDED_LEVEL=crowded_level, _SCALE_BITS=scale_bits
    ):
        found = remove_similar_lines(documents(spark, texts), threshold=threshold)
    assert row_multiset(found) == reference_line_dedup(texts, threshold)


@pytest.mark.parametrize("threshold", [0.8, 0.5, 1])
def test_meeting_under_pairs_of_common_words_loses_no_match(spark, threshold):
    make = random.Random(threshold)
    vocabulary = generate_prose(3, 90).split()
    lines = [make.sample(vocabulary, size) for size in range(1, 45) for _ in range(3)]
    # Each line comes with some of the smallest subsets that still match it.
    variants = [
        make.sample(words, math.ceil(threshold * len(words)))
        for words in lines
        for _ in range(4)
    ]
    texts = [" ".join(words) for words in make.sample(lines + variants, 5 * len(lines))]
    with mock.patch.object(line_dedup, "_COMMON_LEVEL", -7):
        found = remove_similar_lines(documents(spark, texts), threshold=threshold)
    assert row_multiset(found) == reference_line_dedup(texts, threshold)


def test_lines_from_a_small_vocabulary_meet_far_fewer_others(spark):
    make, bound = random.Random(0), JaccardBound(0.8)
    texts = [" ".join(map(str, make.sample(range(200), 12))) for _ in range(150_000)]
    sets = line_dedup._deduplicate_token_sets(
        documents(spark, texts).toDF("id", "text"), bound
    )

    def meetings():
        return (
            line_dedup._build_postings(sets, bound)
            .groupBy("key")
            .count()
            .selectExpr("sum(count * count)")
            .first()[0]
        )

    with mock.patch.object(line_dedup, "_LONGEST_PAIRED_PREFIX", 0):
        under_single_words = meetings()
    assert 5 * meetings() < under_single_words


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_meeting_in_bands_of_sizes_loses_no_match(spark, threshold):
    texts = []
    # Each line shares its words only with the smallest subset that still matches it, which comes before or after it.
    for size in range(1, 90):
        for order in (1, -1):
            words = [f"{size}/{order}/{place}" for place in range(size)]
            texts += [" ".join(words), " ".join(words[: math.ceil(threshold * size)])][
                ::order
            ]
    with mock.patch.object(line_dedup, "_BANDED_LEVEL", -7):
        found = remove_similar_lines(documents(spark, texts), threshold=threshold)
    assert row_multiset(found) == reference_line_dedup(texts, threshold)


def test_lines_of_very_different_sizes_do_not_meet_under_frequent_words(spark):
    make, bound = random.Random(0), JaccardBound(0.8)
    texts = [
        " ".join(map(str, make.sample(range(200), size)))
        for size in (12, 50)
        for _ in range(1000)
    ]
    sets = line_dedup._deduplicate_token_sets(
        documents(spark, texts).toDF("id", "text"), bound
    )
    sizes_by_key = (
        line_dedup._build_postings(sets, bound)
        .select("key", "size")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert {count for _, count in sizes_by_key.collect()} == {1}


def test_texts_that_are_not_wanted_are_sieved_out_before_any_shuffle(spark):
    versions = spark.range(20_000).selectExpr("xxhash64(id) AS version")
    wanted = spark.range(0, 20_000, 100).selectExpr("xxhash64(id) AS version")
    sieved = line_dedup._bloom_prefilter(versions, wanted, "version")
    assert row_multiset(wanted) <= row_multiset(sieved) and sieved.count() < 205
    assert "Exchange" not in final_plan(sieved)


def test_the_postings_are_shuffled_once(spark):
    bound = JaccardBound(0.8)
    sets = line_dedup._deduplicate_token_sets(
        documents(spark, generate_near_duplicate_lines(0)).toDF("id", "text"), bound
    )
    with mock.patch.object(line_dedup, "_store", final_plan):
        plan = line_dedup._build_candidate_postings(sets, bound)
    assert plan.count("SortMergeJoin") == plan.count("ReusedExchange") == 1


def test_sample_documents_are_cleaned_without_python(spark, sample_dir):
    texts = [row["text"] for row in table_rows(sample_dir, "documents")][:150]
    plans, store = [], line_dedup.store

    def watching(rows, options):
        assert spark.conf.get("parquet.enable.dictionary", None) is None
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return store(rows, options)

    with mock.patch.object(line_dedup, "store", watching):
        found = remove_similar_lines(documents(spark, texts))
    assert row_multiset(found) == reference_line_dedup(texts)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", "".join([*plans, final_plan(found)])
    )
    # As a column of its own, the table of rarities would be copied for every line.
    assert not re.search(r"subquery#.* AS cells#", "".join(plans))


def test_a_crowd_of_similar_lines_costs_a_few_comparisons_each(spark):
    texts = [
        f"{generate_prose(1, 30)} visitor{n}\nthe same footer\n{generate_prose(n + 2, 12)}"
        for n in range(3000)
    ]
    compared, verified = [], line_dedup._verified

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    with mock.patch.object(line_dedup, "_verified", counting):
        found = remove_similar_lines(documents(spark, texts))
    assert row_multiset(found) == row_multiset(
        [(0, texts[0], 0), *((n, generate_prose(n + 2, 12), 2) for n in range(1, 3000))]
    )
    assert sum(compared) < 2 * len(texts)


def test_lines_that_share_a_run_of_tokens_meet_once(spark):
    rows = [
        (token, node, 50, 0, None, 62 - token)
        for node in range(3)
        for token in range(5)
    ]
    postings = make_df(
        spark,
        "token long, node long, size int, parity long, half_parity long, reach long",
        rows,
    )
    lines = make_df(
        spark,
        "node long, place long, line string",
        [(node, node, f"word{node}") for node in range(3)],
    )
    with mock.patch.object(
        type(lines), "distinct", autospec=True, side_effect=type(lines).distinct
    ) as distinct:
        assert line_dedup._find_near_duplicate_sets(
            postings, lines, JaccardBound(0.8)
        ).isEmpty()
    (meetings,) = distinct.call_args.args
    assert row_multiset(meetings) == row_multiset([(1, 0), (2, 0), (2, 1)])


def test_rarities_do_not_fade_as_the_corpus_grows(spark):
    texts = [f"everywhere often{n % 4} seldom{n}" for n in range(64)]

    def tokens(copies):
        lines = line_dedup._hash_lines(
            documents(spark, texts * copies).toDF("id", "text")
        )
        with mock.patch.object(line_dedup, "_SCALE_BITS", 9):
            return {
                tuple(row.tokens)
                for row in line_dedup._add_sorted_tokens(lines)
                .select("tokens")
                .distinct()
                .collect()
            }

    assert tokens(2) == tokens(256)


def test_tokens_follow_counts_that_differ_by_less_than_half(spark):
    counts = [1, 2, 3, 16, 18, 20, 22, 25, 28, 31, 300, 400, 500]
    texts = ["\n".join([f"word{count}"] * count) for count in counts]
    lines = line_dedup._add_sorted_tokens(
        line_dedup._hash_lines(documents(spark, texts).toDF("id", "text"))
    )
    found = sorted(lines.selectExpr("tokens[0]", "id").distinct().collect())
    assert [counts[doc_id] for _, doc_id in found] == counts
    levels = [
        (token >> line_dedup._HASH_BITS) - line_dedup._LEAST_LEVEL for token, _ in found
    ]
    assert levels == [count.bit_length() - 1 for count in counts]


def test_the_table_of_rarities_has_one_byte_per_cell(spark):
    rarities = line_dedup._build_frequency_table(
        line_dedup._hash_lines(documents(spark, ["a b"]).toDF("id", "text"))
    )
    assert rarities.dtypes == [("cells", "array<tinyint>")]
    assert rarities.selectExpr("size(cells)").first()[0] <= 256 * 1024


def test_keys_that_clash_change_no_result(spark):
    texts = generate_near_duplicate_lines(5)
    with mock.patch.multiple(line_dedup, _KEY_BITS=4, _CROWDED_LEVEL=-2):
        found = remove_similar_lines(documents(spark, texts))
    assert row_multiset(found) == reference_line_dedup(texts)


def test_the_session_keeps_its_own_settings(spark):
    def settings():
        return {
            name: spark.conf.get(name) for name in line_dedup._HIGH_CARDINALITY_CONF
        }

    before = settings()
    remove_similar_lines(documents(spark, ["a\na"]))
    assert settings() == before != line_dedup._HIGH_CARDINALITY_CONF
    with ExitStack() as first, ExitStack() as second:
        for job in (first, second):
            job.enter_context(tuned(spark, line_dedup._HIGH_CARDINALITY_CONF))
        first.close()
        assert settings() == line_dedup._HIGH_CARDINALITY_CONF
    assert settings() == before


def test_odd_ids_and_columns(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "c\na"), (None, "a\na")]
    rows += [(2, "b\n \nc"), (3, " "), (4, None), (5, "d\n" * 50_000)]
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows), "numbers", "n_lines_removed"
    )
    found = remove_similar_lines(docs, least_words=1)
    assert found.columns == docs.columns
    assert row_multiset(
        found.select("doc_id", "text", "n_lines_removed")
    ) == row_multiset(
        [
            (1, "a\nb", 0),
            (1, "a\nb", 0),
            (1, "c", 1),
            (None, "a\na", 0),
            (3, " ", 0),
            (4, None, 0),
            (5, "d\n", 49_999),
        ]
    )


def test_an_empty_table(spark):
    assert remove_similar_lines(documents(spark, [])).isEmpty()
