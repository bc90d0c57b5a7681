"""Test periodic run detection against a brute-force reference that checks every period at every word."""

import hashlib
from fractions import Fraction
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm.jobs import summarize_repeated_runs, document_loops
from lakeloom.llm.periodic_runs import collapse_runs, periodic_runs, rank_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import row_multiset, final_plan, table_rows

REPEATED_PATTERNS = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=6), st.integers(1, 9)), max_size=5
)


def reference_runs(words, min_words=24, min_repeats=3):
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        w for i, w in enumerate(words) if i not in dropped_positions
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_ranks_match_lexicographic_order(words):
    ranks, _ = rank_suffixes(np.array(words, np.int64), 4)
    assert ranks.argsort().tolist() == sorted(
        range(len(words)), key=lambda i: words[i:]
    )


@settings(max_examples=600, deadline=None)
@given(
    REPEATED_PATTERNS, st.integers(1, 4), st.sampled_from([2, 5, 24]), st.integers(2, 4)
)
def test_finds_nested_and_overlapping_runs_exactly_once(
    patterns, num_copies, min_words, min_repeats
):
    words = list(
        "".join(pattern * repeats for pattern, repeats in patterns) * num_copies
    )
    with mock.patch("lakeloom.llm.periodic_runs._BLOCK_POSITIONS", 2):
        assert periodic_runs(words, min_words, min_repeats) == reference_runs(
            words, min_words, min_repeats
        )


def test_fibonacci_word_with_many_runs_matches_reference():
    previous, word = "a", "ab"
    while len(word) < 2000:
        previous, word = word, word + previous
    assert periodic_runs(list(word), 2, 2) == reference_runs(list(word), 2, 2)


def test_collapse_removes_repeats_and_preserves_whitespace(spark):
    texts = [
        "Title\n\n" + "buy\tit now " * 8 + "buy\n  The end. ",
        "no " * 23,
        "x" + " a b" * 12 + " b" * 23,
    ]
    result_rows = collapse_runs(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.runs, row.collapsed) for row in result_rows] == [
        ([(1, 25, 3)], "Title\n\nbuy\tit now\n  The end. "),
        ([], texts[1]),
        ([(1, 24, 2), (24, 24, 1)], "x a b"),
    ]


def test_sample_report_matches_reference_without_shuffle(spark, sample_dir):
    report_df = document_loops(spark, sample_dir)
    rows = table_rows(sample_dir, "documents")
    assert row_multiset(report_df) == row_multiset(
        reference_report(row["doc_id"], split_words(row["text"])) for row in rows
    )
    plan = final_plan(report_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_edge_case_rows_and_ties(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 24 + "c " * 24,
        "é\u00a0x " * 30 + "\r\n",
        ("go " * 24 + "on ") * 24,
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "runs", "collapsed", "top")
    expected = [
        reference_report(doc_id, split_words(text)) for doc_id, text in enumerate(texts)
    ]
    assert row_multiset(
        summarize_repeated_runs(docs_df.union(docs_df))
    ) == row_multiset(expected * 2)
    assert collapse_runs(docs_df).filter("doc_id = 0").first().collapsed is None
    assert summarize_repeated_runs(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        collapse_runs(docs_df, least_turns=1)


def test_collapses_runs_in_very_long_texts(spark):
    pattern = generate_prose(1, 40_000)
    texts = [" ".join([pattern] * 3), "a " * 100_000 + "b " + "a " * 100_000]
    first_row, second_row = (
        collapse_runs(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert (first_row.runs, first_row.collapsed) == ([(0, 120_000, 40_000)], pattern)
    assert second_row.collapsed.split() == [
        word for word, _ in groupby(texts[1].split())
    ]
