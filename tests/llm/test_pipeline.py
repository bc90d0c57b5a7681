"""End-to-end tests for the corpus pipeline."""

import hashlib
from pathlib import Path
from urllib.parse import urlsplit

import pytest

import corpus_pipeline
from lakeloom.llm.jobs import SCHEMAS
from lakeloom.llm.stages import run_stages, strip_repeated_lines
from lakeloom.session import materialize
from tests.llm.support import generate_prose, with_clashing_columns
from tests.support import row_multiset, make_df

FOOTER = "all rights reserved by the makers of this test"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_applies_every_stage(spark, tmp_path):
    article = generate_prose(1, 120)
    other_article = generate_prose(2, 80)
    long_article = generate_prose(3, 30_000)
    texts = [
        f"{article}\n{FOOTER}",
        f"{FOOTER.upper()}\n{other_article}",
        f"{article}\n{FOOTER}",
        article.replace(". ", ".\n"),
        " | ".join(generate_prose(4, 60).split()),
        None,
        long_article,
    ]
    rows = [(n, text, None, "a" if n < 6 else None, 0) for n, text in enumerate(texts)]
    make_df(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    # The small source is upsampled 2x, which leaves the long document with a target of just under 1.5 copies.
    required_rows = [(0, digest(texts[0])), (1, digest(other_article))] * 2
    valid_outcomes = [
        row_multiset(required_rows + [(6, digest(long_article))] * copies)
        for copies in (1, 2)
    ]
    assert row_multiset(result.select("doc_id", "decoded_sha256")) in valid_outcomes


def test_completed_stages_clean_up_intermediate_files(spark, tmp_path):
    rows = [(1, "some words", "en", "a", 10)]
    files_per_stage = []
    make_df(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def materialize_and_track_files(spark, docs, data_dir):
        materialized_df = materialize(docs)
        files_per_stage.append(
            [Path(urlsplit(uri).path) for uri in materialized_df.inputFiles()]
        )
        return materialized_df

    assert row_multiset(
        run_stages(spark, str(tmp_path), [("copy", materialize_and_track_files)] * 3)
    ) == row_multiset(rows)
    assert [any(path.exists() for path in files) for files in files_per_stage] == [
        False,
        False,
        True,
    ]


def test_line_deduplication_drops_near_duplicate_documents_entirely(spark):
    lines = [generate_prose(n, 25) for n in range(20)]
    near_duplicate = [
        *lines[:9],
        generate_prose(50, 25),
        generate_prose(51, 25),
        *lines[11:],
    ]
    texts = [
        [*lines, FOOTER],
        near_duplicate,
        [generate_prose(60, 15), FOOTER],
        [generate_prose(61, 40), lines[0]],
    ]
    docs = make_df(
        spark,
        SCHEMAS["documents"],
        [(n, "\n".join(text), None, "a", 0) for n, text in enumerate(texts)],
    )
    deduplicated_df = strip_repeated_lines(spark, docs, "").select("doc_id", "text")
    assert row_multiset(deduplicated_df) == row_multiset(
        [(0, "\n".join(texts[0])), (3, generate_prose(61, 40))]
    )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, stage):
    text = generate_prose(1, 40)
    rows = [(1, text, "en", "a", len(text))] * 2 + [
        (None,) * 5,
        (2, "", None, None, None),
        (None, text, "en", "a", 1),
    ]
    docs = with_clashing_columns(
        make_df(spark, SCHEMAS["documents"], rows), "kept", "n_lines_removed", "copies"
    )
    result = materialize(stage(spark, docs, ""))
    assert result.filter("doc_id = 1").count() >= 2
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert (
            result.dtypes == docs.dtypes
            and result.filter("doc_id = 1").first() == docs.first()
        )
    assert stage(spark, docs.limit(0), "").isEmpty()
