"""Tests for running corpus jobs from the command line."""

import pytest

from lakeloom.llm import cli
from lakeloom.llm.sql import URL_VERDICTS_SQL
from tests.llm.support import query_row_multiset
from tests.support import row_multiset


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_job_writes_output(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "verdicts")
    assert (
        cli.main(
            ["page_url_verdicts", "--data-dir", sample_dir, "--output", output_path]
        )
        == 0
    )
    assert row_multiset(spark.read.parquet(output_path)) == query_row_multiset(
        sample_dir, URL_VERDICTS_SQL
    )


def test_reports_missing_tokenizer_dir(sample_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    assert (
        cli.main(
            [
                "document_encodings",
                "--data-dir",
                sample_dir,
                "--output",
                str(tmp_path / "ids"),
            ]
        )
        == 2
    )
    assert "TOKENIZER_DIR" in capsys.readouterr().err
