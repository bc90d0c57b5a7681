"""Run one corpus job from the command line."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from lakeloom.errors import SettingsError
from lakeloom.llm import jobs
from lakeloom.session import build_session

_JOBS = (
    jobs.page_url_verdicts,
    jobs.archived_pages,
    jobs.document_rule_verdicts,
    jobs.document_quality_scores,
    jobs.documents_without_repeated_lines,
    jobs.near_duplicate_groups,
    jobs.training_mix,
    jobs.document_token_counts,
    jobs.document_encodings,
    jobs.embedding_neighbours,
    jobs.embedding_clusters,
    jobs.document_loops,
    jobs.document_personal_data,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m lakeloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_parser.add_argument(
            "--data-dir", required=True, help="the folder that holds the source tables"
        )
        job_parser.add_argument(
            "--output",
            required=True,
            help="a new folder for the result, which is Parquet",
        )
        job_parser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, write its result and return the exit code. Existing output is never overwritten."""
    args = _build_parser().parse_args(argv)
    try:
        args.job(build_session(args.job.__name__), args.data_dir).write.parquet(
            args.output
        )
    except SettingsError as error:
        print(f"lakeloom: {error}", file=sys.stderr)
        return 2
    return 0
