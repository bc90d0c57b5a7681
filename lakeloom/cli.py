"""Command-line interface: ``python -m lakeloom jobs | run | ingest | load | export | publish | compare``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lakeloom import jobs
from lakeloom.context import LOAD_ID_FORMAT, RunContext, check_load_id
from lakeloom.errors import NoDataError, SettingsError
from lakeloom.lake import storage
from lakeloom.lake.layout import Lake
from lakeloom.plans.compare import FileSet, compare_files
from lakeloom.plans.export import Outlets, export_all
from lakeloom.plans.ingest import Connections, promote_to_model, ingest_all
from lakeloom.plans.loading import load_named, load_skipped
from lakeloom.plans.outbound import export_queries, publish_queries
from lakeloom.session import build_session
from lakeloom.settings import Entity, FileFormat, OutboundJob, TableQuery, read_settings
from lakeloom.sources.api_client import ApiClient
from lakeloom.sources.database import Database
from lakeloom.sources.loads import scan_parquet_merged

_COMPARISON_SIDES = ("left", "right")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``lakeloom.jobs`` that require only ``spark`` and ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            required = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("lakeloom", description="Run data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    run = subparsers.add_parser("run", help="run one ready-made job")
    run.add_argument("job", help="a name from the list of jobs")
    run.add_argument(
        "--data-dir", required=True, help="folder that holds the source tables"
    )
    run.add_argument(
        "--lake",
        help="root of the lake for a job that writes; by default a new scratch lake",
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default some rows are shown",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a job argument, as in year=2023",
    )

    ingest = subparsers.add_parser(
        "ingest", help="carry configured entities to the raw layer, or further"
    )
    ingest.add_argument(
        "--drop-folder", help="folder into which partners deliver files"
    )
    ingest.add_argument(
        "--api-responses", help="Parquet table of fetched API responses"
    )
    ingest.add_argument(
        "--transport",
        metavar="MODULE:NAME",
        help="what sends API requests; by default HTTP",
    )
    ingest.add_argument(
        "--api-filter",
        default="true",
        help="SQL that picks listings, such as by window_start",
    )
    ingest.add_argument(
        "--to-model",
        action="store_true",
        help="go on to the enriched layer and the target table",
    )

    load = subparsers.add_parser(
        "load", help="load enriched loads into their target, whatever its offset"
    )
    load.add_argument(
        "loads",
        nargs="*",
        help="load ids; by default those that the offset has passed over",
    )

    export = subparsers.add_parser("export", help="run configured outbound jobs")
    export.add_argument(
        "--sender",
        metavar="MODULE:NAME",
        help="what sends batches to the bulk interface",
    )

    publish = subparsers.add_parser(
        "publish", help="write configured queries to database tables or gzip files"
    )
    publish.add_argument(
        "--database",
        help="name of the connection to write to, instead of a destination",
    )

    compare = subparsers.add_parser(
        "compare", help="compare two folders of files record by record, in file order"
    )
    compare.add_argument(
        "--columns", nargs="+", required=True, help="the columns to compare"
    )
    compare.add_argument(
        "--output", help="new folder for every record's outcome as Parquet"
    )
    for side in _COMPARISON_SIDES:
        compare.add_argument(side, help="a folder of CSV or JSON files")
        compare.add_argument(
            f"--{side}-format",
            default="{}",
            metavar="JSON",
            help="its file format; by default CSV",
        )

    for subparser in (ingest, load, export, publish):
        subparser.add_argument(
            "--settings",
            required=True,
            help="JSON file with a list of entities, jobs or queries",
        )
        subparser.add_argument("--lake", required=True, help="root of the lake")
    for subparser in (ingest, load, export):
        subparser.add_argument("--domain", help="only those of this domain")
        subparser.add_argument("--entity", help="only that of this name")
    for subparser in (ingest, export, publish):
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a Parquet source table",
        )
    for subparser in (ingest, publish):
        subparser.add_argument(
            "--databases",
            help='JSON file of connections: {"name": {"url": ..., "options": {...}}}',
        )
    for subparser in (export, publish):
        subparser.add_argument(
            "--destination", help="folder into which files are delivered"
        )
    for subparser in (run, ingest, load, export, publish):
        subparser.add_argument(
            "--load-id", help="the run's UTC time as yyyyMMddHHmmss; by default now"
        )
    return parser


def _lake(spark: SparkSession, arguments: argparse.Namespace, job_name: str) -> Lake:
    run_time = datetime.now(timezone.utc)
    if arguments.load_id:
        run_time = datetime.strptime(
            check_load_id(arguments.load_id), LOAD_ID_FORMAT
        ).replace(tzinfo=timezone.utc)
    run = RunContext(job_name, clock=run_time)
    return (
        Lake(spark, storage.to_absolute_path(arguments.lake), run)
        if arguments.lake
        else Lake.scratch(spark, run)
    )


def _read_file(uri: str) -> str:
    if (text := storage.read_text(uri)) is None:
        raise SettingsError(f"There is no file {uri}")
    return text


def _parse_key_value_args(pairs: Sequence[str]) -> dict[str, str]:
    if malformed := [pair for pair in pairs if "=" not in pair]:
        raise SettingsError(f"Expected NAME=VALUE, not {malformed[0]}")
    return dict(pair.split("=", 1) for pair in pairs)


def _read_tables(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    return {
        name: spark.read.parquet(path)
        for name, path in _parse_key_value_args(arguments.table).items()
    }


def _load_database_configs(arguments: argparse.Namespace) -> dict[str, Database]:
    connections = (
        json.loads(_read_file(arguments.databases)) if arguments.databases else {}
    )
    return {name: Database(**connection) for name, connection in connections.items()}


def _select_configs[Named: (Entity, OutboundJob)](
    arguments: argparse.Namespace, config_cls: type[Named]
) -> list[Named]:
    configs = read_settings(_read_file(arguments.settings), config_cls)
    selected = [
        c
        for c in configs
        if arguments.domain in (None, c.domain) and arguments.entity in (None, c.name)
    ]
    if not selected:
        raise SettingsError("Nothing in the settings has that domain and name")
    return selected


def _list_jobs(arguments: argparse.Namespace) -> int:
    for name, job in find_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    if not (job := find_jobs().get(arguments.job)):
        raise SettingsError(
            f"There is no job {arguments.job}; 'lakeloom jobs' lists them"
        )
    optional_params = list(inspect.signature(job).parameters)[2:]
    options = {
        name: json.loads(value, parse_float=Decimal)
        for name, value in _parse_key_value_args(arguments.set).items()
    }
    if unknown := sorted(set(options) - (set(optional_params) - {"lake"})):
        raise SettingsError(f"{arguments.job} takes no {', '.join(unknown)}")
    spark = build_session(arguments.job)
    if "lake" in optional_params:
        options["lake"] = _lake(spark, arguments, arguments.job)
    result_df = job(spark, arguments.data_dir, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()
    return 0


def _ingest(arguments: argparse.Namespace) -> int:
    entities = _select_configs(arguments, Entity)
    spark = build_session("ingest")
    connections = Connections(
        drop_folder=arguments.drop_folder
        and storage.to_absolute_path(arguments.drop_folder),
        api_responses=arguments.api_responses
        and spark.read.parquet(arguments.api_responses),
        databases=_load_database_configs(arguments),
        tables=_read_tables(spark, arguments),
        api_client=(
            ApiClient(pkgutil.resolve_name(arguments.transport))
            if arguments.transport
            else ApiClient()
        ),
        api_filter=arguments.api_filter,
    )
    lake = _lake(spark, arguments, "ingest")
    runs = ingest_all(lake, entities, connections, lake.run.load_id).collect()
    runs_by_entity = {(run.domain, run.entity): run for run in runs}
    for entity in entities:
        run = runs_by_entity[entity.domain, entity.name]
        print(
            f"{entity}: {run.run_status}, {run.row_count} rows {run.error or ''}".rstrip()
        )
        if arguments.to_model and run.run_status != "failed":
            promote_to_model(lake, entity)
    return int(any(run.run_status == "failed" for run in runs))


def _load(arguments: argparse.Namespace) -> int:
    lake = _lake(build_session("load"), arguments, "load")
    for entity in (
        entity for entity in _select_configs(arguments, Entity) if entity.target
    ):
        source = scan_parquet_merged(lake.spark, lake.enriched(entity))
        load_fn = load_named if arguments.loads else load_skipped
        row_counts = load_fn(lake, entity, source, *arguments.loads)
        print(f"{entity}: {sum(row_counts.values())} rows from {len(row_counts)} loads")
    return 0


def _export(arguments: argparse.Namespace) -> int:
    outbound_jobs = _select_configs(arguments, OutboundJob)
    lake = _lake(build_session("export"), arguments, "export")
    senders = {
        job.name: pkgutil.resolve_name(arguments.sender)
        for job in outbound_jobs
        if arguments.sender
    }
    destination = arguments.destination and storage.to_absolute_path(
        arguments.destination
    )
    connections = Outlets(_read_tables(lake.spark, arguments), destination, senders)
    runs = (
        export_all(lake, outbound_jobs, connections, lake.run.load_id)
        .orderBy("domain", "entity")
        .collect()
    )
    for run in runs:
        print(
            f"{run.domain}.{run.entity}: {run.job_status}, {run.unloaded_rows} rows {run.error or ''}".rstrip()
        )
    return int(any(run.job_status == "failed" for run in runs))


def _publish(arguments: argparse.Namespace) -> int:
    queries = read_settings(_read_file(arguments.settings), TableQuery)
    database = _load_database_configs(arguments).get(arguments.database)
    if bool(database) == bool(arguments.destination):
        raise SettingsError("Name either one of the databases or a destination")
    lake = _lake(build_session("publish"), arguments, "publish")
    if database:
        publish_queries(lake, queries, _read_tables(lake.spark, arguments), database)
    else:
        export_queries(
            lake,
            queries,
            _read_tables(lake.spark, arguments),
            storage.to_absolute_path(arguments.destination),
        )
    return 0


def _compare(arguments: argparse.Namespace) -> int:
    arg_values = vars(arguments)
    spark = build_session("compare")
    formats = read_settings(
        f"[{arguments.left_format}, {arguments.right_format}]", FileFormat
    )
    file_sets = {
        side: FileSet(storage.to_absolute_path(arg_values[side]), fmt)
        for side, fmt in zip(_COMPARISON_SIDES, formats)
    }
    comparison_df = compare_files(spark, file_sets, arguments.columns)
    if arguments.output:
        comparison_df.write.parquet(arguments.output)
        comparison_df = spark.read.parquet(arguments.output)
    outcome_counts = dict(sorted(comparison_df.groupBy("outcome").count().collect()))
    for outcome, record_count in outcome_counts.items():
        print(f"{outcome}: {record_count}")
    return int(any(outcome != "equal" for outcome in outcome_counts))


_COMMANDS = {
    "jobs": _list_jobs,
    "run": _run_job,
    "ingest": _ingest,
    "load": _load,
    "export": _export,
    "publish": _publish,
    "compare": _compare,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        return _COMMANDS[arguments.command](arguments)
    except (SettingsError, NoDataError) as error:
        print(f"lakeloom: {error}", file=sys.stderr)
        return 2
