"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.jobs.datasets import SCHEMAS
from lakeloom.lake.ledgers import Ledger
from lakeloom.session import create_arrow_table, create_small_df


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_values(
    spark: SparkSession,
    function: Callable[[Column], Column],
    expected: Mapping,
    data_type: str = "string",
) -> None:
    """Assert that a column function maps each key of ``expected`` to its value."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(
            input_df.repartition(1).select("value", function(F.col("value"))).collect()
        )
        == expected
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    actual = row_multiset(result_df)
    expected = row_multiset(rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def write_files(root: Path, files: Mapping[str, bytes | str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def files_under(root: Path | str) -> dict[str, bytes]:
    """Return file contents keyed by relative path, skipping hidden files (names starting with ``.`` or ``_``)."""
    paths = (path for path in Path(root).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


def final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass cleanup in ``except Exception`` handlers."""


@contextmanager
def stopped_at(target: str) -> Iterator[None]:
    """Patch the ``target`` function to raise ``SimulatedCrash`` and assert that the block raises it."""
    with mock.patch(target, side_effect=SimulatedCrash), pytest.raises(SimulatedCrash):
        yield


@contextmanager
def stopped_before_ledger(name: str) -> Iterator[None]:
    """Inject a ``SimulatedCrash`` just before a write to the named ledger and assert that the block raises it."""

    def inject_crash(write: Callable) -> Callable:
        def append(ledger: Ledger, entries: object) -> object:
            if ledger.folder.endswith(f"/{name}"):
                raise SimulatedCrash
            return write(ledger, entries)

        return append

    patches = {
        "append": inject_crash(Ledger.append),
        "append_frame": inject_crash(Ledger.append_frame),
    }
    with mock.patch.multiple(Ledger, **patches), pytest.raises(SimulatedCrash):
        yield
