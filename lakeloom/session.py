"""Spark session helpers: shared scratch space, lineage truncation and concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.errors import SettingsError
from lakeloom.lake import storage

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods above this size, which codegen would produce for very wide schemas.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run executes many short queries, so code compilation and plan construction add significant overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Disable local checksum files, which double the cost of a small write and go stale when a file is replaced.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    app_name: str = "lakeloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with adaptive query execution. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local_mode(spark):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lakeloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path in shared storage."""
    return f"{_temporary_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit. DataFrames that read them must not be used afterwards."""
    with storage.temporary_folder(get_shared_folder(spark)) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in shared storage and read it back, so the result survives executor loss.

    A checkpoint inherits its plan's size estimate, whereas Parquet files have a known size. This prevents Spark from
    broadcasting a large result derived from a small input. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.options(**(options or {})).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a file listing across all cores.

    The listing is small regardless of the size of its files, so Spark would otherwise process it in a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def create_arrow_table(rows: Iterable[Mapping[str, Any]], schema: str) -> pa.Table:
    """Create an Arrow table from a small set of rows keyed by column name. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or a run summary, whose exact size is known to the optimizer."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so no tasks are run for it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) WHERE false"
    )


def run_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 6,
) -> list[Result]:
    """Run independent Spark actions concurrently. All actions finish before the first failure is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
