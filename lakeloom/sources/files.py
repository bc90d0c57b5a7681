"""Dispatch files to the reader for their format."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.text import empty_to_null, quote_name
from lakeloom.operators.lineage import derive_load_id
from lakeloom.operators.shaping import rename_positional, require_columns
from lakeloom.session import materialize
from lakeloom.settings import FileFormat, CrmObjectSource
from lakeloom.sources.byte_ranges import split_delimited_files
from lakeloom.sources.delimited import open_records, scan_csv
from lakeloom.sources.documents import scan_json, scan_xml, scan_zip, text_schema
from lakeloom.sources.json_arrays import array_pieces
from lakeloom.sources.whole_files import (
    FILE_KEYS,
    CHUNK_COLUMNS,
    ERROR_COLUMN,
    RECORDS_BEFORE,
    map_files,
    with_record_offsets,
    parse_each_file,
)
from lakeloom.sources.workbooks import scan_excel

_READERS = {"json": scan_json, "xml": scan_xml, "xlsx": scan_excel}
# Target input size per task, and the estimated cost of opening a file, both in bytes.
_TASK_BYTES, _OPENING_BYTES = 64 << 20, 8 << 10


def scan_files(
    files: DataFrame, fmt: FileFormat, columns: Sequence[str], by_position: bool = False
) -> DataFrame:
    """Parse files into rows of ``columns``, ``record_no`` (if enabled), ``file_path``, ``load_id`` and ``_problem``.

    Each input row either contains the file as ``file_bytes`` or references it by ``file_uri`` and ``file_size``.
    """
    is_stored = "file_bytes" not in files.columns
    source_cols = ("file_uri", "file_size") if is_stored else ("file_bytes",)
    files = files.selectExpr(
        *FILE_KEYS,
        *source_cols,
        f"string(NULL) AS {ERROR_COLUMN}",
        f"0L AS {RECORDS_BEFORE}",
    )
    if fmt.member_pattern:
        files = scan_zip(files, fmt)
    elif is_stored and fmt.kind == "csv":
        files = split_delimited_files(files, fmt)
    elif is_stored and fmt.kind == "json":
        files = parse_each_file(
            files,
            lambda file: with_record_offsets(array_pieces(file, fmt)),
            CHUNK_COLUMNS,
        )
    is_chunked = fmt.kind in ("csv", "json") and (fmt.member_pattern or is_stored)
    read_fmt = replace(fmt, encoding="utf-8", skip_rows=0) if is_chunked else fmt
    if fmt.kind == "csv":
        return scan_csv(files, read_fmt, columns, by_position)
    return _READERS[fmt.kind](files, read_fmt, columns)


def filter_corrupt_files(records: DataFrame, fmt: FileFormat) -> DataFrame:
    """Return the records of valid files. A corrupt file fails the job unless the format allows skipping it."""
    corrupt_file_error = F.raise_error(
        F.concat_ws(": ", F.lit("Damaged file"), "file_path", ERROR_COLUMN)
    )
    return records.filter(
        F.when(F.isnull(ERROR_COLUMN), True).otherwise(
            False if fmt.skip_damaged else corrupt_file_error
        )
    ).drop(ERROR_COLUMN)


def scan_object_extract(
    files: DataFrame, fmt: FileFormat, source: CrmObjectSource
) -> DataFrame:
    """Read a CRM extract's configured fields and modified timestamp with lowercase names. Missing fields are null."""
    return filter_corrupt_files(
        scan_files(files, replace(fmt, check_header=False), source.columns()), fmt
    ).drop("file_path")


def _repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Allocate partitions to each load by total size, and assign its files to them round-robin, largest first.

    By default, Spark starts a task for every 32 files, however small, and mixes all loads in each task. Every task
    then writes a small file per load, which slows down all downstream stages.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() <= parallelism:
        return files
    files = materialize(files.coalesce(parallelism))
    load_key = F.coalesce("load_id", F.lit(""))
    file_cost = F.least(F.col("file_size") + _OPENING_BYTES, F.lit(_TASK_BYTES))
    cost_by_load = dict(files.groupBy(load_key).agg(F.sum(file_cost)).collect())
    target_bytes = min(_TASK_BYTES, sum(cost_by_load.values()) / parallelism)
    partition_counts = [
        math.ceil(cost / target_bytes) for cost in cost_by_load.values()
    ]
    load_index = F.array_position(F.lit(list(cost_by_load)), load_key) - 1
    size_rank = F.row_number().over(
        Window.partitionBy("load_id").orderBy(F.desc("file_size"), "file_path")
    )
    partition_id = (
        F.lit([0, *accumulate(partition_counts)])[load_index]
        + size_rank % F.lit(partition_counts)[load_index]
    )
    return (
        files.withColumn("_task", partition_id)
        .repartitionById(sum(partition_counts), "_task")
        .drop("_task")
    )


def _list_load_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    listing = spark.read.format("binaryFile").load(list(folders))
    files = listing.selectExpr(
        "path AS file_path", "path AS file_uri", "length AS file_size"
    )
    return _repartition_by_file_size(
        files.withColumn("load_id", derive_load_id(F.col("file_path")))
    )


def scan_folders(
    spark: SparkSession,
    folders: Sequence[str],
    fmt: FileFormat,
    columns: Sequence[str],
    by_position: bool = False,
) -> DataFrame:
    """Read the files in load folders, with the same output as :func:`scan_files`.

    A large file is split across tasks if it is delimited text or its format is ``splittable``. Any other file is
    streamed by a single task.
    """
    if fmt.splittable:
        return _scan_splittable(spark, list(folders), fmt, columns, by_position)
    return scan_files(_list_load_files(spark, folders), fmt, columns, by_position)


def scan_headers(
    spark: SparkSession, folders: Sequence[str], fmt: FileFormat
) -> DataFrame:
    """Read only the header of each delimited file in the load folders, and return it as ``file_bytes``."""
    files = _list_load_files(spark, folders).withColumn(
        ERROR_COLUMN, F.lit(None).cast("string")
    )
    return map_files(
        files,
        lambda file: [[open_records(file, fmt)[1].encode()]],
        {"file_bytes": pa.binary()},
    )


def _scan_splittable(
    spark: SparkSession,
    folders: list[str],
    fmt: FileFormat,
    columns: Sequence[str],
    by_position: bool,
) -> DataFrame:
    source_cols = list(columns)
    if fmt.kind == "json":
        df = spark.read.json(
            folders,
            text_schema(columns),
            mode="FAILFAST",
            encoding=fmt.encoding,
            lineSep="\n",
        )
    elif fmt.kind == "xml":
        source_cols = [name.replace("@", "_", 1) for name in columns]
        df = spark.read.xml(
            folders,
            fmt.row_tag,
            text_schema(source_cols),
            mode="FAILFAST",
            encoding=fmt.encoding,
        )
    else:
        options = {"sep": fmt.delimiter, "escape": fmt.escape, "encoding": fmt.encoding}
        df = spark.read.csv(folders, header=fmt.header, enforceSchema=False, **options)
    # The path is URL-encoded, but plus signs are literal and must not be decoded as spaces.
    df = df.withColumn(
        "file_path", F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    )
    if fmt.kind == "csv" and (by_position or not fmt.header):
        df = rename_positional(df, columns, keep=["file_path"])
    require_columns(df, source_cols)
    exprs = [
        (
            F.col(quote_name(name))
            if fmt.kind == "json"
            else empty_to_null(quote_name(name))
        )
        for name in source_cols
    ]
    return df.select(
        *(expr.alias(name) for expr, name in zip(exprs, columns)),
        "file_path",
        derive_load_id(F.col("file_path")).alias("load_id"),
        F.lit(None).cast("string").alias(ERROR_COLUMN),
    )
