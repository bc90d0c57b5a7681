"""Positional comparison of files that have no join key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators.joins import join_lookup
from lakeloom.operators.reconcile import compare_by_position
from lakeloom.session import run_concurrently, materialize
from lakeloom.settings import FileFormat
from lakeloom.sources.files import filter_corrupt_files, scan_folders
from lakeloom.sources.whole_files import RECORD_NO


class FileSet(NamedTuple):
    """The files directly under ``folder``, treated as one dataset in file name order."""

    folder: str
    format: FileFormat


def read_in_order(
    spark: SparkSession, file_set: FileSet, columns: Sequence[str]
) -> DataFrame:
    """Read a file set, assigning a 1-based ``record_no`` that is consecutive across files.

    The readers number the records within each file, even when it is split across tasks. Only one row count per file
    then goes through the global window that computes the file offsets.
    """
    fmt = replace(file_set.format, numbered=True)
    df = materialize(
        filter_corrupt_files(
            scan_folders(spark, [file_set.folder], fmt, columns), fmt
        ).drop("load_id")
    )
    file_counts_df = df.groupBy("file_path").count()
    offset = F.sum("count").over(Window.orderBy("file_path")) - F.col("count")
    joined_df = join_lookup(
        df, file_counts_df.select("file_path", offset.alias("_earlier")), ["file_path"]
    )
    return joined_df.withColumn(RECORD_NO, F.col(RECORD_NO) + F.col("_earlier")).drop(
        "file_path", "_earlier"
    )


def compare_files(
    spark: SparkSession, file_sets: Mapping[str, FileSet], columns: Sequence[str]
) -> DataFrame:
    """Compare two named file sets by record position; see :func:`compare_by_position` for the output columns."""
    dfs = run_concurrently(
        spark,
        lambda file_set: read_in_order(spark, file_set, columns),
        file_sets.values(),
    )
    return compare_by_position(dict(zip(file_sets, dfs)), RECORD_NO, columns)
