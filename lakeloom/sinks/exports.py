"""Export DataFrames as delimited text files for external systems."""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.errors import SettingsError
from lakeloom.functions.text import quote_name
from lakeloom.lake import storage
from lakeloom.operators.shaping import stringify_columns
from lakeloom.session import run_concurrently, new_scratch_path, create_small_df
from lakeloom.sinks.files import copy_files

FINAL_SUFFIX = "_final.csv"

_PRESERVE_TEXT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_QUOTED_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "nullValue": "",
    "emptyValue": "",
    "maxRecordsPerFile": 0,
}
_CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "mode": "FAILFAST",
}
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_FILE = "_export_file"
_PLACE = "_export_place"
_SIZE = "_export_size"


def _assign_file_numbers(max_bytes: int, max_rows: int | None) -> Column:
    """Assign each row a file number within its task, based on cumulative row size. Only the sizes leave the JVM."""

    @F.arrow_udf("long")
    def pack_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_number = 0
        free_bytes = max_bytes
        free_rows = max_rows or max_bytes
        for sizes in batches:
            offsets = np.cumsum(np.append(0, sizes))
            file_numbers = np.empty(len(sizes), np.int64)
            pos = 0
            while pos < len(sizes):
                num_rows = min(
                    np.searchsorted(offsets, offsets[pos] + free_bytes, "right")
                    - 1
                    - pos,
                    free_rows,
                )
                file_numbers[pos : pos + num_rows] = file_number
                free_bytes = free_bytes - offsets[pos + num_rows] + offsets[pos]
                free_rows = free_rows - num_rows
                if (pos := pos + num_rows) < len(sizes):
                    file_number = file_number + 1
                    free_bytes = max_bytes
                    free_rows = max_rows or max_bytes
            yield pa.array(file_numbers)

    return pack_rows(F.least(_SIZE, F.lit(max_bytes)))


def _quoted_csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_QUOTED_CSV_OPTIONS, **_PRESERVE_TEXT_OPTIONS)


def _write_size_limited_files(
    df: DataFrame, folder: str, max_bytes: int, max_rows: int | None
) -> tuple[int, list[str]]:
    """Write files of at most ``max_bytes`` each, excluding the header. Return the row count and ordered file paths."""
    size_exprs = (
        f"""coalesce(octet_length(replace({quote_name(name)}, '"', '""')), 0) + 3L"""
        for name in df.columns
    )
    sized_df = df.withColumn(_PLACE, F.monotonically_increasing_id()).withColumn(
        _SIZE, F.expr(" + ".join(size_exprs))
    )
    # Row IDs hold the partition ID in the upper bits and a counter in the lower 33. File IDs use the same layout.
    file_id = F.shiftleft(F.shiftright(_PLACE, 33), 33) + _assign_file_numbers(
        max(max_bytes, 1), max_rows
    )
    metrics = Observation()
    packed_df = sized_df.withColumn(_FILE, file_id).observe(
        metrics, F.count("*"), F.max(_SIZE), F.collect_set(_FILE)
    )
    _quoted_csv_writer(
        packed_df.sortWithinPartitions(_FILE, _PLACE).drop(_PLACE, _SIZE)
    ).partitionBy(_FILE).csv(folder)
    count, largest_row_bytes, file_ids = metrics.get.values()
    if max_bytes < (largest_row_bytes or 0):
        raise SettingsError(
            f"A header and a row of {largest_row_bytes} bytes do not fit one file"
        )
    partition_paths = (f"{folder}/{_FILE}={number}" for number in sorted(file_ids))
    return count, [
        f"{path}/{info.base_name}"
        for path in partition_paths
        for info in storage.list_files(path)
    ]


def export_csv(
    df: DataFrame,
    folder: str,
    max_file_bytes: int = 96_000_000,
    parallel: bool = True,
    max_rows: int | None = None,
) -> int:
    """Overwrite the export in a folder with fully quoted CSV files, each with a header, and return the row count.

    Rows are computed once, and parallel output needs no shuffle. Each task starts a new file when the next row would
    exceed ``max_file_bytes`` or ``max_rows``. Reading the files in name order preserves row order. Files stay hidden
    until all are written. With ``parallel=False``, one task writes them sequentially, for targets that want few files.
    """
    if storage.has_subfolders(folder) or any(
        info.extension != "csv" for info in storage.list_files(folder)
    ):
        raise SettingsError(
            f"{folder} holds something other than an earlier export and will not be replaced"
        )
    string_df = stringify_columns(df if parallel else df.repartition(1))
    # Overwrite the previous export with an empty one. Its single file gives the header size.
    _quoted_csv_writer(string_df.filter("false")).option(
        _SUCCESS_MARKER_KEY, False
    ).csv(folder, mode="overwrite")
    (header,) = storage.list_files(folder)
    with storage.temporary_folder(folder, "_") as staging:
        storage.move(
            f"{folder}/{header.base_name}", header_path := f"{staging}/header.csv"
        )
        count, files = _write_size_limited_files(
            string_df, f"{staging}/files", max_file_bytes - header.size, max_rows
        )
        moves = [
            (file, f"{folder}/part-{number:08d}.csv")
            for number, file in enumerate(files or [header_path])
        ]
        run_concurrently(
            df.sparkSession, lambda move: storage.move(*move), moves, at_once=32
        )
    storage.write_text(f"{folder}/_SUCCESS", str(count))
    return count


def count_exported_rows(folder: str) -> int:
    """Return the number of rows that :func:`export_csv` wrote to a folder."""
    return int(storage.read_text(f"{folder}/_SUCCESS"))


def read_export(
    spark: SparkSession, path: str, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Read an export into a DataFrame. Nulls and empty strings are both read as null."""
    return spark.read.options(**_CSV_READ_OPTIONS).csv(path, schema, sep=delimiter)


def _copy(spark: SparkSession, target_by_source: Mapping[str, str]) -> None:
    files = (
        {"file_uri": source, "targets": [target]}
        for source, target in target_by_source.items()
    )
    copy_files(create_small_df(spark, files, "file_uri string, targets array<string>"))


def export_gzip(df: DataFrame, path: str, delimiter: str = "|") -> None:
    """Write one gzip file of delimited text with a single unquoted header line.

    Concatenated gzip files form a valid gzip file, so partitions are formatted and compressed in parallel
    and only the compressed bytes pass through the task that concatenates them.
    """
    spark = df.sparkSession
    parts_folder = new_scratch_path(spark, "gzip")
    stringify_columns(df).write.options(**_PRESERVE_TEXT_OPTIONS).csv(
        parts_folder, sep=delimiter, compression="gzip"
    )
    with storage.create(f"{parts_folder}/header.gz") as header_file:
        header_file.write(gzip.compress(f"{delimiter.join(df.columns)}\n".encode()))
    _copy(spark, {f"{parts_folder}/": path})


def deliver_with_final_marker(
    spark: SparkSession, staging: str, destination: str, prefix: str
) -> None:
    """Copy staged files to the destination. The last file is named ``*_final.csv`` and is copied after all others.

    Names are derived from the order of the staged files, so a retry overwrites the files of an interrupted delivery.
    """
    *others, last = (
        f"{staging}/{info.base_name}" for info in storage.list_files(staging)
    )
    if others:
        _copy(
            spark,
            {
                source: f"{destination}/{prefix}_{number:05d}.csv"
                for number, source in enumerate(others, 1)
            },
        )
    _copy(spark, {last: f"{destination}/{prefix}_{len(others) + 1:05d}{FINAL_SUFFIX}"})
