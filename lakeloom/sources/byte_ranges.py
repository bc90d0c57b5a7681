"""Split stored delimited files across tasks, even when fields contain line breaks.

A task that starts mid-file cannot know whether it is inside quotes, so it first scans its byte range under both
assumptions and reports the end state for each. A prefix scan over those reports gives each range its actual start
state and record offset. The tasks then split their ranges into record-aligned chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import repartition_across_cores
from lakeloom.settings import FileFormat
from lakeloom.sources.delimited import record_pieces, probe_range
from lakeloom.sources.text_lines import is_stateless_encoding
from lakeloom.sources.whole_files import (
    FILE_KEYS,
    CHUNK_COLUMNS,
    ERROR_COLUMN,
    map_files,
    with_record_offsets,
)

RANGE_BYTES = 64 << 20

_RANGE_REPORT_COLUMNS = {
    "start": pa.int64(),
    "if_outside": pa.struct({"records": pa.int64(), "inside": pa.bool_()}),
    "if_inside": pa.struct({"records": pa.int64(), "inside": pa.bool_()}),
    "file_uri": pa.string(),
}


def resolve_ranges(reports_df: DataFrame) -> DataFrame:
    """Add ``inside`` (whether a range starts inside quotes) and ``records_ended`` (records completed before it).

    A range either preserves the quote state, flips it, or resets it to a fixed value. The state after a range is
    therefore the parity of the number of ranges with ``if_outside.inside`` set, counted from the last reset.
    """
    file_window = Window.partitionBy("file_uri").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def aggregate_preceding(aggregate: Column) -> Column:
        return F.coalesce(aggregate.over(preceding_window), F.lit(0))

    counts_df = reports_df.withColumn(
        "opened", aggregate_preceding(F.count_if("if_outside.inside"))
    )
    count_at_reset = aggregate_preceding(
        F.max(F.expr("IF(if_outside.inside = if_inside.inside, opened, NULL)"))
    )
    resolved_df = counts_df.withColumn(
        "inside", (F.col("opened") - count_at_reset) % 2 == 1
    )
    return resolved_df.withColumn(
        "records_ended",
        aggregate_preceding(F.sum(F.expr("IF(inside, if_inside, if_outside).records"))),
    )


def split_delimited_files(files_df: DataFrame, form: FileFormat) -> DataFrame:
    """Split files, given by ``file_uri`` and ``file_size``, into chunks. Single-range files skip the probe pass."""
    range_size = RANGE_BYTES if is_stateless_encoding(form.encoding) else 1 << 62

    def probe(file: BinaryIO, uri: str, start: int) -> Iterator[tuple]:
        yield start, *probe_range(file, form, start, start + range_size), uri

    def split_range(
        file: BinaryIO, start: int, inside: bool, records_ended: int
    ) -> Iterator[tuple[bytes, int]]:
        # A record that spans a range boundary belongs to the range where it starts.
        return with_record_offsets(
            record_pieces(file, form, start, start + range_size, inside),
            records_ended + inside,
        )

    file_columns = (*FILE_KEYS, ERROR_COLUMN, "file_uri")
    is_large = F.col("file_size") > range_size
    ranges_df = files_df.filter(is_large).selectExpr(
        *file_columns, f"explode(sequence(0, file_size - 1, {range_size})) AS start"
    )
    reports_df = map_files(
        repartition_across_cores(ranges_df),
        probe,
        _RANGE_REPORT_COLUMNS,
        F.col("file_uri"),
        F.col("start"),
    )
    multi_range_df = repartition_across_cores(
        resolve_ranges(reports_df).select(
            *file_columns, "start", "inside", "records_ended"
        )
    )
    single_range_df = files_df.filter(~is_large).selectExpr(
        *file_columns, "0L", "false", "0L"
    )
    return map_files(
        multi_range_df.union(single_range_df),
        split_range,
        CHUNK_COLUMNS,
        *map(F.col, ("start", "inside", "records_ended")),
    )
