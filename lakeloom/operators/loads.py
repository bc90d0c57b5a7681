"""Load metadata: row counts, offsets and file lists."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lakeloom.errors import SettingsError
from lakeloom.functions.text import quote_name
from lakeloom.operators.joins import join_lookup

TARGET_KEYS = ("load_table_schema", "load_table_name")
MAX_FILE_LIST_LENGTH = 65_000

_PATH_SALT_BUCKETS = 512
# Limit on loads per write. The frequent-items sketch is exact until it fills up, so it is sized above this limit.
_MAX_LOADS = 100_000


def count_rows_by_load(rows: DataFrame) -> dict[str, int]:
    """Return row counts by load ID, in load order. There is one entry per partition directory of the table."""
    return dict(sorted(rows.groupBy("load_id").count().collect()))


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on the rows and return their count, observed during the write to avoid a separate job.

    ``write`` must not shuffle: retried tasks are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    write(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


class LoadRowCounter:
    """Count rows per load during a write, like :func:`write_and_count`. Load IDs need not be known in advance.

    Write the ``rows`` attribute, then call :meth:`loads`. ``by`` lists any extra grouping columns followed by the
    load ID column.
    """

    def __init__(self, rows: DataFrame, *by: str) -> None:
        group_key = (
            f"concat_ws('/', {', '.join(f'string({quote_name(name)})' for name in by)})"
        )
        self._observation = Observation()
        sketch = F.expr(f"approx_top_k({group_key}, {_MAX_LOADS}, {2 * _MAX_LOADS})")
        self.rows = rows.observe(self._observation, sketch.alias("groups"))

    def loads(self, *values: str) -> Counter[str]:
        """Return row counts per load, in load order, for rows whose extra grouping columns match ``values``."""
        groups = self._observation.get["groups"]
        prefix = "".join(f"{value}/" for value in values)
        if len(groups) == _MAX_LOADS:
            raise SettingsError(f"One write cannot count {_MAX_LOADS} loads or more")
        return Counter(
            {
                key.removeprefix(prefix): count
                for key, count in sorted(groups)
                if key.startswith(prefix)
            }
        )


def describe_loads(rows: DataFrame, key: str) -> DataFrame:
    """Return each load's ``row_count`` and number of distinct non-null keys."""
    return rows.groupBy("load_id").agg(
        F.count("*").alias("row_count"), F.count_distinct(key).alias(f"{key}_count")
    )


def high_water_mark(
    rows: DataFrame, column: str, data_type: str = "string", minimum: str | None = None
) -> str | None:
    """Return the greater of the column's maximum and ``minimum``, compared as ``data_type``, as a string."""
    watermark = F.greatest(
        F.max(F.col(quote_name(column)).cast(data_type)), F.lit(minimum).cast(data_type)
    )
    return rows.agg(watermark.cast("string")).first()[0]


def get_last_success_offset(ledger: DataFrame) -> DataFrame:
    """Return each target's latest successful load, with counts of pending and skipped loads.

    Incomplete loads after that offset are pending. Those before it are skipped: a restart will not pick them up.
    """
    loads = ledger.groupBy(*TARGET_KEYS, "load_id").agg(
        F.bool_or(F.col("load_status") == "success").alias("done")
    )
    succeeded = F.col("done")
    load_id = F.col("load_id")
    offset = F.col("last_success")
    offsets = loads.groupBy(*TARGET_KEYS).agg(
        F.max(F.when(succeeded, load_id)).alias("last_success")
    )
    return (
        join_lookup(loads, offsets, TARGET_KEYS)
        .groupBy(*TARGET_KEYS, "last_success")
        .agg(
            F.count_if(~succeeded & (offset.isNull() | (load_id > offset))).alias(
                "pending_loads"
            ),
            F.count_if(~succeeded & (load_id < offset)).alias("skipped_loads"),
        )
    )


def aggregate_file_paths(
    files: DataFrame, keys: Sequence[str], max_length: int = MAX_FILE_LIST_LENGTH
) -> DataFrame:
    """Build a sorted, comma-separated list of ``file_path`` values per key, truncated to fit the ledger's text column.

    To limit skew, paths are salted into buckets and each bucket is truncated before the final aggregation.
    """

    def limit_paths(paths: DataFrame, *partition_by: Column | str) -> DataFrame:
        preceding = (
            Window.partitionBy(*partition_by)
            .orderBy("file_path")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        start_offset = F.coalesce(
            F.sum(F.length("file_path") + 1).over(preceding), F.lit(0)
        )
        return paths.withColumn("_start", start_offset).filter(
            F.col("_start") <= max_length
        )

    salt = F.pmod(F.xxhash64("file_path"), _PATH_SALT_BUCKETS)
    limited_paths = limit_paths(
        limit_paths(files.select(*keys, "file_path"), *keys, salt), *keys
    )
    file_list = F.array_join(F.sort_array(F.collect_list("file_path")), ",")
    return limited_paths.groupBy(*keys).agg(
        F.substring(file_list, 1, max_length).alias("file_list")
    )


def summarize_loads(files: DataFrame) -> DataFrame:
    """Sum the ``size_bytes`` and ``row_count`` of files per entity and load, and list the file paths."""
    keys = ["entity", "load_id"]
    totals = files.groupBy(*keys).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("byte_count"),
        F.sum("row_count").alias("row_count"),
        F.count_if(F.col("row_count") == 0).alias("empty_files"),
    )
    status = F.when(F.col("row_count") > 0, "succeeded").otherwise("soft_failed")
    return totals.join(aggregate_file_paths(files, keys), keys).withColumn(
        "load_status", status
    )
