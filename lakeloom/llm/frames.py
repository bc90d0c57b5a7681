"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeloom.functions.text import quote_name
from lakeloom.session import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICE_LENGTH = 1 << 20

# Per (session, config key): the number of active `tuned` contexts and the value to restore when the last one exits.
_tuning_lock = threading.Lock()
_open_blocks = Counter()
_own_values = {}


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quote_name(name))


def temp_column_name() -> str:
    """Generate a random column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex[:16]}"


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session-only Spark settings. They must not affect results or output files.

    Contexts may overlap across threads: the original value is restored when the last one exits.
    """
    with _tuning_lock:
        for key, value in settings.items():
            _own_values.setdefault((spark, key), spark.conf.get(key))
            _open_blocks[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _tuning_lock:
            for key in settings:
                _open_blocks[spark, key] -= 1
                if not _open_blocks[spark, key]:
                    del _open_blocks[spark, key]
                    spark.conf.set(key, _own_values.pop((spark, key)))


def store(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Eagerly materialize ``rows`` to shared storage with the writer ``options`` and clean up upstream shuffle files.

    The result survives executor loss, and a multi-step job needs only enough local disk for its largest step.
    """
    with tuned(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(rows, options)


def with_derived_columns(
    rows: DataFrame, expr: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add or replace the columns that ``derive`` builds from ``expr``, which is evaluated once per row."""
    temp_col = temp_column_name()
    return (
        rows.withColumn(temp_col, expr)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    rows: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` by matching its first column to ``join_key``, then add or replace derived columns.

    ``derive`` receives the remaining lookup columns as a struct, which is null for unmatched rows. Temporary names
    avoid collisions with columns in ``rows``. The key is wrapped in a struct so the join is null-safe and each side
    gets its own shuffle, in which Spark can split skewed partitions.
    """
    key_col = temp_column_name()
    match_col = temp_column_name()
    lookup_key, *value_cols = map(named, lookup_df.columns)
    struct_df = lookup_df.select(
        F.struct(lookup_key.alias("key")).alias(key_col),
        F.struct(*value_cols).alias(match_col),
    )
    joined_df = rows.join(
        struct_df, F.struct(join_key.alias("key")) == F.col(key_col), "left"
    )
    return joined_df.withColumns(dict(derive(F.col(match_col)))).drop(
        key_col, match_col
    )


def slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a text or list array into slices of about one million bytes or elements to limit memory usage."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(lengths, dtype=np.int64) // _SLICE_LENGTH, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def map_values(
    values: Column,
    result_type: str,
    make_func: Callable[[], Callable[[pa.Array], Sequence[Any]]],
) -> Column:
    """Apply a function to size-limited slices of a column. ``make_func`` builds the function once per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = make_func()
        for batch in batches:
            for batch_slice in slices(batch):
                yield pa.array(func(batch_slice), arrow_type)

    return F.arrow_udf(process_batches, result_type)(values)


def map_texts(
    text: Column, result_type: str, make_func: Callable[[], Callable[[bytes], Any]]
) -> Column:
    """Apply a function to each text's UTF-8 bytes, treating null as empty. ``make_func`` builds it once per task."""

    def make_batch_func() -> Callable[[pa.Array], list[Any]]:
        func = make_func()
        return lambda texts: [func(data or b"") for data in texts.to_pylist()]

    return map_values(text.cast("binary"), result_type, make_batch_func)
