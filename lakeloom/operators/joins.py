"""Joins that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.text import quote_name

_KEY_HASH = "_key_hash"
_REPEAT_BLOCK_SIZE = 10_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table of any size on ``keys``. The columns of ``df`` come first, in their original order.

    Spark broadcasts the lookup if its measured size is small, and otherwise splits skewed partitions across tasks.
    Skew join handling only applies when each side has its own shuffle and no downstream operator relies on that
    partitioning, which is not the case for a lookup just grouped by the same keys. Adding a hash of the keys as an
    extra join key guarantees both conditions without changing the result.
    """
    types = dict(df.dtypes)
    key_hash = F.expr(
        "xxhash64({})".format(
            ", ".join(f"try_cast({quote_name(k)} AS {types[k]})" for k in keys)
        )
    )
    joined = df.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    lookup_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup.columns if name not in keys]
    )
    return joined.selectExpr(*map(quote_name, [*df.columns, *lookup_columns]))


def add_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``other`` has a row with the same keys. Null keys never match."""
    other_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return join_lookup(df, other_keys, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching keys in ``other``, including rows with a null key."""
    return join_lookup(df, other.select(*keys).distinct(), keys, "left_anti")


def range_semi_join(ranges: DataFrame, points: DataFrame) -> DataFrame:
    """Return the names of the closed ranges, given as (name, low, high), that contain at least one point.

    No range-point pairs are produced, however much the ranges overlap. Bounds and points go through one distributed
    sort, and the gaps between the bounds' row IDs give the number of points between them. The number of points is
    unlimited, but the bounds (such as those of a table's partitions) must be few enough to sum in a single task.
    """
    bounds = ranges.toDF("name", "low", "high").selectExpr(
        "name", "stack(2, low, -1, high, 1) AS (value, side)"
    )
    events = bounds.union(
        points.toDF("value").distinct().selectExpr("NULL", "value", "0")
    ).orderBy("value", "side")
    # The upper bits of this ID hold the partition ID, and the lower 33 bits the row number within the partition.
    numbered = events.withColumn("number", F.monotonically_increasing_id())
    partition_id = F.shiftright("number", 33).alias("task")
    markers = numbered.groupBy(partition_id, "name", "side").agg(
        F.max("number").alias("number")
    )
    window = Window.orderBy("number")
    previous_id = F.greatest(F.lag("number").over(window), F.shiftleft("task", 33) - 1)
    point_counts = markers.withColumn(
        "points", F.col("number") - previous_id - F.abs("side")
    )
    cumulative = point_counts.select(
        "name", "side", F.sum("points").over(window).alias("points")
    )
    return (
        cumulative.groupBy("name")
        .agg(F.sum(F.expr("side * points")).alias("held"))
        .filter("held > 0")
        .select("name")
    )


def collapse_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate identical rows, recording the number of occurrences in ``count_col``."""
    return df.groupBy(*map(quote_name, df.columns)).agg(F.count("*").alias(count_col))


def expand_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Reverse :func:`collapse_duplicates`, exploding in blocks so that a large count never builds one large array."""
    blocks = df.withColumn(
        "_done",
        F.explode(F.expr(f"sequence(0, {count_col} - 1, {_REPEAT_BLOCK_SIZE})")),
    )
    copies = F.expr(
        f"array_repeat(0, CAST(least({count_col} - _done, {_REPEAT_BLOCK_SIZE}) AS int))"
    )
    return blocks.withColumn("_copy", F.explode(copies)).drop(
        count_col, "_done", "_copy"
    )
