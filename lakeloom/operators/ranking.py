"""Top-N per key, running totals and ranks, computed without shuffling all rows of a key to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.casts import cast_model_text
from lakeloom.operators.joins import join_lookup
from lakeloom.session import materialize, create_small_df
from lakeloom.settings import SortKey

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def sort_keys(orderings: Sequence[SortKey]) -> list[Column]:
    """Convert configured orderings to sort expressions, with nulls last."""
    keys = []
    for ordering in orderings:
        value = F.col(ordering.column)
        value = (
            cast_model_text(value, ordering.data_type) if ordering.data_type else value
        )
        keys.append(
            value.desc_nulls_last() if ordering.descending else value.asc_nulls_last()
        )
    return keys


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "recency",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_col``.

    Each input partition is reduced to its own top rows per key before the shuffle by key. Spark does this
    automatically up to its window group limit threshold; a larger ``n`` takes an explicit extra pass.
    """

    def take_top_n(input_df: DataFrame, *partition_by: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_n(
            df.withColumn("_part", F.spark_partition_id()), *keys, "_part"
        ).drop("_part", rank_col)
    return take_top_n(df, *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def get_latest_versions(
    df: DataFrame, key: str, version_col: str = "update_time"
) -> DataFrame:
    """Deduplicate by ``key``, keeping one row with the highest ``version_col``."""
    return latest_per_key(df, [key], [F.desc(version_col)])


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals per key. ``totals`` maps each output column name to the column to sum.

    ``block_col`` must be non-null, increase with the sort order and split each key into blocks that fit in a task.
    Sums are computed within blocks, and only one row per block is shuffled by key to find each block's offset.
    """
    block_window = (
        Window.partitionBy(*keys, block_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sums = df.groupBy(*keys, block_col).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    block_offsets = block_sums.select(
        *keys,
        block_col,
        *(
            F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(name)
            for name in totals
        ),
    )
    return join_lookup(df, block_offsets, [*keys, block_col]).withColumns(
        {
            name: F.col(name) + F.coalesce(F.sum(value).over(block_window), F.lit(0))
            for name, value in totals.items()
        }
    )


def sort_and_rank(
    df: DataFrame, orderings: Sequence[SortKey], rank_col: str
) -> DataFrame:
    """Sort all rows and add a global rank in ``rank_col``, with gaps after ties as in SQL ``RANK()``.

    Ties are counted first, then the distinct sort keys are range-partitioned and ranked in parallel.
    """
    sort_columns = [ordering.column for ordering in orderings]
    order_by = sort_keys(orderings)
    # Wrap the sort key in a struct so that it works as a join key even when its fields are null.
    df = materialize(df).withColumn("_sort_key", F.struct(*sort_columns))
    tie_counts = df.groupBy(*sort_columns).agg(F.count("*").alias("_ties"))
    # Range bounds are sampled, so materialize the partitions before two branches of the plan depend on them.
    ranges = materialize(
        tie_counts.repartitionByRange(*order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_sizes = dict(sorted(ranges.groupBy("_range").sum("_ties").collect()))
    cumulative_counts = accumulate(range_sizes.values(), initial=0)
    offsets = [
        {"_range": range_id, "_before": offset}
        for range_id, offset in zip(range_sizes, cumulative_counts)
    ]
    local_offset = F.sum("_ties").over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) - F.col("_ties")
    ranks = ranges.join(
        create_small_df(df.sparkSession, offsets, "_range int, _before bigint"),
        "_range",
    ).select(
        F.struct(*sort_columns).alias("_sort_key"),
        (F.col("_before") + local_offset + 1).alias(rank_col),
    )
    # Use a hash as a tiebreaker so that a very large group of tied rows can be sorted by several tasks.
    return (
        join_lookup(df, ranks, ["_sort_key"])
        .orderBy(rank_col, F.xxhash64(*df.columns))
        .drop("_sort_key")
    )
