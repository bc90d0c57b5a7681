"""Reconciliation of two systems: mismatches and their reasons, unmatched rows, control totals and row sets."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.errors import SettingsError
from lakeloom.functions.text import quote_name
from lakeloom.operators.joins import collapse_duplicates, join_lookup

DUPLICATE_COUNT_COLUMN = "_copies"


def diff_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    quantity_cols: tuple[str, str],
    tolerance: Decimal,
) -> DataFrame:
    """Join on ``keys`` and keep pairs whose ``quantity_cols`` differ by more than ``tolerance``, adding ``qty_diff``.

    The inputs must share no column names other than the join keys. Duplicate rows in ``right``, ideally the narrower
    side, are collapsed before the join and counted in ``_copies``. A row heavily duplicated on both sides thus costs
    one comparison per left row, and ``left`` is shuffled only for the join, where Spark can split a skewed key.
    """
    joined_df = left.join(
        collapse_duplicates(right, DUPLICATE_COUNT_COLUMN), list(keys)
    )
    diff_df = joined_df.withColumn(
        "qty_diff", F.abs(F.col(quantity_cols[0]) - F.col(quantity_cols[1]))
    )
    return diff_df.filter(F.col("qty_diff") > F.lit(tolerance))


def reconcile(
    diff_df: DataFrame,
    evidence_df: DataFrame,
    evidence_keys: Sequence[str],
    rules: Mapping[str, str],
    reasons: Collection[str] | None = None,
) -> DataFrame:
    """Classify each mismatch from :func:`diff_join` by adding a ``reason`` column.

    ``evidence_df`` must have at most one row per key. ``rules`` maps each reason to a SQL condition over a mismatch
    and its evidence; the first matching rule applies, and the reason is null if none matches. If ``reasons`` is given,
    only mismatches with those reasons are returned.
    """
    reason = F.coalesce(
        *(F.when(F.expr(condition), name) for name, condition in rules.items())
    )
    classified_df = join_lookup(diff_df, evidence_df, evidence_keys).select(
        *diff_df.columns, reason.alias("reason")
    )
    if reasons is not None:
        if unknown := set(reasons) - set(rules):
            raise SettingsError(f"Unknown reasons {sorted(unknown)}")
        classified_df = classified_df.filter(F.col("reason").isin(*reasons))
    return classified_df


def compare_datasets(
    datasets: Mapping[str, DataFrame], keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compare two named datasets by key, using null-safe equality on values cast to string.

    Returns each side's row count as ``<name>_rows``, and an ``outcome``: ``only_<name>``, ``equal`` if both
    have the same set of value combinations, or ``different``. Uses two aggregations instead of a join, so duplicate
    keys never fan out.
    """
    left, right = datasets
    tagged_dfs = [
        df.select(
            *(F.col(name).cast("string") for name in (*keys, *value_cols)),
            F.lit(side == left).alias("_is_one"),
        )
        for side, df in datasets.items()
    ]
    left_count = F.col(f"{left}_rows")
    right_count = F.col(f"{right}_rows")
    value_counts_df = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .groupBy(*keys, *value_cols)
        .agg(
            F.count_if("_is_one").alias(f"{left}_rows"),
            F.count_if(~F.col("_is_one")).alias(f"{right}_rows"),
        )
    )
    key_counts_df = value_counts_df.groupBy(*keys).agg(
        F.sum(left_count).alias(f"{left}_rows"),
        F.sum(right_count).alias(f"{right}_rows"),
        F.bool_and((left_count > 0) & (right_count > 0)).alias("_all_shared"),
    )
    outcome = (
        F.when(right_count == 0, f"only_{left}")
        .when(left_count == 0, f"only_{right}")
        .when(F.col("_all_shared"), "equal")
        .otherwise("different")
    )
    return key_counts_df.select(
        *keys, left_count, right_count, outcome.alias("outcome")
    )


def compare_by_position(
    datasets: Mapping[str, DataFrame], position_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Compare two named datasets row by row, using null-safe equality on values cast to string.

    ``position_col`` must be unique within each dataset. Returns the position, an ``outcome`` (``equal``, ``different``
    or ``only_<name>``), any ``differing_columns`` separated by commas, and each side's values as a struct under its
    name.
    """
    left, right = (F.col(quote_name(side)) for side in datasets)
    value_struct = F.struct(
        *(F.col(quote_name(name)).cast("string").alias(name) for name in value_cols)
    )
    left_df, right_df = (
        df.select(position_col, value_struct.alias(side))
        for side, df in datasets.items()
    )
    diff_cols = F.concat_ws(
        ",", *(F.when(~left[name].eqNullSafe(right[name]), name) for name in value_cols)
    )
    unmatched = F.coalesce(
        *(
            F.when(other.isNull(), f"only_{side}")
            for side, other in zip(datasets, (right, left))
        )
    )
    return left_df.join(right_df, position_col, "full").select(
        position_col,
        F.coalesce(
            unmatched, F.when(diff_cols == "", "equal").otherwise("different")
        ).alias("outcome"),
        F.when(unmatched.isNull() & (diff_cols != ""), diff_cols).alias(
            "differing_columns"
        ),
        left,
        right,
    )
