"""Operators for versioned records: SCD Type 2 history, as-of joins and daily snapshots.

A window over all versions of a key would send a frequently updated record to a single task. To avoid this skew, the
operators partition by key and day, and link the days using only one summary row per key and day.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.operators.joins import join_lookup
from lakeloom.operators.ranking import latest_per_key
from lakeloom.session import materialize


def build_scd2_history(
    versions_df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, collapsing consecutive versions whose ``tracked_cols`` are equal (null-safe).

    Output rows are numbered by ``version_no`` and are valid from ``valid_from`` until ``valid_to``, which is null for
    the ``is_current`` row. Key and time must be non-null, and rows that share both must be duplicates.
    """
    intraday_window = Window.partitionBy(key, "_day").orderBy("valid_from")
    daily_window = Window.partitionBy(key).orderBy("_day")
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    later_days_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state, step = F.col("_state"), F.col("_step")

    # Each day's first version is step 1, even if unchanged from the previous day; each change increments the step.
    changes_df = (
        versions_df.select(key, F.col(time_col).alias("valid_from"), *tracked_cols)
        .distinct()
        .select(
            key,
            "valid_from",
            F.col("valid_from").cast("date").alias("_day"),
            F.struct(*tracked_cols).alias("_state"),
        )
        .withColumn("_same", state.eqNullSafe(F.lag(state).over(intraday_window)))
        .filter(~F.col("_same"))
        .withColumn("_step", F.row_number().over(intraday_window))
    )
    carryover_flag = F.col("_continues")
    first_change_time = F.when(carryover_flag == 1, F.col("_second_time")).otherwise(
        F.col("_first_time")
    )
    daily_summary_df = (
        changes_df.groupBy(key, "_day")
        .agg(
            F.min_by(state, step).alias("_opening"),
            F.max_by(state, step).alias("_closing"),
            F.max(step).alias("_steps"),
            F.min("valid_from").alias("_first_time"),
            F.min(F.when(step > 1, F.col("valid_from"))).alias("_second_time"),
        )
        .withColumn(
            "_continues",
            F.col("_opening")
            .eqNullSafe(F.lag("_closing").over(daily_window))
            .cast("int"),
        )
        .select(
            key,
            "_day",
            carryover_flag,
            F.coalesce(
                F.sum(F.col("_steps") - carryover_flag).over(prior_days_window),
                F.lit(0),
            ).alias("_runs_before"),
            F.min(first_change_time).over(later_days_window).alias("_next_run"),
        )
    )
    valid_to = F.coalesce("_next_step", "_next_run")
    return (
        changes_df.withColumn("_next_step", F.lead("valid_from").over(intraday_window))
        .join(daily_summary_df, [key, "_day"])
        .filter(step > carryover_flag)
        .select(
            key,
            (F.col("_runs_before") + step - carryover_flag)
            .cast("int")
            .alias("version_no"),
            "_state.*",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    version_time_col: str,
) -> DataFrame:
    """Add the value columns of the latest version at or before each row's ``time_col``, or nulls if there is none.

    The join never fans out, and no row is compared with more than one version. A key's rows are sorted together only
    on days with a new version; on other days they get the start-of-day state through a join that Spark can split.
    """
    value_cols = [
        name for name in versions_df.columns if name not in (key, version_time_col)
    ]
    has_key_and_time = F.col(key).isNotNull() & F.col(time_col).isNotNull()
    day = F.col("_at").cast("date")
    events_df = df.filter(has_key_and_time).select(
        key, F.col(time_col).alias("_at"), F.struct(*df.columns).alias("_row")
    )
    states_df = versions_df.dropna(subset=[key, version_time_col]).distinct()
    states_df = states_df.select(
        key, F.col(version_time_col).alias("_at"), F.struct(*value_cols).alias("_state")
    )
    events_df = events_df.withColumn("_day", day)
    states_df = states_df.withColumn("_day", day)

    is_version = F.col("_state").isNotNull()
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_state = F.last("_closing", ignorenulls=True).over(prior_days_window)
    daily_summary_df = (
        events_df.unionByName(states_df, allowMissingColumns=True)
        .groupBy(key, "_day")
        .agg(F.max_by("_state", F.when(is_version, F.col("_at"))).alias("_closing"))
        .select(
            key,
            "_day",
            opening_state.alias("_opening"),
            F.isnotnull("_closing").alias("_changes"),
        )
    )
    joined_df = materialize(join_lookup(events_df, daily_summary_df, [key, "_day"]))
    fill_window = (
        Window.partitionBy(key, "_day")
        .orderBy("_at", ~is_version)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        joined_df.filter("_changes")
        .unionByName(states_df, allowMissingColumns=True)
        .withColumn(
            "_found",
            F.coalesce(
                F.last("_state", ignorenulls=True).over(fill_window), "_opening"
            ),
        )
        .filter(~is_version)
        .select("_row.*", "_found.*")
        .union(joined_df.filter("NOT _changes").select("_row.*", "_opening.*"))
        .unionByName(df.filter(~has_key_and_time), allowMissingColumns=True)
    )


def build_daily_snapshots(
    versions_df: DataFrame, key: str, time_col: str, dates: Collection[date]
) -> DataFrame:
    """Return the latest version of each record as of the end of each date, labeled with ``snapshot_date``.

    All snapshots are built in one pass. Only the last version between two snapshot dates is shuffled, so a key's
    window never holds more rows than there are dates.
    """
    calendar = F.lit(sorted(set(dates))).cast("array<date>")
    start_index = F.size(
        F.filter(calendar, lambda day: day < F.col(time_col).cast("date"))
    )
    indexed_df = versions_df.withColumn("_from", start_index).filter(
        F.col("_from") < F.size(calendar)
    )
    end_index = F.coalesce(
        F.lead("_from").over(Window.partitionBy(key).orderBy("_from")), F.size(calendar)
    )
    spans_df = latest_per_key(
        indexed_df, [key, "_from"], [F.desc(time_col)]
    ).withColumn("_days", end_index - F.col("_from"))
    snapshots_df = spans_df.withColumn(
        "snapshot_date", F.explode(F.slice(calendar, F.col("_from") + 1, "_days"))
    )
    return snapshots_df.drop("_from", "_days")
