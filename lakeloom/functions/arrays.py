"""Extract values from structs and arrays without changing the row count."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside a lambda."""
    return F.transform(F.array(value), func)[0]


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters reuse it instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression once per reference.
    It never pushes a filter below the generator that produces the filtered column.
    """
    return F.explode(F.array(value))


def last_element(items: Column) -> Column:
    """Return the last element, or null if the array is null or empty."""
    return F.try_element_at(items, F.lit(-1))


def flatten_struct(struct_col: Column, fields: Mapping[str, str]) -> dict[str, Column]:
    """Return the selected struct fields keyed by output column name. All are null if the struct is null."""
    return {column: struct_col[field] for column, field in fields.items()}


def pluck_field(items: Column, field: str) -> Column:
    """Extract a string field from every element, replacing nulls with empty strings."""
    return F.transform(items[field], lambda value: F.coalesce(value, F.lit("")))


def latest_element_ids(items: Column, time_field: str, id_field: str) -> Column:
    """Return the non-null IDs of all elements with the maximum timestamp string, in array order."""

    def filter_by_time(latest_time: Column) -> Column:
        return F.filter(
            items, lambda item: F.coalesce(item[time_field], F.lit("")) == latest_time
        )

    return F.array_compact(
        bind_value(F.array_max(pluck_field(items, time_field)), filter_by_time)[
            id_field
        ]
    )


def join_items(items: Column) -> Column:
    """Join the elements with ``", "``, or return null if the array is null or empty."""
    return bind_value(
        items,
        lambda values: F.when(F.array_size(values) > 0, F.array_join(values, ", ")),
    )


def json_items(items: Column) -> Column:
    """Serialize the elements as a JSON array of strings, such as ``["3", "1"]``."""
    quoted = F.transform(
        items, lambda item: F.regexp_replace(F.to_json(F.array(item)), r"\A\[|\]\z", "")
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
