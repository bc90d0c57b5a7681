"""Column selection, renaming and casting."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.errors import SettingsError
from lakeloom.functions.casts import cast_model_text, cast_text, to_spark_type
from lakeloom.functions.text import quote_name
from lakeloom.settings import ColumnMapping


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    if missing := [name for name in columns if name not in df.columns]:
        raise SettingsError(
            f"The source lacks the columns {missing}; it has {df.columns}"
        )


def select_ordered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, raising if any are missing."""
    require_columns(df, columns)
    return df.selectExpr(*map(quote_name, columns))


def rename_positional(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename columns by position, except those in ``keep``. Raises if the number of names does not match."""
    columns = [name for name in df.columns if name not in keep]
    if len(columns) != len(names):
        raise SettingsError(
            f"{len(names)} standard columns {list(names)} for {len(columns)} source columns {columns}"
        )
    new_names = iter(names)
    return df.toDF(*(name if name in keep else next(new_names) for name in df.columns))


def stringify_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except those in ``keep`` to string, the type the lake uses for ingested data."""
    excluded = set(map(quote_name, keep))
    columns = map(quote_name, df.columns)
    return df.selectExpr(
        *(
            name if name in excluded else f"CAST({name} AS string) AS {name}"
            for name in columns
        )
    )


def union_feeds(feeds: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds)


def cast_typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them as model tables expect. Invalid values become null."""
    require_columns(df, schema.names)
    dtypes = dict(df.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        col = F.col(quote_name(name))
        return (
            cast_model_text(col, data_type)
            if dtypes[name] == "string"
            else col.try_cast(data_type)
        ).alias(name)

    return df.select(
        *(cast_column(field.name, field.dataType.simpleString()) for field in schema)
    )


def apply_column_mapping(df: DataFrame, mappings: Sequence[ColumnMapping]) -> DataFrame:
    """Rename, cast and derive columns. Active mappings are applied in source column order, derived columns last."""
    active_mappings = [mapping for mapping in mappings if mapping.is_active]
    require_columns(
        df, (mapping.source for mapping in active_mappings if mapping.source)
    )
    positions = {name: index for index, name in enumerate(df.columns)}
    active_mappings.sort(
        key=lambda mapping: positions.get(mapping.source, len(positions))
    )

    def build_column(mapping: ColumnMapping) -> Column:
        if mapping.source:
            return F.col(quote_name(mapping.source))
        literal_match = re.fullmatch(r"(?is)\s*select\s+(.*?)\s*", mapping.derive)
        return F.lit(literal_match[1]) if literal_match else F.expr(mapping.derive)

    mapped_df = df.select(
        *(build_column(mapping).alias(mapping.target) for mapping in active_mappings)
    )
    dtypes = dict(mapped_df.dtypes)

    def cast_column(mapping: ColumnMapping) -> Column:
        col = F.col(quote_name(mapping.target))
        is_string = dtypes[mapping.target] == "string"
        return (
            cast_text(col, mapping.data_type)
            if is_string
            else col.try_cast(to_spark_type(mapping.data_type))
        )

    return mapped_df.select(
        *(cast_column(mapping).alias(mapping.target) for mapping in active_mappings)
    )
