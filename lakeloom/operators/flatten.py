"""Flatten nested records into wide rows, one output row per input row, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lakeloom.functions.arrays import join_items, json_items
from lakeloom.functions.custom_fields import (
    parse_array_items,
    chosen_keys,
    decode_options,
    find_fields,
)
from lakeloom.functions.text import (
    NULL_MARKERS,
    quote_name,
    sql_text,
    strip_white_space,
)
from lakeloom.settings import CustomField, CustomFieldArray, FlattenSpec

EntityRule = Callable[[DataFrame], DataFrame]

STRIPPED_PUNCTUATION = "[]'\""


def pivot_custom_fields(
    df: DataFrame, spec: CustomFieldArray, fields: Sequence[CustomField]
) -> DataFrame:
    """Add a column for each requested custom field. If a record repeats a code, the last occurrence is used.

    A missing field has empty text and a null label. Whitespace is stripped from multi-select labels.
    """
    codes = list(dict.fromkeys(field.code for field in fields))

    def parse_field(field: Column) -> Column:
        content = field[spec.content]
        return F.struct(
            content.alias("content"),
            parse_array_items(content).alias("items"),
            field.alias("field"),
        )

    def render_field(parsed: Column) -> Column:
        content = parsed["content"]
        items = parsed["items"]
        parts = [
            items.alias("items"),
            F.coalesce(F.array_join(items, ", "), content, F.lit("")).alias("text"),
        ]
        if any(field.part == "label" for field in fields):
            labels = decode_options(
                chosen_keys(content, items), parsed["field"][spec.options], spec
            )
            stripped = F.transform(
                labels,
                lambda x: F.when(items.isNull(), x).otherwise(strip_white_space(x)),
            )
            parts.append(join_items(stripped).alias("label"))
        return F.struct(*parts)

    def build_column(decoded: Column, field: CustomField) -> Column:
        entry = decoded[codes.index(field.code)]
        value = (
            F.coalesce(json_items(entry["items"]), entry["text"])
            if field.part == "json"
            else entry[field.part]
        )
        return value.alias(field.column)

    decoded = F.transform(
        F.transform(find_fields(F.col(spec.path), codes, spec), parse_field),
        render_field,
    )
    # Downstream operators see generator output as plain attributes, which keeps their generated code small.
    row = F.transform(
        F.array(decoded),
        lambda entries: F.struct(*(build_column(entries, field) for field in fields)),
    )
    return df.drop(*(field.column for field in fields)).select("*", F.inline(row))


def _has_path(data_type: DataType, path: Sequence[str]) -> bool:
    if not path:
        return True
    has_field = isinstance(data_type, StructType) and path[0] in data_type.names
    return has_field and _has_path(data_type[path[0]].dataType, path[1:])


def map_fields(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add a column for each dotted, case-sensitive path. A path missing from the schema yields null."""

    def path_to_sql(path: list[str]) -> str:
        return (
            ".".join(map(quote_name, path))
            if _has_path(df.schema, path)
            else "CAST(NULL AS string)"
        )

    return df.withColumns(
        {
            column: F.expr(path_to_sql(path.split(".")))
            for column, path in fields.items()
        }
    )


def add_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add constant columns, replacing any of the same name."""
    return df.withColumns({column: F.lit(value) for column, value in constants.items()})


def fill_sentinels(df: DataFrame, *columns: str) -> DataFrame:
    """Replace null or empty values with 0 in the given size or ID columns."""
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.when(F.col(name).cast("string") != "", F.col(name)).otherwise(
                F.lit(0).cast(types[name])
            )
            for name in columns
        }
    )


def render_flat_text(df: DataFrame, strip_punctuation: bool = False) -> DataFrame:
    """Serialize nested columns to strings: arrays of atomic values are joined, other complex types become JSON.

    ``strip_punctuation`` also removes brackets and quotes from all strings, for consumers that cannot handle them.
    """

    def build_select_expr(name: str, data_type: DataType) -> str:
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, AtomicType
        ):
            value = f"array_join(CAST({name} AS array<string>), ', ')"
        elif isinstance(data_type, (ArrayType, MapType, StructType)):
            value = f"to_json({name})"
        elif isinstance(data_type, StringType):
            value = name
        else:
            return name
        if strip_punctuation:
            value = f"translate({value}, {sql_text(STRIPPED_PUNCTUATION)}, '')"
        return f"{value} AS {name}"

    return df.selectExpr(
        *(
            build_select_expr(quote_name(field.name), field.dataType)
            for field in df.schema
        )
    )


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace strings that exactly match one of ``NULL_MARKERS`` with null."""
    markers_sql = ", ".join(map(sql_text, NULL_MARKERS))
    columns = [
        (quote_name(name), data_type == "string") for name, data_type in df.dtypes
    ]
    return df.selectExpr(
        *(
            (
                f"IF({name} IN ({markers_sql}), NULL, {name}) AS {name}"
                if is_string
                else name
            )
            for name, is_string in columns
        )
    )


def flatten_entity(
    records: DataFrame, spec: FlattenSpec, *rules: EntityRule
) -> DataFrame:
    """Flatten records according to ``spec``, apply the entity-specific ``rules`` and drop helper columns."""
    df = (
        pivot_custom_fields(records, spec.custom_list, spec.custom_fields)
        if spec.custom_fields
        else records
    )
    df = add_constants(map_fields(df, spec.fields), spec.constants)
    for rule in rules:
        df = rule(df)
    return normalize_nulls(
        render_flat_text(
            df.selectExpr(*map(quote_name, spec.columns)), spec.strip_punctuation
        )
    )
