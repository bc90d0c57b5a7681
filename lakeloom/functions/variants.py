"""Inspect JSON records with an unknown schema using the variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.arrays import bind_value

# Variant types mapped to JSON type names. All other variant types are numbers.
JSON_TYPES = {
    "ARRAY": "array",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "STRING": "string",
    "VOID": "null",
}

_KEY_PATHS_TYPE = "array<struct<path string, json_type string>>"


def json_type(value: Column) -> Column:
    type_map = F.map_from_arrays(
        F.lit(list(JSON_TYPES)), F.lit(list(JSON_TYPES.values()))
    )
    return F.coalesce(
        F.try_element_at(
            type_map, F.substring_index(F.schema_of_variant(value), "<", 1)
        ),
        F.lit("number"),
    )


def _node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _children(node: Column) -> Column:
    members = F.map_entries(node["value"].try_cast("map<string, variant>"))
    elements = node["value"].try_cast("array<variant>")
    return F.coalesce(
        F.transform(
            members,
            lambda member: _node(
                F.concat_ws(".", node["path"], member["key"]), member["value"]
            ),
        ),
        F.transform(
            elements,
            lambda element: _node(F.concat_ws("", node["path"], F.lit("[]")), element),
        ),
        F.array(),
    )


def extract_key_paths(record: Column) -> Column:
    """Return the distinct ``path`` and ``json_type`` pairs for the values in a variant, at any depth.

    Paths use dots between keys and ``[]`` for array elements, as in ``fields[].content``. Nulls, empty objects and
    empty arrays are included. The traversal is breadth-first within each row, so no explode is needed.
    """

    def visit_next_level(acc: Column, _: Column) -> Column:
        def accumulate_paths(level: Column) -> Column:
            paths = F.transform(
                level, lambda x: F.struct(x["path"], json_type(x["value"]))
            ).cast(_KEY_PATHS_TYPE)
            return F.struct(
                level.alias("level"),
                F.concat(acc["found"], F.array_distinct(paths)).alias("found"),
            )

        next_acc = bind_value(
            F.flatten(F.transform(acc["level"], _children)), accumulate_paths
        )
        return F.when(F.size(acc["level"]) > 0, next_acc).otherwise(acc)

    # The number of opening brackets and braces in the JSON is an upper bound on the nesting depth.
    levels = F.array_repeat(
        F.lit(0), F.regexp_count(F.to_json(record), F.lit(r"[\[{]"))
    )
    root = F.array(_node(F.lit(None).cast("string"), record))
    return F.aggregate(
        levels,
        F.struct(root.alias("level"), F.array().cast(_KEY_PATHS_TYPE).alias("found")),
        visit_next_level,
    )["found"]
