"""Strict JSON parsing that rejects incomplete documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.arrays import bind_value
from lakeloom.functions.text import quote_name

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def parse_complete_json(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON document of type ``data_type``. Return null for any other input.

    ``from_json`` alone returns partial results for truncated documents and ignores trailing content. To reject both,
    the text must parse as the only element of an array and as an object member followed by a sentinel key.
    Any trailing content that is valid in one context is a syntax error in the other.
    """
    is_single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"reached":true}'))
    parsed = F.from_json(
        wrapped, f"value {data_type}, reached boolean, flawed string", _STRICT
    )
    return F.when(
        is_single,
        bind_value(
            parsed, lambda x: F.when(x["reached"] & x["flawed"].isNull(), x["value"])
        ),
    )


def parse_json_records(
    text: Column, record_type: str, key: str | None = None
) -> Column:
    """Parse the array at the root of a complete JSON document, or under ``key``. Return null otherwise.

    If ``record_type`` is ``string``, elements are returned as JSON text. If an element does not match a struct schema,
    the array is reparsed element by element: non-objects become null, and a type mismatch nulls only that value.
    """

    def parse_array(element_type: str) -> Column:
        if key is None:
            return parse_complete_json(text, f"array<{element_type}>")
        return parse_complete_json(
            text, f"struct<{quote_name(key)} array<{element_type}>>"
        )[key]

    def parse_record(element: Column) -> Column:
        return F.when(element.startswith("{"), F.from_json(element, record_type))

    raw = parse_array("string")
    return (
        raw
        if record_type == "string"
        else F.coalesce(parse_array(record_type), F.transform(raw, parse_record))
    )
