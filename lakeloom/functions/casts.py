"""Strict casts from strings. Malformed values become null regardless of ANSI mode."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.text import is_full_match

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
NUMBER_PATTERN = r" *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *"

# Warehouse type name patterns mapped to their Spark equivalents.
WAREHOUSE_TYPES = {
    r"n?(var)?char.*|character.*|text": "string",
    r"datetime|timestamp( without time zone)?": "timestamp_ntz",
    r"integer|int4": "int",
    r"int8|long": "bigint",
    r"double precision|float8?": "double",
    r"bool": "boolean",
}

# For each integer type, the decimal type with the largest scale that still covers its full range.
_WIDE_DECIMALS = {
    "tinyint": "decimal(38,35)",
    "smallint": "decimal(38,33)",
    "int": "decimal(38,28)",
    "bigint": "decimal(38,19)",
}


def to_spark_type(data_type: str) -> str:
    """Map a warehouse type name to its Spark equivalent. Character types of any length map to ``string``."""
    name = data_type.strip().lower()
    return next(
        (
            spark_type
            for pattern, spark_type in WAREHOUSE_TYPES.items()
            if re.fullmatch(pattern, name)
        ),
        name,
    )


def parse_time(text: Column, fraction: bool = False) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``. ``fraction`` allows fractional seconds."""
    pattern = TIMESTAMP_PATTERN + r"(?:\.[0-9]+)?" if fraction else TIMESTAMP_PATTERN
    return F.when(is_full_match(text, pattern), text.try_cast("timestamp_ntz"))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces, rounding half away from zero."""
    # Check the magnitude as a double first so that an extreme exponent is not expanded digit by digit.
    magnitude = F.abs(
        F.when(is_full_match(text, NUMBER_PATTERN), text.try_cast("double"))
    )
    return (
        F.when(magnitude < 1e-40, F.lit("0"))
        .when(magnitude < 1e40, text)
        .try_cast(data_type)
    )


def cast_text(text: Column, data_type: str) -> Column:
    """Cast a string to ``data_type``. A fractional part is invalid for integers but allowed for timestamps."""
    data_type = to_spark_type(data_type)
    if data_type in _WIDE_DECIMALS:
        return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))
    if data_type.startswith(("decimal", "numeric")):
        return parse_decimal(text, data_type)
    if data_type == "timestamp_ntz":
        return parse_time(text, fraction=True)
    if data_type == "date":
        return F.when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))
    return text.try_cast(data_type)


def cast_model_text(text: Column, data_type: str) -> Column:
    """Cast a string like :func:`cast_text`, using the conventions of model tables.

    Integers accept decimal notation (``3.0``, ``1e2``) and are truncated toward zero. Timestamps cannot have
    fractional seconds. Booleans are true only for the exact string ``true`` and are never null.
    """
    data_type = to_spark_type(data_type)
    if data_type in _WIDE_DECIMALS:
        # Spark truncates a wide decimal exactly only when casting to bigint; narrower casts go through a double.
        truncated = (
            parse_decimal(text, _WIDE_DECIMALS[data_type])
            .try_cast("bigint")
            .try_cast(data_type)
        )
        return F.coalesce(cast_text(text, data_type), truncated)
    if data_type == "timestamp_ntz":
        return parse_time(text)
    if data_type == "boolean":
        return text.eqNullSafe("true")
    return cast_text(text, data_type)
