"""String helpers for SQL quoting, blank value handling and code normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that source systems use for missing values. Flat rows keep '' and 'null' unchanged.
NULL_MARKERS = ("None", "nan", "NULL")
BLANK_MARKERS = ("", "None", "nan", "NULL", "null")


def quote_name(name: str) -> str:
    """Quote a Spark SQL column or table name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Quote ``value`` as a SQL string literal, escaping ``${name}`` to prevent Spark's variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def blank_to_null(text: Column) -> Column:
    return F.when(~text.isin(*BLANK_MARKERS), text)


def strip_white_space(text: Column) -> Column:
    """Remove all Unicode whitespace, including non-breaking and ideographic spaces."""
    return F.regexp_replace(text, r"(?U)\s+", "")


def normalize_codes(code: Column) -> Column:
    """Strip leading zeros from digit strings of any length, leaving other strings unchanged."""
    return F.when(
        code.startswith("0"), F.regexp_replace(code, r"\A0+(?=[0-9]+\z)", "")
    ).otherwise(code)
