"""Look up and decode custom fields: attribute-value pairs stored in an array, each with its own options.

A field's content is free text, a single option key, or a JSON array of keys. Two keys match if they are identical
or are digit strings that differ only in leading zeros.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.arrays import join_items, last_element, bind_value
from lakeloom.functions.text import is_full_match, normalize_codes
from lakeloom.settings import CustomFieldArray

# Match a JSON array of numbers and strings, but not free text in brackets.
_SPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_ITEM = f"(?:{_NUMBER}|{_STRING}){_SPACE}"
_ARRAY = rf"{_SPACE}\[{_SPACE}(?:{_ITEM}(?:,{_SPACE}{_ITEM})*+)?\]{_SPACE}"
# Fast path for the common case, such as [3,1], which is cheaper to split than to parse as JSON.
_POSITIVE_INT_ARRAY = r"\[[1-9][0-9]*+(?:,[1-9][0-9]*+)*+\]"


def parse_array_items(content: Column) -> Column:
    """Parse JSON array content into an array of strings. Return null for any other content."""
    fast_path = F.when(
        is_full_match(content, _POSITIVE_INT_ARRAY),
        F.split(F.btrim(content, F.lit("[]")), ","),
    )
    return F.when(
        content.contains("["),
        fast_path.when(
            is_full_match(content, _ARRAY), F.from_json(content, "array<string>")
        ),
    )


def chosen_keys(content: Column, items: Column | None = None) -> Column:
    """Return the selected option keys in order, or null if the content is null or empty.

    Pass the result of :func:`parse_array_items` as ``items`` if the content has already been parsed.
    """
    return F.coalesce(
        parse_array_items(content) if items is None else items,
        F.when(content != "", F.array(content)),
    )


def content_text(content: Column) -> Column:
    """Convert array content to a comma-separated string, leaving other content unchanged."""
    return bind_value(
        content,
        lambda text: F.coalesce(F.array_join(parse_array_items(text), ", "), text),
    )


def variant_to_text(content: Column) -> Column:
    """Convert variant content like :func:`content_text`, distinguishing arrays from strings that look like arrays."""

    def to_text(value: Column) -> Column:
        return F.coalesce(
            F.array_join(value.try_cast("array<string>"), ", "),
            value.try_cast("string"),
        )

    return bind_value(content, to_text)


def _position(
    fields: Column, code: Column | str, config: CustomFieldArray, last: bool = True
) -> Column:
    # The index is out of range if the code is absent. array_position avoids a lambda, which has no codegen support.
    codes = fields[config.code]
    if last:
        return F.array_size(codes) - F.array_position(F.reverse(codes), code).cast(
            "int"
        )
    return F.array_position(codes, code).cast("int") - 1


def find_field(fields: Column, code: Column | str, config: CustomFieldArray) -> Column:
    """Return the last field with the given code, or null."""
    return F.get(fields, _position(fields, code, config))


def find_fields(
    fields: Column, codes: Sequence[str], config: CustomFieldArray
) -> Column:
    """Return an array of :func:`find_field` results for ``codes``, extracting the field codes only once."""

    def lookup_fields(reversed_codes: Column) -> Column:
        size = F.array_size(reversed_codes)
        return F.transform(
            F.lit(codes),
            lambda code: F.get(
                fields, size - F.array_position(reversed_codes, code).cast("int")
            ),
        )

    return bind_value(F.reverse(fields[config.code]), lookup_fields)


def find_content(
    fields: Column, code: Column | str, config: CustomFieldArray, last: bool = True
) -> Column:
    """Return the content of the last (or first) field with ``code``, or null. The scan can prune the option lists."""
    return F.get(fields[config.content], _position(fields, code, config, last))


def find_option(options: Column, key: Column, config: CustomFieldArray) -> Column:
    """Return the first option matching ``key``, which must already be normalized with ``normalize_codes``."""
    return F.get(
        F.filter(
            options, lambda option: normalize_codes(option[config.option_key]) == key
        ),
        0,
    )


def decode_options(keys: Column, options: Column, config: CustomFieldArray) -> Column:
    """Map keys to their option values, preserving order and dropping unknown keys."""
    normalized = F.transform(keys, normalize_codes)
    return F.array_compact(
        F.transform(
            normalized,
            lambda key: find_option(options, key, config)[config.option_value],
        )
    )


def decode_selected_values(field: Column, config: CustomFieldArray) -> Column:
    """Map a field's selected keys to values using its own option list."""
    return bind_value(
        field,
        lambda f: decode_options(
            chosen_keys(f[config.content]), f[config.options], config
        ),
    )


def field_label(field: Column, config: CustomFieldArray) -> Column:
    """Join the selected values into one string, preserving whitespace. Return null if there are none."""
    return join_items(decode_selected_values(field, config))


def choice_flags(content: Column, flags: Mapping[str, str]) -> dict[str, Column]:
    """Build a column for each entry in ``flags``: Y if its key is selected, otherwise N."""
    keys = F.transform(
        bind_value(content, lambda text: chosen_keys(text)), normalize_codes
    )
    return {
        column: F.when(F.array_contains(keys, key), "Y").otherwise("N")
        for column, key in flags.items()
    }


def pick_dependent_field(
    fields: Column, selector: str, codes: Mapping[str, str], config: CustomFieldArray
) -> Column:
    """Look up a dependent field, using ``codes`` to map the ``selector`` field's single key to a field code."""
    key = bind_value(
        find_field(fields, selector, config)[config.content], normalize_codes
    )
    codes_by_key = F.map_from_arrays(F.lit(list(codes)), F.lit(list(codes.values())))
    return bind_value(
        F.try_element_at(codes_by_key, key),
        lambda code: find_field(fields, code, config),
    )


def last_label(
    fields: Column, codes: Sequence[str], config: CustomFieldArray
) -> Column:
    """Return the last non-null label, in array order, among the fields with the given codes."""
    candidates = F.filter(fields, lambda field: field[config.code].isin(*codes))
    return last_element(
        F.array_compact(
            F.transform(candidates, lambda field: field_label(field, config))
        )
    )
