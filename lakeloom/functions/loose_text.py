"""Loose text: nested records that were stored without quotes or brackets, as ``{id: 1, content: 10, 19}``.

The form is lossy. A value is taken to run up to the next expected label, so commas and colons inside it survive.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.arrays import join_items, bind_value
from lakeloom.functions.text import is_full_match

_OPTION_PATTERN = r"\{key: [^{}]*+(?:\{key: [^{}]*+\}[^{}]*+)*+\}"
_OPTION_PREFIX_PATTERN = r"(?s)\{key: (.*?), value: (.*?), subOptionList: "
# Match an entry with its options, capturing the content, the field code and the option list.
OPTION_ENTRY_PATTERN = (
    r"(?s)\{id: (?>[^{}]*?, content: )(?>(.*?), contentType: )(?>[^{}]*?, fieldCode: )(?>([^{}]*?), name: )"
    rf"(?>[^{{}}]*?, optionList: )(None|(?:{_OPTION_PATTERN}(?:, )?)*+)\}}"
)


def build_entry_pattern(labels: Mapping[str, str]) -> str:
    """Build a regex for a flat entry with the given labels in order, with one capture group per value."""
    first_label, *other_labels = (re.escape(label) for label in labels.values())
    value_groups = "".join(rf"(?>([^}}]*?), {label}: )" for label in other_labels)
    return rf"\{{{first_label}: {value_groups}([^}}]*+)\}}"


def has_unparsed_text(text: Column, entry_pattern: str) -> Column:
    """Check whether non-empty text contains anything other than complete, comma-separated entries."""
    return (text != "") & ~is_full_match(text, f"(?:{entry_pattern}(?:, )?)++")


def _extract_regex_groups(text: Column, pattern: str, *names: str) -> Column:
    """Return one struct per regex match, using ``names`` as the field names of the capture groups."""
    regex = F.lit(pattern)
    return F.arrays_zip(
        *(
            F.regexp_extract_all(text, regex, index).alias(name)
            for index, name in enumerate(names, 1)
        )
    )


def parse_loose_records(text: Column, labels: Mapping[str, str]) -> Column:
    """Parse complete entries into an array of structs. ``labels`` maps field names to source labels."""
    return _extract_regex_groups(text, build_entry_pattern(labels), *labels)


def parse_option_entries(text: Column) -> Column:
    """Parse complete entries with option lists into structs of ``content``, ``code`` and ``options``."""
    return _extract_regex_groups(
        text, OPTION_ENTRY_PATTERN, "content", "code", "options"
    )


def decode_loose_options(entry: Column) -> Column:
    """Return the content of a :func:`parse_option_entries` entry, decoded using any options, including nested ones."""

    def lookup_labels(keys: Column, options: Column) -> Column:
        values = F.transform(
            keys,
            lambda key: F.get(F.filter(options, lambda opt: opt["key"] == key), 0)[
                "value"
            ],
        )
        return join_items(F.array_compact(values))

    def decode(field: Column) -> Column:
        content = field["content"]
        options = _extract_regex_groups(
            field["options"], _OPTION_PREFIX_PATTERN, "key", "value"
        )
        decoded = bind_value(
            options, lambda parsed: lookup_labels(F.split(content, ", "), parsed)
        )
        return F.when(
            ~content.isin("", "None"),
            F.when(field["options"] == "None", content).otherwise(decoded),
        )

    return bind_value(entry, decode)
