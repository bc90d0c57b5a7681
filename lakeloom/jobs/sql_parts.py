"""SQL fragments shared by the ``sql`` modules, which hold the DuckDB reference queries used to test the jobs."""

from __future__ import annotations

from lakeloom.jobs.datasets import RECORD_KEYS

BLANK_MARKERS_SQL = "('', 'None', 'nan', 'NULL', 'null')"


def latest_records_sql(table: str) -> str:
    """Build a subquery that selects the latest version of each record in a CRM table."""
    return f"(SELECT DISTINCT ON ({RECORD_KEYS[table]}) * FROM {table} ORDER BY update_time DESC)"


def parse_time_sql(text: str) -> str:
    """Build SQL that strictly parses a yyyy-MM-dd HH:mm:ss timestamp, yielding null for invalid input."""
    parsed = f"try_strptime(({text}), '%Y-%m-%d %H:%M:%S')"
    return f"(CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = ({text}) AND year({parsed}) > 0 THEN {parsed} END)"


def page_array_sql(key: str) -> str:
    """Build SQL that extracts the record array from a successful response. ``key`` is a SQL expression for its name."""
    value = (
        f"json_extract(if(http_status = 200 AND json_valid(body), body, NULL), {key})"
    )
    return f"(CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END)"


def api_records_sql(endpoint: str, key: str = "data") -> str:
    """Build a subquery with one row per ``record`` in successful responses from endpoints matching a LIKE pattern."""
    return f"""(
        SELECT response_id, load_id, endpoint, url, body, split_part(url, '?', 1) AS feed,
               generate_subscripts(records, 1)::int AS record_pos, unnest(records) AS record
        FROM (SELECT *, {page_array_sql(repr(key))} AS records FROM api_pages WHERE endpoint LIKE '{endpoint}'))"""


def text_columns_sql(**columns: str) -> str:
    """Build a select list of string columns with missing-value markers converted to null."""
    return ", ".join(
        f"""nullif(nullif(nullif(({expr}), 'None'), 'nan'), 'NULL') AS "{name}\""""
        for name, expr in columns.items()
    )


def passthrough_columns_sql(names: str) -> str:
    return text_columns_sql(**{name: name for name in names.split()})


def last_field_sql(fields: str, field_id: int | str) -> str:
    return f"list_filter({fields}, lambda f: f.field_code = 'CustomField_' || {field_id})[-1]"


def array_items_sql(content: str) -> str:
    """Build SQL that extracts the elements of a JSON array of numbers and strings, yielding null for other input."""
    array = f"if(json_valid({content}) AND regexp_matches({content}, '^\\s*\\['), {content}, NULL)"
    unsupported_types = f"list_filter(json_type({array}, '$[*]'), lambda t: t NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR'))"
    return f"(CASE WHEN len({unsupported_types}) = 0 THEN json_extract_string({array}, '$[*]') END)"


def normalize_key_sql(key: str) -> str:
    return rf"regexp_replace({key}, '^0*([0-9]+)$', '\1')"


def selected_keys_sql(content: str) -> str:
    """Build SQL that lists the selected option keys, stripping leading zeros from numeric keys."""
    keys = f"coalesce({array_items_sql(content)}, CASE WHEN {content} <> '' THEN [{content}] ELSE [] END)"
    return f"list_transform({keys}, lambda chosen: {normalize_key_sql('chosen')})"


def selected_values_sql(field: str) -> str:
    """Build SQL that lists the selected option values of the custom field in column ``field``."""
    value = f"list_filter({field}.option_list, lambda o: {normalize_key_sql('o.option_key')} = k)[1].option_value"
    return f"list_filter(list_transform({selected_keys_sql(f'{field}.content')}, lambda k: {value}), lambda v: v IS NOT NULL)"


def join_items_sql(items: str) -> str:
    return f"list_aggregate({items}, 'string_agg', ', ')"
