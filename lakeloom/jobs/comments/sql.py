"""DuckDB reference queries that tests compare the comment jobs against."""

from __future__ import annotations

from lakeloom.jobs.sql_parts import parse_time_sql


def _parse_decimal_sql(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS decimal(38,12)) END"


def _whole(column: str) -> str:
    return f"try_cast(trunc({_parse_decimal_sql(column)}) AS int) AS {column}"


# Excludes sys_record_id, which is randomly generated.
ENRICHED_COMMENTS_SQL = f"""
SELECT id, content_id, load_id, sha256(id || content_id) AS sys_primary_key, '2024-10-01 00:00:00' AS sys_created_dt,
       'enrich' AS sys_created_by, 'run-1' AS sys_created_id, 'mysql_CN' AS sys_data_source, 'CN' AS sys_tenant,
       '0' AS sys_delete_flag, '2024-10-01 00:00:00' AS sys_src_modified_dt
FROM comment_loads WHERE id <> '' AND review_status IN ('0', '1', '2') AND {parse_time_sql("created_at")} IS NOT NULL
"""

QUARANTINED_COMMENTS_SQL = r"""
SELECT * FROM (
    SELECT id, user_id, likes, review_status, created_at, updated_at, load_id, concat_ws(',',
        if(id IS NOT NULL, NULL, 'id_present'),
        if(regexp_full_match(user_id, '\d+(\.0)?'), NULL, 'user_pattern'),
        if(regexp_full_match(likes, '0*(\d{1,6}(\.\d+)?|1000000(\.0+)?)'), NULL, 'likes_range'),
        if(review_status IN ('0', '1', '2'), NULL, 'status_allowed'),
        if(count(id) OVER (PARTITION BY load_id, id) <= 1, NULL, 'id_unique'),
        if(updated_at >= created_at, NULL, 'time_order')) AS failed_rules
    FROM comment_loads
) WHERE failed_rules <> ''
"""

RULE_SCORES_SQL = f"""
WITH expected AS (
    SELECT load_id, count(*) AS row_count,
           unnest(['id_present', 'user_pattern', 'likes_range', 'status_allowed', 'id_unique', 'time_order']) AS rule
    FROM comment_loads GROUP BY load_id
), broken AS (
    SELECT load_id, failed_rules, unnest(string_split(failed_rules, ',')) AS rule FROM ({QUARANTINED_COMMENTS_SQL})
)
SELECT load_id, rule, row_count, count(failed_rules) AS failed_rows,
       count(*) FILTER (failed_rules = rule) AS sole_failures
FROM expected LEFT JOIN broken USING (load_id, rule) GROUP BY ALL
"""

MAPPED_COMMENTS_SQL = rf"""
SELECT CASE WHEN regexp_full_match(id, ' *[+-]?\d+ *') THEN try_cast(id AS bigint) END AS comment_id,
       comment_text AS body, try_cast({_parse_decimal_sql("likes")} AS decimal(18,2)) AS like_count,
       CASE WHEN {parse_time_sql("created_at[:19]")} IS NOT NULL AND regexp_full_match(created_at[20:], '(\.\d+)?')
            THEN created_at[:26]::timestamp END AS created_time,
       'academy' AS origin, length(comment_text)::int AS body_length
FROM comment_loads
"""

TYPED_COMMENTS_SQL = f"""
SELECT id, {_whole("content_id")}, {_whole("user_id")}, {_whole("likes")}, comment_text,
       {parse_time_sql("created_at")} AS created_at, {parse_time_sql("updated_at")} AS updated_at,
       coalesce(is_pinned = 'true', false) AS is_pinned,
       strptime(load_id, '%Y%m%d%H%M%S') AS insert_dt, 'etl' AS insert_user,
       strptime(load_id, '%Y%m%d%H%M%S') AS update_dt, 'etl' AS update_user
FROM comment_loads QUALIFY id IS NULL OR load_id = max(load_id) OVER (PARTITION BY id)
"""

MERGED_COMMENTS_SQL = f"""
SELECT id, updated_at, load_id, likes, review_status, comment_text, count(*) OVER (PARTITION BY id) AS merged_rows
FROM comment_loads WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY {parse_time_sql("updated_at")} DESC NULLS LAST, load_id DESC, likes DESC NULLS LAST,
             review_status DESC NULLS LAST, comment_text DESC NULLS LAST)
"""

COLUMN_WIDTHS_SQL = """
WITH lengths AS (
    FROM (SELECT max(length(COLUMNS(* EXCLUDE load_id)))::int FROM comment_loads)
    UNPIVOT INCLUDE NULLS (max_length FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       list_position((SELECT list(d.column_name) FROM (DESCRIBE comment_loads) d), column_name) AS column_pos,
       max_length,
       'varchar(' || CASE WHEN max_length > 21844 THEN 'max' WHEN max_length >= 64 THEN (3 * max_length)::varchar
                          WHEN max_length >= 0 THEN '384' ELSE '768' END || ')' AS column_type
FROM lengths
"""

HASH_KEY_COLLISIONS_SQL = """
SELECT sha256(content_id || user_id) AS sys_primary_key, count(*) AS key_count, sum(copies)::bigint AS row_count,
       string_agg(pair, ',' ORDER BY pair) AS key_list
FROM (SELECT content_id, user_id, content_id || '|' || user_id AS pair, count(*) AS copies
      FROM comment_loads GROUP BY ALL)
WHERE pair IS NOT NULL GROUP BY ALL HAVING key_count > 1
"""

SAFE_HASH_KEYS_SQL = """
SELECT DISTINCT content_id, user_id, sha256(content_id || user_id) AS stored_key,
       sha256(to_json([content_id, user_id])::varchar) AS safe_key
FROM comment_loads
"""

RESTART_OFFSETS_SQL = """
WITH marked AS (
    SELECT *, max(if(load_status = 'success', load_id, NULL)) OVER (PARTITION BY load_table_schema, load_table_name)
                  AS last_success,
           bool_or(load_status = 'success') OVER (PARTITION BY load_table_schema, load_table_name, load_id) AS done
    FROM load_ledger
)
SELECT load_table_schema, load_table_name, last_success,
       count(DISTINCT load_id) FILTER (NOT done AND coalesce(load_id > last_success, true)) AS pending_loads,
       count(DISTINCT load_id) FILTER (NOT done AND load_id < last_success) AS skipped_loads
FROM marked GROUP BY ALL
"""
