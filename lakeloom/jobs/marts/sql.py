"""DuckDB reference queries that tests compare the mart jobs against."""

from __future__ import annotations

from lakeloom.jobs.sql_parts import (
    BLANK_MARKERS_SQL,
    api_records_sql,
    last_field_sql,
    latest_records_sql,
    parse_time_sql,
    selected_values_sql,
)

_RECORDS = latest_records_sql("biz_records")
_CONTACTS = latest_records_sql("crm_contacts")
_HOSPITALS = latest_records_sql("crm_corps")
_TOUCHPOINTS = (
    f"(SELECT * FROM {_RECORDS} WHERE template_name IN ('visit', 'call', 'meeting'))"
)
_HOSPITALS_WITH_PROVINCE = f"""(
    SELECT corp_id, corp_name, area_label AS province
    FROM {_HOSPITALS} LEFT JOIN area_tree ON area_code = corp_city[1])"""
_ACTIVITY_COUNTS = ", ".join(
    f"count(*) FILTER (template_name = '{kind}') AS {kind}s"
    for kind in ("visit", "call", "meeting")
)

CONTACT_PROFILES_SQL = f"""
SELECT c.external_user_id, c.real_name, c.corp_id, h.corp_name, h.province, c.major_follow_user AS rep_id, r.rep_name,
       r.sales_region, {_ACTIVITY_COUNTS}, count(DISTINCT t.rep_id) AS active_reps, max(t.create_time) AS last_activity
FROM {_CONTACTS} c
LEFT JOIN {_HOSPITALS_WITH_PROVINCE} h ON h.corp_id = c.corp_id
LEFT JOIN (SELECT DISTINCT ON (rep_id) * FROM rep_roster ORDER BY list_position) r ON r.rep_id = c.major_follow_user
LEFT JOIN {_TOUCHPOINTS} t ON t.external_user_id = c.external_user_id
GROUP BY ALL
"""

HOSPITAL_PROFILES_SQL = f"""
WITH records AS {_RECORDS}
SELECT corp_id, corp_name, corp_level,
       (SELECT count(*) FROM {_CONTACTS} c WHERE c.corp_id = h.corp_id) AS contacts,
       (SELECT count(*) FROM records r WHERE r.corp_id = h.corp_id) AS activities,
       (SELECT count(DISTINCT external_user_id) FROM records r WHERE r.corp_id = h.corp_id) AS reached_contacts,
       (SELECT max(create_time) FROM records r WHERE r.corp_id = h.corp_id) AS last_activity,
       coalesce((SELECT sum(quantity) FROM market_flows WHERE client_code = h.corp_id AND sales_year = 2024), 0)
           ::decimal(28,4) AS delivered_qty,
       coalesce((SELECT sum(sales_qty) FROM published_sales
                 WHERE client_code = h.corp_id AND sales_year = 2024 AND source_system = 'current'), 0)
           ::decimal(28,4) AS published_qty
FROM {_HOSPITALS} h
"""

CONTACT_HISTORY_SQL = """
WITH changes AS (
    SELECT *, (corp_id, major_follow_user, lead_status) AS state
    FROM (SELECT DISTINCT external_user_id, update_time, corp_id, major_follow_user, lead_status FROM crm_contacts)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY external_user_id ORDER BY update_time)
)
SELECT external_user_id, (row_number() OVER runs)::int AS version_no, corp_id, major_follow_user, lead_status,
       update_time AS valid_from, lead(update_time) OVER runs AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW runs AS (PARTITION BY external_user_id ORDER BY update_time)
"""

PERSONS_SQL = f"""
WITH RECURSIVE held AS (
    SELECT external_user_id AS id, 'mobile' AS kind, mobile AS value FROM crm_contacts WHERE mobile NOT IN {BLANK_MARKERS_SQL}
    UNION
    SELECT external_user_id, 'union_id', union_id FROM crm_contacts WHERE union_id NOT IN {BLANK_MARKERS_SQL}
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM held a JOIN held b USING (kind, value)
), reached AS (
    SELECT external_user_id, external_user_id AS id FROM crm_contacts
    UNION
    SELECT external_user_id, other FROM reached JOIN links USING (id)
)
SELECT external_user_id, min(id) AS person_id, count(*) AS account_count FROM reached GROUP BY ALL
"""

LATEST_BEHAVIORS_SQL = f"""
WITH behaviors AS (
    SELECT external_user_id, template_name AS channel, record_id AS source_id, create_time AS activity_time
    FROM {_TOUCHPOINTS}
    UNION
    SELECT record->>'externalUserId', 'sms', (record->>'id')::bigint, {parse_time_sql("record->>'createTime'")}
    FROM {api_records_sql("/sms/list")}
    UNION
    SELECT record->>'externalUserid', 'browse', (record->>'id')::bigint, {parse_time_sql("record->>'newsTime'")}
    FROM {api_records_sql("/browse/list")}
)
SELECT external_user_id,
       (row_number() OVER (PARTITION BY external_user_id ORDER BY activity_time DESC, channel, source_id DESC))::int
           AS recency,
       channel, source_id, activity_time
FROM behaviors WHERE COLUMNS(*) IS NOT NULL QUALIFY recency <= 5
"""

LATEST_TOUCHES_SQL = f"""
SELECT external_user_id, template_name,
       (row_number() OVER (PARTITION BY external_user_id, template_name ORDER BY create_time DESC, record_id DESC))::int
           AS recency,
       record_id, create_time, rep_id,
       {last_field_sql("biz_field", "if(template_name = 'meeting', 475, 465)")}.content AS remarks
FROM {_TOUCHPOINTS} WHERE external_user_id IS NOT NULL AND create_time IS NOT NULL QUALIFY recency <= 3
"""

CALL_DAYS_SQL = f"""
WITH calls AS (
    SELECT external_user_id, create_time::date AS call_date, call_record FROM {_RECORDS} WHERE template_name = 'call'
)
SELECT external_user_id, d.call_date, count(*) FILTER (c.call_date = d.call_date) AS day_calls, count(*) AS calls_30d,
       count(*) FILTER (call_record.call_result = 'answered') AS answered_30d,
       sum(coalesce(call_record.call_duration, 0))::bigint AS talk_millis_30d
FROM (SELECT DISTINCT external_user_id, call_date FROM calls) d JOIN calls c USING (external_user_id)
WHERE c.call_date BETWEEN d.call_date - 29 AND d.call_date GROUP BY ALL
"""

BRAND_SHARES_SQL = rf"""
WITH counted AS (
    SELECT corp_id, {selected_values_sql("brands")}[1] AS brand,
           try_cast(regexp_extract({last_field_sql("biz_field", 894)}.content, '^\d{{1,6}}$') AS int) AS number
    FROM (SELECT *, {last_field_sql("biz_field", 746)} AS brands FROM {_RECORDS} WHERE template_name = 'equipment')
)
SELECT province, brand, sum(number)::bigint AS devices, count(DISTINCT corp_id) AS hospitals,
       sum(number) / sum(sum(number)) OVER (PARTITION BY province) AS device_share
FROM counted LEFT JOIN {_HOSPITALS_WITH_PROVINCE} USING (corp_id) WHERE number > 0 GROUP BY province, brand
"""

_OPPORTUNITY_GROUPS = ", ".join(
    f"CASE WHEN (record->>'{key}') NOT IN {BLANK_MARKERS_SQL} THEN record->>'{key}' END AS {name}"
    for name, key in (
        ("rep_id", "flowUserId"),
        ("product", "productName"),
        ("stage", "saleProcessName"),
    )
)

OPPORTUNITY_POINTS_SQL = rf"""
WITH kept AS (
    SELECT record,
           try_cast(regexp_extract(record->>'preSaleAmount', '^\d{{1,12}}(\.\d\d?)?$') AS decimal(18,2)) AS amount
    FROM {api_records_sql("/opportunity/list")} WHERE (record->>'id') IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY record->>'id' ORDER BY load_id DESC, response_id DESC, record_pos DESC)
)
SELECT {_OPPORTUNITY_GROUPS}, count(*) AS opportunities, count(DISTINCT record->>'corpId') AS hospitals,
       count(amount) AS priced, coalesce(sum(amount), 0)::decimal(28,2) AS total_amount
FROM kept GROUP BY ALL
"""

REP_MONTHS_SQL = f"""
WITH kept AS (
    SELECT rep_id, external_user_id, template_name, strftime(create_time, '%Y%m')::int AS year_month,
           create_time = min(create_time) OVER (PARTITION BY rep_id, external_user_id) AS is_first,
           (SELECT major_follow_user FROM crm_contacts c
            WHERE c.external_user_id = t.external_user_id AND c.update_time <= t.create_time
            ORDER BY c.update_time DESC LIMIT 1) AS owner
    FROM {_TOUCHPOINTS} t WHERE rep_id IS NOT NULL AND create_time IS NOT NULL
)
SELECT rep_id, year_month, {_ACTIVITY_COUNTS}, count(DISTINCT external_user_id) AS contacts_reached,
       count(DISTINCT external_user_id) FILTER (is_first) AS new_contacts,
       count(*) FILTER (owner = rep_id) AS owned_activities
FROM kept GROUP BY ALL
"""

TEAMS_SQL = f"""
WITH RECURSIVE chains AS (
    SELECT manager_id, rep_id, [manager_id, rep_id] AS path FROM rep_roster WHERE manager_id <> rep_id
    UNION
    SELECT c.manager_id, r.rep_id, list_append(path, r.rep_id)
    FROM chains c JOIN rep_roster r ON r.manager_id = c.rep_id WHERE NOT list_contains(path, r.rep_id)
)
SELECT manager_id, rep_id, min(len(path) - 1)::int AS depth,
       (SELECT count(*) FROM {_CONTACTS} WHERE major_follow_user = rep_id) AS owned_contacts
FROM chains GROUP BY manager_id, rep_id
"""

EXACT_REACH_SQL = """
SELECT coalesce(template_name, 'all') AS channel, coalesce(month, 'all') AS period,
       count(DISTINCT external_user_id) AS contacts
FROM (SELECT *, strftime(create_time, '%Y-%m') AS month FROM biz_records)
WHERE template_name IN ('visit', 'call', 'meeting') AND external_user_id IS NOT NULL AND create_time IS NOT NULL
GROUP BY CUBE (template_name, month)
"""

CALL_DURATIONS_SQL = f"""
SELECT rep_id, list_sort(list(call_record.call_duration)) AS durations
FROM {_RECORDS} WHERE template_name = 'call' AND call_record.call_duration > 0 GROUP BY ALL
"""

MONTH_END_SNAPSHOTS_SQL = """
WITH days AS (SELECT last_day(make_date(2024, range, 1)) AS snapshot_date FROM range(1, 10)),
contacts AS (
    SELECT DISTINCT ON (snapshot_date, external_user_id)
           snapshot_date, external_user_id, major_follow_user AS rep_id, corp_id, lead_status
    FROM days JOIN crm_contacts ON update_time::date <= snapshot_date ORDER BY update_time DESC),
records AS (
    SELECT DISTINCT ON (snapshot_date, record_id) snapshot_date, external_user_id, template_name, create_time
    FROM days JOIN biz_records ON update_time::date <= snapshot_date ORDER BY update_time DESC),
activities AS (
    SELECT * FROM records WHERE template_name IN ('visit', 'call', 'meeting') AND create_time::date <= snapshot_date)
SELECT contacts.*,
       count(*) FILTER (create_time >= date_trunc('month', snapshot_date)) AS mtd_activities,
       count(*) FILTER (create_time >= date_trunc('quarter', snapshot_date)) AS qtd_activities
FROM contacts LEFT JOIN activities USING (snapshot_date, external_user_id) GROUP BY ALL
"""
