"""DuckDB reference queries that tests compare the CRM jobs against."""

from __future__ import annotations

import re

from lakeloom.jobs.crm.entities import INDUSTRIES
from lakeloom.jobs.sql_parts import (
    normalize_key_sql,
    passthrough_columns_sql,
    text_columns_sql,
    array_items_sql,
    join_items_sql,
    selected_keys_sql,
    last_field_sql,
    latest_records_sql,
    selected_values_sql,
)


def _with_custom_fields_sql(table: str, array_column: str, field_numbers: str) -> str:
    """Build a subquery that adds a column fN to the table for each custom field N in ``field_numbers``."""
    select_list = ", ".join(
        f"{last_field_sql(array_column, n)} AS f{n}"
        for n in dict.fromkeys(re.findall("[0-9]{3,}", field_numbers))
    )
    return f"(SELECT *, {select_list} FROM {table})"


def _text(field: str) -> str:
    items = array_items_sql(f"{field}.content")
    return f"CASE WHEN {items} IS NULL THEN {field}.content ELSE coalesce({join_items_sql(items)}, '') END"


def _custom_columns_sql(columns: str) -> str:
    """Build a select list for custom field columns named ``<name>_N`` and ``<name>_N_label``."""

    def build_column_sql(column: str) -> str:
        field = "f" + re.search("[0-9]{3,}", column)[0]
        if not column.endswith("_label"):
            return f"coalesce({_text(field)}, '')"
        cleaned_labels = rf"list_transform({selected_values_sql(field)}, lambda v: regexp_replace(v, '[\s\v\x{{85}}\p{{Z}}]', '', 'g'))"
        return join_items_sql(
            f"CASE WHEN {array_items_sql(f'{field}.content')} IS NULL THEN {selected_values_sql(field)} ELSE {cleaned_labels} END"
        )

    return text_columns_sql(
        **{column: build_column_sql(column) for column in columns.split()}
    )


_HOSPITAL_FIELDS = """
    ct_exams_25058 ct_rate_25059 mr_exams_25060 mr_rate_25061 rank_24950 rank_24950_label certification_24951
    certification_24951_label body_parts_24961 body_parts_24961_label direction_24958 direction_24958_label
    association_24952 business_code_24949 decile_24953 panel_24957 region_24954 manager_24955 rep_24956
    volume_a_27023 volume_b_27024 volume_c_27025 volume_d_27026"""
_CITY = """coalesce(
    CASE WHEN area_code NOT IN ('11', '12', '31', '50')
         THEN list_filter(children, lambda c: c.area_code = corp_city[2])[1].area_label END,
    area_label)"""

FLAT_HOSPITALS_SQL = f"""
SELECT corp_id, update_time, {passthrough_columns_sql("corp_name corp_nickname corp_tel corp_address corp_website corp_level")},
       coalesce(corp_size, 0) AS corp_size,
       CASE WHEN corp_size BETWEEN 1 AND 10000 THEN
           len(list_filter([1, 5, 10, 20, 100, 500, 1000, 5000, 10000], lambda low: low <= corp_size))::varchar
       END AS size_label,
       industry_type_id,
       CASE WHEN industry_type_id BETWEEN 2 AND 18 THEN {list(INDUSTRIES.values())}[industry_type_id - 1]
       END AS industry_label,
       {text_columns_sql(province="area_label", city=_CITY)}, {_custom_columns_sql(_HOSPITAL_FIELDS)}
FROM {_with_custom_fields_sql("crm_corps", "custom_field", _HOSPITAL_FIELDS)} LEFT JOIN area_tree ON area_code = corp_city[1]
"""

_CONTACT_FIELDS = """
    topics_24943_label sign_24962 sign_24962_label post_24939 post_24939_label care_type_24941 care_type_24941_label
    department_24940 department_24940_label doctor_code_24942 systems_24944_label products_24945_label
    needs_24946_label"""
_TOPIC_ITEMS = array_items_sql("f24943.content")
_TOPICS = f"""
    CASE WHEN {_TOPIC_ITEMS} IS NULL THEN coalesce(f24943.content, '')
         ELSE concat('[', {join_items_sql(f"list_transform({_TOPIC_ITEMS}, lambda i: to_json(i)::varchar)")}, ']') END"""
_LATEST_ADD_TIME = (
    "list_max(list_transform(flow_users, lambda a: coalesce(a.add_time, '')))"
)
_FOLLOWERS = (
    f"[u.user_id FOR u IN flow_users IF coalesce(u.add_time, '') = {_LATEST_ADD_TIME}]"
)
_TAGS = "[coalesce(t.tag_name, '') FOR t IN external_tags]"

FLAT_CONTACTS_SQL = f"""
SELECT {passthrough_columns_sql("external_user_id")}, update_time, {passthrough_columns_sql("real_name mobile email")}, coalesce(corp_id, 0) AS corp_id,
       {passthrough_columns_sql("major_follow_user")}, gender,
       CASE gender WHEN 0 THEN '未知' WHEN 1 THEN '男性' WHEN 2 THEN '女性' END AS gender_label,
       {text_columns_sql(topics_24943=_TOPICS)}, {_custom_columns_sql(_CONTACT_FIELDS)},
       if(list_contains({selected_keys_sql("f27331.content")}, '1'), 'Y', 'N') AS is_potential,
       if(list_contains({selected_keys_sql("f27331.content")}, '2'), 'Y', 'N') AS is_important,
       {text_columns_sql(tags=join_items_sql(_TAGS), latest_followers=join_items_sql(_FOLLOWERS))}
FROM {_with_custom_fields_sql("crm_contacts", "custom_fields", _CONTACT_FIELDS + " 27331")}
"""

_ACTIVITY_COLUMNS = f"record_id, update_time, create_time, {passthrough_columns_sql('rep_id external_user_id')}"
_VISIT_FIELDS = """
    remarks_465 visit_type_466 visit_type_466_label manner_469 manner_469_label product_470 product_470_label
    stage_495 stage_495_label"""
_DETAIL_FIELD_NUMBER = f"CASE {normalize_key_sql('f495.content')} WHEN '1' THEN 496 WHEN '2' THEN 497 WHEN '3' THEN 531 WHEN '4' THEN 533 END"

FLAT_VISITS_SQL = f"""
SELECT {_ACTIVITY_COLUMNS}, {text_columns_sql(rep_code="rep_id", rep_name="rep_name")}, corp_id, {_custom_columns_sql(_VISIT_FIELDS)},
       {text_columns_sql(stage_detail=_text("detail"), stage_detail_label=join_items_sql(selected_values_sql("detail")))},
       '2024-10-01 08:00:00' AS loaded_at
FROM (SELECT *, {last_field_sql("biz_field", _DETAIL_FIELD_NUMBER)} AS detail
      FROM {_with_custom_fields_sql("biz_records", "biz_field", _VISIT_FIELDS)})
WHERE template_name = 'visit'
"""


def recording_name_sql(
    start_time: str, agent_id: str, phone_number: str, url: str
) -> str:
    timestamp = f"replace(regexp_replace({start_time}, '[-:]', '', 'g'), ' ', '-')"
    extension = f"string_split(string_split(nullif({url}, ''), '?')[1], '.')[-1]"
    return f"{timestamp} || '-' || ({agent_id}) || '-' || ({phone_number}) || '.' || {extension}"


_DETAIL_CODES = (
    "('CustomField_496', 'CustomField_497', 'CustomField_531', 'CustomField_533')"
)
_DETAIL_LABELS = f"[{join_items_sql(selected_values_sql('d'))} FOR d IN biz_field IF d.field_code IN {_DETAIL_CODES}]"
_CALL_TEXT_COLUMNS = text_columns_sql(
    stage=join_items_sql(selected_values_sql("f495")),
    product=join_items_sql(selected_values_sql("f470")),
    manner=join_items_sql(selected_values_sql("f469")),
    stage_detail=f"list_filter({_DETAIL_LABELS}, lambda l: l IS NOT NULL)[-1]",
    remarks="f465.content",
    **{
        key: f"call_record.{key}"
        for key in "called_number call_result start_time answered_time hangup_time".split()
    },
)
_CALL_RECORDING = recording_name_sql(
    "call_record.start_time",
    "rep_id",
    "call_record.called_number",
    "call_record.recfile",
)

FLAT_PHONE_CALLS_SQL = f"""
SELECT {_ACTIVITY_COLUMNS}, {_CALL_TEXT_COLUMNS}, nullif(call_record.call_duration, 0) // 1000 AS duration_seconds,
       {text_columns_sql(recording="'recording/' || " + _CALL_RECORDING)}
FROM {_with_custom_fields_sql("biz_records", "biz_field", "495 470 469 465")} WHERE template_name = 'call'
"""

_MEETING_FIELDS = "remarks_475 completed_471 meeting_code_472 title_473"
_ATTENDANCE_TIME = "nullif(trim(regexp_replace(replace(f474.content, '：', ':'), '[AaPp][Mm]', '', 'g'), ' '), '')"

FLAT_MEETINGS_SQL = rf"""
SELECT {_ACTIVITY_COLUMNS}, {_custom_columns_sql(_MEETING_FIELDS)}, {text_columns_sql(participate_time=_ATTENDANCE_TIME)},
       coalesce(try_cast(clock.h AS int), 0) * 60 + try_cast(clock.m AS int) + sign(try_cast(clock.s AS int))
           AS duration_minutes,
       '2' AS feed_type
FROM (SELECT *, regexp_extract(f474.content, '^ *(?:(\d{{1,6}}):)?(\d{{1,6}}):(\d{{1,6}}) *$', ['h', 'm', 's']) AS clock
      FROM {_with_custom_fields_sql("biz_records", "biz_field", _MEETING_FIELDS + " 474")})
WHERE template_name = 'meeting'
"""

_EQUIPMENT_FIELDS = """
    devices_894 other_brand_678 scanner_brand_746 scanner_brand_746_label injector_brand_679 injector_brand_679_label
    injector_model_680 injector_model_680_label scanner_model_677 scanner_model_677_label"""

FLAT_EQUIPMENT_SQL = f"""
SELECT {_ACTIVITY_COLUMNS}, corp_id, {_custom_columns_sql(_EQUIPMENT_FIELDS)}, '2' AS feed_type
FROM {_with_custom_fields_sql("biz_records", "biz_field", _EQUIPMENT_FIELDS)} WHERE template_name = 'equipment'
"""

RECENT_WINDOW_SQL = """
SELECT record_id, update_time, create_time, template_name, external_user_id,
       TIMESTAMP '2024-09-22' AS window_start, TIMESTAMP '2024-09-28' AS window_end
FROM biz_records WHERE create_time >= window_start AND create_time < window_end
"""

LATE_VERSIONS_SQL = """
WITH versions AS (
    SELECT DISTINCT record_id, update_time, template_name,
           greatest(update_time::date - create_time::date, 0)::int AS days_late
    FROM biz_records WHERE create_time IS NOT NULL
)
SELECT DISTINCT template_name, days_late, count(*) OVER (PARTITION BY template_name, days_late) AS versions,
       days_late <= 3 AS caught, cume_dist() OVER (PARTITION BY template_name ORDER BY days_late) AS covered_share
FROM versions
"""

DECODED_CHOICES_SQL = f"""
WITH fields AS (
    SELECT record_id, generate_subscripts(biz_field, 1)::int AS field_pos, unnest(biz_field) AS field
    FROM {latest_records_sql("biz_records")}
), chosen AS (
    SELECT *, {selected_keys_sql("field.content")} AS keys
    FROM fields WHERE field.content_type IN ('droplist', 'checkbox', 'chained_droplist')
), choices AS (
    SELECT *, generate_subscripts(keys, 1)::int AS choice_pos, unnest(keys) AS choice_key FROM chosen
), found AS (
    SELECT *, [o.option_value FOR o IN field.option_list IF {normalize_key_sql("o.option_key")} = choice_key] AS tops,
           [s.option_value FOR s IN flatten([o.sub_option_list FOR o IN field.option_list])
            IF {normalize_key_sql("s.option_key")} = choice_key] AS subs
    FROM choices
)
SELECT record_id, field_pos, choice_pos, field.field_code AS field_code, choice_key,
       if(len(tops) > 0, tops[1], subs[1]) AS choice_label,
       CASE WHEN len(tops) > 0 THEN 1 WHEN len(subs) > 0 THEN 2 END AS option_level
FROM found
"""

_EXPORTED_VALUES = " UNION ALL ".join(
    f"""SELECT external_user_id, '{field}' AS field_name, nullif({column}::varchar, '') AS bad_value,
               {required} AS required, {max_length} AS longest, '{pattern}' AS form FROM contacts"""
    for field, column, required, max_length, pattern in (
        ("LastName", "real_name", True, 80, "(?s).*"),
        ("Nickname__c", "nick_name", False, 40, "(?s).*"),
        ("MobilePhone", "mobile", True, 13, "[0-9]*"),
        ("Email", "email", False, 80, "[^@]+@[^@]+"),
        ("AccountCode__c", "corp_id", True, "NULL", "(?s).*"),
    )
)

FIELD_VIOLATIONS_SQL = f"""
WITH contacts AS {latest_records_sql("crm_contacts")}, cells AS ({_EXPORTED_VALUES})
SELECT external_user_id, field_name, 'required' AS rule, bad_value FROM cells WHERE required AND bad_value IS NULL
UNION ALL
SELECT external_user_id, field_name, 'type', bad_value FROM cells WHERE NOT regexp_full_match(bad_value, form)
UNION ALL
SELECT external_user_id, field_name, 'length', bad_value FROM cells WHERE length(bad_value) > longest
"""
