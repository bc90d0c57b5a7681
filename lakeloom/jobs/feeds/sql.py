"""DuckDB reference queries used by tests to verify the feed jobs."""

from __future__ import annotations

from lakeloom.jobs.crm.sql import recording_name_sql
from lakeloom.jobs.sql_parts import (
    api_records_sql,
    passthrough_columns_sql,
    text_columns_sql,
    join_items_sql,
    page_array_sql,
    parse_time_sql,
)


def _json_columns_sql(keys: str, parent: str = "record", prefix: str = "") -> str:
    return text_columns_sql(
        **{prefix + key.lower(): f"{parent}->>'{key}'" for key in keys.split()}
    )


def _first_content_sql(field_number: int) -> str:
    fields = "json_extract(record, '$.customField[*]')"
    content = f"json_extract(list_filter({fields}, lambda f: (f->>'fieldCode') = 'CustomField_{field_number}')[1], 'content')"
    joined_items = join_items_sql(f"json_extract_string({content}, '$[*]')")
    return f"if(json_type({content}) = 'ARRAY', coalesce({joined_items}, ''), json_extract_string({content}, '$'))"


_CALLS = api_records_sql("/call/search")
_RECORDING = recording_name_sql(
    "nullif(record->>'beginAt', '')",
    "record->>'agentName'",
    "record->>'customerNumber'",
    "record->>'talkRecord'",
)

FLAT_CALL_CENTER_SQL = f"""
SELECT response_id, record_pos,
       {_json_columns_sql("id callId category customerNumber beginAt endAt agentName talkTime callResult")},
       {_json_columns_sql("id name employeeId number", "record->'agentInfo'", "agentinfo_")},
       {_json_columns_sql("Number Province City Operator", "record->'phoneInfo'", "phoneinfo_")},
       {text_columns_sql(rep_id="rep_id", recording="'recording/' || " + _RECORDING)}, '3' AS feed_type
FROM {_CALLS}
LEFT JOIN (SELECT rep_name, arg_min(rep_id, list_position) AS rep_id FROM rep_roster GROUP BY ALL)
       ON rep_name = (record->>'agentName')
"""

FLAT_OPPORTUNITIES_SQL = f"""
SELECT response_id, record_pos,
       {_json_columns_sql("id name productName saleProcessName externalUserId corpId createTime flowUserId")},
       {_json_columns_sql("preSignDate preSaleAmount")}, {text_columns_sql(form_sent=_first_content_sql(26948), need=_first_content_sql(26914))},
       {_json_columns_sql("customField")}, '2' AS feed_type, {passthrough_columns_sql("feed")}
FROM {api_records_sql("/opportunity/list")}
"""

FLAT_MATERIALS_SQL = f"""
SELECT response_id, record_pos, {_json_columns_sql("id groupId name title uri fileType size readCnt status")}, {passthrough_columns_sql("feed")},
       CASE WHEN url LIKE '%folder%' THEN '1' WHEN url LIKE '%markting%' THEN '2' END AS feed_type,
       '2024-10-01 08:00:00' AS loaded_at
FROM {api_records_sql("/material/%")}
"""

FLAT_BROWSING_SQL = f"""
SELECT response_id, record_pos, {_json_columns_sql("id externalUserid newsType newsTime content")},
       {text_columns_sql(description="CASE WHEN json_type(details) = 'ARRAY' THEN record->>'desc' END")},
       {_json_columns_sql("customerName count materialTitle materialType duration bottomFlag submitFlag", "details->'$[#-1]'")},
       {passthrough_columns_sql("feed")}
FROM (SELECT *, record->'dataRadarResponse'->'material4DataRadarResponseList' AS details
      FROM {api_records_sql("/browse/list")})
"""

_CUSTOMER_TEXT_COLUMNS = text_columns_sql(
    user_id="record->>'externalUserId'",
    type_num="record->>'type'",
    rep_id="follower->>'extId'",
    user_name="follower->>'remark'",
    mobile="follower->>'remarkMobiles'",
    business_name="follower->>'remarkCorpName'",
    create_time="follower->>'createTime'",
    stated_total="body->>'total'",
    feed="feed",
)

FLAT_FOLLOWED_CUSTOMERS_SQL = f"""
SELECT response_id, record_pos, {_CUSTOMER_TEXT_COLUMNS}
FROM (SELECT *, record->'$.followUser[#-1]' AS follower FROM {api_records_sql("/customer/list", "records")})
"""


def _simple_feed_sql(entity: str, feed_type: str, **field_map: str) -> str:
    field_map["external_user_id"] = "externalUserId"
    columns = (
        "source_id external_user_id event_time title rep_id rep_name score".split()
    )
    exprs = {
        column: (
            f"record->>'{field_map[column]}'"
            if column in field_map
            else "NULL::varchar"
        )
        for column in columns
    }
    return f"""
        SELECT response_id, record_pos, '{entity}' AS entity, {text_columns_sql(**exprs)}, {feed_type} AS feed_type,
               {passthrough_columns_sql("feed")}
        FROM {api_records_sql(f"/{entity}/list")}"""


FLAT_PLAIN_FEEDS_SQL = " UNION ALL ".join(
    [
        _simple_feed_sql(
            "sms",
            "'2'",
            source_id="id",
            event_time="createTime",
            title="textContent",
            rep_id="repId",
            rep_name="creator",
        ),
        _simple_feed_sql(
            "course",
            "NULL",
            source_id="submitId",
            event_time="createdAt",
            title="courseTitle",
            score="answerScore",
        ),
        _simple_feed_sql(
            "assignment",
            "NULL",
            event_time="beginTime",
            rep_id="repId",
            rep_name="repName",
        ),
    ]
)

LISTING_OUTCOMES_SQL = f"""
WITH RECURSIVE attempts AS (
    SELECT *, len({page_array_sql("if(endpoint = '/customer/list', 'records', 'data')")}) AS records
    FROM api_pages QUALIFY row_number() OVER (PARTITION BY listing_id, page_num ORDER BY response_id) <= 10
), good AS MATERIALIZED (
    SELECT DISTINCT ON (listing_id, page_num) listing_id, page_num, records,
           try_cast(body->>if(endpoint = '/customer/list', '$.total', '$.paging.total') AS bigint) AS total
    FROM attempts WHERE records IS NOT NULL ORDER BY response_id
), walk AS (
    SELECT DISTINCT listing_id, 0::bigint AS pages, 0::bigint AS taken, false AS done FROM api_pages
    UNION ALL
    SELECT listing_id, pages + 1, taken + records, records = 0 OR coalesce(taken + records >= total, false)
    FROM walk JOIN good USING (listing_id) WHERE page_num = pages + 1 AND NOT done
)
SELECT listing_id, if(bool_or(done), 'complete', 'failed') AS state, max(pages) AS pages_taken,
       max(taken) AS records_taken, if(bool_or(done), max(taken), 0) AS records_landed
FROM walk GROUP BY listing_id
"""

CALL_HISTORY_SLICES_SQL = f"""
WITH slices AS (
    SELECT slice_start, least(slice_start + INTERVAL 6 DAY, TIMESTAMP '2024-10-03') AS slice_end
    FROM range(TIMESTAMP '2022-02-23', TIMESTAMP '2024-10-03', INTERVAL 6 DAY) steps(slice_start)
), calls AS MATERIALIZED (
    SELECT record->>'id' AS id, {parse_time_sql("record->>'beginAt'")} AS begin_at FROM {_CALLS}
)
SELECT slice_start, slice_end, count(begin_at) AS record_count, count(DISTINCT id) AS call_count
FROM slices LEFT JOIN calls ON begin_at >= slice_start AND begin_at < slice_end GROUP BY ALL
"""

_MANIFEST_NAME = recording_name_sql(
    "started::varchar",
    "coalesce(nullif(record->>'agentName', ''), 'empty_agent_name')",
    "coalesce(record->>'customerNumber', 'null_customer_number')",
    "record->>'talkRecord'",
)

RECORDING_MANIFEST_SQL = f"""
SELECT response_id, record_pos, record->>'talkRecord' AS url,
       format('crm/calls/{{}}/{{}}/{{}}/', year(started), month(started), day(started))
           || {_MANIFEST_NAME} AS storage_key
FROM (SELECT *, coalesce({parse_time_sql("record->>'beginAt'")}, TIMESTAMP '1900-01-01') AS started FROM {_CALLS})
WHERE (record->>'talkRecord') <> ''
"""

KEY_DRIFT_SQL = f"""
WITH RECURSIVE records AS MATERIALIZED (
    SELECT endpoint, load_id, row_number() OVER () AS number, record
    FROM (SELECT *, unnest({page_array_sql("if(endpoint = '/customer/list', 'records', 'data')")}) AS record
          FROM api_pages)),
walk(endpoint, load_id, number, key_path, value) AS (
    SELECT endpoint, load_id, number, NULL::varchar, record FROM records
    UNION ALL
    SELECT endpoint, load_id, number,
           if(json_type(walk.value) = 'ARRAY', concat(key_path, '[]'), concat_ws('.', key_path, part.key)), part.value
    FROM walk, json_each(walk.value) AS part WHERE json_type(walk.value) IN ('ARRAY', 'OBJECT')),
typed AS (
    SELECT *, CASE coalesce(json_type(value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
              WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean'
              ELSE 'number' END AS kind
    FROM walk WHERE key_path IS NOT NULL),
paths AS MATERIALIZED (
    SELECT endpoint, load_id, key_path, count(DISTINCT number) AS holders,
           array_to_string(list_sort(list(DISTINCT kind)), ',') AS kinds
    FROM typed GROUP BY ALL),
loads AS (
    SELECT *, lead(load_id) OVER (PARTITION BY endpoint ORDER BY load_id) AS next_load
    FROM (SELECT DISTINCT endpoint, load_id FROM records)),
previous AS (
    SELECT endpoint, next_load AS load_id, key_path, kinds AS earlier
    FROM paths JOIN loads USING (endpoint, load_id) WHERE next_load IS NOT NULL)
SELECT endpoint, load_id, key_path, coalesce(holders, 0) AS record_count, coalesce(kinds, '') AS json_types,
       CASE WHEN earlier IS NULL THEN 'added' WHEN kinds IS NULL THEN 'removed'
            WHEN kinds <> earlier THEN 'retyped' ELSE 'same' END AS drift
FROM paths FULL JOIN previous USING (endpoint, load_id, key_path)
"""
