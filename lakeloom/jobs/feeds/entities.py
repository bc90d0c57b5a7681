"""Entity configurations for the API feeds. Values are read as strings, even when the API sends numbers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from lakeloom.settings import (
    ApiSource,
    CustomFieldArray,
    Entity,
    FlattenSpec,
    SortKey,
    RequestKeys,
    RequestStyle,
    RequestWindow,
    Rule,
    Target,
)

CALL_HISTORY_START = datetime(2022, 2, 23)
WINDOW_KEYS = ("startTime", "endTime")
REP_REQUEST_KEYS = RequestKeys("rep_roster", "rep_id", "repId")

OPPORTUNITY_FIELDS = CustomFieldArray("record.customField", code="fieldCode")

# Maps a substring of the request URL to the material's feed type. The "markting" misspelling comes from the API.
MATERIAL_FEED_TYPES = {"folder": "1", "markting": "2"}


def _string_fields_ddl(keys: str) -> str:
    return ", ".join(f"`{key}` string" for key in keys.split())


def lowercase_field_map(
    keys: str, parent: str = "record.", prefix: str = ""
) -> dict[str, str]:
    """Map column names to source field paths, naming each column after its lowercased key."""
    return {prefix + key.lower(): parent + key for key in keys.split()}


def _build_flat_spec(
    fields: Mapping[str, str], extra_columns: str, **constants: str
) -> FlattenSpec:
    return FlattenSpec(
        ("response_id", "record_pos", *fields, *extra_columns.split()),
        fields,
        constants=constants,
    )


_CALL_KEYS = (
    "id callId category customerNumber beginAt endAt agentName talkTime callResult"
)
_AGENT_KEYS = "id name employeeId number"
_PHONE_KEYS = "Number Province City Operator"

CALLS = Entity(
    "crm",
    "calls",
    "api",
    api=ApiSource(
        ("/call/search",),
        f"{_string_fields_ddl(_CALL_KEYS)}, talkRecord string, "
        f"agentInfo struct<{_string_fields_ddl(_AGENT_KEYS)}>, phoneInfo struct<{_string_fields_ddl(_PHONE_KEYS)}>",
    ),
    flat=_build_flat_spec(
        {
            **lowercase_field_map(_CALL_KEYS),
            **lowercase_field_map(_AGENT_KEYS, "record.agentInfo.", "agentinfo_"),
            **lowercase_field_map(_PHONE_KEYS, "record.phoneInfo.", "phoneinfo_"),
        },
        "rep_id recording feed_type",
        feed_type="3",
    ),
    rules=(
        Rule("id_present", "not_null", "id"),
        Rule("begin_time", "type", "beginat", data_type="timestamp"),
    ),
    primary_keys=("id",),
    merge_order=(SortKey("response_id"), SortKey("record_pos")),
    target=Target(
        "model",
        "calls",
        mode="upsert",
        keys=("call_id",),
        columns="""
            call_id bigint, begin_at timestamp_ntz, agent_name string, rep_id string, customer_number string,
            talk_seconds int, call_result string, province string, load_id string""",
        expressions={
            "call_id": "id",
            "begin_at": "beginat",
            "agent_name": "agentname",
            "rep_id": "IF(agentname IS NULL, NULL, rep_id)",
            "customer_number": "customernumber",
            "talk_seconds": "talktime",
            "call_result": "callresult",
            "province": "phoneinfo_province",
        },
    ),
    soft_fail=True,
)

_OPPORTUNITY_KEYS = """
    id name productName saleProcessName externalUserId corpId createTime flowUserId preSignDate preSaleAmount"""

# Keep custom fields as JSON strings because their content may be a number, a string or a list.
OPPORTUNITIES = Entity(
    "crm",
    "opportunities",
    "api",
    api=ApiSource(
        ("/opportunity/list",), _string_fields_ddl(f"{_OPPORTUNITY_KEYS} customField")
    ),
    flat=_build_flat_spec(
        lowercase_field_map(_OPPORTUNITY_KEYS),
        "form_sent need customfield feed_type feed",
        feed_type="2",
    ),
)

_MATERIAL_KEYS = "id groupId name title uri fileType size readCnt status"

MATERIALS = Entity(
    "crm",
    "materials",
    "api",
    api=ApiSource(("/material/*",), _string_fields_ddl(_MATERIAL_KEYS)),
    flat=_build_flat_spec(
        lowercase_field_map(_MATERIAL_KEYS), "feed feed_type loaded_at"
    ),
)

_NOTICE_KEYS = "id externalUserid newsType newsTime content"
READING_KEYS = (
    "customerName count materialTitle materialType duration bottomFlag submitFlag"
)

BROWSING = Entity(
    "crm",
    "browsing",
    "api",
    api=ApiSource(
        ("/browse/list",),
        f"{_string_fields_ddl(f'{_NOTICE_KEYS} desc')}, "
        f"dataRadarResponse struct<material4DataRadarResponseList array<struct<{_string_fields_ddl(READING_KEYS)}>>>",
    ),
    flat=_build_flat_spec(
        lowercase_field_map(_NOTICE_KEYS), f"description {READING_KEYS.lower()} feed"
    ),
)

FOLLOWER_FIELDS = {
    "rep_id": "extId",
    "user_name": "remark",
    "mobile": "remarkMobiles",
    "business_name": "remarkCorpName",
    "create_time": "createTime",
}

FOLLOWED_CUSTOMERS = Entity(
    "crm",
    "followed_customers",
    "api",
    api=ApiSource(
        ("/customer/list",),
        f"{_string_fields_ddl('externalUserId type')}, followUser array<struct<{_string_fields_ddl(' '.join(FOLLOWER_FIELDS.values()))}>>",
        records_key="records",
        total_path="total",
    ),
    flat=_build_flat_spec(
        {"user_id": "record.externalUserId", "type_num": "record.type"},
        f"{' '.join(FOLLOWER_FIELDS)} stated_total feed",
    ),
)


def _build_simple_feed(
    name: str, endpoint: str, field_map: Mapping[str, str], **constants: str
) -> Entity:
    field_map = {"external_user_id": "externalUserId", **field_map}
    field_paths = {column: f"record.{key}" for column, key in field_map.items()}
    spec = _build_flat_spec(
        field_paths, f"entity feed {' '.join(constants)}", entity=name, **constants
    )
    return Entity(
        "crm",
        name,
        "api",
        api=ApiSource((endpoint,), _string_fields_ddl(" ".join(field_map.values()))),
        flat=spec,
    )


MESSAGES = _build_simple_feed(
    "sms",
    "/sms/list",
    {
        "source_id": "id",
        "event_time": "createTime",
        "title": "textContent",
        "rep_id": "repId",
        "rep_name": "creator",
    },
    feed_type="2",
)
COURSES = _build_simple_feed(
    "course",
    "/course/list",
    {
        "source_id": "submitId",
        "event_time": "createdAt",
        "title": "courseTitle",
        "score": "answerScore",
    },
)
ASSIGNMENTS = _build_simple_feed(
    "assignment",
    "/assignment/list",
    {"event_time": "beginTime", "rep_id": "repId", "rep_name": "repName"},
)

ALL_FEEDS = (
    CALLS,
    OPPORTUNITIES,
    MATERIALS,
    BROWSING,
    FOLLOWED_CUSTOMERS,
    MESSAGES,
    COURSES,
    ASSIGNMENTS,
)


def build_api_feeds(url: str) -> list[Entity]:
    """Configure all feeds for ``url``. Call history is requested in time slices, opportunities around the run date."""
    history_window = RequestWindow(
        *WINDOW_KEYS, history_start=CALL_HISTORY_START.isoformat(), step_days=6
    )
    overrides = {
        CALLS.name: {"page_size": 200, "window": history_window},
        OPPORTUNITIES.name: {"window": RequestWindow(*WINDOW_KEYS)},
        MATERIALS.name: {
            "endpoints": ("/material/folder", "/material/markting", "/material/shared")
        },
    }
    return [
        replace(feed, api=replace(feed.api, url=url, **overrides.get(feed.name, {})))
        for feed in ALL_FEEDS
    ]


def build_rep_feeds(url: str) -> list[Entity]:
    """Configure the feeds that are requested per rep. Page size is fixed and the request style varies by feed."""

    def build_rep_feed(
        name: str, feed: Entity, style: RequestStyle, **parameters: str
    ) -> Entity:
        overrides = {
            "request": replace(style, headers={"X-Feed": name}),
            "parameters": parameters,
            "per_key": REP_REQUEST_KEYS,
        }
        api = replace(feed.api, url=url, page_size_key=None, **overrides)
        return Entity("crm", name, "api", api=api, soft_fail=True)

    text_style = RequestStyle("text", body_prefix="data=")
    return [
        build_rep_feed(
            "customers", FOLLOWED_CUSTOMERS, RequestStyle("query", page_key="current")
        ),
        build_rep_feed("messages", MESSAGES, RequestStyle("json", first_page=0)),
        *(
            build_rep_feed(stage, OPPORTUNITIES, text_style, saleProcessName=stage)
            for stage in ("signed", "lost")
        ),
    ]
