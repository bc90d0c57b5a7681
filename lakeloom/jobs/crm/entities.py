"""Entity configuration for the CRM record types."""

from __future__ import annotations

import re
from collections.abc import Collection

from lakeloom.settings import CustomField, CustomFieldArray, Entity, FlattenSpec

ACTIVITY_FIELDS = CustomFieldArray("biz_field")
HOSPITAL_FIELDS = CustomFieldArray("custom_field")
CONTACT_FIELDS = CustomFieldArray("custom_fields")

# Code lookups defined by the CRM: staff size bands, industries, genders and province-level municipalities.
SIZE_BANDS = (
    (1, 4, "1"),
    (5, 9, "2"),
    (10, 19, "3"),
    (20, 99, "4"),
    (100, 499, "5"),
    (500, 999, "6"),
    (1000, 4999, "7"),
    (5000, 9999, "8"),
    (10000, 10000, "9"),
)
INDUSTRIES = {
    2: "金融",
    3: "医疗",
    4: "教育",
    5: "交通运输",
    6: "企业服务",
    7: "软件工具",
    8: "智能硬件",
    9: "消费零售",
    10: "体育",
    11: "旅游",
    12: "社交",
    13: "农业",
    14: "电子商务",
    15: "生活服务",
    16: "物流仓储",
    17: "房地产",
    18: "文娱传媒",
}
GENDERS = {0: "未知", 1: "男性", 2: "女性"}
MUNICIPALITIES = ("11", "12", "31", "50")


def field_code(field_number: int | str) -> str:
    return f"CustomField_{field_number}"


STAGE = field_code(495)
STAGE_DETAILS = {
    "1": field_code(496),
    "2": field_code(497),
    "3": field_code(531),
    "4": field_code(533),
}
STANDING = field_code(27331)
STANDING_FLAGS = {"is_potential": "1", "is_important": "2"}


def _build_entity(
    name: str,
    field_array: CustomFieldArray,
    columns: str,
    as_json: Collection[str] = (),
    **spec_kwargs: dict,
) -> Entity:
    """Build a CRM entity whose ``<name>_N`` columns hold custom field N's content and ``<name>_N_label`` its label."""
    column_names = tuple(columns.split())
    custom_fields = tuple(
        CustomField(
            column,
            field_code(match[1]),
            "label" if match[2] else "json" if column in as_json else "text",
        )
        for column in column_names
        if (match := re.search(r"_([0-9]+)(_label)?$", column))
    )
    flatten_spec = FlattenSpec(
        column_names,
        custom_list=field_array,
        custom_fields=custom_fields,
        **spec_kwargs,
    )
    return Entity("crm", name, "api", flat=flatten_spec)


HOSPITALS = _build_entity(
    "hospitals",
    HOSPITAL_FIELDS,
    """
    corp_id update_time corp_name corp_nickname corp_tel corp_address corp_website corp_level
    corp_size size_label industry_type_id industry_label province city
    ct_exams_25058 ct_rate_25059 mr_exams_25060 mr_rate_25061
    rank_24950 rank_24950_label certification_24951 certification_24951_label
    body_parts_24961 body_parts_24961_label direction_24958 direction_24958_label
    association_24952 business_code_24949 decile_24953 panel_24957 region_24954 manager_24955 rep_24956
    volume_a_27023 volume_b_27024 volume_c_27025 volume_d_27026
    """,
)

CONTACTS = _build_entity(
    "contacts",
    CONTACT_FIELDS,
    """
    external_user_id update_time real_name mobile email corp_id major_follow_user gender gender_label
    topics_24943 topics_24943_label sign_24962 sign_24962_label post_24939 post_24939_label
    care_type_24941 care_type_24941_label department_24940 department_24940_label doctor_code_24942
    systems_24944_label products_24945_label needs_24946_label
    is_potential is_important tags latest_followers
    """,
    as_json=["topics_24943"],
)

VISITS = _build_entity(
    "visits",
    ACTIVITY_FIELDS,
    """
    record_id update_time create_time rep_id external_user_id rep_code rep_name corp_id
    remarks_465 visit_type_466 visit_type_466_label manner_469 manner_469_label product_470 product_470_label
    stage_495 stage_495_label stage_detail stage_detail_label loaded_at
    """,
    fields={"rep_code": "rep_id"},
)

PHONE_CALLS = _build_entity(
    "phone_calls",
    ACTIVITY_FIELDS,
    """
    record_id update_time create_time rep_id external_user_id stage product manner stage_detail remarks
    called_number call_result start_time answered_time hangup_time duration_seconds recording
    """,
    fields={
        name: f"call_record.{name}"
        for name in (
            "called_number",
            "call_result",
            "start_time",
            "answered_time",
            "hangup_time",
        )
    },
)

MEETINGS = _build_entity(
    "meetings",
    ACTIVITY_FIELDS,
    """
    record_id update_time create_time rep_id external_user_id
    remarks_475 completed_471 meeting_code_472 title_473 participate_time duration_minutes feed_type
    """,
    constants={"feed_type": "2"},
)

EQUIPMENT = _build_entity(
    "hospital_equipment",
    ACTIVITY_FIELDS,
    """
    record_id update_time create_time rep_id external_user_id corp_id devices_894 other_brand_678
    scanner_brand_746 scanner_brand_746_label injector_brand_679 injector_brand_679_label
    injector_model_680 injector_model_680_label scanner_model_677 scanner_model_677_label feed_type
    """,
    constants={"feed_type": "2"},
)
