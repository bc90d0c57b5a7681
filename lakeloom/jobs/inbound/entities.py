"""Entity configurations for file sources. All allow soft failure because days without a delivery are normal."""

from __future__ import annotations

from functools import partial

from lakeloom.settings import (
    Entity,
    FileFormat,
    FileSource,
    CrmObjectSource,
    Rule,
    Target,
)

_sftp_entity = partial(Entity, "crm", source_system="sftp", soft_fail=True)

FLOW = _sftp_entity(
    "flow",
    files=FileSource("csv", markers="own"),
    source_columns=(
        "Doc No",
        "Sale Date",
        "Client Code",
        "Product Code",
        "Qty",
        "Note",
    ),
    standard_columns=(
        "doc_no",
        "sale_date",
        "client_code",
        "product_code",
        "qty",
        "note",
    ),
    rules=(
        Rule("doc_present", "not_null", "doc_no"),
        Rule("real_date", "type", "sale_date", data_type="date"),
        Rule("plain_qty", "pattern", "qty", pattern=r"-?[0-9]{1,14}(\.[0-9]{1,4})?"),
    ),
    primary_keys=("doc_no",),
    target=Target(
        "model",
        "flows",
        mode="upsert",
        keys=("doc_no",),
        columns="""
            doc_no string, sale_date date, client_code bigint, product_code bigint, qty decimal(18,4), note string,
            sys_primary_key string, input_file_name string, load_id string""",
        expressions={
            code: rf"IF({code} RLIKE r'\A[0-9]{{1,18}}\z', {code}, NULL)"
            for code in ("client_code", "product_code")
        },
    ),
)

STOCK = _sftp_entity(
    "stock",
    files=FileSource(
        "txt",
        FileFormat(delimiter="|", escape="\\", encoding="gbk", skip_rows=2),
        markers="own",
    ),
    standard_columns=("warehouse", "product_code", "qty", "remark"),
)

EQUIPMENT = _sftp_entity(
    "equipment",
    files=FileSource("json", FileFormat("json", skip_damaged=True)),
    source_columns=("id", "corpId", "corpName", "createTime", "bizField"),
    standard_columns=("id", "corp_id", "corp_name", "create_time", "biz_field"),
)

MEMBER = _sftp_entity(
    "member",
    files=FileSource("xml", FileFormat("xml", row_tag="member", skip_damaged=True)),
    source_columns=("@id", "name", "unionid", "score", "bio"),
    standard_columns=("member_id", "member_name", "union_id", "score", "bio"),
)

HOSPITAL = _sftp_entity(
    "hospital",
    files=FileSource(
        "xlsx",
        FileFormat(
            "xlsx",
            sheet="list",
            skip_rows=1,
            cell_types={"E": "number"},
            skip_damaged=True,
        ),
    ),
    source_columns=("A", "B", "D", "E"),
    standard_columns=("hospital", "hospital_code", "hospital_label", "beds"),
)

ACADEMY = _sftp_entity(
    "academy",
    files=FileSource(
        "zip",
        FileFormat(
            member_pattern=r"log_[0-9]+\.csv", check_header=False, skip_damaged=True
        ),
    ),
    standard_columns=("union_id", "title", "read_at", "read_seconds"),
)

ACCOUNT = _sftp_entity(
    "account",
    source_system="crm",
    files=FileSource("csv", FileFormat(check_header=False)),
    crm_object=CrmObjectSource(("Id", "Name", "Phone", "OwnerId", "IsDeleted")),
)

_CRM_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
)

# Reads the same extracts as ACCOUNT but keeps all fields. Timestamp strings in this format sort chronologically.
ACCOUNT_REPLICA = Entity(
    "crm_replica",
    "account",
    "crm",
    files=FileSource("csv", FileFormat(numbered=True)),
    crm_object=CrmObjectSource(
        stamp_field="SystemModstamp", deletion_field="IsDeleted"
    ),
    rules=(
        Rule("id_present", "not_null", "id"),
        Rule("stamp_form", "pattern", "systemmodstamp", pattern=_CRM_TIMESTAMP_PATTERN),
        Rule(
            "real_stamp",
            "sql",
            condition="try_cast(left(systemmodstamp, 23) AS timestamp_ntz) IS NOT NULL",
        ),
    ),
    primary_keys=("id",),
    target=Target(
        "model",
        "accounts",
        mode="replicate",
        keys=("id",),
        version=("systemmodstamp", "input_file_name", "record_no"),
        deleted="isdeleted = 'true'",
    ),
    soft_fail=True,
)

OPPORTUNITY = _sftp_entity(
    "opportunity",
    files=FileSource("csv", FileFormat(delimiter="|")),
    source_columns=(
        "id",
        "name",
        "productname",
        "presaleamount",
        "presigndate",
        "customfield",
    ),
)

ALL_FILE_ENTITIES = (
    FLOW,
    STOCK,
    EQUIPMENT,
    MEMBER,
    HOSPITAL,
    ACADEMY,
    ACCOUNT,
    OPPORTUNITY,
)
