"""Tests comparing the inbound file jobs with pure-Python reference implementations."""

import hashlib
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from lakeloom.jobs.inbound import entities, layers, old_exports
from tests.plain_files import (
    EXTENSIONS,
    api_records,
    data_files,
    parse_strict_datetime,
    records,
)
from tests.support import row_multiset, table_rows

FLOW_KEYS = ("doc no", "sale date", "client code", "product code", "qty", "note")


@pytest.mark.parametrize(
    ("job", "entity", "keys"),
    [
        (layers.raw_from_csv, "flow", FLOW_KEYS),
        (layers.raw_from_encoded_text, "stock", None),
        (
            layers.raw_from_json,
            "equipment",
            ("id", "corpId", "corpName", "createTime", "bizField"),
        ),
        (layers.raw_from_xml, "member", None),
        (layers.raw_from_workbooks, "hospital", None),
        (layers.raw_from_archives, "academy", None),
    ],
)
def test_raw_layer_contains_every_record_and_logs_every_load(
    spark, data_dir, lake, job, entity, keys
):
    expected = [
        (*map(record.get, keys or record), file.path, file.load_id)
        for file, record in records(data_dir, entity)
    ]
    assert expected and row_multiset(job(spark, data_dir, lake)) == row_multiset(
        expected
    )

    files = list(data_files(data_dir, entity))
    row_counts = {
        file.load_id: sum(row[-1] == file.load_id for row in expected) for file in files
    }
    assert row_multiset(
        lake.ledger("runs").read().select("load_id", "row_count", "run_status")
    ) == row_multiset(
        (load_id, count, "succeeded" if count else "soft_failed")
        for load_id, count in row_counts.items()
    )
    skipped_df = lake.ledger("skipped_files").read().select("file_path")
    assert row_multiset(skipped_df) == row_multiset(
        (file.path,) for file in files if file.records is None
    )


def test_reports_corrupt_files(spark, data_dir):
    expected = [
        (file.entity, file.load_id, file.path)
        for file in data_files(data_dir, *EXTENSIONS)
        if file.records is None
    ]
    assert row_multiset(
        layers.damaged_inbound_files(spark, data_dir).drop("problem")
    ) == row_multiset(expected)


def test_reports_files_skipped_by_landing(spark, data_dir):
    files = {file.path: file for file in data_files(data_dir, *EXTENSIONS)}
    stems = {path.rpartition(".")[0] for path in files}

    def get_skip_reason(path):
        if path in files:
            return None if files[path].ready else "unreleased"
        if re.fullmatch(r"inbound/(flow|stock)/\1_(\d+_)?\d{8}\.ok", path):
            return None if path.removesuffix(".ok") in stems else "orphaned_marker"
        return "stray_name"

    paths = [row["file_path"] for row in table_rows(data_dir, "inbound_files")]
    result_df = layers.stranded_inbound_files(spark, data_dir).select(
        "file_path", "cause"
    )
    assert row_multiset(result_df) == row_multiset(
        (path, get_skip_reason(path)) for path in paths if get_skip_reason(path)
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            layers.land_object_extract,
            ("id", "name", "phone", "ownerid", "isdeleted", "systemmodstamp"),
        ),
        (layers.read_drifted_loads, layers.ACCOUNT_COLUMNS),
    ],
)
def test_account_columns_are_matched_by_name(spark, data_dir, job, columns):
    result_df = job(spark, data_dir)
    assert result_df.columns == [*columns, "load_id"]
    assert row_multiset(result_df) == row_multiset(
        (*map(record.get, columns), file.load_id)
        for file, record in records(data_dir, "account")
    )


def test_stage_is_rebuilt_on_schema_drift(spark, data_dir):
    columns_by_load = defaultdict(set)
    row_counts = defaultdict(int)
    for file in data_files(data_dir, "account"):
        if file.content:
            columns_by_load[file.load_id] |= set(
                re.findall(r"\w+", file.content.decode().splitlines()[0].lower())
            )
            row_counts[file.load_id] += len(file.records)
    expected, previous_columns = [], None
    for load_id, columns in sorted(columns_by_load.items()):
        action = (
            "create"
            if previous_columns is None
            else "reuse" if previous_columns == columns else "rebuild"
        )
        expected.append(
            (load_id, action, ",".join(sorted(columns)), row_counts[load_id])
        )
        previous_columns = columns
    assert row_multiset(layers.rebuild_stage_on_drift(spark, data_dir)) == row_multiset(
        expected
    )


def test_load_summaries(spark, data_dir):
    files_by_load = defaultdict(list)
    for file in data_files(data_dir, "flow", "account", "opportunity"):
        files_by_load[file.entity, file.load_id].append(file)

    def summarize_load(files):
        row_count = sum(len(file.records) for file in files)
        total_bytes = sum(len(file.content) for file in files)
        empty_count = sum(not file.records for file in files)
        return (
            len(files),
            total_bytes,
            row_count,
            empty_count,
            ",".join(file.path for file in files),
            "succeeded" if row_count else "soft_failed",
        )

    assert row_multiset(layers.summarize_csv_loads(spark, data_dir)) == row_multiset(
        (*key, *summarize_load(files)) for key, files in files_by_load.items()
    )


def latest_valid_load_rows(data_dir, excluded_paths=()):
    def parse_code(text):
        return int(text) if re.fullmatch(r"[0-9]{1,18}", text or "") else None

    loads_by_document = defaultdict(lambda: defaultdict(list))
    for file, record in records(data_dir, "flow"):
        document, sale_date, client, product, quantity, note = map(
            record.get, FLOW_KEYS
        )
        sale_date = parse_strict_datetime(sale_date, "%Y-%m-%d")
        ready = file.ready and file.path not in excluded_paths
        if (
            ready
            and document
            and sale_date
            and re.fullmatch(r"-?[0-9]{1,14}(\.[0-9]{1,4})?", quantity or "")
        ):
            hash_key = hashlib.sha256(document.encode()).hexdigest()
            row = (
                document,
                sale_date.date(),
                parse_code(client),
                parse_code(product),
                Decimal(quantity),
                note,
                hash_key,
                file.path,
                file.load_id,
            )
            loads_by_document[document][file.load_id].append(row)
    return [row for loads in loads_by_document.values() for row in loads[max(loads)]]


def test_flow_table_keeps_latest_valid_load_per_document(spark, data_dir):
    assert row_multiset(layers.files_to_model(spark, data_dir)) == row_multiset(
        latest_valid_load_rows(data_dir)
    )


def test_late_arriving_files_produce_same_result_as_on_time_files(spark, sample_dir):
    arrival_dates = {
        row["file_path"]: f"{row['modified_at']:%Y%m%d}"
        for row in table_rows(sample_dir, "inbound_files")
    }
    late_paths = {
        file.path
        for file in data_files(sample_dir, "flow")
        if arrival_dates[file.path] > file.load_id[:8]
    }
    previous_load_ids = {
        row[0]: row[-1] for row in latest_valid_load_rows(sample_dir, late_paths)
    }
    expected = [
        (*row[:6], *row[7:], previous_load_ids.get(row[0]))
        for row in latest_valid_load_rows(sample_dir)
    ]
    assert late_paths and row_multiset(
        layers.late_file_reload(spark, sample_dir)
    ) == row_multiset(expected)


def split_at_labels(text, *labels):
    values = []
    for label in labels:
        value, _, text = text.partition(f", {label}: ")
        values.append(value)
    return [*values, text]


def extract_top_level_entries(text):
    """Yield the text inside each top-level pair of braces, skipping unclosed entries."""
    depth = 0
    for index, character in enumerate(text or ""):
        if character == "{" and not depth:
            start = index + 1
        depth += (character == "{") - (character == "}")
        if character == "}" and not depth:
            yield text[start:index]


def is_well_formed(text):
    return ", ".join(f"{{{entry}}}" for entry in extract_top_level_entries(text)) == (
        text or ""
    )


def test_parses_loose_fields_and_quarantines_malformed_text(spark, data_dir, lake):
    expected = []
    for file, record in records(data_dir, "opportunity"):
        for position, entry in enumerate(
            extract_top_level_entries(record["customfield"]), 1
        ):
            *metadata, content, code = split_at_labels(
                entry.removeprefix("id: "),
                "fieldName",
                "contentType",
                "content",
                "fieldCode",
            )
            expected.append(
                (
                    file.path,
                    record["id"],
                    position,
                    *metadata,
                    None if content == "None" else content,
                    code,
                )
            )
    assert row_multiset(
        old_exports.parse_loose_fields(spark, data_dir, lake)
    ) == row_multiset(expected)

    texts = [record["customfield"] for _, record in records(data_dir, "opportunity")]
    quarantined_df = spark.read.schema("customfield string").parquet(
        lake.quarantine(entities.OPPORTUNITY)
    )
    assert row_multiset(quarantined_df.select("customfield")) == row_multiset(
        (text,) for text in texts if not is_well_formed(text)
    )


def test_decodes_loose_equipment_and_quarantines_malformed_text(spark, data_dir, lake):
    def decode(content, options):
        if content in ("", "None"):
            return None
        if options == "None":
            return content
        labels = dict(
            split_at_labels(option, "value", "subOptionList")[:2]
            for option in reversed(options.split("{key: ")[1:])
        )
        return (
            ", ".join(labels[key] for key in content.split(", ") if key in labels)
            or None
        )

    expected = []
    for file, record in records(data_dir, "equipment"):
        labels = ("content", "contentType", "fieldCode", "name", "optionList")
        entries = [
            split_at_labels(entry, *labels)
            for entry in extract_top_level_entries(record.get("bizField"))
        ]
        values = {
            code: decode(content, options)
            for _, content, _, code, _, options in entries
        }
        expected.append(
            (
                file.path,
                record.get("id"),
                *(
                    values.get(f"CustomField_{n}")
                    for n in (894, 746, 679, 678, 680, 677)
                ),
            )
        )
    assert row_multiset(
        old_exports.decode_loose_equipment(spark, data_dir, lake)
    ) == row_multiset(expected)

    texts = [record.get("bizField") for _, record in records(data_dir, "equipment")]
    quarantined_df = spark.read.schema("biz_field string").parquet(
        lake.quarantine(entities.EQUIPMENT)
    )
    assert row_multiset(quarantined_df.select("biz_field")) == row_multiset(
        (text,) for text in texts if not is_well_formed(text)
    )


def test_reconciles_export_with_api(spark, data_dir):
    compared_fields = ("name", "productName", "preSaleAmount", "preSignDate")
    rows_by_id = defaultdict(lambda: ([], []))
    for _, record in records(data_dir, "opportunity"):
        rows_by_id[record["id"]][0].append(
            tuple(record[field.lower()] for field in compared_fields)
        )
    for _, record in api_records(data_dir, "/opportunity/list"):
        if record.get("id") is not None:
            rows_by_id[str(record["id"])][1].append(
                tuple(map(record.get, compared_fields))
            )

    def get_match_status(export_rows, api_rows):
        if export_rows and api_rows:
            return "equal" if set(export_rows) == set(api_rows) else "different"
        return "only_export" if export_rows else "only_api"

    expected = [
        (key, *map(len, sides), get_match_status(*sides))
        for key, sides in rows_by_id.items()
        if key is not None
    ]
    assert row_multiset(
        old_exports.compare_export_to_api(spark, data_dir)
    ) == row_multiset(expected)
