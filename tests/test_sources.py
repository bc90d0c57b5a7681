"""Tests for reading files, stored loads and paginated APIs."""

import csv
import io
import json
import random
from dataclasses import replace

import pytest

from lakeloom.errors import DamagedFileError
from lakeloom.settings import Entity, FileFormat, FileSource
from lakeloom.sinks.layers import overwrite_partitions
from lakeloom.sources.delimited import record_pieces
from lakeloom.sources.drop_folder import list_drop_folder, scan_ready_files
from lakeloom.sources.files import filter_corrupt_files, scan_files, scan_folders
from lakeloom.sources.json_arrays import array_pieces
from lakeloom.sources.loads import scan_external_table, scan_loads, scan_parquet_merged
from tests.odd_files import archive, workbook
from tests.support import (
    row_multiset,
    final_plan,
    files_under,
    make_df,
    session_settings,
    write_files,
)

LOAD = "20240101000000"


def scan(spark, content, file_format, columns, **options):
    files_df = make_df(
        spark,
        "file_path string, load_id string, file_bytes binary",
        [("f", LOAD, content)],
    )
    return scan_files(files_df, file_format, columns, **options).drop(
        "file_path", "load_id"
    )


@pytest.mark.parametrize(
    ("form", "dialect"),
    [
        (FileFormat(), {}),
        (
            FileFormat(delimiter="\t", encoding="utf-16"),
            {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"},
        ),
        (
            FileFormat(delimiter="|", escape="\\", encoding="gbk"),
            {"quoting": csv.QUOTE_ALL, "escapechar": "\\", "doublequote": False},
        ),
    ],
)
def test_python_csv_writer_output_round_trips(spark, form, dialect):
    rng = random.Random(3)
    rows = [
        [
            "".join(rng.choices('a ,|\t"\\\r\n#$億', k=rng.randrange(5)))
            for _ in range(3)
        ]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=form.delimiter, **dialect).writerows(
        [["a.x", "B", 'c"'], *rows]
    )
    result_df = filter_corrupt_files(
        scan(spark, buffer.getvalue().encode(form.encoding), form, ['c"', "a.x", "b"]),
        form,
    )
    assert row_multiset(result_df) == row_multiset(
        (c or None, a or None, b or None) for a, b, c in rows
    )

    chunks = [
        chunk
        for chunk, _ in record_pieces(
            io.BytesIO(buffer.getvalue().encode(form.encoding)), form, size=7
        )
    ]
    files_df = make_df(
        spark,
        "file_path string, load_id string, file_bytes binary",
        [("f", LOAD, chunk) for chunk in chunks],
    )
    chunked_df = scan_files(
        files_df, replace(form, encoding="utf-8"), result_df.columns
    ).drop("file_path", "load_id")
    assert len(chunks) > 400 and row_multiset(
        filter_corrupt_files(chunked_df, form)
    ) == row_multiset(result_df)


def test_large_field_with_escaped_quotes_is_not_truncated(spark):
    result_df = scan(
        spark,
        b'"' + b'x""\n' * 300_000 + b'",end',
        FileFormat(header=False),
        ["text", "last"],
    )
    assert row_multiset(result_df) == row_multiset([('x"\n' * 300_000, "end", None)])


def test_header_mismatch_is_reported(spark):
    for result_df in (
        scan(spark, b"a,b\n1,2\n3,4", FileFormat(), ["x"], by_position=True),
        scan(spark, b"a\n1", FileFormat(), ["x"]),
    ):
        (row,) = result_df.collect()
        assert row.x is None and "Expected the columns" in row["_problem"]


def test_reads_json_and_xml_archive_members(spark):
    content = archive(
        {"in/a.json": '[{"k": 1}]', "b.xml": '<r xmlns="urn:x"><row><k>2</k></row></r>'}
    )
    assert row_multiset(
        scan(spark, content, FileFormat("json", member_pattern=r".*\.json"), ["k"])
    ) == row_multiset([("1", None)])
    assert row_multiset(
        scan(
            spark,
            content,
            FileFormat("xml", row_tag="row", member_pattern=r"b\.xml"),
            ["k"],
        )
    ) == row_multiset([("2", None)])


def test_xml_prefers_declared_encoding_over_configured_encoding(spark):
    file_format = FileFormat("xml", row_tag="row")
    body = "<all><row><name>病房</name></row></all>"
    for content, encoding in (
        (f'<?xml version="1.0" encoding="GBK"?>{body}'.encode("gbk"), "utf-8"),
        (body.encode("gbk"), "gbk"),
        (body.encode("utf-16"), "gbk"),
    ):
        assert row_multiset(
            scan(spark, content, replace(file_format, encoding=encoding), ["name"])
        ) == row_multiset([("病房", None)])
    assert (
        "UnicodeDecodeError"
        in scan(spark, body.encode("gbk"), file_format, ["name"]).first()["_problem"]
    )


def test_json_reader_requires_single_array_and_skips_non_objects(spark):
    file_format = FileFormat("json")
    assert row_multiset(
        scan(spark, b'[{"id": "1"}, 5, {"id": 2}]', file_format, ["id"])
    ) == row_multiset([("1", None), ("2", None)])
    assert row_multiset(
        scan(spark, b'[{"id":"1"}],"x":1', file_format, ["id"])
    ) == row_multiset([(None, "Not one complete JSON array")])


def test_large_files_are_read_in_chunks_and_rejected_entirely_if_corrupt(
    spark, tmp_path
):
    content = (
        "报表\nid,note\n" + "".join(f'{n},"{"医" * 999}\n"\n' for n in range(4000))
    ).encode("gbk")
    file_format = FileFormat(encoding="gbk", skip_rows=1, skip_damaged=True)
    assert [
        len(chunk) < 2 << 20
        for chunk, _ in record_pieces(io.BytesIO(content), file_format)
    ] == [True] * 8
    valid_archive = archive({"a.csv": content, "z.csv": ""})
    # Simulate corruption: the last member's name no longer matches the archive's index.
    folders = {
        "plain": {"a b+c%": content},
        "zipped": {
            "whole": valid_archive,
            "damaged": valid_archive.replace(b"z.csv", b"y.csv", 1),
        },
    }
    for name, files in folders.items():
        folder = write_files(tmp_path / name / LOAD, files)
        scan_format = replace(
            file_format, member_pattern=".*" if name == "zipped" else None
        )
        result_df = scan_folders(spark, [folder], scan_format, ["id", "note"])
        totals = result_df.selectExpr(
            "count(id)", "count(DISTINCT id)", "min(length(note))", "count(_problem)"
        ).first()
        assert totals == (4000, 4000, 1000, len(files) - 1)


def test_json_array_is_split_only_at_element_boundaries():
    elements = [
        {"a": '],"\\ 医😀', "b": [1, {"c": None}]},
        -12.5e30,
        "x" * 90,
        [],
        False,
        7,
    ] * 20
    for chunk_size in range(1, 60):
        text = "\N{BYTE ORDER MARK} " + json.dumps(
            elements, indent=chunk_size % 2, ensure_ascii=chunk_size % 3 == 0
        )
        chunks = [
            chunk
            for chunk, _ in array_pieces(
                io.BytesIO(text.encode()), FileFormat("json"), chunk_size
            )
        ]
        assert [
            element
            for chunk in chunks
            for element in json.loads(chunk)
            if element is not None
        ] == elements
        assert max(map(len, chunks)) < 400


# These inputs are deliberately not valid JSON arrays.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "7",
        "{}",
        "[1,2",
        "[1,2,]",
        "[,1]",
        "[1,,2]",
        "[1 2]",
        "[1],2",
        "[NaN]",
        '["a',
    ],
)
def test_malformed_json_array_is_rejected_for_any_chunk_size(text):
    for chunk_size in (1, 2, 3, 100):
        with pytest.raises(DamagedFileError):
            list(
                array_pieces(io.BytesIO(text.encode()), FileFormat("json"), chunk_size)
            )


def test_large_json_arrays_are_read_in_chunks_and_rejected_entirely_if_truncated(
    spark, tmp_path
):
    content = json.dumps(
        [{"id": n, "note": "医" * 999} for n in range(3000)], ensure_ascii=False
    ).encode("gbk")
    # The second file is deliberately truncated.
    folder = write_files(
        tmp_path / LOAD, {"whole": content, "cut": content[:-1], "none": b"[]"}
    )
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        result_df = scan_folders(
            spark, [folder], FileFormat("json", encoding="gbk"), ["id", "note"]
        )
        totals = result_df.selectExpr(
            "count(id)",
            "count(DISTINCT id)",
            "min(note)",
            "count(_problem)",
            "count(*)",
        ).first()
    assert totals == (3000, 3000, "医" * 999, 1, 3001)


def test_workbook_cell_types(spark):
    cells = '<c><v>45536.75</v></c><c><v>45536</v></c><c><v>2.5</v></c><c t="b"><v>1</v></c><c r="AA1"><v>2E3</v></c>'
    file_format = FileFormat(
        "xlsx", header=False, cell_types={"A": "timestamp", "B": "date"}
    )
    result_df = filter_corrupt_files(
        scan(
            spark,
            workbook({"only": f"<row>{cells}</row>"}),
            file_format,
            ["AA", "A", "B", "C", "D", "E"],
        ),
        file_format,
    )
    assert row_multiset(result_df) == row_multiset(
        [("2000", "2024-09-01 18:00:00", "2024-09-01", "2.5", "true", None)]
    )


@pytest.mark.parametrize(
    ("kind", "columns", "head", "line", "tail"),
    [
        ("csv", ["name", "id"], "id,name\n", '{0:04},"a, {0}"\n', ""),
        ("json", ["name", "id"], "", '{{"id": "{0:04}", "name": "a, {0}"}}\n', ""),
        (
            "xml",
            ["name", "@id"],
            "<all>",
            '<row id="{0:04}"><name>a, {0}</name></row>\n',
            "</all>",
        ),
    ],
)
def test_splittable_file_is_streamed(spark, tmp_path, kind, columns, head, line, tail):
    folder = write_files(
        tmp_path / LOAD, {"a b+c": head + "".join(map(line.format, range(2000))) + tail}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        result_df = scan_folders(
            spark, [folder], FileFormat(kind, row_tag="row", splittable=True), columns
        )
        assert kind == "xml" or result_df.rdd.getNumPartitions() > 1
        assert row_multiset(result_df) == row_multiset(
            (f"a, {n}", f"{n:04}", f"file:{folder}/a b+c", LOAD, None)
            for n in range(2000)
        )


@pytest.mark.parametrize(
    ("markers", "ready"), [("own", "a"), ("any", "ab"), ("none", "abc")]
)
def test_marker_mode_determines_ready_files(spark, tmp_path, markers, ready):
    names = [
        "a-20240101.csv",
        "a-20240101.ok",
        "b-20240101.csv",
        "c-20240102.csv",
        "d-20240101.csv",
    ]
    root = write_files(tmp_path, {f"from/shop/{name}": "" for name in names})
    entity = Entity(
        "shop",
        "sales",
        "sftp",
        files=FileSource(
            "csv", folder="from/{domain}/", pattern="(a|b|c)-{date}", markers=markers
        ),
    )
    result_df = scan_ready_files(list_drop_folder(spark, root, [entity]), entity)
    assert sorted(row.file_path[10] for row in result_df.collect()) == list(ready)


def test_external_table_discovers_late_loads_without_copying(spark, tmp_path):
    df = make_df(
        spark, "id string, load_id string", [("a", LOAD), ("b", "20240102000000")]
    )
    folder = str(tmp_path / "loads")
    overwrite_partitions(scan_loads(df, through=LOAD), folder, "load_id")
    assert scan_external_table(spark, "late_loads", folder, ["id"]).count() == 1
    overwrite_partitions(scan_loads(df, after=LOAD), folder, "load_id")
    assert spark.table("late_loads").count() == 1
    original_files = files_under(folder)
    for _ in range(2):
        assert row_multiset(
            scan_external_table(spark, "late_loads", folder, ["id"])
        ) == row_multiset(df)
    assert files_under(folder) == original_files
    assert "PartitionFilters: [isnotnull(load_id" in final_plan(
        scan_loads(scan_parquet_merged(spark, folder), after=LOAD)
    )
