"""Edge-case and deliberately corrupt files for the landing directory. All data is synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Mapping, Sequence

FLOW_HEADER = "Note,Doc No,Sale Date,Client Code,Product Code,Qty,Unit"
LOG_HEADER = "Member,Title,Read At,Seconds"

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def archive(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def workbook(sheets: Mapping[str, str], shared_strings: Sequence[str] = ()) -> bytes:
    """Build an XLSX workbook from the XML of each sheet's rows and of each shared string."""
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="9" r:id="to-{name}"/>' for name in sheets
    )
    relationships_xml = "".join(
        f'<Relationship Id="to-{name}" Target="worksheets/{name}.xml"/>'
        for name in sheets
    )
    parts = {
        f"xl/worksheets/{name}.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        for name, rows in sheets.items()
    }
    parts["xl/workbook.xml"] = (
        f"<workbook {_SPREADSHEET_XMLNS} {_RELATIONSHIPS_XMLNS}><sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    if shared_strings:
        parts["xl/sharedStrings.xml"] = (
            f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>"
        )
    return archive(parts)


def _custom_field_entry(field_id: int, content: str, options: str = "None") -> str:
    code = f"CustomField_{field_id}"
    return f"{{id: 1, content: {content}, contentType: x, fieldCode: {code}, name: n, optionList: {options}}}"


_OPTIONS = (
    "{key: 1, value: One, first, subOptionList: {key: 4, value: Four\u3000X, subOptionList: }}, "
    "{key: 2, value: Two, subOptionList: }, {key: 1, value: Again, subOptionList: }"
)
_EQUIPMENT = [
    {
        "id": "1",
        "corpId": "None",
        "corpName": "",
        "other": [1],
        "bizField": ", ".join(
            [_custom_field_entry(894, "1"), _custom_field_entry(894, "a, b: c")]
        ),
    },
    {
        "id": "2",
        "corpid": "wrong case",
        "bizField": ", ".join(
            [
                _custom_field_entry(746, "4, 9, 1", _OPTIONS),
                _custom_field_entry(679, "01", _OPTIONS),
            ]
        ),
    },
    {
        "id": None,
        "corpName": 'é"\n',
        "bizField": _custom_field_entry(680, "2", _OPTIONS)
        + ", "
        + _custom_field_entry(680, "1", _OPTIONS)[:-1],
    },
    {
        "bizField": ", ".join(
            [
                _custom_field_entry(678, "None"),
                _custom_field_entry(677, "", _OPTIONS),
                _custom_field_entry(746, "1", ""),
                _custom_field_entry(894, "x\ny"),
            ]
        )
    },
    {},
]
_FIELD = (
    "{id: 7, fieldName: a, b, contentType: text, content: %s, fieldCode: CustomField_7}"
)
_LIST_SHEET = (
    '<row r="2"><c r="A2" t="s"><v>0</v></c></row>'
    '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="E3"><v>20.0</v></c></row>'
    '<row r="5"><c r="C5"><v>1</v></c><c r="D5" t="inlineStr"><is><t></t></is></c></row>'
    '<row r="9"><c r="A9" t="inlineStr"><is><t> nan </t></is></c>'
    '<c r="B9"><v>7</v></c><c r="D9" t="s"><v>2</v></c></row>'
)
_SHARED_STRINGS = [
    "<t>Hospital</t>",
    "<t>007</t>",
    "<r><t>rich </t></r><r><t>text</t></r>",
]
_READINGS = "".join(
    f"u{n % 3},t{n % 7},2024-09-{10 + n % 4} 00:00:00,1\n" for n in range(60)
)
_LOG_ARCHIVE = archive(
    {
        "log_1.csv": f"{LOG_HEADER}\n{_READINGS}",
        "log_2.csv": f"{LOG_HEADER}\nu1,lost to damage,,\n",
    }
)

_FILES = {
    "flow/flow_20240924.csv": (
        f'\ufeff{FLOW_HEADER}\r\n"a ""b""\r\n\r\nc",D1,2024-09-01,1,+2,3.5,box\r\n\r\n#x\\,D2,2024-02-30,1,2,3\r\n'
        '5" disk,D3,2024-09-01, 1,2,-0.0001,box,surplus\r\n"",D4,2024-09-02,,,1\r\n,,\r\n \r\n,D5,2024-09-02,,,1e2'
    ),
    "flow/flow_20240924.ok": "",
    "flow/flow_1_20240925.csv": f"{FLOW_HEADER}\n"
    + "again,D1,2024-09-03,1,2,4,box\n" * 2
    + "bad,D3,never,1,2,4\n",
    "flow/flow_1_20240925.ok": "ready",
    "flow/flow_2_20240925.csv": f"{FLOW_HEADER}\nunreleased,D4,2024-09-03,1,2,4,box\n",
    "flow/flow_20240926.csv": "",
    "flow/flow_20240926.ok": "",
    "flow/flow_20240927.csv": FLOW_HEADER,
    "flow/flow_3_20240928.ok": "",
    "flow/flow_20240924.csv.tmp": "stray",
    "flow/flow_20240924 (copy).csv": f"{FLOW_HEADER}\nstray,D9\n",
    "flow/FLOW_20240924.csv": f"{FLOW_HEADER}\nstray,D9\n",
    "flow/flow_20240924xcsv": "stray",
    "stock/stock_20240924.txt": '库存 "open\n\n仓|品|量|注\r\n珩仓|007| 1 |"a|\\"b\\\\\\x\n"\n\n億|\n||||more\n'.encode(
        "gbk"
    ),
    "stock/stock_20240925.txt": "one\ntwo\n",
    "equipment/equipment_20240924.json": json.dumps(_EQUIPMENT, indent=1),
    "equipment/equipment_1_20240924.json": json.dumps(_EQUIPMENT)[:-1],
    "equipment/equipment_2_20240924.json": json.dumps(_EQUIPMENT) + "[]",
    "equipment/equipment_3_20240924.json": json.dumps(_EQUIPMENT[0]),
    "equipment/equipment_20240925.json": "[]",
    "equipment/equipment_20240926.json": "",
    "equipment/equipment_20240926.ok": "",
    "member/member_20240924.xml": (
        '<export><member id=" 01 "><name>\n A &amp; B\u00a0</name><score>007</score><bio> </bio></member>'
        "<group><member><bio><![CDATA[<member>]]></bio></member></group><members/></export>"
    ),
    "member/member_1_20240924.xml": '<export><member id="1"><name>cut</name></member><mem',
    "member/member_2_20240924.xml": '<export><member id="1"/></export>trailing',
    "hospital/hospital_20240924.xlsx": workbook(
        {"notes": _LIST_SHEET[:46], "list": _LIST_SHEET}, _SHARED_STRINGS
    ),
    "hospital/hospital_1_20240924.xlsx": workbook(
        {"notes": _LIST_SHEET}, _SHARED_STRINGS
    ),
    "hospital/hospital_2_20240924.xlsx": workbook(
        {"list": _LIST_SHEET}, _SHARED_STRINGS
    )[:-30],
    "academy/academy_20240924.zip": archive(
        {
            "day log/log_1.csv": f'{LOG_HEADER}\r\nu1,"a\\""\nb",2024-09-20 00:00:00\r\n'
            "\r\nu1,,2024-09-20 00:00:00,5\r\n",
            "log_22.csv": f"{LOG_HEADER}\nNone,x,2024-09-20 00:00:00,1\nu2,x,soon,1\n{_READINGS * 2}",
            "log_3.csv": "",
            "log_4.csv.bak": f"{LOG_HEADER}\nstray",
            "xlog_5.csv": f"{LOG_HEADER}\nstray",
        }
    ),
    "academy/academy_1_20240924.zip": _LOG_ARCHIVE.replace(b"lost to", b"LOST TO"),
    "academy/academy_20240925.zip": _LOG_ARCHIVE[:200],
    "account/account_20240924.csv": '"Id","Name","Fax","SystemModstamp"\n"A1"," None ","","t"\n',
    "account/account_20240925.csv": "FAX,systemmodstamp,name,ID\n1,t,b,A1\n1,t,b,A1\n",
    "account/account_20240926.csv": "Id,Tier__c\n",
    "account/account_20240927.csv": "",
    "account/account_20240928.csv": "Id,Tier__c\nA2,gold\n",
    "account/account_1_20240928.csv": "Id,IsDeleted\nA3,true\n",
    "opportunity/opportunity_20240924.csv": (
        "id|name|productname|presaleamount|presigndate|customfield\n"
        f'1| a ||1||"{_FIELD % "10, 19"}, {_FIELD % "None"}, {_FIELD % ""}, {_FIELD % "a|b: c"}"\n'
        f"|x||||{_FIELD % ' 1 '}, {(_FIELD % 'cut')[:-9]}\n99|||||garbled\n99|||||\n"
    ),
}

EDGE_CASE_FILES = {
    f"inbound/{path}": data.encode() if isinstance(data, str) else data
    for path, data in _FILES.items()
}
