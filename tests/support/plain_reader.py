"""A naive reference reader for the sample workbooks that shares no code with the library."""

from __future__ import annotations

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

# Number format IDs used for dates in the sample files.
DATE_FORMATS = {"14", "22", "164"}

Sheet = dict[int, dict[str, object]]


def read_sheets(content: bytes) -> list[Sheet] | None:
    """Return each sheet's values by row number and column letters, or ``None`` for an invalid zip."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): package.read(name).decode()
        for name in package.namelist()
    }
    shared_strings = [
        _extract_text(xml)
        for xml in _find_all("<si>(.*?)</si>", parts.get("sharedStrings.xml", ""))
    ]
    format_ids = _find_all(
        r'numFmtId="(\d+)"', parts["styles.xml"].split("<cellXfs")[1]
    )
    epoch = (
        datetime(1904, 1, 1)
        if "date1904" in parts["workbook.xml"]
        else datetime(1899, 12, 30)
    )
    targets = dict(
        _find_all(r'Id="(\w+)".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"])
    )

    def parse_cell(attributes: str, xml: str) -> object:
        if "inlineStr" in attributes:
            return _extract_text(xml)
        if 't="s"' in attributes:
            return shared_strings[int(_extract_text(xml))]
        style = int([*_find_all(r's="(\d+)"', attributes), 0][0])
        number = float(_extract_text(xml))
        is_date = format_ids[style] in DATE_FORMATS
        return epoch + timedelta(seconds=round(number * 86400)) if is_date else number

    sheets = []
    for relationship_id in _find_all(r'r:id="(\w+)"', parts["workbook.xml"]):
        sheets.append({})
        cells = _find_all(
            r'<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', parts[targets[relationship_id]]
        )
        for letters, row, attributes, xml in cells:
            if xml and 't="e"' not in attributes:
                sheets[-1].setdefault(int(row), {})[letters] = parse_cell(
                    attributes, xml
                )
    return sheets


def sheet_to_records(sheet: Sheet, header_row: int) -> list[dict]:
    """Return the rows below the header as dicts keyed by snake_case header names."""
    headers = {
        column: name.lower().replace(" ", "_")
        for column, name in sheet[header_row].items()
    }
    rows = (cells for row_number, cells in sheet.items() if row_number > header_row)
    return [
        {name: cells.get(column) for column, name in headers.items()} for cells in rows
    ]


def try_cast(value: object, sql_type: str) -> object:
    """Cast ``value`` to ``sql_type``, returning ``None`` if it cannot be converted."""
    is_integer = isinstance(value, float) and value.is_integer()
    if sql_type == "string":
        return (
            str(int(value)) if is_integer else value if isinstance(value, str) else None
        )
    if sql_type == "bigint":
        return int(value) if is_integer else None
    if sql_type == "double":
        return value if isinstance(value, float) else None
    timestamp = _parse_iso_time(value) if isinstance(value, str) else value
    if not isinstance(timestamp, datetime):
        return None
    return timestamp.date() if sql_type == "date" else timestamp


def _parse_iso_time(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp
        if text in (f"{timestamp:%Y-%m-%d}", f"{timestamp:%Y-%m-%d %H:%M:%S}")
        else None
    )


def _find_all(pattern: str, xml: str) -> list:
    return re.findall(pattern, xml, re.DOTALL)


def _extract_text(xml: str) -> str:
    return html.unescape(re.sub("<[^>]*>", "", xml))
