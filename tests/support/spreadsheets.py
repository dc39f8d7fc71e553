"""Helpers for building small xlsx files."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from xml.sax.saxutils import escape

from spanpanel import columns as c

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date, 2 a custom datetime, and 3 an amount with a "d" in its format code.
STYLES_XML = f"""<styleSheet xmlns="{MAIN_NAMESPACE}"><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd\\ hh:mm:ss"/>
<numFmt numFmtId="165" formatCode="[Red]0.00&quot; paid&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""

SOURCE_HEADERS = {
    c.BOOK_IN: "Book In Date Time",
    c.CONVICTION: "Most Serious Conviction (MSC) Charge Code",
}

Sheet = Sequence[Sequence[object]]


@dataclass(frozen=True)
class Cell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


def stint_sheet(
    rows: Iterable[dict], columns: Sequence[str] = c.RAW_STINT_COLUMNS
) -> Sheet:
    """Build a booking sheet with a preamble, human-readable headers in row 7, then ``rows``."""
    header = [
        SOURCE_HEADERS.get(name, name.replace("_", " ").title()) for name in columns
    ]
    preamble = [["Made-up bookings"], [], ["Sheet", 1], [], [], []]
    return [*preamble, header, *([row.get(name) for name in columns] for row in rows)]


def facility_sheet(
    rows: Iterable[dict], columns: Sequence[str] = tuple(c.FACILITY_TYPES)
) -> Sheet:
    """Build a facility sheet with the exact column names in row 1, then ``rows``."""
    return [columns, *([row.get(name) for name in columns] for row in rows)]


def make_workbook_rows(*contents: bytes, first_id: int = 1) -> list[dict]:
    """Build one workbook table row per file, with sequential IDs starting at ``first_id``."""
    return [
        {
            "workbook_id": workbook_id,
            "file_name": f"{workbook_id}.xlsx",
            "content": content,
        }
        for workbook_id, content in enumerate(contents, first_id)
    ]


def workbook(
    *sheets: Sheet | str, date_1904: bool = False, inline: bool = False
) -> bytes:
    """Build an xlsx file from sheets given as rows or XML. Sheet parts are numbered in reverse."""
    shared_strings = None if inline else []
    epoch = datetime(1904, 1, 1) if date_1904 else datetime(1899, 12, 30)
    files = [f"worksheets/sheet{number}.xml" for number in range(len(sheets), 0, -1)]
    parts = {
        f"xl/{file}": (
            sheet
            if isinstance(sheet, str)
            else _build_sheet_xml(sheet, shared_strings, epoch)
        )
        for file, sheet in zip(files, sheets)
    }
    entries = "".join(f'<sheet name="S{n}" r:id="id{n}"/>' for n in range(len(sheets)))
    relationships = [("worksheet", file) for file in files]
    relationships += [
        ("styles", "styles.xml"),
        ("sharedStrings", "/xl/sharedStrings.xml"),
    ]
    parts |= {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">'
        f'<workbookPr date1904="{date_1904:d}"/><sheets>{entries}</sheets></workbook>',
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NAMESPACE}">{"".join(shared_strings or [])}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, xml in parts.items():
            package.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _build_relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    entries = (
        f'<Relationship Id="id{index}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"


def _build_sheet_xml(
    rows: Sheet, shared_strings: list[str] | None, epoch: datetime
) -> str:
    xml = []
    for row_number, row in enumerate(rows, 1):
        cells = {
            i: _encode_cell(v, shared_strings, epoch)
            for i, v in enumerate(row)
            if v is not None
        }
        if cells:
            xml.append(f'<row r="{row_number}">')
            for index, cell in cells.items():
                letters = _column_letters(index)
                xml.append(
                    f'<c r="{letters}{row_number}" {cell.attributes}>{cell.content}</c>'
                )
            xml.append("</row>")
    return f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{"".join(xml)}</sheetData></worksheet>'


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _encode_cell(
    value: object, shared_strings: list[str] | None, epoch: datetime
) -> Cell:
    if isinstance(value, Cell):
        return value
    if isinstance(value, datetime):
        return Cell('s="2"', f"<v>{(value - epoch) / timedelta(days=1):.9f}</v>")
    if isinstance(value, date):
        return Cell('s="1"', f"<v>{(datetime.combine(value, time()) - epoch).days}</v>")
    if not isinstance(value, str):
        return Cell('s="3"' if isinstance(value, float) else "", f"<v>{value}</v>")
    text = f'<t xml:space="preserve">{escape(value)}</t>'
    if shared_strings is None:
        return Cell('t="inlineStr"', f"<is>{text}</is>")
    shared_strings.append(f"<si>{text}</si>")
    return Cell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
