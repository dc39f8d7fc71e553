"""Unpack xlsx files and parse sheet XML, the two read steps that require Python.

A compressed sheet is not splittable, but decompression is cheap compared with parsing.
``unpack_workbook`` therefore only splits sheets into blocks of rows, which Spark distributes across
the cluster for ``parse``. Cells are returned as text, indexed by position. Header handling, type
inference and validation run in Spark; see ``workbooks``.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from string import ascii_uppercase, digits
from typing import IO, Any
from xml.etree import ElementTree

Record = dict[str, Any]

# Cell type codes. A row's ``kinds`` string holds one per column.
TEXT = "s"
NUMBER = "n"
TEMPORAL = "d"
BOOLEAN = "b"
EMPTY = " "

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)
_FORMAT_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_SHEET_DATA = re.compile(rb"<((?:\w+:)?)sheetData\s*>")
_ROW_START = re.compile(rb"""<(?:\w+:)?row\b(?:[^>]*?\sr=["'](\d+))?""")
_INTEGER_VALUE = re.compile(rb"v(?:\s[^<>]*)?>\s*(\d{1,9})\s*<")


def unpack_workbook(
    workbook: Record, max_sheets: int | None, block_bytes: int
) -> Iterator[Record]:
    """Yield self-contained sheet blocks, ending with an error record if the file is corrupt."""
    key = {"workbook_id": workbook["workbook_id"]}
    try:
        package = zipfile.ZipFile(io.BytesIO(workbook["content"]))
        main_part = _read_relationships(package, "")["officeDocument"]
        root = ElementTree.fromstring(package.read(main_part))
        rels = _read_relationships(package, main_part)
        strings = [
            _extract_text(item) for item in _part(package, rels.get("sharedStrings"))
        ]
        settings = {
            "date_styles": _find_date_styles(_part(package, rels.get("styles"))),
            "date_1904": any(
                entry.get("date1904") in ("1", "true")
                for entry in root.findall("{*}workbookPr")
            ),
        }
        sheets = root.findall("{*}sheets/{*}sheet")[:max_sheets]
        if not sheets:
            raise ValueError("the workbook has no sheet")
        for sheet_number, sheet in enumerate(sheets, 1):
            rel_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}[
                "id"
            ]
            last_row, previous_xml = 0, b""
            for xml in _split_into_blocks(package.open(rels[rel_id]), block_bytes):
                for row_number in _ROW_START.findall(previous_xml):
                    last_row = int(row_number or last_row + 1)
                indices = set(map(int, _INTEGER_VALUE.findall(xml)))
                block_strings = [(i, strings[i]) for i in indices if i < len(strings)]
                position = {"sheet_number": sheet_number, "rows_before": last_row}
                yield {
                    **key,
                    **position,
                    **settings,
                    "xml": xml,
                    "strings": block_strings,
                }
                previous_xml = xml
    except _CORRUPT_FILE_ERRORS as exc:
        yield {**key, "error": f"{type(exc).__name__}: {exc}"}


def parse(block: Record) -> Iterator[Record]:
    """Yield the block's non-empty rows, followed by a status record with any error."""
    key = {name: block[name] for name in ("workbook_id", "sheet_number", "date_1904")}
    error = block.get("error")
    try:
        if error is None:
            yield from ({**key, **row} for row in _parse_rows(block))
    except _CORRUPT_FILE_ERRORS as exc:
        error = f"{type(exc).__name__}: {exc}"
    yield {**key, "error": error}


def _parse_rows(block: Record) -> Iterator[Record]:
    sheet = ElementTree.fromstring(block["xml"])
    namespace = _namespace(sheet)
    block = {
        **block,
        "strings": dict(block["strings"]),
        "date_styles": set(block["date_styles"]),
    }
    row_number = block["rows_before"]
    column_numbers = _ColumnNumberCache({"": 0})
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_number = int(row.get("r") or row_number + 1)
        if not 0 < row_number < 2**31:
            raise ValueError(f"impossible row number {row_number}")
        cells, position = {}, 0
        for cell in row.findall(namespace + "c"):
            position = column_numbers[cell.get("r", "").rstrip(digits)] or position + 1
            kind, value = _parse_cell(cell, namespace, block)
            if value is not None:
                cells[position] = kind, value
        if cells:
            kinds, values = zip(
                *(cells.get(i, (EMPTY, None)) for i in range(1, max(cells) + 1))
            )
            yield {"sheet_row": row_number, "kinds": "".join(kinds), "cells": values}


def _parse_cell(
    cell: ElementTree.Element, namespace: str, block: Record
) -> tuple[str, str | None]:
    cell_type = cell.get("t", "n")
    value = cell.findtext(namespace + "v")
    if cell_type == "inlineStr":
        inline = cell.find(namespace + "is")
        return TEXT, None if inline is None else _extract_text(inline)
    if cell_type == "str":
        return TEXT, value
    if not value or cell_type == "e":
        return EMPTY, None
    if cell_type == "s":
        return TEXT, block["strings"][int(value)]
    if cell_type == "b":
        return BOOLEAN, value
    if cell_type == "d":
        epoch = datetime(1904, 1, 1) if block["date_1904"] else datetime(1899, 12, 30)
        elapsed = datetime.fromisoformat(value).replace(tzinfo=None) - epoch
        return TEMPORAL, str(elapsed / timedelta(days=1))
    return TEMPORAL if int(cell.get("s", 0)) in block["date_styles"] else NUMBER, value


class _ColumnNumberCache(dict):
    """Memoized mapping from column letters to 1-based column numbers."""

    def __missing__(self, letters: str) -> int:
        if len(letters) > 3:
            raise ValueError(f"impossible column {letters}")
        self[letters] = 26 * self[letters[:-1]] + ascii_uppercase.index(letters[-1]) + 1
        return self[letters]


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, ignoring phonetic hints."""
    namespace = _namespace(item)
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _split_into_blocks(sheet: IO[bytes], block_bytes: int) -> Iterator[bytes]:
    """Split a sheet at row boundaries into complete XML documents of about ``block_bytes``."""
    buffer = sheet.read(block_bytes)
    while chunk := sheet.read(block_bytes):
        if start_tag := _SHEET_DATA.search(buffer):
            prefix = start_tag[1]
            rows, row_end, rest = buffer.rpartition(b"</%brow>" % prefix)
            if row_end and b"</%bsheetData>" % prefix not in rows:
                yield rows + row_end + b"</%bsheetData></%bworksheet>" % (
                    prefix,
                    prefix,
                )
                buffer = buffer[: start_tag.end()] + rest
        buffer += chunk
    yield buffer


def _find_date_styles(styles: ElementTree.Element) -> list[int]:
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERAL.sub("", num_fmt.get("formatCode", "").lower())
        is_date_format[int(num_fmt.attrib["numFmtId"])] = any(
            letter in code for letter in "ymdhs"
        )
    formats = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return [
        index
        for index, format_id in enumerate(formats)
        if is_date_format.get(format_id)
    ]


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by ID and by last type URI segment."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _part(package, posixpath.join(folder, "_rels", f"{name}.rels")):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _part(package: zipfile.ZipFile, name: str | None) -> ElementTree.Element:
    return (
        ElementTree.fromstring(package.read(name))
        if name
        else ElementTree.Element("absent")
    )


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]
