"""Per-file parser for the workbook reader: extracts cell text from an .xlsx archive.

This module runs on executors and imports nothing from the package.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

_ROW_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("workbook_kind", pa.string()),
        ("file_name", pa.string()),
        ("source_sheet", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.map_(pa.string(), pa.string())),
        ("error", pa.string()),
    ]
)
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack(
    batches: Iterator[pa.RecordBatch], every_sheet: bool
) -> Iterator[pa.RecordBatch]:
    """Parse workbooks into sheet rows. A corrupt workbook yields a single error row."""
    for batch in batches:
        for index in range(batch.num_rows):
            (workbook,) = batch.slice(index, 1).to_pylist()
            content = workbook.pop("file_bytes")
            try:
                rows = [
                    workbook | row for row in _read_workbook_rows(content, every_sheet)
                ]
                output_batch = pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)
            except _CORRUPT_WORKBOOK_ERRORS as error:
                output_batch = pa.RecordBatch.from_pylist(
                    [workbook | {"error": repr(error)}], _ROW_SCHEMA
                )
            yield output_batch


def _read_workbook_rows(content: bytes, every_sheet: bool) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts_by_id, shared_strings = {}, []
        for rel in _iter_xml_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.attrib["Id"]] = part
            if (
                rel.get("Type", "").endswith("/sharedStrings")
                and part in archive.namelist()
            ):
                shared_strings = [
                    _parse_rich_text(item)
                    for item in _iter_xml_elements(archive, part, "si")
                ]
        for sheet in _iter_xml_elements(archive, "xl/workbook.xml", "sheet"):
            attrs = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            for row_no, cells in _read_sheet_rows(
                archive, parts_by_id[attrs["id"]], shared_strings
            ):
                yield {"source_sheet": attrs["name"], "row_no": row_no, "cells": cells}
            if not every_sheet:
                return


def _read_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple]:
    """Yield the row number and (header, value) pairs of each non-empty row after row 1."""
    columns_by_header, row_no = {}, 0
    for row in _iter_xml_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        cell_values = _parse_row_cells(row, shared_strings)
        if row_no == 1:
            for column in sorted(cell_values):
                columns_by_header.setdefault(cell_values[column], column)
        elif cell_values:
            yield row_no, [
                (header, cell_values.get(column))
                for header, column in columns_by_header.items()
            ]


def _parse_row_cells(row: Element, shared_strings: list[str]) -> dict[int, str]:
    cell_values, column = {}, 0
    for cell in row.iterfind("{*}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        indexed_letters = enumerate(reversed(letters))
        column = (
            sum((ord(letter) - 64) * 26**i for i, letter in indexed_letters)
            or column + 1
        )
        if text := _parse_cell_text(cell, shared_strings):
            cell_values[column] = text
    return cell_values


def _parse_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(_parse_rich_text(item) for item in cell.iterfind("{*}is"))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "b":
        return "FALSE" if value == "0" else "TRUE"
    return value


def _parse_rich_text(item: Element) -> str:
    """Concatenate rich text runs and unescape control characters encoded as _xHHHH_."""
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return re.sub(
        r"_x(00[01][0-9A-F]|005F)_", lambda match: chr(int(match[1], 16)), text
    )


def _iter_xml_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[Element]:
    """Stream the elements with the given local name from an XML part."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()
