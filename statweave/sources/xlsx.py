"""XLSX workbooks (Office Open XML spreadsheets) as Spark rows.

Spark has no spreadsheet reader, so each workbook's bytes are unzipped and its
SpreadsheetML parts are streamed with ``ElementTree.iterparse`` in a
Python function of one workbook. The decoder does cell extraction only: sheet names come from
the workbook part and its relationships, strings from the shared-string table
or inline strings, numbers stay numbers. Layout rules (header row, data rows,
roll-ups) are Spark expressions downstream.

Output is one row per sheet with the sheet's stored rows as a nested array, so
per-workbook logic runs as narrow array expressions without a shuffle.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable
from xml.etree import ElementTree as ET

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from statweave.operators.nested import explode_rows, per_document
from statweave.tables import spread

# Executors run this module's parsers; shipping it by value means they need
# only PySpark installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{%s}" % _NS_MAIN
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(elem: ET.Element) -> str:
    """Concatenated ``<t>`` runs of a string item, skipping phonetic runs."""
    parts: list[str] = []
    for child in elem:
        if child.tag == _M + "t":
            parts.append(child.text or "")
        elif child.tag == _M + "r":
            for t in child.iter(_M + "t"):
                parts.append(t.text or "")
    return "".join(parts)


def _shared(strings: list[str], index: str) -> str | None:
    """The shared string at ``index`` (a cell's stored value), None when it is not a valid index."""
    try:
        i = int(float(index))
    except ValueError:
        return None
    return strings[i] if 0 <= i < len(strings) else None


def _shared_strings(z: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in z.namelist():
        return []
    out: list[str] = []
    with z.open(path) as f:
        for _, elem in ET.iterparse(f, events=("end",)):
            if elem.tag == _M + "si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _sheet_parts(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """(sheet name, part path) in workbook order, and the shared-strings part path."""
    rels: dict[str, tuple[str, str]] = {}
    rel_path = "xl/_rels/workbook.xml.rels"
    if rel_path in z.namelist():
        root = ET.fromstring(z.read(rel_path))
        for r in root.iter("{%s}Relationship" % _NS_PKG_REL):
            rels[r.get("Id")] = (r.get("Type", ""), _resolve("xl", r.get("Target", "")))
    shared = next((p for t, p in rels.values() if t.endswith("/sharedStrings")), None)
    if shared is None and "xl/sharedStrings.xml" in z.namelist():
        shared = "xl/sharedStrings.xml"
    sheets: list[tuple[str, str]] = []
    root = ET.fromstring(z.read("xl/workbook.xml"))
    for s in root.iter(_M + "sheet"):
        rid = s.get("{%s}id" % _NS_REL)
        if rid in rels:
            sheets.append((s.get("name"), rels[rid][1]))
    return sheets, shared


def _sheet_rows(z: zipfile.ZipFile, part: str, strings: list[str]) -> list[dict]:
    rows: list[dict] = []
    with z.open(part) as f:
        next_row = 1
        for _, elem in ET.iterparse(f, events=("end",)):
            if elem.tag != _M + "row":
                continue
            r_attr = elem.get("r")
            row_idx = int(r_attr) if r_attr else next_row
            next_row = row_idx + 1
            cells = []
            next_col = 1
            for c in elem.iter(_M + "c"):
                ref = c.get("r")
                m = _REF.match(ref) if ref else None
                col_idx = _col_number(m.group(1)) if m else next_col
                next_col = col_idx + 1
                t = c.get("t", "n")
                v = c.find(_M + "v")
                text = number = None
                if t == "inlineStr":
                    is_ = c.find(_M + "is")
                    if is_ is None:
                        continue
                    text = _text_of(is_)
                elif v is None or v.text is None:
                    continue
                elif t == "s":
                    text = _shared(strings, v.text)
                elif t in ("str", "e"):
                    text = v.text
                else:  # "n", "b" and dates stored as serial numbers
                    try:
                        number = float(v.text)
                    except ValueError:
                        text = v.text
                cells.append({"col_idx": col_idx, "text": text, "number": number})
            rows.append({"row_idx": row_idx, "cells": cells})
            elem.clear()
    return rows


#: What reading a damaged workbook can raise: no archive, a part that can't be unpacked, broken XML, missing or odd entries, an unknown encoding.
DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, NotImplementedError, RuntimeError,
          OSError, OverflowError, struct.error)


def workbook_problem(content: bytes | None) -> str | None:
    """Why a workbook can't be read: a part that doesn't unpack, XML that isn't well-formed or no worksheet; else None."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as z:
            sheets = 0
            for part in z.namelist():
                data = z.read(part)  # checks the part's checksum
                if part.endswith((".xml", ".rels", ".vml")):
                    root = ET.fromstring(data)
                    sheets += root.tag.endswith("}worksheet")  # in either of the format's two name spaces
            return None if sheets else "no worksheet"
    except DAMAGE as e:
        return f"{type(e).__name__}: {e}"


def decode_workbook(content: bytes | None, only_sheet: str | None = None) -> list[tuple[int, str, list[dict]]]:
    """Sheets of one workbook as ``(sheet_pos, name, rows)``; unreadable files give none.

    With ``only_sheet`` just the sheet of that exact name is decoded (if any).
    """
    if not content:
        return []
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheets, shared = _sheet_parts(z)
        if only_sheet is not None:
            sheets = [(n, p) for n, p in sheets if n == only_sheet][:1]
            if not sheets:
                return []
        strings = _shared_strings(z, shared)
        return [
            (pos, name, _sheet_rows(z, part, strings) if part in z.namelist() else [])
            for pos, (name, part) in enumerate(sheets, start=1)
        ]
    except DAMAGE:
        return []


_ROWS_TYPE = ArrayType(StructType([
    StructField("row_idx", IntegerType()),
    StructField("cells", ArrayType(StructType([
        StructField("col_idx", IntegerType()),
        StructField("text", StringType()),
        StructField("number", DoubleType()),
    ]))),
]))


def workbook_sheets(files: DataFrame, id_col: str = "file_id", content_col: str = "content",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per sheet of every workbook: ``(file_id, *keep, sheet_pos, sheet, rows)``.

    ``rows`` holds the stored rows in sheet order; each cell carries its 1-based
    column and either ``text`` (shared or inline string) or ``number``. Omitted
    cells are absent. Only the id, the bytes and ``keep`` go to Python.
    """
    src = spread(files.select(files[id_col].cast("bigint").alias("file_id"), *keep, files[content_col].alias("content")),
                 "file_id")
    sheets = per_document(decode_workbook, ArrayType(StructType([
        StructField("sheet_pos", IntegerType()), StructField("sheet", StringType()), StructField("rows", _ROWS_TYPE)])))
    decoded = src.select("file_id", *keep, sheets("content").alias("_sheets"))
    return explode_rows(decoded, "_sheets", "_s", "file_id", *keep).select("file_id", *keep, "_s.*")


def named_sheet(files: DataFrame, sheet_col: str, id_col: str = "file_id", content_col: str = "content",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Exactly one row per workbook with the sheet named by its ``sheet_col`` value.

    Returns ``(file_id, *keep, has_sheet, rows)``; ``has_sheet`` is false and
    ``rows`` empty when the workbook has no sheet of that name. Sheets are
    chosen by name, never by position, and the others are not decoded.
    """
    src = spread(files.select(
        files[id_col].cast("bigint").alias("file_id"), *keep,
        files[sheet_col].alias("wanted_sheet"), files[content_col].alias("content"),
    ), "file_id")

    def rows_of(content: bytes | None, wanted: str | None) -> list[dict] | None:
        found = decode_workbook(content, wanted) if wanted is not None else []
        return found[0][2] if found else None

    return _sheet_or_none(src, rows_of, _ROWS_TYPE, keep)


def _sheet_or_none(src: DataFrame, rows_of: Callable[[bytes | None, str | None], list[dict] | None], rows_type: ArrayType,
                   keep: tuple[str, ...]) -> DataFrame:
    """``(file_id, *keep, has_sheet, rows)`` from what ``rows_of`` finds in each workbook: None if it has no such sheet."""
    found = src.select("file_id", *keep, per_document(rows_of, rows_type)("content", "wanted_sheet").alias("_rows"))
    return found.select("file_id", *keep, F.col("_rows").isNotNull().alias("has_sheet"), F.coalesce("_rows", F.array().cast(rows_type)).alias("rows"))


# Built-in number formats that display dates or times (ECMA-376, 18.8.30),
# including the East Asian ranges.
BUILTIN_DATE_FORMATS = frozenset([*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)])
_QUOTED = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
_DATE_TOKENS = re.compile(r"[dmyhs]", re.I)
_RANGE = re.compile(r"^([A-Z]+)([0-9]+)(?::([A-Z]+)([0-9]+))?$")


def _is_date_format(code: str) -> bool:
    """A custom number format displays a date when, outside literals and brackets, it uses d/m/y/h/s."""
    return bool(_DATE_TOKENS.search(_QUOTED.sub("", code)))


def _date_styles(z: zipfile.ZipFile) -> list[bool]:
    """Per cell style (``s`` attribute) whether its number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(n.get("numFmtId", "0")): n.get("formatCode", "") for n in root.iter(_M + "numFmt")}
    xfs = root.find(_M + "cellXfs")
    flags = []
    for xf in (list(xfs) if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        flags.append(fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])))
    return flags


def _uses_1904(z: zipfile.ZipFile) -> bool:
    root = ET.fromstring(z.read("xl/workbook.xml"))
    pr = root.find(_M + "workbookPr")
    return pr is not None and pr.get("date1904", "0") in ("1", "true")


def serial_date(serial: float, date1904: bool = False) -> dt.date | None:
    """The calendar date of a spreadsheet date serial (time of day dropped)."""
    if serial < 0 or serial > 2958465:
        return None
    if date1904:
        return dt.date(1904, 1, 1) + dt.timedelta(days=int(serial))
    if serial < 60:  # the 1900 system counts a non-existent 29 February 1900
        return dt.date(1899, 12, 31) + dt.timedelta(days=int(serial))
    return dt.date(1899, 12, 30) + dt.timedelta(days=int(serial))


def decode_sheet_values(content: bytes | None, sheet: str) -> list[dict] | None:
    """The displayed values of one sheet, by row: ``[{row_idx, cells: [{col_idx, text, number, date}]}]``.

    Numbers formatted as dates become dates, and every cell of a merged range
    shows the value of its top-left cell. ``None`` when the sheet is missing.
    """
    if not content:
        return None
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheets, shared = _sheet_parts(z)
        part = next((p for n, p in sheets if n == sheet), None)
        if part is None or part not in z.namelist():
            return None
        strings = _shared_strings(z, shared)
        date_flags = _date_styles(z)
        date1904 = _uses_1904(z)
        cells: dict[tuple[int, int], dict] = {}
        merges: list[tuple[int, int, int, int]] = []
        with z.open(part) as f:
            next_row = 1
            for _, elem in ET.iterparse(f, events=("end",)):
                if elem.tag == _M + "mergeCell":
                    m = _RANGE.match(elem.get("ref", ""))
                    if m and m.group(3):
                        merges.append((int(m.group(2)), _col_number(m.group(1)),
                                       int(m.group(4)), _col_number(m.group(3))))
                    continue
                if elem.tag != _M + "row":
                    continue
                r_attr = elem.get("r")
                row_idx = int(r_attr) if r_attr else next_row
                next_row = row_idx + 1
                next_col = 1
                for c in elem.iter(_M + "c"):
                    ref = _REF.match(c.get("r") or "")
                    col_idx = _col_number(ref.group(1)) if ref else next_col
                    next_col = col_idx + 1
                    t = c.get("t", "n")
                    v = c.find(_M + "v")
                    text = number = day = None
                    if t == "inlineStr":
                        is_ = c.find(_M + "is")
                        if is_ is None:
                            continue
                        text = _text_of(is_)
                    elif v is None or v.text is None:
                        continue
                    elif t == "s":
                        text = _shared(strings, v.text)
                    elif t in ("str", "e"):
                        text = v.text
                    else:
                        try:
                            number = float(v.text)
                        except ValueError:
                            text = v.text
                        style = int(c.get("s", "0"))
                        if number is not None and t == "n" and 0 <= style < len(date_flags) and date_flags[style]:
                            day = serial_date(number, date1904)
                    cells[(row_idx, col_idx)] = {"row_idx": row_idx, "col_idx": col_idx, "text": text,
                                                 "number": number, "date": day}
                elem.clear()
        # A merged range can cover whole rows or columns; only the used part of the sheet is filled.
        last_row, last_col = max((r for r, _ in cells), default=0), max((c for _, c in cells), default=0)
        for r1, c1, r2, c2 in merges:
            top = cells.get((r1, c1))
            if top is None:
                continue
            for r in range(r1, min(r2, last_row) + 1):
                for c in range(c1, min(c2, last_col) + 1):
                    if (r, c) != (r1, c1):
                        cells[(r, c)] = {**top, "row_idx": r, "col_idx": c}
        rows: dict[int, list[dict]] = {}
        for (r, c), cell in sorted(cells.items()):
            rows.setdefault(r, []).append(
                {"col_idx": c, "text": cell["text"], "number": cell["number"], "date": cell["date"]})
        return [{"row_idx": r, "cells": cs} for r, cs in rows.items()]
    except DAMAGE:
        return None


_VALUES_TYPE = ArrayType(StructType([
    StructField("row_idx", IntegerType()),
    StructField("cells", ArrayType(StructType([
        StructField("col_idx", IntegerType()),
        StructField("text", StringType()),
        StructField("number", DoubleType()),
        StructField("date", DateType()),
    ]))),
]))


def sheet_values(files: DataFrame, sheet_col: str, id_col: str = "file_id", content_col: str = "content",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per workbook: ``(file_id, *keep, has_sheet, rows)`` with the displayed values of a named sheet."""
    src = spread(files.select(
        files[id_col].cast("bigint").alias("file_id"), *keep,
        files[sheet_col].alias("wanted_sheet"), files[content_col].alias("content"),
    ), "file_id")

    def rows_of(content: bytes | None, wanted: str | None) -> list[dict] | None:
        return decode_sheet_values(content, wanted) if wanted is not None else None

    return _sheet_or_none(src, rows_of, _VALUES_TYPE, keep)
