"""Spreadsheet workbooks (.xlsx) read in parallel with the standard library.

An .xlsx file is a ZIP of XML parts. Each task reads whole workbooks: finds the sheet by name through
workbook.xml and its relations, loads shared strings, and reads the sheet row by row, so only its
cell texts are held (the spreadsheet's row limit bounds them). Workbooks that can't be read whole
are listed with the reason and don't stop the others.
"""

from __future__ import annotations

import io
import re
import struct
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
# What damaged files raise in the ZIP reader, the XML parser and the lookups between the parts.
DAMAGE = (zipfile.BadZipFile, zlib.error, struct.error, ET.ParseError, EOFError, LookupError, ValueError, TypeError, AttributeError,
          NotImplementedError, RuntimeError)
SENT_ROWS = 4096


def column_number(ref: str) -> int:
    """1-based column of a cell reference like 'AB12'."""
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n


def shortest_number_text(value: str) -> str:
    """A numeric cell's value as the shortest plain decimal text (no exponent, integers without '.0')."""
    text = f"{Decimal(repr(float(value))):f}"
    return text.removesuffix(".0")


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    """Name of the part that holds the sheet; None if the workbook has no such sheet."""
    book = ET.fromstring(z.read("xl/workbook.xml"))
    ids = [s.get(f"{{{NS['r']}}}id") for s in book.iter(f"{{{NS['m']}}}sheet") if s.get("name") == sheet]
    if not ids:
        return None
    targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{{{NS['pr']}}}Relationship")}
    target = targets[ids[-1]]
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _elements(z: zipfile.ZipFile, part: str, name: str) -> Iterator[ET.Element]:
    """The part's elements of one name, each forgotten after its turn. The part's checksum is checked at its end."""
    with z.open(part) as stream:
        for _, element in ET.iterparse(stream):
            if element.tag == f"{{{NS['m']}}}{name}":
                yield element
                element.clear()


def _cell(c: ET.Element, shared: list[str]) -> str | None:
    kind, v = c.get("t"), c.find("m:v", NS)
    if kind == "inlineStr":
        inside = c.find("m:is", NS)
        return None if inside is None else _text(inside)
    if v is None or not v.text:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text if kind in ("str", "e", "b") else shortest_number_text(v.text)


def read_sheet(data: bytes, sheet: str) -> list[tuple[int, list]] | None:
    """(row number, cells) of one sheet; trailing empty cells dropped, empty rows left out. None if there is
    no such sheet; raises one of DAMAGE if a part that it needs is damaged."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        part = _sheet_part(z, sheet)
        if part is None:
            return None
        shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in z.namelist() else []
        out = []
        for row in _elements(z, part, "row"):
            cells = {column_number(c.get("r")): text for c in row.findall("m:c", NS) if (text := _cell(c, shared))}
            if cells:
                out.append((int(row.get("r")), [cells.get(i) for i in range(1, max(cells) + 1)]))
    return out


def _read(sheet: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.drop_columns(["content"])
            for i, content in enumerate(batch.column("content").to_pylist()):
                try:
                    rows = read_sheet(content or b"", sheet)
                    error = "no_sheet" if rows is None else None
                except DAMAGE:
                    error = "damaged"
                rows = [(None, None)] if error else rows
                for at in range(0, len(rows), SENT_ROWS):
                    numbers, cells = zip(*rows[at:at + SENT_ROWS])
                    own = keys.take(pa.array([i] * len(numbers)))
                    columns = pa.array([error] * len(numbers), pa.string()), pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))
                    yield pa.RecordBatch.from_arrays([*own.columns, *columns], [*own.schema.names, "error", "row_no", "cells"])
    return run


def read_workbooks(workbooks: DataFrame, sheet: str = "Лист1") -> DataFrame:
    """workbooks(content, ...) -> the other columns with error, row_no and cells of the named sheet.

    A workbook that can't be read gives one row with its error: `damaged` if it is no complete ZIP or a
    part needed for the sheet is not intact, `no_sheet` if it has no such sheet.
    """
    keys = workbooks.drop("content")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema), "error string, row_no int, cells array<string>"])
    return workbooks.select(*keys.columns, "content").mapInArrow(_read(sheet), schema)


def workbook_files(spark, folder: str, glob: str = "*.xlsx") -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
