"""Tables described by an annotated XML schema: which attribute fills which column, and its type."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.sources.xml_reader import read_records

REGISTER_SCHEMA = os.path.join(os.path.dirname(__file__), "register.xsd")
_XS, _FIELD = "{http://www.w3.org/2001/XMLSchema}", "{urn:schemas-microsoft-com:mapping-schema}field"


class Column(NamedTuple):
    name: str
    type: str
    path: tuple[str, ...]  # elements below the root; none for the root's own attributes
    attribute: str


class TableMapping(NamedTuple):
    root: str
    record: str
    columns: list[Column]

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)


def read_mapping(schema: str) -> TableMapping:
    """The mapping in a schema's text. Its first element is the root, the element below that the
    record; columns come in the order of the elements, each before its children's."""
    top = ET.fromstring(schema.encode()).find(f"{_XS}element")
    if top is None:
        raise ValueError("the schema declares no element")
    columns: list[Column] = []

    def below(node: ET.Element, kind: str) -> Iterator[ET.Element]:
        """Declarations of this kind that belong to the element itself, not to one inside it."""
        for child in node:
            if child.tag == f"{_XS}{kind}":
                yield child
            elif child.tag != f"{_XS}element":
                yield from below(child, kind)

    def take(element: ET.Element, path: tuple[str, ...]) -> None:
        for child in below(element, "element"):
            take(child, (*path, child.get("name")))
        for a in below(element, "attribute"):
            if a.get(_FIELD):
                integer = a.get("type", "").rpartition(":")[2] == "int"
                columns.append(Column(a.get(_FIELD), "int" if integer else "string", path, a.get("name")))

    take(top, ())
    records = [e.get("name") for e in below(top, "element")]
    if len(records) != 1:
        raise ValueError(f"the root must hold one kind of record, not {records}")
    return TableMapping(top.get("name"), records[0], columns)


def _rows(mapping: TableMapping):
    def value(root, record, column: Column) -> str | None:
        element = record if column.path else root
        for name in column.path[1:]:
            element = element and element.first(name)
        return element.attributes.get(column.attribute) if element else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.drop_columns(["content"])
            for i, content in enumerate(c.as_py() for c in batch.column("content")):
                whole, root, records = read_records(content or b"", mapping.record)
                if whole and root.name == mapping.root and records:
                    own = keys.take(pa.array([i] * len(records)))
                    values = [pa.array([value(root, r, c) for r in records], pa.string()) for c in mapping.columns]
                    yield pa.RecordBatch.from_arrays([*own.columns, *values], [*own.schema.names, *(c.name for c in mapping.columns)])
    return run


def shred(files: DataFrame, mapping: TableMapping) -> DataFrame:
    """files(content, ...) -> the other columns and those of the mapping, one row per record directly
    under the root. Of a repeated child the first counts; what is absent is NULL, and so is text that is
    no integer in an integer column. Files with another root or that are not well-formed give no rows."""
    keys = files.drop("content")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema), *(f"`{c.name}` string" for c in mapping.columns)])
    typed = [F.trim(F.col(f"`{c.name}`")).try_cast("int").alias(c.name) if c.type == "int" else F.col(f"`{c.name}`") for c in mapping.columns]
    return files.select(*keys.columns, "content").mapInArrow(_rows(mapping), schema).select(*keys.columns, *typed)
