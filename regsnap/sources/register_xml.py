"""Flattening register XML files: one landed member is one row, and so is its parse.

A file is read whole by an XML parser, so only records directly under the root count, and a truncated
or otherwise malformed file is caught instead of silently losing records. All checks are array
expressions on that row: validation needs no shuffle.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regsnap.sources.xml_reader import read_elements, read_tree

RECORD = "Документ"
IP_CHILD = "ИПВклМСП"
ORG_CHILD = "ОргВклМСП"
REGION_CHILD = "СведМН"
IP_INN = "_ИННФЛ"
ORG_INN = "_ИННЮЛ"
ORG_NAME = "_НаимОрг"
REGION_CODE = "_КодРегион"
PERSON_CHILD = "ФИОИП"
PERSON_NAMES = ["_Фамилия", "_Имя", "_Отчество"]
DATE_ATTR = "_ДатаВклМСП"
CATEGORY_ATTR = "_КатСубМСП"
FILE_ID_ATTR = "_ИдФайл"

# Column widths of the register table: INN up to 20 characters, inclusion date up to 10.
MAX_INN_CHARS = 20
MAX_DATE_CHARS = 10

# Rejection reasons in the order they are checked.
FILE_REASONS = ["empty", "malformed", "no_records"]
RECORD_REASONS = ["missing_inn", "missing_date", "missing_category", "bad_category", "too_long"]


def _children(attrs: list[str]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(a, T.StringType()) for a in attrs]))


# What is kept of a file: every attribute as text, every child as an array in document order.
RECORD_SCHEMA = T.StructType([
    T.StructField(DATE_ATTR, T.StringType()),
    T.StructField(CATEGORY_ATTR, T.StringType()),
    T.StructField(IP_CHILD, T.ArrayType(T.StructType([
        T.StructField(IP_INN, T.StringType()), T.StructField(PERSON_CHILD, _children(PERSON_NAMES))]))),
    T.StructField(ORG_CHILD, _children([ORG_INN, ORG_NAME])),
    T.StructField(REGION_CHILD, _children([REGION_CODE])),
])
FILE_SCHEMA = T.StructType([
    T.StructField(FILE_ID_ATTR, T.StringType()),
    T.StructField(RECORD, T.ArrayType(RECORD_SCHEMA)),
])


_DECL_RE = r"""^(?:\x{EF}\x{BB}\x{BF}|\x{FF}\x{FE}|\x{FE}\x{FF})?<\?xml[^>]*?encoding\s*=\s*["']([^"']*)["']"""


def has_bom(content: Column) -> Column:
    """Content begins with the UTF-8 byte-order mark."""
    return F.substring(content, 1, 3) == F.unhex(F.lit("EFBBBF"))


def _utf16_order(content: Column) -> Column:
    """'LE' or 'BE' if the content begins like UTF-16, with a byte-order mark or a '<'; else NULL."""
    start = F.hex(F.substring(content, 1, 2))
    return F.when(start.isin("FFFE", "3C00"), "LE").when(start.isin("FEFF", "003C"), "BE")


def declared_encoding(content: Column) -> Column:
    """Encoding named in the XML declaration, lower-cased; NULL without one."""
    latin = F.decode(content, "ISO-8859-1")
    bytes_of_ascii = F.when(_utf16_order(content).isNull(), latin).otherwise(F.translate(latin, "\0", ""))
    head = F.substring_index(bytes_of_ascii, "?>", 1)
    enc = F.regexp_extract(head, _DECL_RE, 1)
    return F.when(enc != "", F.lower(enc))


# File contents parsed before their rows are sent on, so that a task holds little more than one file.
_SEND_BYTES = 4 << 20
# Larger files are read element by element, as a tree takes many times the bytes of its file.
_TREE_BYTES = 4 << 20


class _Elements:
    """The elements of one kind in columns: their attributes, where the children of each end, and the children."""

    def __init__(self, kind: T.StructType):
        self.fields = [f.name for f in kind]
        self.children = {f.name: _Elements(f.dataType.elementType) for f in kind if isinstance(f.dataType, T.ArrayType)}
        self.values = {name: [] for name in self.fields if name not in self.children}
        self.ends = {name: [0] for name in self.children}
        self.attributes = [(name[1:], column) for name, column in self.values.items()]
        self.counted = self.attributes[0][1]
        self.closing = [(ends, self.children[name].counted) for name, ends in self.ends.items()]

    def add(self, attributes: dict[str, str]) -> None:
        for name, column in self.attributes:
            column.append(attributes.get(name))

    def close(self) -> None:
        """No more children for the element added last."""
        for ends, children in self.closing:
            ends.append(len(children))

    def add_trees(self, elements: list[ET.Element]) -> None:
        """Add whole elements with their children."""
        for name, column in self.attributes:
            column += [e.get(name) for e in elements]
        for name, ends in self.ends.items():
            found = [e.findall(name) for e in elements]
            ends += list(accumulate(map(len, found), initial=ends[-1]))[1:]
            self.children[name].add_trees(list(chain.from_iterable(found)))

    def cut(self, n: int) -> None:
        """Drop all elements after the first `n`, with their children."""
        for column in self.values.values():
            del column[n:]
        for name, ends in self.ends.items():
            del ends[n + 1:]
            self.children[name].cut(ends[-1])

    def arrow(self, missing: list[bool] | None = None) -> pa.StructArray:
        columns = [pa.array(self.values[name], pa.string()) if name in self.values else
                   pa.ListArray.from_arrays(pa.array(self.ends[name], pa.int32()), self.children[name].arrow())
                   for name in self.fields]
        return pa.StructArray.from_arrays(columns, self.fields, mask=missing and pa.array(missing))


def _read_file(content: bytes, files: _Elements, damaged: bool) -> bool:
    """Add a file and its records to `files`; returns whether it is well-formed. Of one that isn't, the
    records before its first error are kept if `damaged`."""
    root = read_tree(content) if len(content) <= _TREE_BYTES else None
    if root is not None:
        files.add_trees([root])
        return True
    records = files.children[RECORD]
    n_files, open_ = len(files.counted), []

    def start(name: str, attributes: dict[str, str]) -> None:
        if open_:
            element = open_[-1] and open_[-1].children.get(name)
        else:
            element = files
        if element:
            element.add(attributes)
        open_.append(element)

    def end(name: str) -> None:
        element = open_.pop()
        if element and open_:
            element.close()

    whole = read_elements(content, start, end)
    if len(files.counted) == n_files:
        files.add({})
    # A record that the damage cuts short has not been closed.
    records.cut(len(records.ends[ORG_CHILD]) - 1 if whole or damaged else files.ends[RECORD][-1])
    files.close()
    return whole


def _parse(damaged: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, keys = batch.column("content"), batch.drop_columns(["content"])
            first, held, sizes, readable, files = 0, 0, [], [], _Elements(FILE_SCHEMA)
            for at in range(len(batch)):
                content = contents[at].as_py()
                sizes.append(None if content is None else len(content))
                readable.append(_read_file(content or b"", files, damaged))
                held += sizes[-1] or 0
                if held >= _SEND_BYTES or at == len(batch) - 1:
                    out = keys.slice(first, len(sizes))
                    parsed = files.arrow(None if damaged else [not r for r in readable])
                    for name, column in (("n_bytes", pa.array(sizes, pa.int64())), ("readable", pa.array(readable, pa.bool_())),
                                         ("parsed", parsed)):
                        out = out.append_column(name, column)
                    yield out
                    first, held, sizes, readable, files = at + 1, 0, [], [], _Elements(FILE_SCHEMA)
    return run


def parse_members(members: DataFrame, damaged: bool = False) -> DataFrame:
    """Parse each member's bytes: `content` gives way to `n_bytes`, `readable` (well-formed) and
    `parsed` (FILE_SCHEMA; NULL unless readable). With `damaged`, `parsed` also has what an unreadable
    file holds before its first error."""
    keys = members.drop("content")
    schema = T.StructType([*keys.schema.fields, T.StructField("n_bytes", T.LongType()), T.StructField("readable", T.BooleanType()),
                           T.StructField("parsed", FILE_SCHEMA)])
    return members.select(*keys.columns, "content").mapInArrow(_parse(damaged), schema)


def _first(arr: Column, field: str) -> Column:
    return F.try_element_at(arr, F.lit(1))[field]


def record_reason(d: Column) -> Column:
    """First record rule a record breaks, NULL when it passes."""
    ip, org = d[IP_CHILD], d[ORG_CHILD]
    ip_inn, org_inn = _first(ip, IP_INN), _first(org, ORG_INN)
    date, cat = d[DATE_ATTR], d[CATEGORY_ATTR]
    missing_inn = ((F.coalesce(F.size(ip), F.lit(0)) > 0) & ip_inn.isNull()) | \
                  ((F.coalesce(F.size(org), F.lit(0)) > 0) & org_inn.isNull())
    integer = cat.rlike(r"^\s*[+-]?[0-9]+\s*$") & cat.try_cast("int").isNotNull()
    too_long = (F.coalesce(F.char_length(ip_inn), F.lit(0)) > MAX_INN_CHARS) | \
               (F.coalesce(F.char_length(org_inn), F.lit(0)) > MAX_INN_CHARS) | \
               (F.char_length(date) > MAX_DATE_CHARS)
    return (F.when(missing_inn, "missing_inn")
            .when(date.isNull(), "missing_date")
            .when(cat.isNull(), "missing_category")
            .when(~integer, "bad_category")
            .when(too_long, "too_long"))


def validate_members(parsed_members: DataFrame) -> DataFrame:
    """Adds `n_records` (records directly under the root) and `reason` (NULL = accepted)."""
    docs = F.col(f"parsed.{RECORD}")
    n_records = F.coalesce(F.size(docs), F.lit(0))
    first_bad = F.try_element_at(F.filter(F.transform(docs, record_reason), lambda r: r.isNotNull()), F.lit(1))
    reason = (F.when(F.col("n_bytes") == 0, "empty")
              .when(~F.col("readable"), "malformed")
              .when(n_records == 0, "no_records")
              .otherwise(first_bad))
    return parsed_members.withColumn("n_records", n_records.cast("int")).withColumn("reason", reason)


def records(validated: DataFrame, accepted_only: bool = False, damaged: bool = False) -> DataFrame:
    """One row per record directly under the root of each readable file (posexplode keeps
    document order as a 1-based `position`), with the first rule it breaks as `problem`. Carries the
    member columns alongside. With `damaged`, also what was read of unreadable files.
    """
    keep = [c for c in validated.columns if c not in ("parsed",)]
    take = F.lit(True) if damaged else F.col("readable")
    if accepted_only:
        take = take & F.col("reason").isNull()
    exploded = validated.select(*keep, F.col(f"parsed.{FILE_ID_ATTR}").alias("file_id"),
                                F.posexplode(F.when(take, F.col(f"parsed.{RECORD}"))).alias("_pos", "_d"))
    d = F.col("_d")
    return exploded.select(
        *keep, "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        d[DATE_ATTR].alias("included_raw"),
        d[CATEGORY_ATTR].alias("category_raw"),
        F.coalesce(F.size(d[IP_CHILD]), F.lit(0)).cast("int").alias("n_ip"),
        F.coalesce(F.size(d[ORG_CHILD]), F.lit(0)).cast("int").alias("n_org"),
        _first(d[IP_CHILD], IP_INN).alias("inn_ip"),
        _first(d[ORG_CHILD], ORG_INN).alias("inn_ul"),
        _first(d[ORG_CHILD], ORG_NAME).alias("org_name"),
        _first(d[REGION_CHILD], REGION_CODE).alias("region_code"),
        F.concat_ws(" ", *[_first(_first(d[IP_CHILD], PERSON_CHILD), n) for n in PERSON_NAMES]).alias("ip_name"),
        record_reason(d).alias("problem"),
    )


def snapshot_rows(accepted_records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Register rows from records of accepted files: a missing child gives '' for its INN,
    the date stays text and the category becomes an integer. `extra` columns ride along."""
    return accepted_records.select(
        *extra,
        "release_date",
        F.when(F.col("n_ip") > 0, F.col("inn_ip")).otherwise(F.lit("")).alias("inn_ip"),
        F.when(F.col("n_org") > 0, F.col("inn_ul")).otherwise(F.lit("")).alias("inn_ul"),
        "included_raw",
        F.trim(F.col("category_raw")).try_cast("int").alias("category"),
        F.col("member").alias("source_file"),
        "file_id",
    )
