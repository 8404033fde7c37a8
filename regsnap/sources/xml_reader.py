"""Reading register XML as an XML parser sees it: one file at a time, within tasks.

A file is decoded by its declaration and must be well-formed as a whole: comments, CDATA, document
types with entities of their own and namespaces count as the standard has them. What a damaged
file holds before its first error can still be had.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter
from typing import NamedTuple
from xml.parsers import expat

# Character sets that register files are declared in, and the names used for them.
CHARACTER_SETS = {
    "utf-8": ["utf-8", "utf8"],
    "cp1251": ["windows-1251", "cp1251", "cp-1251", "win-1251"],
    "koi8-r": ["koi8-r", "koi8r"],
    "iso8859-5": ["iso-8859-5", "iso8859-5"],
    "cp866": ["cp866", "ibm866", "cp-866", "866"],
    "latin-1": ["iso-8859-1", "latin-1", "latin1", "iso8859-1"],
    "ascii": ["us-ascii", "ascii"],
    "utf-16": ["utf-16", "utf16", "utf-16le", "utf-16be"],
}
_CODECS = {name: codec for codec, names in CHARACTER_SETS.items() for name in names}
# How UTF-16 begins: a byte-order mark or a '<'.
_UTF16_STARTS = {b"\xff\xfe": "utf-16-le", b"<\0": "utf-16-le", b"\xfe\xff": "utf-16-be", b"\0<": "utf-16-be"}
_DECLARED = re.compile(rb"""(?:\xef\xbb\xbf|\xff\xfe|\xfe\xff)?<\?xml[^>]*?encoding\s*=\s*["']([^"']*)["']""")
# Stands between namespace, name and prefix in the names that the parser gives.
_BETWEEN = "\n"


def decoded(content: bytes) -> tuple[str, bool]:
    """The text up to the first bytes that its character set does not have, and whether that is all."""
    wide = _UTF16_STARTS.get(content[:2])
    head = content.partition(b"?\0>" if wide else b"?>")[0]
    declared = _DECLARED.match(head.replace(b"\0", b"") if wide else head)
    name = (declared.group(1).decode("latin-1").lower() if declared else "") or ("utf-16" if wide else "utf-8")
    codec = _CODECS.get(name)
    codec = wide if codec == "utf-16" else codec
    if codec is None:
        return "", False
    try:
        text, whole = content.decode(codec), True
    except UnicodeDecodeError as e:
        text, whole = content[:e.start].decode(codec), False
    return text.removeprefix("\ufeff"), whole


class Element(NamedTuple):
    name: str
    attributes: dict[str, str]
    children: list

    def first(self, name: str) -> Element | None:
        return next((c for c in self.children if c.name == name), None)


def _written(name: str) -> str:
    """A name as the file has it, with its prefix."""
    parts = name.split(_BETWEEN)
    return f"{parts[2]}:{parts[1]}" if len(parts) == 3 else parts[-1]


def read_elements(content: bytes, start, end) -> bool:
    """Report the elements to `start(name, attributes)` and `end(name)`; returns whether the file is well-formed."""
    def begin(name: str, attributes: dict[str, str]) -> None:
        start(_written(name), {_written(k): v for k, v in attributes.items()})

    def unknown(name: str, is_parameter: bool) -> None:
        raise ValueError(f"undefined entity {name}")

    text, whole = decoded(content)
    parser = expat.ParserCreate("utf-8", _BETWEEN)
    parser.namespace_prefixes = True
    # Only prefixes change names, and most files have none.
    parser.StartElementHandler = begin if "xmlns" in text or "xml:" in text else start
    parser.EndElementHandler, parser.SkippedEntityHandler = end, unknown
    try:
        parser.Parse(text.encode(), True)
    except (expat.ExpatError, ValueError):
        return False
    return whole


def read_tree(content: bytes) -> ET.Element | None:
    """The root of a well-formed file without namespaces or a document type, which is most of them; None for
    any other, which `read_elements` reads. It is faster but holds the whole file."""
    text, whole = decoded(content)
    if not whole or "xmlns" in text or "xml:" in text or "<!DOCTYPE" in text:
        return None
    try:
        return ET.fromstring(text.encode(), ET.XMLParser(encoding="utf-8"))
    except ET.ParseError:
        return None


def read_records(content: bytes, record: str) -> tuple[bool, Element | None, list[Element]]:
    """Whether the file is well-formed, its root (without children), and the `record` elements directly
    under it; of a damaged file those that end before the damage."""
    root, records, open_ = None, [], []

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal root
        element = Element(name, attributes, [])
        if not open_:
            root = element
        elif open_[-1] is None or len(open_) == 1 and name != record:
            element = None
        elif len(open_) > 1:
            open_[-1].children.append(element)
        open_.append(element)

    def end(_: str) -> None:
        element = open_.pop()
        if len(open_) == 1 and element is not None:
            records.append(element)

    return read_elements(content, start, end), root, records


def read_paths(content: bytes) -> dict[str, tuple[int, int | None]] | None:
    """Path of every element and attribute -> how often it occurs, and the characters in its longest
    value (None for elements). None if the file is not well-formed."""
    counts, longest, path = Counter(), {}, [""]

    def start(name: str, attributes: dict[str, str]) -> None:
        path.append(f"{path[-1]}/{name}")
        counts[path[-1]] += 1
        for key, value in attributes.items():
            at = f"{path[-1]}/@{key}"
            counts[at] += 1
            longest[at] = max(longest.get(at, 0), len(value))

    return {p: (n, longest.get(p)) for p, n in counts.items()} if read_elements(content, start, lambda _: path.pop()) else None
