"""Text helpers that stay inside Spark: HTML entity decoding, whitespace stripping, cell text."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space, as one regex class; the
# page parser strips these (no-break space included) from every text fragment.
WHITESPACE_CLASS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# One entity at the start of a piece: decimal, hexadecimal or named.
_ENTITY = r"^&(?:#0*([0-9]{1,7})|#[xX]0*([0-9a-fA-F]{1,6})|([A-Za-z][A-Za-z0-9]*));"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, no-break space included."""
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def trim_spaces(c: Column) -> Column:
    """Trim spaces and no-break spaces from both ends (how padded INNs and ledger texts are
    compared)."""
    return F.btrim(c, F.lit(" \u00a0"))


def html_unescape(c: Column) -> Column:
    """Decode numeric and named HTML entities in one pass, so nothing is decoded twice. Unknown
    names and numbers that are no character stay as they are."""
    names = F.create_map(*[F.lit(x) for name, code in sorted(name2codepoint.items()) + [("apos", 39), ("numero", 8470)]
                           for x in (name, code)])

    def piece(p: Column) -> Column:
        dec, hexa, name = (F.regexp_extract(p, _ENTITY, i) for i in (1, 2, 3))
        code = F.when(dec != "", dec.cast("int")).when(hexa != "", F.conv(hexa, 16, 10).cast("int")).when(
            name != "", F.try_element_at(names, name))
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.when(valid, F.concat(char, F.regexp_replace(p, _ENTITY, ""))).otherwise(p)

    return F.when(c.contains("&"), F.array_join(F.transform(F.split(c, "(?=&)"), piece), "")).otherwise(c)


def node_text(html: Column) -> Column:
    """Text of an HTML fragment: every text piece between tags, entity-decoded and stripped,
    joined with no separator; comments are no text; NULL gives ''."""
    pieces = F.split(html, r"(?s)<!--.*?-->|<[^>]*>")
    return F.coalesce(F.array_join(F.transform(pieces, lambda p: strip_ws(html_unescape(p))), ""), F.lit(""))
