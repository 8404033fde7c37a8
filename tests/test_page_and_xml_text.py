"""Entities, table classes and text around the XML root, on snippets made up here."""

import xml.etree.ElementTree as ET

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regsnap.functions.text import html_unescape
from regsnap.operators.pages import has_table
from regsnap.sources import register_xml
from regsnap.sources.register_xml import declared_encoding, parse_members
from regsnap.sources.xml_reader import read_paths, read_records


def test_entities_are_decoded_once(spark):
    cases = {"&euro;&middot;&trade;": "€·™", "&#38;lt;": "&lt;", "&amp;lt;": "&lt;", "&#128512;": "😀", "&#x1F600;x": "😀x",
             "&nosuch; & &#0;": "&nosuch; & &#0;", "a&nbsp;b&laquo;": "a\xa0b«", "plain": "plain"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.u for r in df.select("t", html_unescape(F.col("t")).alias("u")).collect()} == cases


def test_table_class_is_a_whole_name_of_the_class_attribute(spark):
    cases = {'<table class="border_table">x</table>': True, "<table id='a' class='wide border_table'>x</table>": True,
             "<table class=border_table>x</table>": True, '<table class="no-border_table">x</table>': False,
             '<table data-class="border_table">x</table>': False, "<table>class='border_table'</table>": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.u for r in df.select("t", has_table(F.col("t")).alias("u")).collect()} == cases


DOC = '<Документ ДатаВклМСП="10.09.2022" КатСубМСП="1"><ИПВклМСП ИННФЛ="1"/></Документ>'


ROOT = f'<Файл ИдФайл="a">{DOC}</Файл>'
FILES = [
    ROOT, f"{ROOT}<!-- end -->\n<?pi x?>", f"<?xml version='1.0'?>\n<?pi\n a?><!-- two\nlines -->{ROOT}", ROOT[:-1] + " >",
    f"<!DOCTYPE Файл [<!ELEMENT Файл ANY>]>{ROOT}", f"<!DOCTYPE Файл [<!ENTITY a ']>'><!-- ]> -->]>{ROOT}", f'<!DOCTYPE Файл SYSTEM "a>b">{ROOT}',
    f"<!DOCTYPE Файл [<!ENTITY e '5'>]><Файл ИдФайл='&e;'>{DOC}&e;</Файл>", f"<Файл><Файл>{DOC}</Файл>{DOC}</Файл>",
    f"<Файл><!-- </Файл> -->{DOC}</Файл>", f"<Файл><![CDATA[</Файл>]]>{DOC}</Файл>", f"<Файл xmlns:x='u' x:a='1'>{DOC}<x:b/></Файл>", "<Файл/>",
    # Not well-formed:
    ROOT + ROOT, f"{ROOT}junk", ROOT.replace("</Файл>", "</Файл>junk</Файл>"), ROOT[:-3], f"<Файл><x:b/>{DOC}</Файл>",
    f"{ROOT}<!-- a -- b -->", f"{ROOT}<?xml version='1.0'?>", f"<Файл>{DOC}&nosuch;</Файл>", f"<Файл a='1' a='2'>{DOC}</Файл>", f"<Файл a=1>{DOC}</Файл>",
]


def test_readable_files_are_the_well_formed_ones(spark):
    def records(text):
        try:
            return len(ET.fromstring(text.encode()).findall("Документ"))
        except ET.ParseError:
            return None
    df = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(FILES)], "i int, content binary")
    got = {r.i: len(r.parsed["Документ"]) if r.readable else None for r in parse_members(df).collect()}
    assert got == {i: records(t) for i, t in enumerate(FILES)}
    assert sum(n is None for n in got.values()) == 10


@pytest.mark.parametrize("name", ["utf-8", "windows-1251", "koi8-r", "iso-8859-5", "cp866", "utf-16"])
def test_damaged_files_keep_what_stands_before_the_damage(name):
    text = f'<?xml version="1.0" encoding="{name}"?><Файл ИдФайл="Ёж">{DOC}{DOC}<b>{DOC}</b>{DOC}'
    for tail, count in (("</Файл>", 3), ("", 3), ("</b>", 3), (f"<{DOC}", 3)):
        whole, root, records = read_records((text + tail).encode(name), "Документ")
        assert (whole, root.attributes, len(records)) == (tail == "</Файл>", {"ИдФайл": "Ёж"}, count)
    assert read_records(text.encode("utf-8").replace(b"utf-8", b"ebcdic"), "Документ")[0] is False


def test_undecodable_bytes_end_a_file():
    whole, _, records = read_records(f"<Файл>{DOC}".encode() + b"\xff" + f"{DOC}</Файл>".encode(), "Документ")
    assert not whole and len(records) == 1


def test_paths_of_a_file():
    text = "<a x='1'><b x='&lt;&#233;'/><b/><p:c xmlns:p='u' p:d=''/></a>"
    assert read_paths(text.encode()) == {"/a": (1, None), "/a/@x": (1, 1), "/a/b": (2, None), "/a/b/@x": (1, 2), "/a/p:c": (1, None), "/a/p:c/@p:d": (1, 0)}
    assert read_paths(text[:-1].encode()) is None


def test_long_declaration(spark):
    text = "<?xml version='1.0'" + " " * 400 + "encoding='windows-1251'?><a/>"
    df = spark.createDataFrame([(bytearray(text.encode()),)], "content binary")
    assert df.select(declared_encoding(F.col("content"))).first()[0] == "windows-1251"


@pytest.mark.parametrize("damaged", [False, True])
def test_small_and_large_files_are_read_alike(monkeypatch, damaged):
    nested = f"<Файл ИдФайл='1'><x>{DOC}</x>{DOC}<Документ ДатаВклМСП='a'><ОргВклМСП/><ОргВклМСП ИННЮЛ='&lt;'/></Документ></Файл>"
    batch = pa.record_batch({"content": [t.encode() for t in [*FILES, nested, ""]]})
    small = list(register_xml._parse(damaged)([batch]))
    monkeypatch.setattr(register_xml, "_TREE_BYTES", -1)
    assert small == list(register_xml._parse(damaged)([batch]))
