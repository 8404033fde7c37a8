"""Brute-force reading of register members with the standard library, to check the Spark loader."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

RECORD, IP, ORG, REG = "Документ", "ИПВклМСП", "ОргВклМСП", "СведМН"


def declared(content: bytes):
    m = re.match(rb"""^(?:\xef\xbb\xbf)?<\?xml[^>]*?encoding\s*=\s*["']([^"']*)["']""", content[:256])
    return m.group(1).decode("latin-1").lower() if m and m.group(1) else None


def parse(content: bytes):
    """(reason, n_records, file_id, records) with records as dicts of attribute texts."""
    if len(content) == 0:
        return "empty", 0, None, []
    enc = declared(content) or "utf-8"
    codec = {"utf-8": "utf-8", "utf8": "utf-8", "windows-1251": "cp1251", "cp1251": "cp1251"}.get(enc)
    try:
        text = content.decode(codec)
    except (UnicodeDecodeError, TypeError):
        return "malformed", 0, None, []
    text = text.lstrip("﻿")
    text = re.sub(r"^<\?xml[^>]*\?>", "", text)
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return "malformed", 0, None, []
    docs = root.findall(RECORD)
    recs = []
    for d in docs:
        ip, org, reg = d.findall(IP), d.findall(ORG), d.findall(REG)
        recs.append({
            "included_raw": d.attrib.get("ДатаВклМСП"), "category_raw": d.attrib.get("КатСубМСП"),
            "n_ip": len(ip), "n_org": len(org),
            "inn_ip": ip[0].attrib.get("ИННФЛ") if ip else None,
            "inn_ul": org[0].attrib.get("ИННЮЛ") if org else None,
            "org_name": org[0].attrib.get("НаимОрг") if org else None,
            "region_code": reg[0].attrib.get("КодРегион") if reg else None,
        })
    if not docs:
        return "no_records", 0, root.attrib.get("ИдФайл"), []
    reason = None
    for r in recs:
        cat = r["category_raw"]
        if (r["n_ip"] and r["inn_ip"] is None) or (r["n_org"] and r["inn_ul"] is None):
            reason = "missing_inn"
        elif r["included_raw"] is None:
            reason = "missing_date"
        elif cat is None:
            reason = "missing_category"
        elif not re.fullmatch(r"\s*[+-]?[0-9]+\s*", cat):
            reason = "bad_category"
        elif len(r["inn_ip"] or "") > 20 or len(r["inn_ul"] or "") > 20 or len(r["included_raw"]) > 10:
            reason = "too_long"
        if reason:
            break
    return reason, len(docs), root.attrib.get("ИдФайл"), recs
