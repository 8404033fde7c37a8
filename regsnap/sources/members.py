"""Landed archive members: which ones count as register input, and one copy per name."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.joins import join_checked

XML_SUFFIX = ".xml"


def is_xml_member(member) -> F.Column:
    """Register input files end in exactly '.xml' (case-sensitive: '.XML' is not input)."""
    c = F.col(member) if isinstance(member, str) else member
    return c.endswith(XML_SUFFIX)


def for_releases(register_files: DataFrame, release_date=None) -> DataFrame:
    """Restrict to one release (a date or 'yyyy-MM-dd' text) or keep all when None.
    The filter reaches the Parquet scan."""
    if release_date is None:
        return register_files
    if isinstance(release_date, (_dt.date, str)):
        return register_files.filter(F.col("release_date") == F.to_date(F.lit(str(release_date))))
    return register_files.filter(F.col("release_date") == release_date)


def list_xml_members(register_files: DataFrame) -> DataFrame:
    """Every landed row whose member name ends in '.xml', with its byte length."""
    return (register_files.filter(is_xml_member("member"))
            .select("file_key", "release_date", "member",
                    F.octet_length("content").cast("bigint").alias("n_bytes")))


def _losing_copies(register_files: DataFrame, latest: bool) -> DataFrame:
    # The winner per (release, member) is an aggregate, combined map-side, so a member landed
    # very many times never sorts in one task; losers are every other key (file_key is unique).
    keys = register_files.filter(is_xml_member("member")).select("file_key", "release_date", "member", "landed_at")
    order = F.struct("landed_at", "file_key") if latest else F.struct(
        (-F.unix_micros(F.col("landed_at").cast("timestamp"))).alias("t"), (-F.col("file_key")).alias("k"))
    winners = keys.groupBy("release_date", "member").agg(F.max_by("file_key", order).alias("file_key"))
    return keys.select("file_key").join(winners.select("file_key"), "file_key", "left_anti")


def superseded_copies(register_files: DataFrame) -> DataFrame:
    """file_keys of '.xml' copies that lose to a later landing of the same (release, member):
    the latest landed_at wins, then the greatest file_key. Key-only, so the shuffle is small."""
    return _losing_copies(register_files, latest=True)


def earliest_copy_losers(register_files: DataFrame) -> DataFrame:
    """file_keys of '.xml' copies that are not the earliest landing (then smallest file_key)."""
    return _losing_copies(register_files, latest=False)


def candidate_members(register_files: DataFrame, release_date=None, keep: str = "latest") -> DataFrame:
    """One copy per (release_date, member) of the '.xml' members, with its bytes.

    keep='latest' picks the latest landed copy (the batch load); 'earliest' the first one (the
    stream). Losing copies are found on keys alone and removed with an anti join whose small
    side is broadcast only after a row-count check, so file contents never shuffle for it.
    """
    files = for_releases(register_files, release_date)
    losers = superseded_copies(files) if keep == "latest" else earliest_copy_losers(files)
    xml = files.filter(is_xml_member("member"))
    return join_checked(xml, losers, "file_key", "left_anti")
