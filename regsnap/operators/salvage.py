"""Sound records of rejected register files, and what their loss did to the clients' history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.dates import parse_dmy
from regsnap.sources import register_xml as X


def rejected_records(files: DataFrame) -> DataFrame:
    """files(release_date, member, content, ...) that the load rejects -> every record that can be
    read, with its file's `reason` and its own `problem` (NULL if it is sound)."""
    records = X.records(X.validate_members(X.parse_members(files, damaged=True)), damaged=True)
    return X.snapshot_rows(records.filter("reason IS NOT NULL"), extra=("position", "reason", "problem"))


def false_removals(changes: DataFrame, salvaged: DataFrame) -> DataFrame:
    """Clients that a release removed although one of its rejected files names them: the record that
    does, and the next release that added the client again."""
    best = F.max(F.struct(parse_dmy("included_raw").alias("included_on"), "source_file", "category", "reason"))
    named = (salvaged.withColumn("inn", F.explode(F.array("inn_ip", "inn_ul"))).filter("inn <> ''")
             .groupBy("release_date", "inn").agg(best.alias("best")))
    removed = (changes.filter("change_type = 'removed'").select("release_date", "institution_id", "inn")
               .join(named, ["release_date", "inn"]))
    added = changes.filter("change_type = 'added'").select("institution_id", F.col("release_date").alias("added_on"))
    # At most one change per client and release.
    later = (removed.select("release_date", "institution_id").join(added, "institution_id").filter("added_on > release_date")
             .groupBy("release_date", "institution_id").agg(F.min("added_on").alias("readded_on")))
    return removed.join(later, ["release_date", "institution_id"], "left").select(
        "release_date", "institution_id", "inn", "best.source_file", "best.reason", "best.category", "readded_on")
