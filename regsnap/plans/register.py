"""Jobs over the landed register files: listing, flattening, rejection and load summaries.

Every job takes the session and the folder holding the input tables; single-release jobs take
the release date, defaulting to the earliest landed release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap import session, tables
from regsnap.functions.dates import date_text_form
from regsnap.functions.windows import checkpoint_df
from regsnap.operators import census, snapshot as S
from regsnap.operators.backfill import backfill
from regsnap.operators.pages import ledger_dates
from regsnap.plans.common import first_release, job, snapshot_store, snapshots, table, validated
from regsnap.sources import members as M
from regsnap.sources import register_xml as X


@job
def list_xml_members(spark: SparkSession, data_dir: str) -> DataFrame:
    files = table(spark, data_dir, tables.REGISTER_FILES).select("file_key", "release_date", "member", "content")
    return M.list_xml_members(files)


@job
def register_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every readable candidate file, all releases, before validation."""
    return snapshot_store(spark, data_dir).records().drop("accepted", "ip_name")


@job
def load_release_snapshot(spark: SparkSession, data_dir: str, release_date=None) -> DataFrame:
    """Flatten one release, write its snapshot and rejected files per release, return the rows."""
    r = release_date or first_release(spark, data_dir)
    return snapshots(spark, data_dir, r)


@job
def quarantine_rejected_files(spark: SparkSession, data_dir: str, release_date=None) -> DataFrame:
    """Rejected members of one release with their first failing rule, stored per release."""
    r = release_date or first_release(spark, data_dir)
    return snapshot_store(spark, data_dir, r).quarantine(r)


def _file_results(spark: SparkSession, data_dir: str, release_date) -> DataFrame:
    """What became of each file: a short row each, kept so that no file is parsed again."""
    return checkpoint_df(validated(spark, data_dir, release_date).select("release_date", "member", "n_records", "reason"))


@job
def load_summary(spark: SparkSession, data_dir: str, release_date=None) -> DataFrame:
    r = release_date or first_release(spark, data_dir)
    return S.load_summary(_file_results(spark, data_dir, r))


@job
def files_before_failure(spark: SparkSession, data_dir: str, release_date=None) -> DataFrame:
    r = release_date or first_release(spark, data_dir)
    return S.files_before_failure(_file_results(spark, data_dir, r))


@job
def register_category_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per release, kind and category: the minimal end-to-end job (parse, validate, publish
    the snapshot of every release, count)."""
    return census.register_category_census(snapshots(spark, data_dir))


@job
def member_encoding_census(spark: SparkSession, data_dir: str) -> DataFrame:
    files = table(spark, data_dir, tables.REGISTER_FILES).select("file_key", "release_date", "member", "landed_at",
                                                                 "content")
    cands = M.candidate_members(files)
    declared = F.coalesce(X.declared_encoding(F.col("content")), F.lit("none"))
    return (cands.groupBy("release_date", declared.alias("declared"), X.has_bom(F.col("content")).alias("bom"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum(F.octet_length("content")).cast("bigint").alias("n_bytes")))


@job
def relanded_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """(archive, member) pairs landed more than once; copies compared by content hash and
    length, so contents never shuffle."""
    files = table(spark, data_dir, tables.REGISTER_FILES).select("archive", "member", "landed_at", "content")
    digest = F.struct(F.sha2("content", 256).alias("h"), F.octet_length("content").alias("n"))
    return (files.groupBy("archive", "member")
            .agg(F.count(F.lit(1)).alias("n_landings"), F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"), F.min(digest).alias("_lo"), F.max(digest).alias("_hi"))
            .filter(F.col("n_landings") > 1)
            .select("archive", "member", "n_landings", "first_landed_at", "last_landed_at",
                    (F.col("_lo") == F.col("_hi")).alias("same_bytes")))


def late_rows(files: DataFrame) -> DataFrame:
    """Rows landed at or after the first landing of the next release."""
    starts = files.groupBy("release_date").agg(F.min("landed_at").alias("_start"))
    w = Window.orderBy("release_date")
    # One row per release: the ordered pass over releases is bounded by their number.
    nxt = starts.withColumn("next_start", F.lead("_start").over(w)).select("release_date", "next_start")
    return files.join(F.broadcast(nxt), "release_date").filter(F.col("landed_at") >= F.col("next_start"))


@job
def late_landed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    files = table(spark, data_dir, tables.REGISTER_FILES).select("file_key", "release_date", "member", "landed_at")
    late = late_rows(files)
    hours = F.floor((F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("next_start").cast("timestamp"))) / F.lit(3_600_000_000)).cast("bigint")
    return late.select("file_key", "release_date", "member", "landed_at", hours.alias("hours_late"))


@job
def release_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    files = table(spark, data_dir, tables.REGISTER_FILES).select("file_key", "release_date", "member", "landed_at",
                                                                 "content")
    keys = files.select("file_key", "release_date", "member", "landed_at")
    v = S.validated_members(files)
    per_release = (v.groupBy("release_date")
                   .agg(F.count(F.lit(1)).alias("n_candidates"), F.count_if(F.col("reason").isNull()).alias("n_accepted"),
                        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
                        F.sum(F.when(F.col("reason").isNull(), F.col("n_records")).otherwise(0)).cast("bigint")
                        .alias("n_rows")))
    late_flag = late_rows(keys).select("file_key", F.lit(True).alias("_late"))
    xml = keys.filter(M.is_xml_member("member")).join(late_flag, "file_key", "left")
    n_late = (xml.groupBy("release_date", "member").agg(F.bool_and(F.col("_late").isNotNull()).alias("_all_late"))
              .groupBy("release_date").agg(F.count_if("_all_late").alias("n_late")))
    last = keys.groupBy("release_date").agg(F.max("landed_at").alias("last_landed_at"))
    out = last.join(per_release, "release_date", "left").join(n_late, "release_date", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select("release_date", z("n_candidates"), z("n_accepted"), z("n_rejected"), z("n_rows"), z("n_late"),
                      "last_landed_at")


@job
def landing_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    files = table(spark, data_dir, tables.REGISTER_FILES).select("release_date", "member", "landed_at")
    first = (files.filter(M.is_xml_member("member")).groupBy("release_date", "member")
             .agg(F.min("landed_at").alias("_first")))
    latency = ((F.unix_micros(F.col("_first").cast("timestamp")) - F.unix_micros(F.col("release_date").cast("timestamp"))) / F.lit(3_600_000_000.0))
    q = F.percentile_approx(latency, [0.5, 0.9, 0.99], accuracy)
    return (first.groupBy("release_date").agg(F.count(F.lit(1)).alias("n_members"), q.alias("_q"))
            .select("release_date", "n_members", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


@job
def tax_id_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = snapshot_store(spark, data_dir).records()
    anomaly = (F.when((F.col("n_ip") >= 1) & (F.col("n_org") >= 1), "both")
               .when((F.col("n_ip") == 0) & (F.col("n_org") == 0), "neither")
               .when((F.col("n_ip") > 1) | (F.col("n_org") > 1), "repeated_child"))
    return (recs.withColumn("anomaly", anomaly).filter(F.col("anomaly").isNotNull())
            .select("release_date", "source_file", "position", "anomaly", "n_ip", "n_org"))


@job
def inclusion_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = snapshots(spark, data_dir)
    return snap.groupBy("release_date", date_text_form(F.col("included_raw")).alias("form")).agg(
        F.count(F.lit(1)).alias("n_rows"))


@job
def pending_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    files = table(spark, data_dir, tables.REGISTER_FILES).select("release_date", "member", "landed_at")
    loaded = ledger_dates(table(spark, data_dir, tables.LOAD_LEDGER))
    per = (files.groupBy("release_date")
           .agg(F.count_if(M.is_xml_member("member")).alias("n_members"), F.min("landed_at").alias("first_landed_at"),
                F.max("landed_at").alias("last_landed_at")))
    return per.join(F.broadcast(loaded), "release_date", "left_anti")


# DuckDB statements of the jobs that need no XML parsing, used to test them.
LIST_XML_MEMBERS_SQL = """
SELECT file_key, release_date, member, octet_length(content) AS n_bytes
FROM register_files WHERE suffix(member, '.xml')
"""

RELANDED_MEMBERS_SQL = """
SELECT archive, member, count(*) AS n_landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT md5(content)) = 1 AS same_bytes
FROM register_files GROUP BY archive, member HAVING count(*) > 1
"""

LATE_LANDED_MEMBERS_SQL = """
WITH s AS (SELECT release_date, min(landed_at) AS start FROM register_files GROUP BY 1),
n AS (SELECT release_date, lead(start) OVER (ORDER BY release_date) AS next_start FROM s)
SELECT f.file_key, f.release_date, f.member, f.landed_at,
       CAST(floor(epoch_us(f.landed_at - n.next_start) / 3600000000.0) AS BIGINT) AS hours_late
FROM register_files f JOIN n USING (release_date) WHERE f.landed_at >= n.next_start
"""

PENDING_RELEASES_SQL = """
WITH l AS (SELECT DISTINCT try_strptime(trim(release_text), '%d.%m.%Y')::DATE AS r FROM load_ledger)
SELECT release_date, count(*) FILTER (WHERE suffix(member, '.xml')) AS n_members,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM register_files WHERE release_date NOT IN (SELECT r FROM l WHERE r IS NOT NULL) GROUP BY release_date
"""


@job
def rejection_reasons_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release and rejection reason: rejected candidate files, the records they held and
    their bytes, over every release at once."""
    rej = snapshot_store(spark, data_dir).quarantine(with_bytes=True)
    return (rej.groupBy("release_date", "reason")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_records").cast("bigint").alias("n_records"),
                 F.sum("n_bytes").cast("bigint").alias("n_bytes")))


@job
def backfill_release_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows of the earlier releases whose archives were kept; unreadable archives and
    rejected files are stored beside them with their reasons."""
    root = session.state_root(spark, data_dir, "backfill")
    return backfill(table(spark, data_dir, tables.RELEASE_ARCHIVES), root, "register_backfill").register
