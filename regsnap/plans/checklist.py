"""Jobs over uploaded checklist workbooks: the loaded checklist and its reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap import session, tables
from regsnap.functions.text import trim_spaces
from regsnap.operators import checklist as K
from regsnap.operators import entities as E
from regsnap.plans.clients import replayed_store
from regsnap.plans.common import job, latest_upload_id, table
from regsnap.plans.common import snapshot_store


def _sheets(spark, data_dir, upload_id=None):
    rows = table(spark, data_dir, tables.SHEET_ROWS)
    ups = table(spark, data_dir, tables.CHECKLIST_UPLOADS)
    if upload_id is not None:
        rows = rows.filter(F.col("upload_id") == F.lit(upload_id))
        ups = ups.filter(F.col("upload_id") == F.lit(upload_id))
    return rows, ups


def checklist_rows_all(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, ups = _sheets(spark, data_dir)
    return K.upload_checklist(rows, ups)


@job
def upload_checklist(spark: SparkSession, data_dir: str, upload_id=None) -> DataFrame:
    """Replace the stored checklist with one upload's rows (an empty result empties it)."""
    u = upload_id if upload_id is not None else latest_upload_id(spark, data_dir)
    rows, ups = _sheets(spark, data_dir, u)
    path = f"{session.state_root(spark, data_dir, 'checklist')}/checklist"
    K.upload_checklist(rows, ups).write.mode("overwrite").parquet(path)
    schema = ("upload_id bigint, row_no int, inn string, category int, included_on date, excluded_on date, "
              "period_end date")
    return spark.read.schema(schema).parquet(path)


@job
def checklist_upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, ups = _sheets(spark, data_dir)
    return K.upload_summary(rows, ups)


@job
def checklist_duplicate_inns(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.duplicate_inns(checklist_rows_all(spark, data_dir))


@job
def default_report_date(spark: SparkSession, data_dir: str, today=None) -> DataFrame:
    u = latest_upload_id(spark, data_dir)
    rows, ups = _sheets(spark, data_dir, u)
    if today is None:
        today = ups.agg(F.max(F.to_date("uploaded_at"))).first()[0]
    if today is None:  # nothing was uploaded
        return spark.createDataFrame([], "default_date string")
    return K.default_report_date(K.upload_checklist(rows, ups), ups, today)


def _dated_history(spark, data_dir) -> DataFrame:
    """History rows for use on any date, under the replay up to that date: rows opened by later steps do
    not count, rows ended by them still do."""
    h = replayed_store(spark, data_dir).history()
    return h.withColumn("date_start", F.when(F.col("date_start").isNotNull(), F.greatest("date_start", "opened_in")))


def reconcile_for_uploads(spark: SparkSession, data_dir: str, uploads: DataFrame) -> DataFrame:
    """Reconcile the given rows of the upload table (each against the history as of its own period end)."""
    rows = table(spark, data_dir, tables.SHEET_ROWS).join(uploads.select("upload_id").distinct(), "upload_id", "left_semi")
    return _reconcile_rows(spark, data_dir, rows, uploads)


def _reconcile(spark, data_dir, upload_id=None):
    rows, ups = _sheets(spark, data_dir, upload_id)
    return _reconcile_rows(spark, data_dir, rows, ups)


def _reconcile_rows(spark, data_dir, rows, ups):
    cl = K.upload_checklist(rows, ups)
    lst = cl.filter(F.col("included_on") <= F.col("period_end")).filter(
        F.col("excluded_on").isNull() | (F.col("excluded_on") > F.col("period_end")))
    return K.reconcile(lst, _dated_history(spark, data_dir), K.period_end(ups))


@job
def reconcile_checklist(spark: SparkSession, data_dir: str, upload_id=None) -> DataFrame:
    u = upload_id if upload_id is not None else latest_upload_id(spark, data_dir)
    return _reconcile(spark, data_dir, u)


@job
def reconcile_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconcile(spark, data_dir)


@job
def checklist_vs_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-force checklist row against the entity state of the release in force at its
    upload's period end (the greatest non-empty release on or before it)."""
    rows, ups = _sheets(spark, data_dir)
    cl = K.upload_checklist(rows, ups)
    store = snapshot_store(spark, data_dir)
    states = E.entity_states(store.snapshot())
    rels = store.snapshot().select("release_date").distinct()
    periods = K.period_end(ups)
    # Releases and uploads are both short lists; pick the release in force per upload.
    in_force = (periods.join(F.broadcast(rels), F.col("release_date") <= F.col("period_end"), "left")
                .groupBy("upload_id").agg(F.max("release_date").alias("register_release")))
    lst = (cl.filter(F.col("included_on") <= F.col("period_end"))
           .filter(F.col("excluded_on").isNull() | (F.col("excluded_on") > F.col("period_end")))
           .join(in_force, "upload_id", "left").withColumn("inn", trim_spaces(F.col("inn"))))
    st = states.select(F.col("release_date").alias("register_release"), "inn",
                       F.col("category").alias("register_category"))
    j = lst.join(st, ["register_release", "inn"], "left")
    status = (F.when(F.col("register_category").isNull(), "not_in_register")
              .when(F.col("register_category").eqNullSafe(F.col("category")), "match")
              .otherwise("category_mismatch"))
    return j.select("upload_id", "row_no", "inn", F.col("category").alias("list_category"), "register_release",
                    "register_category", status.alias("status"))


# DuckDB statements of the checklist jobs, used to test them. The loaded checklist is the
# latest upload's.
_CHECKLIST_CTE = """
WITH rows AS (SELECT DISTINCT ON (upload_id, row_no) upload_id, row_no, cells FROM sheet_rows WHERE sheet = 'Лист1'),
good AS (SELECT upload_id, row_no FROM rows WHERE row_no >= 4 AND coalesce(cells[1], '') <> ''),
cand AS (SELECT upload_id, 4 AS s FROM checklist_uploads UNION ALL SELECT upload_id, row_no + 1 FROM good),
stops AS (SELECT c.upload_id, min(c.s) AS s FROM cand c
          WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.upload_id = c.upload_id AND g.row_no = c.s)
          GROUP BY 1),
pe AS (SELECT upload_id, period_end_text, try_strptime(substr(period_end_text, 1, 10), '%d.%m.%Y')::DATE AS period_end
       FROM checklist_uploads),
cl AS (
  SELECT r.upload_id, r.row_no, r.cells[6] AS inn, TRY_CAST(trim(r.cells[4]) AS INTEGER) AS category,
         CASE WHEN regexp_full_match(r.cells[13], '\\s*[0-9]+(\\.[0-9]+)?\\s*')
              THEN DATE '1899-12-30' + CAST(floor(CAST(trim(r.cells[13]) AS DOUBLE)) AS INTEGER)
              ELSE try_strptime(r.cells[13], '%d.%m.%Y')::DATE END AS included_on,
         CASE WHEN regexp_full_match(r.cells[14], '\\s*[0-9]+(\\.[0-9]+)?\\s*')
              THEN DATE '1899-12-30' + CAST(floor(CAST(trim(r.cells[14]) AS DOUBLE)) AS INTEGER)
              ELSE try_strptime(r.cells[14], '%d.%m.%Y')::DATE END AS excluded_on,
         pe.period_end, r.cells
  FROM rows r JOIN stops s USING (upload_id) JOIN pe USING (upload_id)
  WHERE r.row_no >= 4 AND r.row_no < s.s
),
latest AS (SELECT upload_id FROM checklist_uploads ORDER BY uploaded_at DESC, upload_id DESC LIMIT 1)
"""

UPLOAD_CHECKLIST_SQL = _CHECKLIST_CTE + """
SELECT upload_id, row_no, inn, category, included_on, excluded_on, period_end FROM cl
WHERE upload_id = (SELECT upload_id FROM latest)
"""

CHECKLIST_DUPLICATE_INNS_SQL = _CHECKLIST_CTE + """
SELECT upload_id, trim(inn) AS inn, count(*) AS n_rows, list_sort(list(row_no)) AS row_nos FROM cl
WHERE inn IS NOT NULL AND trim(inn) <> '' GROUP BY 1, 2 HAVING count(*) > 1
"""

DEFAULT_REPORT_DATE_SQL = _CHECKLIST_CTE + """
SELECT coalesce(min(substr(pe.period_end_text, 1, 10)),
                (SELECT strftime(max(uploaded_at)::DATE, '%d.%m.%Y') FROM checklist_uploads
                 WHERE upload_id = (SELECT upload_id FROM latest))) AS default_date
FROM cl JOIN pe USING (upload_id) WHERE cl.upload_id = (SELECT upload_id FROM latest)
"""

CHECKLIST_UPLOAD_SUMMARY_SQL = _CHECKLIST_CTE + """,
last AS (SELECT upload_id, max(row_no) AS last_row FROM rows GROUP BY 1),
stop AS (SELECT s.upload_id, CASE WHEN s.s <= l.last_row THEN s.s END AS stop_row
         FROM stops s LEFT JOIN last l USING (upload_id)),
agg AS (SELECT upload_id, count(*) AS data_rows,
               count(*) FILTER (WHERE coalesce(cells[4], '') <> '' AND category IS NULL) AS bad_category,
               count(*) FILTER (WHERE (coalesce(cells[13], '') <> '' AND included_on IS NULL)
                                   OR (coalesce(cells[14], '') <> '' AND excluded_on IS NULL)) AS bad_dates
        FROM cl GROUP BY 1),
ign AS (SELECT r.upload_id, count(*) AS ignored_rows FROM rows r JOIN stop s USING (upload_id)
        WHERE r.row_no > s.stop_row GROUP BY 1),
oth AS (SELECT upload_id, count(DISTINCT sheet) AS other_sheets FROM sheet_rows WHERE sheet <> 'Лист1' GROUP BY 1)
SELECT pe.upload_id, coalesce(agg.data_rows, 0) AS data_rows, stop.stop_row, coalesce(ign.ignored_rows, 0) AS ignored_rows,
       coalesce(agg.bad_category, 0) AS bad_category, coalesce(agg.bad_dates, 0) AS bad_dates, pe.period_end,
       coalesce(oth.other_sheets, 0) AS other_sheets
FROM pe LEFT JOIN stop USING (upload_id) LEFT JOIN agg USING (upload_id) LEFT JOIN ign USING (upload_id)
LEFT JOIN oth USING (upload_id)
"""
