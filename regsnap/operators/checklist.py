"""Checklist workbooks: sheet rows to checklist rows, and reconciliation with the history.

A workbook's data runs from row 4 to the first row whose column 1 is empty or that is missing
from the file. That stop is the smallest row number that follows a filled row and is not filled
itself, so no task has to put a workbook's rows in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.functions.dates import parse_dmy, sheet_date
from regsnap.functions.joins import join_spread
from regsnap.functions.text import trim_spaces
from regsnap.functions.windows import checkpoint_df
from regsnap.sources.workbook import read_workbooks

SHEET = "Лист1"
FIRST_DATA_ROW = 4
# 1-based sheet columns of the checklist fields.
COLUMNS = {"row_number": 1, "category": 4, "inn": 6, "included_on": 13, "excluded_on": 14}
CHECKLIST_COLUMNS = ["upload_id", "row_no", "inn", "category", "included_on", "excluded_on", "period_end"]


def cell(n: int) -> Column:
    """Text of 1-based column n; NULL past the array's end or in a NULL row."""
    return F.try_element_at(F.col("cells"), F.lit(n))


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def period_end(uploads: DataFrame) -> DataFrame:
    """(upload_id, period_end): the date in the first 10 characters of period_end_text."""
    return uploads.select("upload_id", parse_dmy(F.substring("period_end_text", 1, 10)).alias("period_end"))


def sheet_data(sheet_rows: DataFrame, sheet: str = SHEET) -> DataFrame:
    """Rows of `sheet` (copies collapsed) with `taken` = part of the data block."""
    body = (sheet_rows.filter((F.col("sheet") == sheet) & (F.col("row_no") >= FIRST_DATA_ROW))
            .dropDuplicates(["upload_id", "sheet", "row_no"]))
    filled = body.filter(~_empty(cell(COLUMNS["row_number"]))).select("upload_id", "row_no")
    after = filled.select("upload_id", (F.col("row_no") + 1).alias("row_no"))
    first = body.select("upload_id", F.lit(FIRST_DATA_ROW).alias("row_no")).distinct()
    stops = after.union(first).join(filled, ["upload_id", "row_no"], "left_anti").groupBy("upload_id").agg(F.min("row_no").alias("stop"))
    return (join_spread(body, stops, ["upload_id"], ["row_no"]).withColumn("taken", F.col("row_no") < F.col("stop"))
            .select(*sheet_rows.columns, "taken"))


def checklist_rows(sheet_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    data = sheet_data(sheet_rows).filter(F.col("taken"))
    rows = data.select(
        "upload_id", "row_no",
        cell(COLUMNS["inn"]).alias("inn"),
        F.trim(cell(COLUMNS["category"])).try_cast("int").alias("category"),
        sheet_date(cell(COLUMNS["included_on"])).alias("included_on"),
        sheet_date(cell(COLUMNS["excluded_on"])).alias("excluded_on"),
        cell(COLUMNS["category"]).alias("_cat_text"),
        cell(COLUMNS["included_on"]).alias("_inc_text"),
        cell(COLUMNS["excluded_on"]).alias("_exc_text"))
    # A row per workbook. Shuffled by upload, all rows of a large workbook would meet in one task.
    return rows.join(F.broadcast(period_end(uploads)), "upload_id")


def upload_checklist(sheet_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    return checklist_rows(sheet_rows, uploads).select(*CHECKLIST_COLUMNS)


def load_workbooks(workbooks: DataFrame, uploads: DataFrame) -> DataFrame:
    """workbooks(upload_id, file, content) -> the checklist rows of every file, and one row with the
    error of each file that can't be used. An empty INN is NULL."""
    read = checkpoint_df(read_workbooks(workbooks, SHEET))
    # A file is an upload of its own here.
    key = F.struct("upload_id", "file").alias("upload_id")
    of_file = workbooks.select("upload_id", "file").join(uploads, "upload_id").select(key, "period_end_text")
    rows = upload_checklist(read.filter("error IS NULL").select(key, F.lit(SHEET).alias("sheet"), "row_no", "cells"), of_file)
    sound = rows.select("upload_id.*", F.lit(None).cast("string").alias("error"), "row_no", F.nullif("inn", F.lit("")).alias("inn"),
                        "category", "included_on", "excluded_on", "period_end")
    return sound.unionByName(read.filter("error IS NOT NULL").select("upload_id", "file", "error"), allowMissingColumns=True)


def upload_summary(sheet_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per upload: rows taken, the row that stopped the data, rows ignored after it, unreadable
    category and date cells, the period end and the number of other sheets."""
    data = sheet_data(sheet_rows)
    sheet_stats = (sheet_rows.filter(F.col("sheet") == SHEET).groupBy("upload_id")
                   .agg(F.max("row_no").alias("_last")))
    # The stop row: after the last taken row (or row 4), if the sheet goes on beyond it.
    stops = (data.groupBy("upload_id")
             .agg(F.max(F.when(F.col("taken"), F.col("row_no"))).alias("_last_taken")))
    rows = checklist_rows(sheet_rows, uploads)
    bad = (rows.groupBy("upload_id")
           .agg(F.count(F.lit(1)).alias("data_rows"),
                F.count_if(~_empty(F.col("_cat_text")) & F.col("category").isNull()).alias("bad_category"),
                F.count_if((~_empty(F.col("_inc_text")) & F.col("included_on").isNull())
                           | (~_empty(F.col("_exc_text")) & F.col("excluded_on").isNull())).alias("bad_dates")))
    others = (sheet_rows.filter(F.col("sheet") != SHEET).groupBy("upload_id")
              .agg(F.count_distinct("sheet").alias("other_sheets")))
    u = period_end(uploads)
    j = (u.join(sheet_stats, "upload_id", "left").join(stops, "upload_id", "left").join(bad, "upload_id", "left")
         .join(others, "upload_id", "left"))
    candidate = F.coalesce(F.col("_last_taken") + 1, F.lit(FIRST_DATA_ROW))
    stop = F.when(candidate <= F.col("_last"), candidate).cast("int")
    rows_after = (sheet_rows.filter(F.col("sheet") == SHEET).select("upload_id", "row_no").distinct()
                  .join(j.select("upload_id", stop.alias("_stop")), "upload_id")
                  .groupBy("upload_id").agg(F.count_if(F.col("row_no") > F.col("_stop")).alias("ignored_rows")))
    return (j.join(rows_after, "upload_id", "left")
            .select("upload_id", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
                    stop.alias("stop_row"), F.coalesce("ignored_rows", F.lit(0)).cast("bigint").alias("ignored_rows"),
                    F.coalesce("bad_category", F.lit(0)).cast("bigint").alias("bad_category"),
                    F.coalesce("bad_dates", F.lit(0)).cast("bigint").alias("bad_dates"), "period_end",
                    F.coalesce("other_sheets", F.lit(0)).cast("bigint").alias("other_sheets")))


def duplicate_inns(checklist: DataFrame) -> DataFrame:
    t = trim_spaces(F.col("inn"))
    return (checklist.withColumn("_t", t).filter(F.col("_t").isNotNull() & (F.col("_t") != ""))
            .groupBy("upload_id", F.col("_t").alias("inn"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("row_no")).alias("row_nos"))
            .filter(F.col("n_rows") > 1))


def latest_upload(uploads: DataFrame) -> DataFrame:
    """The currently loaded checklist's upload: greatest uploaded_at, then greatest upload_id."""
    return uploads.agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_b")).select(
        F.col("_b.upload_id").alias("upload_id"))


def default_report_date(checklist: DataFrame, uploads: DataFrame, today) -> DataFrame:
    """Minimum, as text, of the first 10 characters of the period-end text over the loaded
    checklist's rows; today as dd.MM.yyyy when it has none."""
    texts = checklist.join(uploads.select("upload_id", "period_end_text"), "upload_id")
    today_text = F.date_format(F.to_date(F.lit(str(today))), "dd.MM.yyyy")
    return texts.agg(F.coalesce(F.min(F.substring("period_end_text", 1, 10)), today_text).alias("default_date"))


def valid_on(start: Column, end: Column, d: Column) -> Column:
    return (start <= d) & (end.isNull() | (end > d))


def reconcile(list_rows: DataFrame, history: DataFrame, periods: DataFrame) -> DataFrame:
    """Every list row (upload_id, inn, category) against the history rows (institution_id, inn, category,
    date_start, date_end) valid on the period end of its upload, paired on the trimmed INN, and every valid
    history row that the list of an upload lacks. NULL or empty INNs never pair.

    `periods` has the period_end of each upload_id. Most clients are valid for every upload, so the result
    grows with clients x uploads. Only clients and list rows are shuffled: a client meets the list rows with
    its INN first, and is repeated for the uploads after that, within its task.
    """
    key = F.when(F.col("inn") != "", F.col("inn")).alias("key")
    listed = list_rows.select("upload_id", trim_spaces(F.col("inn")).alias("inn"), F.col("category").cast("int").alias("list_category")).select("*", key)
    # Both are read several times below.
    listed, clients = checkpoint_df(listed), checkpoint_df(history.select(
        "institution_id", trim_spaces(F.col("inn")).alias("inn"), F.col("category").cast("int").alias("history_category"),
        "date_start", "date_end").select("*", key))
    ends = periods.filter("period_end IS NOT NULL").select("upload_id", "period_end")  # a row per workbook

    per_key = (listed.filter("key IS NOT NULL").groupBy("key", "upload_id", "list_category").agg(F.count("*").alias("n"))
               .groupBy("key").agg(F.collect_list(F.struct("upload_id", "list_category", "n")).alias("listed")))
    # Dealt out by number, as each row becomes many.
    tasks = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = join_spread(clients, per_key, ["key"], ["institution_id", "date_start"], "left").repartition(tasks)
    valid = met.join(F.broadcast(ends), valid_on(F.col("date_start"), F.col("date_end"), F.col("period_end")))
    own = F.filter("listed", lambda row: row["upload_id"] == F.col("upload_id"))
    copies = F.flatten(F.transform(own, lambda row: F.array_repeat(row["list_category"], row["n"].cast("int"))))
    status = (F.when(F.col("at").isNotNull(), F.when(F.col("list_category") == F.col("history_category"), "match").otherwise("category_mismatch"))
              .when(F.col("upload_id").isNull(), "only_in_list").otherwise("only_in_history"))
    of_history = valid.select("upload_id", "inn", "institution_id", "history_category", F.posexplode_outer(copies).alias("at", "list_category")).select(
        "upload_id", "inn", "institution_id", "list_category", "history_category", status.alias("status"))

    # The list rows that no valid history row has the INN of. An INN has few different intervals.
    intervals = clients.filter("key IS NOT NULL").groupBy("key").agg(F.collect_set(F.struct("date_start", "date_end")).alias("intervals"))
    of_upload = ends.groupBy("upload_id").agg(F.collect_set("period_end").alias("ends"))
    paired = F.exists("intervals", lambda i: F.exists("ends", lambda end: valid_on(i["date_start"], i["date_end"], end)))
    of_list = (listed.join(intervals, "key", "left").join(F.broadcast(of_upload), "upload_id", "left").filter(~F.coalesce(paired, F.lit(False)))
               .select("upload_id", "inn", F.lit(None).cast("bigint").alias("institution_id"), "list_category",
                       F.lit(None).cast("int").alias("history_category"), F.lit("only_in_list").alias("status")))
    return of_history.union(of_list)
