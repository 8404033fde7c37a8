"""The register's information page: its release table, release metadata and the poll decision.

Pages are parsed with regular expressions inside Spark: the release table is flat, so taking
the first table whose class names border_table, its rows and their cells needs no HTML parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.dates import expected_release_date, format_dmy, parse_dmy
from regsnap.functions.text import node_text
from regsnap.functions.text import trim_spaces

TABLE_CLASS = "border_table"
LINK_ROW = "8"
DATE_ROW = "12"


def _table_re(css_class: str) -> str:
    """A table whose class attribute holds `css_class` as one of its names."""
    name = rf"(?:[^\"'>]*\s)?{css_class}(?:\s[^\"'>]*)?"
    attributes = r"""(?:\s+[^\s=>"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"']+))?)*?"""
    return (rf"""(?is)<table{attributes}\s+class\s*=\s*(?:"{name}"|'{name}'|{css_class}(?=[\s>]))[^>]*>(.*?)</table\s*>""")


def has_table(html, css_class: str = TABLE_CLASS):
    """The page holds a table whose class names `css_class`."""
    return F.coalesce(html.rlike(_table_re(css_class)), F.lit(False))


def table_rows(pages: DataFrame, css_class: str = TABLE_CLASS) -> DataFrame:
    """One row per table row with at least one td: page_id, row_pos, n_cells, cells (texts)."""
    table_re = _table_re(css_class)
    with_table = pages.select("page_id", F.regexp_extract("html", table_re, 1).alias("_t"),
                              F.col("html").rlike(table_re).alias("has_table"))
    pieces = F.split(F.col("_t"), r"(?i)<tr\b")
    rows = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0)))
    exploded = with_table.filter("has_table").select("page_id", F.posexplode(rows).alias("_p", "_row"))
    cells = F.regexp_extract_all(F.col("_row"), F.lit(r"(?is)<td\b[^>]*>(.*?)(?:</td\s*>|(?=<td\b)|$)"), 1)
    with_cells = exploded.select("page_id", "_p", F.transform(cells, node_text).alias("cells")).filter(
        F.size("cells") > 0)
    w = Window.partitionBy("page_id").orderBy("_p")
    return with_cells.select("page_id", F.row_number().over(w).cast("int").alias("row_pos"),
                             F.size("cells").cast("int").alias("n_cells"), "cells")


def html_table_rows(pages: DataFrame) -> DataFrame:
    rows = table_rows(pages)
    c = lambda n: F.try_element_at(F.col("cells"), F.lit(n))
    return rows.select("page_id", "row_pos", "n_cells", c(1).alias("number"), c(2).alias("name"),
                       c(3).alias("value"))


def release_metadata(pages: DataFrame) -> DataFrame:
    """Per page: link (row 8's value text), date_last_change (row 12's) and an error:
    'no_table', 'cell_count' (a td row without exactly three cells) or 'missing_key'."""
    rows = html_table_rows(pages)
    per_page = (rows.groupBy("page_id")
                .agg(F.count_if(F.col("n_cells") != 3).alias("_bad"),
                     F.max_by("value", F.when(F.col("number") == LINK_ROW, F.col("row_pos"))).alias("_link"),
                     F.max_by("value", F.when(F.col("number") == DATE_ROW, F.col("row_pos"))).alias("_date"),
                     F.count_if(F.col("number") == LINK_ROW).alias("_n8"),
                     F.count_if(F.col("number") == DATE_ROW).alias("_n12")))
    j = pages.select("page_id", "fetched_at", has_table(F.col("html")).alias("_has")).join(per_page, "page_id", "left")
    error = (F.when(~F.col("_has"), "no_table").when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, "cell_count")
             .when(F.coalesce(F.col("_n8"), F.lit(0)) == 0, "missing_key")
             .when(F.coalesce(F.col("_n12"), F.lit(0)) == 0, "missing_key"))
    return j.withColumn("error", error).select(
        "page_id", "fetched_at", F.when(F.col("error").isNull(), F.col("_link")).alias("link"),
        F.when(F.col("error").isNull(), F.col("_date")).alias("date_last_change"), "error")


def page_status_timeline(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    j = pages.select("page_id", "fetched_at", "status").join(metadata.select("page_id", "error", "date_last_change"),
                                                          "page_id")
    day = F.to_date("fetched_at")
    last_ok = F.max_by("date_last_change", F.when(F.col("error").isNull(), F.struct("fetched_at", "page_id")))
    return (j.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n_fetches"), F.count_if(F.col("status") == 200).alias("n_ok"),
                 F.count_if(F.col("error").isNotNull()).alias("n_error"), last_ok.alias("last_announced")))


def ledger_dates(ledger: DataFrame) -> DataFrame:
    """Readable ledger dates (trimmed release_text as d.M.yyyy), distinct."""
    return (ledger.select(parse_dmy(trim_spaces(F.col("release_text"))).alias("release_date"))
            .filter(F.col("release_date").isNotNull()).distinct())


def due_check(metadata: DataFrame, ledger: DataFrame, today) -> DataFrame:
    """Whether this month's release is due on `today`: one row."""
    t = F.to_date(F.lit(str(today)))
    expected = expected_release_date(t)
    end_of_today = F.to_timestamp(F.date_add(t, 1))
    ok = metadata.filter(F.col("error").isNull() & (F.col("fetched_at") < end_of_today))
    announced = ok.agg(F.max_by("date_last_change", F.struct("fetched_at", "page_id")).alias("announced"))
    in_ledger = (ledger.agg(F.max((trim_spaces(F.col("release_text")) == format_dmy(expected)).cast("int")).alias("_in")))
    # Both sides are single-row aggregates.
    j = announced.withColumn("_k", F.lit(1)).join(in_ledger.withColumn("_k", F.lit(1)), "_k")
    in_l = F.coalesce(F.col("_in") == 1, F.lit(False))
    action = (F.when(in_l, "already_loaded").when(F.col("announced") == format_dmy(expected), "load")
              .otherwise("not_published"))
    return j.select(expected.alias("expected"), "announced", in_l.alias("in_ledger"), action.alias("action"))


def poll_outcomes(metadata: DataFrame, ledger: DataFrame) -> DataFrame:
    """The poller's decision on every day with a fetch, the ledger growing with each load.

    A load only changes later days of the same month (they expect the same release), so the
    replay reduces to: per month, the first day whose announcement equals the expected date
    loads, later days of that month find it in the ledger.
    """
    ok = metadata.filter(F.col("error").isNull())
    days = metadata.select(F.to_date("fetched_at").alias("day")).distinct()
    last_ok_of_day = (ok.groupBy(F.to_date("fetched_at").alias("day"))
                      .agg(F.max_by("date_last_change", F.struct("fetched_at", "page_id")).alias("_a")))
    # Days are bounded by the calendar, so one ordered pass over them is small.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    per_day = (days.join(last_ok_of_day, "day", "left")
               .withColumn("announced", F.last("_a", ignorenulls=True).over(w))
               .withColumn("expected", expected_release_date(F.col("day"))))
    # Compared as text, as `due_check` does. One entry per release: a short list.
    base = ledger.select(trim_spaces(F.col("release_text")).alias("_text"), F.lit(True).alias("_in_base")).distinct()
    d = per_day.withColumn("_text", format_dmy(F.col("expected"))).join(F.broadcast(base), "_text", "left").drop("_text")
    would_load = F.col("_in_base").isNull() & (F.col("announced") == format_dmy(F.col("expected")))
    first_load = (d.filter(would_load).groupBy("expected").agg(F.min("day").alias("_load_day")))
    j = d.join(first_load, "expected", "left")
    action = (F.when(F.col("_in_base").isNotNull(), "already_loaded")
              .when(F.col("day") == F.col("_load_day"), "load")
              .when(F.col("day") > F.col("_load_day"), "already_loaded")
              .otherwise("not_published"))
    return j.select("day", "expected", "announced", action.alias("action"))


def announcement_lag(metadata: DataFrame, release_dates: DataFrame) -> DataFrame:
    """Per release: first error-free fetch announcing a date in its month, the lag after the
    release date, and whether a fetch in that month announced exactly the release date."""
    ok = (metadata.filter(F.col("error").isNull())
          .withColumn("_ann", parse_dmy("date_last_change")))
    first_seen = (ok.filter(F.col("_ann").isNotNull()).groupBy(F.trunc("_ann", "month").alias("_m"))
                  .agg(F.min_by(F.struct("date_last_change", "_ann"), F.struct("fetched_at", "page_id")).alias("_f"),
                       F.min("fetched_at").alias("first_seen_at")))
    fetched_month = ok.select(F.trunc(F.to_date("fetched_at"), "month").alias("_m"), "date_last_change")
    rel = release_dates.select("release_date").distinct().withColumn("_m", F.trunc("release_date", "month"))
    loadable = (fetched_month.join(rel, "_m")
                .groupBy("release_date")
                .agg(F.max((F.col("date_last_change") == format_dmy(F.col("release_date"))).cast("int"))
                     .alias("_loadable")))
    j = rel.join(first_seen, "_m", "left").join(loadable, "release_date", "left")
    return j.select("release_date", "first_seen_at", F.col("_f.date_last_change").alias("announced"),
                    F.datediff(F.col("_f._ann"), F.col("release_date")).cast("int").alias("days_after"),
                    F.coalesce(F.col("_loadable") == 1, F.lit(False)).alias("loadable"))
