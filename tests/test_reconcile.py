"""Reconciling several uploads with one history: small lists and histories made up here."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from regsnap.operators.checklist import reconcile, upload_checklist

MAY, JUNE, JULY = dt.date(2022, 5, 31), dt.date(2022, 6, 30), dt.date(2022, 7, 31)


def test_each_upload_meets_the_history_of_its_own_day(spark):
    listed = spark.createDataFrame([(1, " 77", 2), (1, "77", 2), (1, "78", None), (1, "", 1), (2, "77", 3), (2, "79", 1), (3, "77", 2)],
                                   "upload_id bigint, inn string, category int")
    history = spark.createDataFrame([(10, "77 ", 2, MAY, JULY), (11, "77", 3, JUNE, None), (12, "78", 1, MAY, JUNE), (13, None, 1, MAY, None)],
                                    "institution_id bigint, inn string, category int, date_start date, date_end date")
    periods = spark.createDataFrame([(1, MAY), (2, JUNE), (3, None)], "upload_id bigint, period_end date")
    found = reconcile(listed, history, periods)
    assert Counter(map(tuple, found.collect())) == Counter([
        (1, "77", 10, 2, 2, "match"), (1, "77", 10, 2, 2, "match"), (1, "78", 12, None, 1, "category_mismatch"),
        (1, "", None, 1, None, "only_in_list"), (1, None, 13, None, 1, "only_in_history"),
        (2, "77", 10, 3, 2, "category_mismatch"), (2, "77", 11, 3, 3, "match"), (2, "79", None, 1, None, "only_in_list"),
        (2, None, 13, None, 1, "only_in_history"), (3, "77", None, 2, None, "only_in_list")])
    # Nothing is shuffled once the clients have been repeated for the uploads.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in plan.partition("BroadcastNestedLoopJoin")[0] and "BroadcastNestedLoopJoin" in plan


def test_rows_of_one_workbook_stay_in_several_tasks(spark):
    sheet = spark.createDataFrame([(1, "Лист1", n, [str(n)]) for n in range(4, 2004)], "upload_id bigint, sheet string, row_no int, cells array<string>")
    uploads = spark.createDataFrame([(1, "31.05.2022")], "upload_id bigint, period_end_text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        tasks = upload_checklist(sheet, uploads).filter(F.col("period_end") == F.lit(MAY)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(t["count"] for t in tasks) == 2000 and len(tasks) > 1
