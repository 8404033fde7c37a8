"""A join whose key holds much of the rows is dealt over several tasks and finds the same rows."""

import pytest
from pyspark.sql import functions as F

from regsnap.functions.joins import join_spread


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key(spark, how):
    keys = [7] * 600 + list(range(300)) + [None] * 100
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, k long")
    lookup = spark.createDataFrame([(k, k * i) for k in range(200) for i in (1, 2)] + [(None, 0)], "k long, v long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = join_spread(rows, lookup, ["k"], ["id"], how)
        assert sorted(joined.collect(), key=str) == sorted(rows.join(lookup, "k", how).select(joined.columns).collect(), key=str)
        if how == "inner":
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            tasks = joined.filter("k = 7").groupBy(F.spark_partition_id()).count().collect()
            assert len(tasks) > 1 and max(t["count"] for t in tasks) < 1200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
