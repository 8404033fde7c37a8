"""Ordered computations that scale past one task per group.

A window partitioned only by a coarse key (one release, say) sorts that whole group in one
task. `running_sum` instead range-partitions on (group, order) so every task holds a contiguous
slice, sums within slices, and adds the totals of earlier slices, which are one row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.session import checkpoint_dir


def checkpoint_df(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def running_sum(df: DataFrame, group: list[str], order: str, value: str, out: str,
                n_slices: int | None = None) -> DataFrame:
    """Add `out` = sum of `value` over rows of the same `group` ordered by `order` up to and
    including the row (ties in `order` break arbitrarily but consistently)."""
    spark = df.sparkSession
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, so slice ids are fixed by a checkpoint before the two
    # uses below read them.
    sliced = checkpoint_df(df.repartitionByRange(n, *[F.col(g) for g in group], F.col(order)).withColumn(
        "_slice", F.spark_partition_id()))
    keys = group + ["_slice"]
    w_in = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn("_local", F.sum(value).over(w_in))
    totals = sliced.groupBy(*keys).agg(F.sum(value).alias("_slice_total"))
    w_off = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_slice_total").over(w_off), F.lit(0))).drop(
        "_slice_total")
    # Without groups there is one row per slice; with them the rows grow with the groups, and the
    # planner chooses the join.
    joined = local.join(offsets if group else F.broadcast(offsets), keys, "inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local"))).drop("_slice", "_local", "_offset")


def previous_value(df: DataFrame, order: list[str], value: str, out: str, n_slices: int | None = None) -> DataFrame:
    """Add `out` = `value` of the previous row in the global order `order` (NULL for the first).

    Rows are range-partitioned into ordered slices (checkpointed, so slice ids are stable);
    inside a slice `lag` gives the previous row, and the first row of a slice takes the last
    value of the slice before it, found from one row per slice.
    """
    spark = df.sparkSession
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = checkpoint_df(df.repartitionByRange(n, *[F.col(c) for c in order]).withColumn(
        "_slice", F.spark_partition_id()))
    w_in = Window.partitionBy("_slice").orderBy(*order)
    local = sliced.withColumn("_lag", F.lag(value).over(w_in)).withColumn("_first", F.row_number().over(w_in) == 1)
    lasts = sliced.groupBy("_slice").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    # One row per slice: the ordered pass over slices is bounded by the slice count.
    carry = lasts.withColumn("_carry", F.lag("_last").over(Window.orderBy("_slice"))).select("_slice", "_carry")
    joined = local.join(F.broadcast(carry), "_slice", "left")
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))).drop(
        "_slice", "_lag", "_first", "_carry")
