"""Joins that check sizes first: small sides are broadcast, hot keys are spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side of at most this many rows is broadcast; above it the join shuffles both sides.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join `big` with `small`, broadcasting `small` only when it has at most `max_rows` rows.

    The count is one cheap job over `small`, which should be a key-only frame. Beyond the
    bound the plan is left to the optimizer (sort-merge or shuffled hash join).
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def join_spread(rows: DataFrame, lookup: DataFrame, on: list[str], spread: list[str], how: str = "inner") -> DataFrame:
    """Join `rows` with `lookup` where one key may hold much of `rows`: no task gets more than about
    its share of them.

    Keys with more rows than an even share per task are cut into parts by a hash of the columns
    `spread`, which should differ between rows of one key; their rows in `lookup` are repeated for
    each part. There are fewer such keys than tasks, whatever the data, so they can be broadcast.
    `how` is inner, left, left_semi or left_anti. Null keys match nothing, as in any join.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = rows.filter(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in on)))
    per_key = known.groupBy(*on).agg(F.count("*").alias("_n"))
    share = per_key.agg(F.sum("_n")).first()[0] or 0
    hot = per_key.filter(F.col("_n") * tasks > share).select(*on, F.ceil(F.col("_n") * tasks / F.lit(max(share, 1))).alias("_parts"))
    hot = rows.sparkSession.createDataFrame(hot.collect(), hot.schema)
    part = F.pmod(F.xxhash64(*spread), F.coalesce("_parts", F.lit(1)))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))
    left = rows.join(F.broadcast(hot), on, "left").withColumn("_part", part).drop("_parts")
    right = lookup.join(F.broadcast(hot), on, "left").withColumn("_part", parts).drop("_parts")
    return left.join(right, [*on, "_part"], how).drop("_part")
