"""All change rows of a run of releases in one pass, instead of one join per release.

A client's open interval before release i is fully determined by what matched at release
i-1 (or, before the first release, by its open row in the starting history): a match leaves
an open row with exactly the matched category and INN, no match leaves none. So every change
is a function of consecutive match rows per client, found with `lag` over the client's rows
ordered by release. Only releases where a client matched, the release right after each such
match, and the first release for clients with an open row can hold a change, so the rows
per client are bounded by twice the number of releases and no client x release grid is built.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.text import trim_spaces
from regsnap.functions.windows import checkpoint_df
from regsnap.operators.clients import open_rows


def replay_changes(matches: DataFrame, history: DataFrame, releases: list[_dt.date]) -> DataFrame:
    """Change rows (release_date, institution_id, change_type, inn, category, date_start,
    date_end, source_file) of applying `releases` in order to `history`.

    `matches` holds match_clients rows (with release_date) of those releases.
    """
    spark = matches.sparkSession
    k = len(releases)
    idx = spark.createDataFrame([(r, i + 1) for i, r in enumerate(sorted(releases))], "release_date date, idx int")
    # One row per release: broadcast is bounded by the release count.
    m = (matches.join(F.broadcast(idx), "release_date")
         .select("institution_id", "idx", F.col("category").alias("m_cat"), F.col("inn").alias("m_inn"),
                 F.col("included_on").alias("m_inc"), F.col("source_file").alias("m_src"), F.lit(True).alias("m")))
    o = open_rows(history).withColumn("o", F.col("open_category").isNotNull() | F.col("open_start").isNotNull())
    # Both are read several times below (keys, neighbours, joins); checkpointing them computes
    # the match and the open rows once.
    m, o = checkpoint_df(m), checkpoint_df(o)
    keys = (m.select("institution_id", "idx")
            .unionByName(m.filter(F.col("idx") < k).select("institution_id", (F.col("idx") + 1).alias("idx")))
            .unionByName(o.filter("o").select("institution_id", F.lit(1).alias("idx")))
            .distinct())
    rows = (keys.join(m, ["institution_id", "idx"], "left").join(o, "institution_id", "left")
            .join(F.broadcast(idx), "idx")
            .withColumn("m", F.coalesce("m", F.lit(False))).withColumn("o", F.coalesce("o", F.lit(False))))
    w = Window.partitionBy("institution_id").orderBy("idx")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_is_last = F.lag("idx").over(w) == F.col("idx") - 1
    open_before = F.when(F.col("idx") == 1, F.col("o")).otherwise(F.coalesce(prev_is_last & F.lag("m").over(w),
                                                                                F.lit(False)))
    open_cat = F.when(F.col("idx") == 1, F.col("open_category")).otherwise(F.lag("m_cat").over(w))
    open_inn = F.when(F.col("idx") == 1, trim_spaces(F.col("open_inn"))).otherwise(F.lag("m_inn").over(w))
    s = (rows.withColumn("_open", open_before).withColumn("_open_cat", open_cat).withColumn("_open_inn", open_inn))
    differs = ~(F.col("_open_cat").eqNullSafe(F.col("m_cat")) & F.col("_open_inn").eqNullSafe(F.col("m_inn")))
    event = (F.when(F.col("m") & ~F.col("_open"), "added")
             .when(F.col("m") & F.col("_open") & differs, "changed")
             .when(~F.col("m") & F.col("_open"), "removed"))
    s = s.withColumn("change_type", event)
    closes = F.when(F.col("change_type").isin("removed", "changed"), F.col("release_date"))
    s = s.withColumn("_max_end", F.greatest(F.col("max_end"), F.max(closes).over(before)))
    new_start = (F.when(F.col("change_type") == "added",
                        F.greatest(F.coalesce(F.col("m_inc"), F.col("release_date")), F.col("_max_end")))
                 .when(F.col("change_type") == "changed", F.col("release_date")))
    s = s.withColumn("_new_start", new_start)
    open_start = F.coalesce(F.last("_new_start", ignorenulls=True).over(before), F.col("open_start"))
    s = s.withColumn("_open_start", open_start)
    removed = F.col("change_type") == "removed"
    return s.filter(F.col("change_type").isNotNull()).select(
        "release_date", "institution_id", "change_type",
        F.when(removed, F.col("_open_inn")).otherwise(F.col("m_inn")).alias("inn"),
        F.when(removed, F.col("_open_cat")).otherwise(F.col("m_cat")).cast("int").alias("category"),
        F.when(removed, F.col("_open_start")).otherwise(F.col("_new_start")).alias("date_start"),
        F.when(removed, F.col("release_date")).cast("date").alias("date_end"),
        F.when(~removed, F.col("m_src")).alias("source_file"))
