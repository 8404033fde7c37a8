"""Probability that a registered business leaves the register at the next release.

A smoothed rate model fitted with aggregations: every (business, release) pair except the
last two releases is a training example labelled by absence from the next release. Features
known at that release are bucketed (kind, category, region, years since inclusion, releases
seen so far, whether it was absent before), each bucket's exit rate is shrunk towards the
overall rate, and the per-feature log-odds shifts are summed (a naive-Bayes style score).
Fitting is a handful of grouped counts, so it scales with the data like any aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.windows import checkpoint_df
from regsnap.operators.entities import indexed_states

# Pseudo-count pulling a bucket's rate towards the overall rate.
PRIOR_WEIGHT = 20.0


def _features(states: DataFrame, releases: DataFrame | None) -> DataFrame:
    s, idx = indexed_states(states, releases)
    w = Window.partitionBy("inn").orderBy("idx")
    n = idx.agg(F.max("idx").alias("n"))
    f = (s.withColumn("_seen", F.row_number().over(w))
         .withColumn("_prev_idx", F.lag("idx").over(w))
         .withColumn("_next_idx", F.lead("idx").over(w)))
    years = F.floor(F.datediff(F.col("release_date"), F.col("included_on")) / 365.25)
    return f.select(
        "inn", "idx", "release_date", "_next_idx",
        F.col("kind").alias("f_kind"), F.col("category").cast("string").alias("f_category"),
        F.col("region").alias("f_region"),
        F.coalesce(F.least(years, F.lit(10)).cast("string"), F.lit("unknown")).alias("f_age"),
        F.least(F.col("_seen"), F.lit(6)).cast("string").alias("f_seen"),
        F.when(F.col("_prev_idx").isNull(), "first")
        .when(F.col("_prev_idx") == F.col("idx") - 1, "continuous").otherwise("returned").alias("f_history"),
    ), n


FEATURES = ["f_kind", "f_category", "f_region", "f_age", "f_seen", "f_history"]


def exit_risk_scores(states: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    feats, n = _features(states, releases)
    # Every feature's rate table and the scored set read the features: compute them once.
    feats, n = checkpoint_df(feats), checkpoint_df(n)
    nn = F.broadcast(n)
    # Training: releases 1..n-2, label = absent from the next release.
    train = (feats.join(nn, how="inner", on=F.col("idx") <= F.col("n") - 2)
             .withColumn("exit", (F.col("_next_idx").isNull() | (F.col("_next_idx") != F.col("idx") + 1))
                         .cast("double")))
    scored = feats.join(nn, how="inner", on=F.col("idx") == F.col("n") - 1)
    overall = train.agg(F.avg("exit").alias("p0"))
    logit = lambda p: F.log(p / (1 - p))
    score = None
    out = scored
    for f in FEATURES:
        rates = (train.groupBy(f).agg(F.sum("exit").alias("_e"), F.count(F.lit(1)).alias("_c"))
                 .join(F.broadcast(overall), how="inner", on=F.lit(True))
                 .withColumn("_rate", (F.col("_e") + PRIOR_WEIGHT * F.col("p0")) / (F.col("_c") + PRIOR_WEIGHT))
                 .withColumn(f"_s_{f}", logit(F.least(F.greatest(F.col("_rate"), F.lit(1e-6)), F.lit(1 - 1e-6)))
                             - logit(F.least(F.greatest(F.col("p0"), F.lit(1e-6)), F.lit(1 - 1e-6))))
                 .select(f, f"_s_{f}"))
        # One row per bucket value: bounded by the bucket count (regions are two-digit codes).
        out = out.join(F.broadcast(rates), f, "left")
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"_s_{f}"), F.lit(0.0)) for f in FEATURES])
    out = out.join(F.broadcast(overall), how="inner", on=F.lit(True))
    p0 = F.least(F.greatest(F.col("p0"), F.lit(1e-6)), F.lit(1 - 1e-6))
    z = logit(p0) + total
    return out.select("inn", (1 / (1 + F.exp(-z))).cast("double").alias("score"))
