"""Held-out quality of the exit-risk score: ranked against the businesses actually missing
from the last release, which the model never sees."""

import os

import pandas as pd
from pyspark.sql import functions as F

from datadirs import data_root
from regsnap.operators.exit_model import exit_risk_scores
from regsnap.plans.common import entity_states


def test_exit_scores_rank_actual_exits(spark):
    d = os.path.join(data_root(), "sf0.1")
    st, _ = entity_states(spark, d)
    rels = sorted(r[0] for r in st.select("release_date").distinct().collect())
    last = st.filter(F.col("release_date") == rels[-1]).select("inn").withColumn("present", F.lit(1))
    sc = exit_risk_scores(st).join(last, "inn", "left").withColumn("exit", F.col("present").isNull()).toPandas()
    y = sc["exit"].values.astype(bool)
    ranks = pd.Series(sc["score"].values).rank().values
    auc = (ranks[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())
    assert y.sum() >= 200 and auc >= 0.55
    assert sc["score"].between(0, 1).all()
    # Training exit rate: releases before the last two, absent from the next one.
    idx = {r: i for i, r in enumerate(rels)}
    pdf = st.select("inn", "release_date").toPandas()
    pdf["i"] = pdf["release_date"].map(idx)
    present = set(zip(pdf["inn"], pdf["i"]))
    train = pdf[pdf["i"] <= len(rels) - 3]
    rate = sum((inn, i + 1) not in present for inn, i in zip(train["inn"], train["i"])) / len(train)
    assert rate / 2 <= sc["score"].mean() <= rate * 2
