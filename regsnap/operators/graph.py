"""Connected components of the client-INN graph by minimum-label propagation with shortcuts.

Nodes are institution ids; each INN links the ids that carry it. Every round, an INN takes
the smallest label among its ids, every id takes the smallest label among its INNs, and then
every id jumps to its label's label (pointer jumping), which halves long chains each round.
Rounds continue until no label changes; labels only decrease, so this always ends, and no
round limit cuts a component short. Each round is aggregations and joins keyed by INN and id
(a hot INN is combined map-side), and its labels are checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.windows import checkpoint_df


def _round(labels: DataFrame, edges: DataFrame) -> DataFrame:
    inn_label = edges.join(labels, "institution_id").groupBy("inn").agg(F.min("group_id").alias("_l"))
    via = edges.join(inn_label, "inn").groupBy("institution_id").agg(F.min("_l").alias("_l"))
    spread = (labels.join(via, "institution_id", "left")
              .select("institution_id", F.least("group_id", F.coalesce("_l", "group_id")).alias("group_id")))
    parent = spread.select(F.col("institution_id").alias("group_id"), F.col("group_id").alias("_gp"))
    return (spread.join(parent, "group_id", "left")
            .select("institution_id", F.least("group_id", F.coalesce("_gp", "group_id")).alias("group_id")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """nodes(institution_id), edges(institution_id, inn) -> (institution_id, group_id) where
    group_id is the smallest institution_id of the component."""
    labels = checkpoint_df(nodes.select("institution_id", F.col("institution_id").alias("group_id")).distinct())
    while True:
        new = checkpoint_df(_round(labels, edges))
        changed = (new.join(labels.withColumnRenamed("group_id", "_old"), "institution_id")
                   .filter(F.col("group_id") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels
