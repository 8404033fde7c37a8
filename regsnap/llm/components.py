"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """edges(a, b) with the smallest of a and its neighbours b as `low`."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a").withColumn("low", F.least("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """edges(a, b) of longs -> (id, component), the component being its smallest id.

    Every round hangs the larger neighbours of each id under its smallest neighbour, then its
    smaller ones, until each component is a star around its smallest id; chains shorten by half
    or more a round. Ids without a link to another are not in the result.
    """
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
        both = links.union(links.select("b", "a"))
        large = _lowest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest(large)
        links = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low"))
                       .filter("a <> b").distinct(), "links")
