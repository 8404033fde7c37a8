"""Counts over register rows: per kind and category, per file, per release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_kind(inn_ip: Column, inn_ul: Column) -> Column:
    """'ip' (only a person's INN), 'org' (only an organisation's), 'both' or 'none'."""
    has_ip = F.coalesce(inn_ip, F.lit("")) != ""
    has_ul = F.coalesce(inn_ul, F.lit("")) != ""
    return (F.when(has_ip & ~has_ul, "ip").when(has_ul & ~has_ip, "org")
            .when(has_ip & has_ul, "both").otherwise("none"))


def register_category_census(snapshot: DataFrame) -> DataFrame:
    """Per release, kind and category: rows (repeats counted) and distinct INN pairs."""
    return (snapshot.withColumn("kind", row_kind(F.col("inn_ip"), F.col("inn_ul")))
            .groupBy("release_date", "kind", "category")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.col("inn_ip"), F.col("inn_ul")).alias("n_distinct")))


def count_rows(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One-row count of all rows, or of those matching `predicate`."""
    if predicate is None:
        return df.agg(F.count(F.lit(1)).alias("n_rows"))
    return df.agg(F.count_if(predicate).alias("n_rows"))
