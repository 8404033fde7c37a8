"""Catalog tables with typed, length-limited columns that are filled anew by every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_table(spark: SparkSession, name: str, columns: str, location: str) -> None:
    """An empty Parquet table in a new folder; VARCHAR limits are checked on every insert."""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")


def append_rows(rows: DataFrame, name: str) -> None:
    """Add rows to a table, matching columns by name. All of them appear when the job ends."""
    rows.select(*rows.sparkSession.table(name).columns).write.insertInto(name)


def publish(spark: SparkSession, name: str, table: str) -> None:
    """Let readers of `name` see `table` from now on; what they saw before stays on disk."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
