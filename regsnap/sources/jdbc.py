"""Reading from and writing to the operational database over JDBC.

The caller passes the JDBC URL and options (driver, user, password); nothing is hard-coded.
Large reads are split into parallel partitions on a numeric or date column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
               partition_column: str | None = None, lower=None, upper=None, num_partitions: int = 8,
               **options) -> DataFrame:
    """Result of `query` (or all of `table`); with `partition_column` and bounds, the read is
    split into `num_partitions` range queries run in parallel."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in options.items():
        reader = reader.option(k, v)
    if partition_column:
        source = table if table else f"({query}) q"
        reader = (reader.option("dbtable", source).option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    elif query:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    return reader.load()


def append_rows(df: DataFrame, url: str, table: str, batch_size: int = 10_000, **options) -> None:
    """Bulk insert, committed per task partition in batches."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in options.items():
        w = w.option(k, v)
    w.mode("append").save()


def replace_table(df: DataFrame, url: str, table: str, batch_size: int = 10_000, **options) -> None:
    """Empty the table (keeping its definition) and load `df`. Not atomic in the database."""
    w = (df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
         .option("truncate", "true"))
    for k, v in options.items():
        w = w.option(k, v)
    w.mode("overwrite").save()
