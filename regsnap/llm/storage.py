"""Input tables and intermediate tables of the corpus jobs.

Intermediate tables are written as Parquet under spark.checkpoint.dir, the folder that every
machine of the cluster shares, so a lost executor never takes a finished step with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from regsnap.session import checkpoint_dir, prepare


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table `name` of `data_dir`."""
    prepare(spark)
    # Texts can be long: small Arrow batches keep the Python workers' memory bounded.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under spark.checkpoint.dir that no other run uses."""
    prepare(spark)
    return f"{checkpoint_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once and read back: later steps neither recompute it nor depend on the
    executors that made it."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
