"""Tables kept per release, where each release is replaced whole.

Rows are written under a new load name, in partitions of their own. One mark per release, written
last, names the load that counts. So all tables of a release change at one moment, an empty result
replaces earlier rows like any other, and what a stopped run wrote is never read.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK_SCHEMA = "load string, source string, valid boolean, release_date date"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions of `column` present in `df` (idempotent per partition)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def new_load() -> str:
    return uuid.uuid4().hex


class ReleaseTables:
    """`schemas` gives each table's columns, `release_of` the one that holds the release a row was
    written for (release_date unless named)."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str], release_of: dict[str, str] | None = None):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas
        self.release_of = release_of or {}

    def marks(self) -> dict[_dt.date, tuple[str, str]]:
        """Release -> (load, source) of the releases that count: one entry per release, so short."""
        path = f"{self.root}/marks"
        if not path_exists(self.spark, path):
            return {}
        rows = self.spark.read.schema(MARK_SCHEMA).parquet(path).filter("valid").collect()
        return {r["release_date"]: (r["load"], r["source"]) for r in rows}

    def write(self, name: str, rows: DataFrame, load: str) -> None:
        """Store rows of one load; they count once their releases are marked with it."""
        release = F.date_format(F.col(self.release_of.get(name, "release_date")), "yyyy-MM-dd")
        rows.withColumn("load", F.concat_ws("_", release, F.lit(load))).write.mode("append").partitionBy("load").parquet(
            f"{self.root}/{name}")

    def mark(self, releases: list, load: str, sources: dict | None = None, valid: bool = True) -> None:
        """Let `load` count for `releases` from now on (or nothing, if not `valid`). `sources` says
        what each was made from."""
        if releases:
            rows = [(load, (sources or {}).get(r), valid, r) for r in releases]
            write_partitions(self.spark.createDataFrame(rows, MARK_SCHEMA), f"{self.root}/marks", "release_date")

    def read(self, name: str, releases=None, load: str | None = None) -> DataFrame:
        """The rows that count, of all releases or of those given; with `load`, the rows of that
        load instead, marked or not. Only their partitions are read."""
        path = f"{self.root}/{name}"
        if load is None:
            loads = {r: m[0] for r, m in self.marks().items() if releases is None or r in releases}
        else:
            loads = {r: load for r in releases}
        if not loads or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.schemas[name])
        parts = [f"{r.isoformat()}_{l}" for r, l in loads.items()]
        return self.spark.read.schema(f"{self.schemas[name]}, load string").parquet(path).filter(
            F.col("load").isin(parts)).drop("load")
