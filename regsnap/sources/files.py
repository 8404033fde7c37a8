"""Register members landed as files in a folder, read with Spark's binary file source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_member_folder(spark: SparkSession, path: str, release_date, archive: str = "",
                       member_column: str | None = None, glob: str = "*") -> DataFrame:
    """Files under `path` as landed members (file_key, release_date, archive, member,
    landed_at, content). The member name is the file's base name, or the value of a
    partition folder `member_column=<name>` when the files were written per member.

    Spark's file listing leaves out files without a single byte and names starting with '_' or '.',
    so such members cannot be read from a folder.
    """
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    base = F.url_decode(F.replace(F.regexp_extract("path", r"([^/]+)$", 1), F.lit("+"), F.lit("%2B")))
    member = F.col(member_column).cast("string") if member_column else base
    return df.select(F.xxhash64("path").alias("file_key"), F.to_date(F.lit(str(release_date))).alias("release_date"),
                     F.lit(archive).alias("archive"), member.alias("member"),
                     F.col("modificationTime").alias("landed_at"), "content")
