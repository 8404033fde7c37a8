"""Which elements and attributes the register files of each release contain, and what is new or gone."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.operators.entities import release_index
from regsnap.sources.xml_reader import read_paths

_PATHS = pa.list_(pa.struct([("path", pa.string()), ("n", pa.int64()), ("longest", pa.int32())]))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for content in (c.as_py() for c in batch.column("content")):
            paths = None if content is None else read_paths(content)
            found.append(paths and [{"path": p, "n": n, "longest": longest} for p, (n, longest) in paths.items()])
        yield batch.drop_columns(["content"]).append_column("paths", pa.array(found, _PATHS))


def with_paths(files: DataFrame) -> DataFrame:
    """`content` gives way to `paths`: how often each element and attribute occurs in the file and the length of
    its longest value; NULL for a file that is not well-formed."""
    keys = files.drop("content")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema), "paths array<struct<path:string,n:bigint,longest:int>>"])
    return files.select(*keys.columns, "content").mapInArrow(_paths, schema)


def format_census(files: DataFrame) -> DataFrame:
    """files(release_date, paths) -> per release and path its numbers, and whether it is new, kept or
    gone since the release before (NULL in the first)."""
    per = (files.select("release_date", F.explode("paths").alias("p")).groupBy("release_date", "p.path")
           .agg(F.count("*").alias("n_files"), F.sum("p.n").alias("n_values"), F.max("p.longest").alias("max_length")))
    releases = F.broadcast(release_index(per))  # one row per release
    now = per.join(releases, "release_date").drop("release_date").withColumn("here", F.lit(True))
    before = now.select((F.col("idx") + 1).alias("idx"), "path", F.lit(True).alias("there"))
    change = F.when(F.col("idx") > 1, F.when(F.col("there").isNull(), "new").when(F.col("here").isNull(), "gone").otherwise("kept"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return now.join(before, ["idx", "path"], "full_outer").join(releases, "idx").select(
        "release_date", "path", count("n_files"), count("n_values"), "max_length", change.alias("change"))
