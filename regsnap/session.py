"""Session settings the jobs expect, and the shared folder they keep state in."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits skewed
# partitions at run time; UTC keeps calendar days independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Rows handed to Python at a time: whole files are values here, and every core of an executor holds
# a batch several times over. A single larger value still goes through, alone.
BATCH_BYTES = 8 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "regsnap",
                  extra: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """Return a session with the settings above; on a cluster pass master=None (the cluster's
    own memory settings then apply)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and "driver" not in key:
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the per-session options the jobs depend on (safe to call repeatedly)."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def prepare(spark: SparkSession) -> None:
    """Settings every job needs on whatever session it is given: UTC calendar days, dynamic
    partition overwrite, and a checkpoint folder. spark.checkpoint.dir is read from the
    session; only when it is unset is one named under the warehouse folder, the session's
    shared table location."""
    apply_job_conf(spark)
    if not _conf(spark, "spark.checkpoint.dir"):
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.conf.set("spark.checkpoint.dir", f"{warehouse}/regsnap-checkpoints")


def _conf(spark: SparkSession, key: str):
    return spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; jobs write their state under it."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs keep their tables under it")
    return value.rstrip("/")


def state_root(spark: SparkSession, input_dir: str, name: str = "store") -> str:
    """The state folder of one job over one input folder. It depends on the path alone, so
    ledgers, histories and stream progress go on when files are added or the jobs change."""
    tag = hashlib.sha1(input_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/{name}-{tag}"
