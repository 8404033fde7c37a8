"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTER_FILES = "register_files"
INSTITUTIONS = "institutions"
CATEGORY_HISTORY = "category_history"
CHECKLIST_UPLOADS = "checklist_uploads"
SHEET_ROWS = "sheet_rows"
RELEASE_PAGES = "release_pages"
LOAD_LEDGER = "load_ledger"
RELEASE_ARCHIVES = "release_archives"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read <data_dir>/<name>.parquet; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
