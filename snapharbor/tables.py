"""Reading the stored tables of a catalogue folder.

Each table is one Parquet dataset ``{tables_dir}/{name}.parquet``. Reads are lazy, so the
columns and filters a job uses are what reaches the scan (column pruning, pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "search_tasks", "search_pages", "harvest_photos", "dump_lines", "catalog", "download_log",
    "batch_offsets", "manifests", "store_listing", "client_logs", "remote_items", "phrase_log",
    "image_responses",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
