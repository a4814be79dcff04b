"""Reading text tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapharbor.session import scratch_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written once as compressed Parquet under ``spark.checkpoint.dir`` and read back:
    later passes reuse it, and a lost executor does not recompute what came before. Like other
    checkpoints the files stay until the cluster's clean-up of that folder takes them. Tables of very
    large rows can limit the ``rows_per_file``."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
