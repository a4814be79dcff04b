"""Streaming slice progress: photos and 500-result pages per ten-minute upload slice, from
bulk-dump lines arriving as files.

The stream's state keeps the (slice, photo) pairs it has seen. Each batch writes only new pairs, and
the totals are a grouped count of the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.plans.tasks import SLICE_FROM, SLICE_STRIDE, slice_assign
from snapharbor.session import scratch_path
from snapharbor.sources.search import PAGE_SIZE
from snapharbor.streaming.common import read_output, run_available, stream_parquet, write_batch_once
from snapharbor.tables import table_path

DUMP_LINES_SCHEMA = "file_name string, line_no bigint, line string"
PAIRS_SCHEMA = "time_slice_id bigint, photo_id bigint"


def slice_totals(pairs: DataFrame) -> DataFrame:
    """Per slice: its start, distinct photos and the pages of 500 they fill."""
    return (pairs.groupBy("time_slice_id").agg(F.count(F.lit(1)).alias("photos"))
            .select("time_slice_id",
                    (F.lit(SLICE_FROM) + (F.col("time_slice_id") - 1) * SLICE_STRIDE)
                    .cast("bigint").alias("start_date"),
                    F.col("photos").cast("bigint").alias("photos"),
                    F.ceil(F.col("photos") / F.lit(PAGE_SIZE)).cast("bigint").alias("pages")))


def stream_slice_progress(spark: SparkSession, lines_path: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    lines = stream_parquet(spark, lines_path, DUMP_LINES_SCHEMA, max_files_per_trigger)
    pair = ["time_slice_id", "photo_id"]
    pairs = slice_assign(lines).where(F.col("time_slice_id").isNotNull()).select(*pair).dropDuplicates(pair)
    run_available(pairs, lambda df, bid: write_batch_once(df, out, bid, pair), checkpoint)
    return slice_totals(read_output(spark, out, PAIRS_SCHEMA))


def stream_slice_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "slice-progress")
    return stream_slice_progress(spark, table_path(tables_dir, "dump_lines"), f"{run}/pairs", f"{run}/checkpoint")
