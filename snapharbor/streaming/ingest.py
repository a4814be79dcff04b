"""Streaming harvest: search response pages arrive as files; each unseen, downloadable, openly
licensed photo is added to the output table exactly once, across stops and restarts.

Photos can turn up again years later, so the stream's state keeps every photo it has seen. The
catalogue is a table of its own, and each batch's new photos are looked up there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapharbor.operators.ordering import anti_join_probe
from snapharbor.session import scratch_path, stored
from snapharbor.sources.search import SEARCH_PAGES_SCHEMA, qualifying_elements
from snapharbor.streaming.common import first_arrivals, read_output, run_available, stream_parquet, write_batch_once
from snapharbor.tables import table_path

OUTPUT_SCHEMA = ("photo_id bigint, license int, original_url string, owner string, owner_name string, "
                 "title string")
_COLS = ["photo_id", "license", "original_url", "owner", "owner_name", "title"]


def ingest_batch(photos: DataFrame, catalog: DataFrame, out: str, batch_id: int) -> None:
    """Write those of a batch's new photos that are not in the catalogue."""
    # A micro-batch is small and the catalogue is large: the batch's ids probe it by broadcast.
    write_batch_once(anti_join_probe(stored(photos, "arrivals"), catalog, "photo_id"), out, batch_id, ["photo_id"])


def stream_ingest(spark: SparkSession, pages_path: str, catalog: DataFrame, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over the pages available now and return the photos it added."""
    pages = stream_parquet(spark, pages_path, SEARCH_PAGES_SCHEMA, max_files_per_trigger)
    photos = first_arrivals(qualifying_elements(pages), ["photo_id"], ["fetched_at", "response_id", "position"]).select(*_COLS)
    run_available(photos, lambda df, bid: ingest_batch(df, catalog, out, bid), checkpoint)
    return read_output(spark, out, OUTPUT_SCHEMA)


def stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-ingest")
    catalog = spark.read.parquet(table_path(tables_dir, "catalog"))
    return stream_ingest(spark, table_path(tables_dir, "search_pages"), catalog, f"{run}/photos", f"{run}/checkpoint")
