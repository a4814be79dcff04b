"""End-to-end runs: read stored tables, apply a job, and write its outputs.

Outputs go to folders named by the caller and are either new snapshots (a fresh folder per
run) or appends to an append-only table; no run overwrites a path it reads. Appends are keyed
so that rerunning a run with the same inputs adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from snapharbor.plans import downloads, harvest, publish, tasks
from snapharbor.session import materialize
from snapharbor.sources.dump import dump_attribution_load, dump_quarantine
from snapharbor.sources.manifests import manifest_split
from snapharbor.sources.search import SEARCH_PAGES_SCHEMA, parse_pages


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that may not exist yet (the first append creates it)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# --- harvest -----------------------------------------------------------------------------------------

def quarantine_reason():
    """Why a response page cannot be used, or null when it can."""
    return (F.when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
            .when(F.col("body").isNull(), F.lit("no_body"))
            .when(F.col("parsed").isNull() | F.col("parsed.stat").isNull() & F.col("parsed.photos").isNull(),
                  F.lit("not_json"))
            .when(F.coalesce(F.col("parsed.stat"), F.lit("")) != "ok", F.lit("stat_not_ok"))
            .when(F.col("parsed.photos.photo").isNull(), F.lit("no_photo_array")))


def run_harvest_load(spark: SparkSession, pages_path: str, catalog_path: str, tasks_path: str,
                     harvest_out: str, quarantine_out: str, tasks_out: str) -> int:
    """Load response pages into the harvest table and store new task cursors.

    Pages are read with a declared schema; unusable pages go to the quarantine with a reason;
    new photos are appended to ``harvest_out`` (photos already there or in the catalogue are
    skipped, so a rerun after a stop adds nothing); the updated task table is written as a new
    snapshot. Returns the number of photos appended.
    """
    pages = spark.read.schema(SEARCH_PAGES_SCHEMA).parquet(pages_path)
    catalog = spark.read.parquet(catalog_path).select("photo_id")
    known = catalog.unionByName(read_or_empty(spark, harvest_out, "photo_id bigint").select("photo_id"))
    (parse_pages(pages).withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
     .select("response_id", "task_id", "page", "fetched_at", "status", "reason")
     .join(read_or_empty(spark, quarantine_out, "response_id bigint").select("response_id"), "response_id",
           "left_anti")
     .write.mode("append").parquet(quarantine_out))
    new = materialize(harvest.harvest_load(pages, known))
    new.write.mode("append").parquet(harvest_out)
    task_table = spark.read.parquet(tasks_path)
    progress = tasks.task_progress_update(task_table, pages)
    (task_table.drop("page_total", "page_current").join(progress, "task_id")
     .withColumn("state", F.when(F.col("abandoned"), F.lit("abandoned")).otherwise(tasks.task_state()))
     .write.mode("error").parquet(tasks_out))
    return new.count()


def run_catalog_unify(spark: SparkSession, harvest_path: str, catalog_out: str, rejects_out: str) -> None:
    """Write the unified catalogue snapshot and the rows rejected for unusable ids."""
    rows = spark.read.parquet(harvest_path)
    harvest.catalog_unify(rows).write.mode("error").parquet(catalog_out)
    harvest.catalog_rejects(rows).write.mode("error").parquet(rejects_out)


def run_full_catalog_build(spark: SparkSession, harvest_path: str, dump_path: str, catalog_out: str) -> None:
    """Write the catalogue that combines what all harvests and the dump know of each photo."""
    (harvest.full_catalog_build(spark.read.parquet(harvest_path), spark.read.parquet(dump_path))
     .write.mode("error").parquet(catalog_out))


def run_dump_load(spark: SparkSession, dump_path: str, photos_out: str, quarantine_out: str) -> None:
    """Write the dump's photos with their attribution, and its unusable lines with the reason."""
    lines = spark.read.parquet(dump_path)
    dump_attribution_load(lines).write.mode("error").parquet(photos_out)
    dump_quarantine(lines).write.mode("error").parquet(quarantine_out)


def run_insert_ignore(spark: SparkSession, catalog_path: str, harvest_path: str, additions: str) -> int:
    """Append unseen photos to the catalogue additions table; a replay appends nothing."""
    target = spark.read.parquet(catalog_path).select("photo_id").unionByName(
        read_or_empty(spark, additions, "photo_id bigint").select("photo_id"))
    rows = materialize(harvest.insert_ignore(target, spark.read.parquet(harvest_path)))
    rows.write.mode("append").parquet(additions)
    return rows.count()


def run_dump_reconcile(spark: SparkSession, dump_path: str, catalog_path: str, additions: str,
                       report_out: str) -> int:
    """Append the dump's new photos to the catalogue additions; write duplicates and rejects
    as a report snapshot. Returns the number of new photos."""
    target = spark.read.parquet(catalog_path).select("photo_id").unionByName(
        read_or_empty(spark, additions, "photo_id bigint").select("photo_id"))
    sorted_lines = materialize(harvest.dump_reconcile(spark.read.parquet(dump_path), target))
    new = sorted_lines.where(F.col("status") == "new").select("photo_id", "original_url", "file_name", "line_no")
    new.write.mode("append").parquet(additions)
    sorted_lines.where(F.col("status") != "new").write.mode("error").parquet(report_out)
    return new.count()


def run_download_queue_feed(spark: SparkSession, pages_path: str, harvest_path: str, queue_path: str,
                            store_additions: str, queue_additions: str) -> None:
    """Send new results to the harvest store and, numbered, to the download queue."""
    store = read_or_empty(spark, store_additions, "photo_id bigint, original_url string")
    queued = read_or_empty(spark, queue_additions, "id bigint, photo_id bigint, original_url string")
    harvest_rows = spark.read.parquet(harvest_path).select("photo_id").unionByName(
        store.select(F.col("photo_id").cast("string")))
    queue = spark.read.parquet(queue_path).select("id", "photo_id").unionByName(queued.select("id", "photo_id"))
    feed = materialize(harvest.download_queue_feed(spark.read.parquet(pages_path), harvest_rows, queue))
    feed.where("to_store").select("photo_id", "original_url").write.mode("append").parquet(store_additions)
    (feed.where("to_queue").select(F.col("queue_id").alias("id"), "photo_id", "original_url")
     .write.mode("append").parquet(queue_additions))


# --- search planning -----------------------------------------------------------------------------------

def run_search_plan_build(spark: SparkSession, phrase_path: str, tasks_out: str, seed: str = "") -> None:
    """Write the phrase task table: no worker, no pages yet, cursor at page 1."""
    plan = tasks.search_plan_build(spark.read.parquet(phrase_path), seed)
    tasks.query_task_table(plan).write.mode("error").parquet(tasks_out)


# --- downloads --------------------------------------------------------------------------------------

def run_download_ledger_apply(spark: SparkSession, log_path: str, catalog_path: str, ledger_out: str,
                              catalog_out: str) -> None:
    """Write the current ledger snapshot and the catalogue with stored file paths."""
    catalog = spark.read.parquet(catalog_path)
    ledger = materialize(downloads.download_ledger_apply(spark.read.parquet(log_path), catalog))
    ledger.write.mode("error").parquet(ledger_out)
    downloads.catalog_with_filepaths(catalog, ledger).write.mode("error").parquet(catalog_out)


def run_next_batch(spark: SparkSession, catalog_path: str, offsets_path: str, manifest_out: str,
                   size: int = downloads.BATCH_SIZE, **manifest_options) -> int:
    """Serve one batch: write it as a manifest CSV and append the next offset. Returns rows."""
    catalog = spark.read.parquet(catalog_path)
    offsets = spark.read.parquet(offsets_path)
    batch = materialize(downloads.next_batch(catalog, offsets, size))
    rows = batch.count()
    if rows == 0:
        return 0
    o = downloads.current_offset(offsets)
    built = publish.archive_manifest_build(batch.drop("next_offset"), start=o, size=size, **manifest_options)
    publish.write_manifests(publish.manifest_export(built), manifest_out)
    downloads.record_next_offset(batch, offsets, offsets_path)
    return rows


# --- manifests and journals --------------------------------------------------------------------------

def run_manifest_split(spark: SparkSession, manifests_path: str, out_dir: str) -> None:
    """Per manifest, a metadata file (lines without the URL) and a URL list, in line order."""
    lines = manifest_split(spark.read.parquet(manifests_path))
    ordered = lines.repartition("manifest_id").sortWithinPartitions("manifest_id", "line_no")
    (ordered.select("manifest_id", F.col("metadata").alias("value"))
     .write.mode("error").option("lineSep", "\n").partitionBy("manifest_id").text(f"{out_dir}/metadata"))
    (ordered.where(F.col("url").isNotNull()).select("manifest_id", F.col("url").alias("value"))
     .write.mode("error").option("lineSep", "\n").partitionBy("manifest_id").text(f"{out_dir}/urls"))


def append_journal(lines: DataFrame, journal_dir: str) -> None:
    """Append journal lines as new files; earlier lines are never rewritten."""
    lines.select(F.col("line").alias("value")).write.mode("append").option("lineSep", "\n").text(journal_dir)


def run_upload_holdbacks(spark: SparkSession, manifests_path: str, listing_path: str, logs_path: str, remote_path: str,
                         holdbacks_out: str, host: str) -> None:
    """Write the items whose uploads ``run_publish`` would hold back, with the reason."""
    tables = [spark.read.parquet(p) for p in (manifests_path, listing_path, logs_path, remote_path)]
    requests, _, merged, remote = publish.planned_requests(*tables, host=host)
    publish.upload_holdbacks(requests, merged, remote).write.mode("error").parquet(holdbacks_out)


def run_publish(spark: SparkSession, manifests_path: str, listing_path: str, logs_path: str, remote_path: str,
                transport, host: str, dry_run: bool = False) -> DataFrame:
    """Plan, send, and journal: the successful file uploads are appended to the client logs as
    journal lines of ``host`` (numbered after that host's last line), so the next plan skips
    them. Returns the per-request results."""
    from snapharbor.operators.ordering import dense_ids
    from snapharbor.plans import io
    tables = [spark.read.parquet(p) for p in (manifests_path, listing_path, logs_path, remote_path)]
    plan = materialize(publish.archive_upload_plan(*tables, host=host))
    results = materialize(io.archive_publish(plan, transport, dry_run=dry_run))
    if dry_run:
        return results
    lines = io.publish_journal(results, plan)
    last = (tables[2].where((F.col("host") == host) & (F.col("log") == "journal"))
            .agg(F.coalesce(F.max("line_no"), F.lit(0))).first()[0])
    numbered = dense_ids(lines, ["item", "file"], start=last + 1, id_col="line_no")
    (numbered.select(F.lit(host).alias("host"), F.lit("journal").alias("log"), "line_no", "line",
                     F.current_timestamp().alias("collected_at"))
     .write.mode("append").parquet(logs_path))
    return results
