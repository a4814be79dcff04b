"""Download planning and audit: what is left to fetch, where each file goes, the state of the
append-only download ledger, batches by id range, and fetch scripts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapharbor.functions.layout import DEFAULT_ROOT, layout_columns, repaired_url, store_dir
from snapharbor.functions.licenses import OPEN_LICENSES
from snapharbor.functions.text import shell_quote, url_last_segment, utc_date
from snapharbor.operators.ordering import first_per_key, last_per_key, ordered_slice
from snapharbor.tables import read_table

CATALOG_COLUMNS = ("id", "photo_id", "license", "original_url", "owner", "owner_name", "title", "accessed")
BATCH_SIZE = 200
PAGE_COUNT = 10_000


# --- filters ------------------------------------------------------------------------------------

def has_url():
    return F.col("original_url").isNotNull() & (F.col("original_url") != "")


def drop_videos(catalog: DataFrame, scope: str = "url") -> DataFrame:
    """Drop rows mentioning "video" (case-sensitive) in the URL, or anywhere with ``scope='row'``."""
    if scope == "url":
        hit = F.coalesce(F.col("original_url").contains("video"), F.lit(False))
    elif scope == "row":
        hit = F.lit(False)
        for c in ("original_url", "owner", "owner_name", "title"):
            hit = hit | F.coalesce(F.col(c).contains("video"), F.lit(False))
    else:
        raise ValueError(f"unknown scope {scope!r}")
    return catalog.where(~hit)


def ledger_keys(download_log: DataFrame) -> DataFrame:
    """Distinct photo ids of the ledger. A photo has several ledger rows; de-duplicating
    map-side first means the anti-join shuffles one row per photo, hashed as the join needs."""
    return download_log.select("photo_id").distinct()


def to_fetch(rows: DataFrame) -> DataFrame:
    """One row per photo worth fetching: no videos, no empty URLs, the smallest id of a photo listed twice."""
    return first_per_key(drop_videos(rows).where(has_url()), ["photo_id"], ["id"])


def pending_downloads(catalog: DataFrame, download_log: DataFrame) -> DataFrame:
    """Catalogue rows whose photo never entered the ledger, whatever the ledger status."""
    return catalog.join(ledger_keys(download_log), "photo_id", "left_anti").select(*CATALOG_COLUMNS)


def first_catalog_row(catalog: DataFrame, cols=("original_url",)) -> DataFrame:
    """Per photo_id, the catalogue row with the smallest id."""
    return first_per_key(catalog.select("photo_id", "id", *cols), ["photo_id"], ["id"])


def download_plan(catalog: DataFrame, download_log: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Openly licensed, downloadable, non-video photos never entered in the ledger, with their
    store path; a photo under several ids keeps its smallest id."""
    wanted = (catalog.select("id", "photo_id", "license", "original_url")
              .where(F.col("license").isin(list(OPEN_LICENSES)) & has_url()
                     & ~F.col("original_url").contains("video")))
    todo = wanted.join(ledger_keys(download_log), "photo_id", "left_anti")
    firsts = first_per_key(todo, ["photo_id"], ["id"])
    return firsts.withColumns(layout_columns(root=root)).select(
        "id", "photo_id", "license", "original_url", "dir", "filename", "filepath")


def storage_layout(catalog: DataFrame, root: str = DEFAULT_ROOT, scheme: str = "pad11") -> DataFrame:
    """Every catalogue photo's store path under either layout."""
    return catalog.select("id", "photo_id", "original_url").withColumns(
        layout_columns(root=root, scheme=scheme)).select("id", "photo_id", "dir", "filename", "filepath")


def original_url_repair(catalog: DataFrame) -> DataFrame:
    """URLs lacking the original-size suffix rewritten to end in _o.jpg, changed rows flagged."""
    return (catalog.select("id", "photo_id", "original_url")
            .withColumn("repaired_url", repaired_url("original_url"))
            .withColumn("repaired", F.col("repaired_url") != F.col("original_url")))


def id_range_batch(catalog: DataFrame, start: int = 1, size: int = BATCH_SIZE) -> DataFrame:
    """Every row with id >= start labelled with batch (id - start) div size."""
    return (catalog.where(F.col("id") >= start)
            .select("id", "photo_id", "original_url",
                    ((F.col("id") - F.lit(start)) / F.lit(size)).cast("bigint").alias("batch_id")))


def catalog_scan(catalog: DataFrame, columns=("photo_id", "original_url"), lo: int | None = None,
                 hi: int | None = None) -> DataFrame:
    """Chosen columns of the catalogue, optionally for lo <= id < hi (pushed to the scan)."""
    out = catalog
    if lo is not None:
        out = out.where(F.col("id") >= lo)
    if hi is not None:
        out = out.where(F.col("id") < hi)
    return out.select("id", *columns)


def catalog_scan_jdbc(spark: SparkSession, url: str, table: str, lo: int, hi: int, num_partitions: int,
                      columns=("photo_id", "original_url"), properties: dict | None = None) -> DataFrame:
    """Chosen columns of a catalogue held in a database, read in ``num_partitions`` parallel id
    ranges between lo and hi (each task issues one range query; rows outside still arrive in the
    first and last ranges). Connection settings come in ``properties``."""
    df = spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi, numPartitions=num_partitions,
                         properties=properties or {})
    return df.select("id", *columns)


# --- the ledger -----------------------------------------------------------------------------------

def latest_ledger(download_log: DataFrame) -> DataFrame:
    """Each photo's latest ledger row by entry order (exact copies are equal rows)."""
    return last_per_key(download_log.select("photo_id", "entry_seq", "downloader", "status", "started"),
                        ["photo_id"], ["entry_seq"])


def download_ledger_apply(download_log: DataFrame, catalog: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """One current status per photo, with attempts and the stored path of finished downloads."""
    agg = download_log.groupBy("photo_id").agg(
        F.max_by(F.struct("status", "downloader", "started"), "entry_seq").alias("_w"),
        F.count_distinct(F.when(F.col("status") == -1, F.col("entry_seq"))).alias("attempts"))
    urls = first_catalog_row(catalog)
    path = F.when(F.col("_w.status") == 0, layout_columns(root=root)["filepath"])
    return (agg.join(urls, "photo_id", "left")
            .select("photo_id", F.col("_w.status").alias("status"), F.col("_w.downloader").alias("downloader"),
                    F.col("_w.started").alias("started"), F.col("attempts").cast("bigint").alias("attempts"),
                    path.alias("filepath")))


def catalog_with_filepaths(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Catalogue rows with ``filepath`` set for photos whose download finished."""
    done = ledger.where(F.col("filepath").isNotNull()).select("photo_id", "filepath")
    return catalog.join(done, "photo_id", "left")


def resume_downloads(download_log: DataFrame, catalog: DataFrame, downloader: str | None = None) -> DataFrame:
    """Photos whose latest ledger row is still 'started', with the URL to fetch again."""
    latest = latest_ledger(download_log).where(F.col("status") == -1)
    if downloader is not None:
        latest = latest.where(F.col("downloader") == downloader)
    urls = first_catalog_row(catalog).select("photo_id", "original_url")
    return latest.join(urls, "photo_id", "left").select("photo_id", "downloader", "started", "original_url")


def download_status_summary(download_log: DataFrame) -> DataFrame:
    """Per host and current status: photos and the latest start among them."""
    return (latest_ledger(download_log).groupBy("downloader", "status")
            .agg(F.count(F.lit(1)).alias("photos"), F.max("started").alias("last_started")))


def daily_download_counts(download_log: DataFrame) -> DataFrame:
    """Per UTC day and host: rows started, done, failed to download, failed to write."""
    rows = download_log.dropDuplicates(["entry_seq"])
    s = F.col("status")
    return (rows.groupBy(utc_date("started").alias("day"), "downloader")
            .agg(F.count_if(s == -1).alias("started"), F.count_if(s == 0).alias("done"),
                 F.count_if(s == 1).alias("download_errors"), F.count_if(s == 2).alias("write_errors")))


# --- batches and pages ---------------------------------------------------------------------------

def current_offset(batch_offsets: DataFrame) -> int | None:
    """The offset on the ledger row with the largest id, whatever its value (one scalar)."""
    row = batch_offsets.agg(F.max_by("ids_offset", "id").alias("o")).first()
    return None if row is None else row["o"]


def next_batch(catalog: DataFrame, batch_offsets: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """The catalogue rows of the current batch, with the next offset on every row.

    The offset is read once as a scalar, so the id range is a literal filter that reaches the
    Parquet scan and skips row groups by their id statistics.
    """
    o = current_offset(batch_offsets)
    if o is None:
        return catalog.where(F.lit(False)).select(*CATALOG_COLUMNS, F.lit(None).cast("bigint").alias("next_offset"))
    return (catalog.where((F.col("id") >= o) & (F.col("id") < o + size))
            .select(*CATALOG_COLUMNS, F.lit(o + size).cast("bigint").alias("next_offset")))


def record_next_offset(batch: DataFrame, batch_offsets: DataFrame, offsets_path: str) -> bool:
    """Append the next offset to the offset ledger when the batch has rows; True if appended."""
    head = batch.select("next_offset").limit(1).collect()
    if not head:
        return False
    new_id = batch_offsets.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] + 1
    spark = batch.sparkSession
    spark.createDataFrame([(new_id, head[0]["next_offset"])], "id bigint, ids_offset bigint") \
        .write.mode("append").parquet(offsets_path)
    return True


def offset_page(catalog: DataFrame, offset: int = 0, count: int = PAGE_COUNT) -> DataFrame:
    """Rows at positions offset .. offset + count - 1 of the catalogue in id order."""
    rows = catalog.select("id", "photo_id", "original_url")
    return ordered_slice(rows, "id", offset, count, "position").select("position", *rows.columns)


def fetch_plan_export(catalog: DataFrame, root: str = DEFAULT_ROOT, offset: int = 0,
                      count: int = PAGE_COUNT) -> DataFrame:
    """Two shell lines per photo of one page: make its directory, fetch its URL there.

    The lines are text for a person or another tool; nothing here runs them.
    """
    page = offset_page(catalog, offset, count)
    path = store_dir("photo_id", None, root=root, scheme="pad10")
    target = F.concat(path, F.lit("/"), F.coalesce(url_last_segment("original_url"), F.lit("")))
    lines = F.array(
        F.struct(F.lit(1).alias("line_no"), F.concat(F.lit("mkdir -p "), shell_quote(path)).alias("command")),
        F.struct(F.lit(2).alias("line_no"), F.concat(F.lit("wget "), shell_quote("original_url"), F.lit(" -O "),
                                                     shell_quote(target)).alias("command")))
    return page.select("id", "photo_id", F.explode(lines).alias("_l")).select(
        "id", "photo_id", "_l.line_no", "_l.command")


def write_fetch_script(plan: DataFrame, path: str) -> None:
    """The commands as one text file, in id and line order (one page, so one task)."""
    plan.orderBy("id", "line_no").select("command").coalesce(1).write.mode("error").text(path)


def store_audit(catalog: DataFrame, store_listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Whether each photo's expected file (repaired URL, pad11 layout) is listed and non-empty."""
    rows = (catalog.where(has_url()).select("id", "photo_id", repaired_url("original_url").alias("original_url"))
            .withColumn("filepath", layout_columns(root=root)["filepath"]))
    listing = store_listing.select(F.col("path").alias("filepath"), "size", F.lit(True).alias("listed"))
    return (rows.join(listing, "filepath", "left")
            .select("id", "photo_id", "filepath", F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.coalesce(F.col("listed") & (F.col("size") > 0), F.lit(False)).alias("present")))


# --- jobs over a tables folder ----------------------------------------------------------------

def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def download_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return download_plan(*_t(spark, tables_dir, "catalog", "download_log"))


def write_download_plan(plan: DataFrame, path: str) -> None:
    """The plan as a table for the fetch stage, clustered by store directory prefix."""
    plan.write.mode("error").parquet(path)


def pending_downloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_downloads(*_t(spark, tables_dir, "catalog", "download_log"))


def drop_videos_job(spark: SparkSession, tables_dir: str, scope: str = "url") -> DataFrame:
    return drop_videos(read_table(spark, tables_dir, "catalog"), scope).select("id", "photo_id", "original_url",
                                                                                 "title")


def storage_layout_job(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                       scheme: str = "pad11") -> DataFrame:
    return storage_layout(read_table(spark, tables_dir, "catalog"), root, scheme)


def original_url_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return original_url_repair(read_table(spark, tables_dir, "catalog"))


def id_range_batch_job(spark: SparkSession, tables_dir: str, start: int = 1, size: int = BATCH_SIZE) -> DataFrame:
    return id_range_batch(read_table(spark, tables_dir, "catalog"), start, size)


def catalog_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_scan(read_table(spark, tables_dir, "catalog"))


def download_ledger_apply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return download_ledger_apply(*_t(spark, tables_dir, "download_log", "catalog"))


def resume_downloads_job(spark: SparkSession, tables_dir: str, downloader: str | None = None) -> DataFrame:
    return resume_downloads(*_t(spark, tables_dir, "download_log", "catalog"), downloader)


def download_status_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return download_status_summary(read_table(spark, tables_dir, "download_log"))


def daily_download_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_download_counts(read_table(spark, tables_dir, "download_log"))


def next_batch_job(spark: SparkSession, tables_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    return next_batch(*_t(spark, tables_dir, "catalog", "batch_offsets"), size)


def offset_page_job(spark: SparkSession, tables_dir: str, offset: int = 0, count: int = PAGE_COUNT) -> DataFrame:
    return offset_page(read_table(spark, tables_dir, "catalog"), offset, count)


def fetch_plan_export_job(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, offset: int = 0,
                          count: int = PAGE_COUNT) -> DataFrame:
    return fetch_plan_export(read_table(spark, tables_dir, "catalog"), root, offset, count)


def store_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_audit(*_t(spark, tables_dir, "catalog", "store_listing"))


def catalog_with_filepaths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, log = _t(spark, tables_dir, "catalog", "download_log")
    return catalog_with_filepaths(catalog, download_ledger_apply(log, catalog)).select(*CATALOG_COLUMNS, "filepath")
