"""Operational reports over the catalogue and the client logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapharbor.functions.licenses import OPEN_LICENSES
from snapharbor.plans import downloads
from snapharbor.sources.journal import journal_load
from snapharbor.sources.remote import remote_files, remote_metadata_load
from snapharbor.tables import read_table

# English month abbreviations in calendar order, as client error logs print them.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# Zones client logs use, with their UTC offsets.
ZONES = {"PST": "-08:00", "PDT": "-07:00", "UTC": "+00:00"}

_ERROR_LINE = (r"^\w+ +(\w{3}) +(\d{1,2}) +(\d{1,2}):(\d{2}):(\d{2}) +(PST|PDT|UTC) +(\d{4}) - "
               r"(\S+): EXIT DUE TO ERROR:(.*)\z")


def top_owners(catalog: DataFrame, k: int = 20) -> DataFrame:
    """The k owners with the most distinct downloadable, openly licensed photos.

    Distinct (owner, photo) pairs are formed first (hashed on both, so a prolific owner is
    spread out), then counted per owner with a map-side partial count; the top k is a bounded
    ordered take.
    """
    usable = catalog.where(F.col("license").isin(list(OPEN_LICENSES)) & F.col("original_url").isNotNull()
                           & (F.col("original_url") != ""))
    counts = (usable.select("owner", "photo_id").distinct().groupBy("owner")
              .agg(F.count(F.lit(1)).alias("photos")))
    top = counts.orderBy(F.desc("photos"), F.asc("owner")).limit(k)
    return top.select("owner", "photos",
                      F.row_number().over(Window.orderBy(F.desc("photos"), F.asc("owner"))).cast("int").alias("rank"))


def failure_summary(client_logs: DataFrame) -> DataFrame:
    """Failures per (host, stage) from client error logs, with first and last failure time."""
    g = [F.regexp_extract("line", _ERROR_LINE, i) for i in range(1, 10)]
    month = F.try_element_at(F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))]), g[0])
    offset = F.try_element_at(F.create_map(*[x for z, o in ZONES.items() for x in (F.lit(z), F.lit(o))]), g[5])
    ts = F.try_make_timestamp(g[6].cast("int"), month, g[1].cast("int"), g[2].cast("int"), g[3].cast("int"),
                              g[4].cast("decimal(16,6)"), offset)
    stage = F.trim(F.regexp_replace(F.trim(g[8], F.lit(" ")), r"^- ", ""), F.lit(" "))
    parsed = (client_logs.where((F.col("log") == "error") & F.col("line").rlike(_ERROR_LINE))
              .select(g[7].alias("host"), stage.alias("stage"), ts.alias("at"))
              .where(F.col("at").isNotNull()))
    return parsed.groupBy("host", "stage").agg(F.count(F.lit(1)).alias("failures"), F.min("at").alias("first_at"),
                                               F.max("at").alias("last_at"))


def top_owners_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return top_owners(read_table(spark, tables_dir, "catalog"), k)


def failure_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_summary(read_table(spark, tables_dir, "client_logs"))


def store_orphans(catalog: DataFrame, store_listing: DataFrame, root: str = "store/") -> DataFrame:
    """Files under the photo store that no catalogue photo expects (by the repaired URL and the
    pad11 layout), such as temporary or superseded files, for cleanup."""
    from snapharbor.functions.layout import layout_columns, repaired_url
    expected = (catalog.where(F.col("original_url").isNotNull() & (F.col("original_url") != ""))
                .select(repaired_url("original_url").alias("original_url"), "photo_id")
                .select(layout_columns(root=root)["filepath"].alias("path")).distinct())
    files = store_listing.where(F.col("path").startswith(root)).select("path", "size", "mtime")
    return files.join(expected, "path", "left_anti")


def license_mix(catalog: DataFrame, download_log: DataFrame) -> DataFrame:
    """Per licence code: distinct photos, downloadable ones (open licence, a URL, not a video),
    those whose latest ledger entry is done, and downloadable ones never entered in the ledger."""
    from snapharbor.plans.downloads import latest_ledger
    usable = (F.col("license").isin(list(OPEN_LICENSES)) & F.col("original_url").isNotNull()
              & (F.col("original_url") != "") & ~F.col("original_url").contains("video"))
    per_photo = catalog.groupBy("license", "photo_id").agg(F.max(usable.cast("int")).alias("_u"))
    state = latest_ledger(download_log).select("photo_id", F.col("status").alias("_s"))
    return (per_photo.join(state, "photo_id", "left").groupBy("license")
            .agg(F.count(F.lit(1)).alias("photos"), F.sum("_u").cast("bigint").alias("downloadable"),
                 F.count_if(F.col("_s") == 0).alias("downloaded"),
                 F.count_if((F.col("_u") == 1) & F.col("_s").isNull()).alias("pending")))


def store_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_orphans(read_table(spark, tables_dir, "catalog"), read_table(spark, tables_dir, "store_listing"))


def license_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return license_mix(read_table(spark, tables_dir, "catalog"), read_table(spark, tables_dir, "download_log"))


def photo_progress(catalog: DataFrame, download_log: DataFrame, store_listing: DataFrame,
                   remote_items: DataFrame) -> DataFrame:
    """How far each catalogue photo has come: archived, stored, lost, failed, started, excluded or pending."""
    wanted = (F.col("license").isin(list(OPEN_LICENSES)) & (F.col("original_url") != "")
              & ~F.col("original_url").contains("video"))
    photos = catalog.groupBy("photo_id").agg(F.max(F.coalesce(wanted, F.lit(False))).alias("wanted"))
    latest = download_log.groupBy("photo_id").agg(F.max_by("status", "entry_seq").alias("status"))
    stored = (downloads.store_audit(catalog, store_listing).where("present").select("photo_id").distinct()
              .withColumn("stored", F.lit(True)))
    # archived files are named after their photo: its id, an underscore, the rest
    archived = (remote_files(remote_items).select(F.regexp_extract("name", "^(0|[1-9][0-9]*)_", 1)
                                                  .try_cast("bigint").alias("photo_id"))
                .where(F.col("photo_id").isNotNull()).distinct().withColumn("archived", F.lit(True)))
    stage = (F.when(F.col("archived"), "archived").when(F.col("stored"), "stored").when(F.col("status") == 0, "lost")
             .when(F.col("status").isin(1, 2), "failed").when(F.col("status") == -1, "started")
             .when(~F.col("wanted"), "excluded").otherwise("pending"))
    return (photos.join(latest, "photo_id", "left").join(stored, "photo_id", "left").join(archived, "photo_id", "left")
            .select("photo_id", "status", stage.alias("stage")))


def upload_archive_audit(client_logs: DataFrame, remote_items: DataFrame) -> DataFrame:
    """Whether the archive still holds every file the client journals call sent."""
    sent = journal_load(client_logs).groupBy("item", "filename").agg(
        F.max("mtime").alias("mtime"), F.count_distinct("host").alias("hosts"))
    items = remote_metadata_load(remote_items).select("item", F.col("state").alias("found"))
    files = (remote_files(remote_items).groupBy("item", F.col("name").alias("filename"))
             .agg(F.max("mtime").alias("newest"), F.lit(True).alias("held")))
    state = (F.when(F.col("found").isNull() | (F.col("found") == "failed"), "unknown")
             .when(F.col("found") == "absent", "no_item").when(F.col("held").isNull(), "missing")
             .when(F.col("newest") >= F.col("mtime"), "present").otherwise("older"))
    return (sent.join(items, "item", "left").join(files, ["item", "filename"], "left")
            .select("item", "filename", "mtime", "hosts", state.alias("state")))


def photo_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return photo_progress(*[read_table(spark, tables_dir, n)
                            for n in ("catalog", "download_log", "store_listing", "remote_items")])


def upload_archive_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upload_archive_audit(*[read_table(spark, tables_dir, n) for n in ("client_logs", "remote_items")])
