"""Publishing to the archive: attribution, generated manifests, and the upload plan built from
supplied manifests, the store listing, the client journals and the archive's stored metadata.

Nothing here sends anything: the plan is a DataFrame to inspect before a transport runs it.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapharbor.functions.licenses import DEFAULT_COMMONS_URL, license_phrase, license_url
from snapharbor.functions.text import csv_field, format_utc, header_value_encode, html_escape, url_last_segment
from snapharbor.operators.ordering import first_per_key, last_per_key
from snapharbor.session import materialize, stored
from snapharbor.sources.journal import journal_line, journal_load
from snapharbor.sources.manifests import manifest_cells
from snapharbor.sources.remote import remote_files, remote_metadata_load
from snapharbor.tables import read_table

DEFAULT_PAGE_ROOT = "https://www.photos.example.com/photos/"
DEFAULT_COLLECTION = "opensnaps"
DEFAULT_CONTRIBUTOR = "Open Snaps Mirror"
DEFAULT_FILE_ROOT = "images/"
MANIFEST_HEADER = ("item", "file", "mediatype", "collection", "title", "creator", "language", "description",
                   "contributor", "date", "licenseurl")
REQUIRED_METADATA = ("mediatype", "collection")
_ROW = ["manifest_id", "row_no"]


# --- attribution and generated manifests -----------------------------------------------------

def license_enrich(catalog: DataFrame, commons_url: str = DEFAULT_COMMONS_URL) -> DataFrame:
    """Licence URL and phrase per catalogue row; unknown codes get nulls."""
    return catalog.select("id", "photo_id", "license", license_url("license", commons_url).alias("license_url"),
                          license_phrase("license", commons_url).alias("license_phrase"))


def attribution_html(page_root: str = DEFAULT_PAGE_ROOT, escape: bool = True,
                     commons_url: str = DEFAULT_COMMONS_URL) -> Column:
    """The RDFa attribution sentence; null when the licence has no phrase."""
    t = F.coalesce(F.col("title"), F.lit(""))
    n = F.coalesce(F.col("owner_name"), F.lit(""))
    if escape:
        t, n = html_escape(t), html_escape(n)
    phrase = license_phrase("license", commons_url)
    return F.when(phrase.isNotNull(), F.concat(
        F.lit('<span xmlns:dct="http://purl.org/dc/terms/" href="http://purl.org/dc/dcmitype/StillImage" '
              'property="dct:title" rel="dct:type">'), t,
        F.lit('</span> by <a xmlns:cc="http://creativecommons.org/ns#" href="'), F.lit(page_root),
        F.col("owner"), F.lit("/"), F.col("photo_id").cast("string"),
        F.lit('" property="cc:attributionName" rel="cc:attributionURL">'), n, F.lit("</a> "), phrase, F.lit(".")))


def attribution_render(catalog: DataFrame, page_root: str = DEFAULT_PAGE_ROOT, escape: bool = True) -> DataFrame:
    return catalog.select("id", "photo_id", attribution_html(page_root, escape).alias("description"))


def archive_manifest_build(catalog: DataFrame, collection: str = DEFAULT_COLLECTION,
                           contributor: str = DEFAULT_CONTRIBUTOR, file_root: str = DEFAULT_FILE_ROOT,
                           start: int = 1, size: int = 200, page_root: str = DEFAULT_PAGE_ROOT) -> DataFrame:
    """One manifest row per catalogue photo, labelled with its id batch."""
    return (catalog.where(F.col("id") >= start).select(
        ((F.col("id") - F.lit(start)) / F.lit(size)).cast("bigint").alias("batch_id"), "id",
        F.concat(F.lit(collection + "-"), F.col("photo_id").cast("string")).alias("item"),
        F.concat(F.lit(file_root), F.coalesce(url_last_segment("original_url"), F.lit(""))).alias("file"),
        F.lit("image").alias("mediatype"), F.lit(collection).alias("collection"),
        F.coalesce("title", F.lit("")).alias("title"), F.coalesce("owner_name", F.lit("")).alias("creator"),
        F.lit("").alias("language"), attribution_html(page_root, escape=False).alias("description"),
        F.lit(contributor).alias("contributor"), format_utc("accessed", "yyyy-MM-dd HH:mm:ss").alias("date"),
        license_url("license").alias("licenseurl"), F.col("original_url").alias("url")))


def manifest_export(built: DataFrame) -> DataFrame:
    """CSV records per batch: a quoted header (record 0), then one record per photo in id order
    with the URL as an unnamed twelfth field."""
    header_text = ",".join(f'"{h}"' for h in MANIFEST_HEADER)
    body = built.select("batch_id", "id", F.concat_ws(",", *[csv_field(c) for c in MANIFEST_HEADER + ("url",)])
                        .alias("record"))
    # A batch holds at most ``size`` rows, so numbering within a batch is a small window.
    w = Window.partitionBy("batch_id").orderBy("id")
    records = body.select("batch_id", F.row_number().over(w).cast("int").alias("record_no"), "record")
    headers = built.select("batch_id").distinct().select("batch_id", F.lit(0).alias("record_no"),
                                                         F.lit(header_text).alias("record"))
    return headers.unionByName(records)


def write_manifests(records: DataFrame, path: str) -> None:
    """One CSV file per batch (``batch_id=N/part-*``), records in order, LF endings."""
    (records.repartition("batch_id").sortWithinPartitions("batch_id", "record_no")
     .select("batch_id", "record").write.mode("error").option("lineSep", "\n").partitionBy("batch_id").text(path))


# --- supplied manifests --------------------------------------------------------------------------

def _row_cells(cells: DataFrame) -> DataFrame:
    """One row per manifest row with its item cell, file cell and non-blank collections."""
    coll = F.when((F.col("name") == "collection") & (F.col("value") != ""), F.struct("col_no", "value"))
    return cells.groupBy(*_ROW).agg(
        F.max(F.when(F.col("name") == "item", F.col("value"))).alias("item_cell"),
        F.max(F.when(F.col("name") == "file", F.col("value"))).alias("file_cell"),
        F.transform(F.array_sort(F.collect_list(coll)), lambda s: s["value"]).alias("row_collections"))


def _split_defaults(default_collections: str | None) -> list[str]:
    import re
    return [p for p in re.split(r"[,;]", default_collections or "") if p.strip()]


def manifest_fill_down(cells: DataFrame, default_item: str | None = None,
                       default_collections: str | None = None) -> DataFrame:
    """Blank item and collection cells inherit from the row above, seeded by the defaults."""
    rows = _row_cells(cells)
    # Fill-down runs per manifest in row order; a manifest is one batch of rows.
    w = Window.partitionBy("manifest_id").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    seed_list = F.array(*[F.lit(x) for x in _split_defaults(default_collections)]).cast("array<string>")
    item = F.coalesce(F.last(F.when(F.col("item_cell") != "", F.col("item_cell")), ignorenulls=True).over(w),
                      F.lit(default_item).cast("string"))
    colls = F.coalesce(F.last(F.when(F.size("row_collections") > 0, F.col("row_collections")),
                              ignorenulls=True).over(w), seed_list)
    return rows.select(*_ROW, item.alias("item"), colls.alias("collections"), "file_cell").select(
        *_ROW, "item", "collections", F.when(F.col("item").isNull(), F.lit("no_item")).alias("error"), "file_cell")


def manifest_file_check(cells: DataFrame, manifests: DataFrame, store_listing: DataFrame,
                        filled: DataFrame | None = None) -> DataFrame:
    """Each manifest row's file resolved against the listing, with size, mtime and an error."""
    filled = filled if filled is not None else manifest_fill_down(cells)
    folder = manifests.select("manifest_id", F.regexp_extract("path", r"^(.*)/", 1).alias("_dir"))
    has_file = F.col("file_cell").isNotNull() & (F.col("file_cell") != "")
    rows = (filled.join(folder, "manifest_id", "left")
            .select(*_ROW, "item",
                    F.when(has_file, F.col("file_cell")).alias("file"),
                    F.when(has_file, F.substring_index("file_cell", "/", -1)).alias("filename"),
                    F.when(has_file, F.concat(F.col("_dir"), F.lit("/"), F.col("file_cell"))).alias("path")))
    listing = store_listing.select("path", "size", "mtime", F.lit(True).alias("_listed"))
    # Metadata-only rows have no path; they skip the joins so nulls never gather in one partition.
    with_file = rows.where(F.col("path").isNotNull()).join(listing, "path", "left")
    clash = (with_file.where(F.col("item").isNotNull())
             .groupBy("item", "filename").agg(F.count(F.lit(1)).alias("_same")))
    with_file = with_file.join(clash, ["item", "filename"], "left")
    no_file = rows.where(F.col("path").isNull()).select(
        "*", F.lit(None).cast("bigint").alias("size"), F.lit(None).cast("bigint").alias("mtime"),
        F.lit(None).cast("boolean").alias("_listed"), F.lit(None).cast("bigint").alias("_same"))
    joined = with_file.unionByName(no_file)
    error = (F.when(F.col("file").isNull(), F.lit(None))
             .when(F.col("_listed").isNull(), "missing")
             .when(F.col("size").isNull() | F.col("mtime").isNull(), "unreadable")
             .when(F.col("_same") > 1, "name_clash"))
    return joined.select(*_ROW, "item", "file", "filename", "path", "size", "mtime", error.alias("error"))


def item_metadata_collect(cells: DataFrame, filled: DataFrame | None = None) -> DataFrame:
    """Per item: every non-empty value per field in (manifest, row, column) order, plus the
    collections of the item's last row."""
    filled = filled if filled is not None else manifest_fill_down(cells)
    items = filled.where(F.col("item").isNotNull()).select(*_ROW, "item", "collections")
    vals = (cells.where(~F.col("name").isin("file", "item", "collection") & (F.col("value") != ""))
            .join(items.select(*_ROW, "item"), _ROW)
            .groupBy("item", "name")
            .agg(F.array_sort(F.collect_list(F.struct("manifest_id", "row_no", "col_no", "value"))).alias("_v"))
            .select("item", F.struct("name", F.transform("_v", lambda s: s["value"]).alias("values")).alias("_e")))
    last_coll = (items.groupBy("item").agg(F.max_by("collections", F.struct(*_ROW)).alias("_c"))
                 .select("item", F.when(F.size("_c") > 0, F.struct(F.lit("collection").alias("name"),
                                                                     F.col("_c").alias("values"))).alias("_e")))
    entries = vals.unionByName(last_coll)
    return (entries.groupBy("item").agg(F.array_sort(F.collect_list("_e")).alias("_es"))
            .select("item", F.map_from_entries("_es").alias("metadata")))


def item_size(files: DataFrame) -> DataFrame:
    """Files and bytes per item over rows with a file and no error."""
    ok = files.where(F.col("file").isNotNull() & F.col("error").isNull())
    return ok.groupBy("item").agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").cast("bigint").alias("bytes"))


def metadata_headers(items: DataFrame) -> DataFrame:
    """Archive request headers per item and metadata name; repeated values are numbered."""
    pairs = items.select("item", F.explode("metadata").alias("name", "values"))
    vals = pairs.select("item", "name", F.size("values").alias("_n"), F.posexplode("values").alias("_i", "_v"))
    h = F.replace(F.col("name"), F.lit("_"), F.lit("--"))
    header = F.when(F.col("_n") == 1, F.concat(F.lit("x-archive-meta-"), h)).otherwise(
        F.concat(F.lit("x-archive-meta"), F.format_string("%02d", F.col("_i") + 1), F.lit("-"), h))
    return vals.select("item", "name", header.alias("header"), header_value_encode("_v").alias("value"))


def _missing(values: Column) -> Column:
    """Absent, empty, or only empty strings."""
    return values.isNull() | (F.size(F.filter(values, lambda v: v != "")) == 0)


def sorted_map(m: Column) -> Column:
    """The same map with entries in key order, so equal maps compare equal."""
    return F.map_from_entries(F.array_sort(F.map_entries(m)))


def metadata_merge(new_items: DataFrame, stored: DataFrame, mode: str = "update") -> DataFrame:
    """New manifest metadata merged with the archive's stored metadata."""
    old_side = stored.select("item", "state", F.col("metadata").alias("old"))
    j = (new_items.select("item", F.col("metadata").alias("new")).join(old_side, "item", "left")
         .where(F.col("state").isNull() | (F.col("state") != "failed")))
    new, old = F.col("new"), F.col("old")
    if mode == "update":
        old_kept = F.map_filter(F.coalesce(old, F.create_map().cast("map<string,array<string>>")),
                                lambda k, v: k != "identifier")
        merged = F.map_filter(
            F.map_zip_with(new, old_kept, lambda k, v1, v2: F.when(_missing(v1) & v2.isNotNull(), v2)
                           .otherwise(v1)),
            lambda k, v: v.isNotNull())
    elif mode == "replace":
        merged = new
    elif mode == "keep":
        merged = F.when(F.col("state") == "exists", old).otherwise(new)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return j.select("item", sorted_map(merged).alias("metadata"))


def required_metadata_check(merged: DataFrame) -> DataFrame:
    """Items still lacking a media type or a collection, naming every missing field."""
    missing = F.filter(F.array(*[F.when(_missing(F.try_element_at("metadata", F.lit(n))), F.lit(n))
                                 for n in REQUIRED_METADATA]), lambda x: x.isNotNull())
    return merged.select("item", missing.alias("missing")).where(F.size("missing") > 0)


# --- change detection ------------------------------------------------------------------------------

def journal_latest(journal: DataFrame) -> DataFrame:
    """Per (host, file) the last journal line, whatever its mtime."""
    return last_per_key(journal, ["host", "file"], ["line_no"]).select("host", "file", "line_no", "mtime", "item",
                                                                        "filename")


def changed_files(files: DataFrame, journal: DataFrame, host: str | None = None, force: bool = False) -> DataFrame:
    """Files to upload: skipped only when the journal's last entry for the file names the same
    item and filename with an mtime no older than the file's.

    The journal of ``host`` decides, as on that client. Without a host there is no journal, and no
    file is skipped: sending a file twice does less harm than never sending it.
    """
    ok = files.where(F.col("file").isNotNull() & F.col("error").isNull()).select(
        *_ROW, "item", "file", "filename", "mtime")
    if force or host is None:
        return ok
    latest = journal_latest(journal.where(F.col("host") == host)).select("file", F.col("item").alias("j_item"), F.col("filename").alias("j_filename"),
                                      F.col("mtime").alias("j_mtime"))
    cond = ((ok["file"] == latest["file"]) & (ok["item"] == latest["j_item"])
            & (ok["filename"] == latest["j_filename"]) & (latest["j_mtime"] >= ok["mtime"]))
    return ok.join(latest, cond, "left_anti")


def remote_freshness_filter(planned: DataFrame, remote_items: DataFrame) -> DataFrame:
    """Drop planned uploads whose stored archive copy is at least as new."""
    rf = remote_files(remote_items).select(F.col("item").alias("r_item"), F.col("name").alias("r_name"),
                                           F.col("mtime").alias("r_mtime"))
    cond = ((planned["item"] == rf["r_item"]) & (planned["filename"] == rf["r_name"])
            & (rf["r_mtime"] >= planned["mtime"]))
    return planned.join(rf, cond, "left_anti")


def metadata_only_items(planned: DataFrame, filled: DataFrame, ignore_nofile: bool = False) -> DataFrame:
    """Planned file uploads plus one metadata task per item with nothing to upload."""
    files = planned.select(*_ROW, "item", "file", "filename", "mtime", F.lit("file").alias("task"))
    if ignore_nofile:
        return files
    items = filled.where(F.col("item").isNotNull()).select(*_ROW, "item")
    firsts = first_per_key(items.withColumn("_o", F.struct(*_ROW)), ["item"], ["_o"])
    lonely = firsts.join(planned.select("item").distinct(), "item", "left_anti")
    meta = lonely.select(*_ROW, "item", *[F.lit(None).cast(t).alias(c) for c, t in
                                          (("file", "string"), ("filename", "string"), ("mtime", "bigint"))],
                         F.lit("metadata").alias("task"))
    return files.unionByName(meta)


def upload_sequence(tasks: DataFrame, no_derive: bool = True) -> DataFrame:
    """Per item: request order, the request carrying item metadata, the one that derives."""
    # An item's requests are its files: a handful of rows, so the per-item window is small.
    w = Window.partitionBy("item").orderBy(*_ROW)
    wall = Window.partitionBy("item")
    seq = F.row_number().over(w)
    last_file = F.max(F.when(F.col("task") == "file", F.struct(*_ROW))).over(wall)
    derive = F.lit(False) if no_derive else ((F.col("task") == "file") & (F.struct(*_ROW) == last_file))
    return tasks.select(*_ROW, "item", "task", seq.cast("int").alias("seq"), (seq == 1).alias("sends_metadata"),
                        F.coalesce(derive, F.lit(False)).alias("derive"))


def journal_append(planned: DataFrame) -> DataFrame:
    """One journal line per successful file upload."""
    return planned.select("item", "file", journal_line().alias("line"))


# --- whole plans -------------------------------------------------------------------------------------

class ManifestInputs:
    """Parsed manifests and their derived row tables, computed once per plan. The store listing is
    joined only when ``files`` is asked for."""

    def __init__(self, manifests: DataFrame, store_listing: DataFrame | None = None, default_item: str | None = None,
                 default_collections: str | None = None):
        # Parsed once per plan: every later table reads these cells, and a Python stage is
        # not shared between plan branches the way a reused exchange is.
        self.all_cells = materialize(manifest_cells(manifests))
        self.cells = self.all_cells.where(F.col("error").isNull() & (F.col("row_no") >= 1)).select(
            "manifest_id", "row_no", "col_no", "name", "value")
        self.filled = materialize(manifest_fill_down(self.cells, default_item, default_collections))
        self._manifests, self._listing = manifests, store_listing

    @functools.cached_property
    def files(self) -> DataFrame:
        return materialize(manifest_file_check(self.cells, self._manifests, self._listing, self.filled))


def manifest_health(manifests: DataFrame, store_listing: DataFrame) -> DataFrame:
    """Per manifest: parses or not, and counts of rows, items, files and each kind of problem."""
    m = ManifestInputs(manifests, store_listing)
    valid = m.all_cells.groupBy("manifest_id").agg(F.max(F.col("error").isNull()).alias("valid"))
    per = (m.files.join(m.filled.select(*_ROW, F.col("error").alias("fill_error")), _ROW)
           .groupBy("manifest_id").agg(
               F.count(F.lit(1)).alias("rows"), F.count_distinct("item").alias("items"),
               F.count_if(F.col("file").isNotNull()).alias("files"),
               F.count_if(F.col("error") == "missing").alias("missing"),
               F.count_if(F.col("error") == "unreadable").alias("unreadable"),
               F.count_if(F.col("error") == "name_clash").alias("name_clash"),
               F.count_if(F.col("file").isNull()).alias("metadata_only"),
               F.count_if(F.col("fill_error") == "no_item").alias("no_item")))
    counts = ("rows", "items", "files", "missing", "unreadable", "name_clash", "metadata_only", "no_item")
    out = manifests.select("manifest_id").join(valid, "manifest_id", "left").join(per, "manifest_id", "left")
    return out.select("manifest_id", F.coalesce("valid", F.lit(False)).alias("valid"),
                      *[F.when(F.col("valid"), F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("bigint").alias(c)
                        for c in counts])


DERIVE_HEADER = "x-archive-queue-derive"


def upload_control_headers(requests: DataFrame, merged: DataFrame, sizes: DataFrame, mode: str = "update") -> DataFrame:
    """One row per header that steers how the archive takes a request, for items in ``merged``.

    Every request that must not start post-processing says so. An item's first request also creates
    the item, allows for an existing one unless stored metadata is kept, hints the item's size, and
    gives the item its name as title when it has none.
    """
    untitled = merged.select("item", _missing(F.try_element_at("metadata", F.lit("title"))).alias("_untitled"))
    first = F.col("sends_metadata")
    headers = [(DERIVE_HEADER, ~F.col("derive"), F.lit("0")),
               ("x-amz-auto-make-bucket", first, F.lit("1")),
               ("x-archive-ignore-preexisting-bucket", first & F.lit(mode != "keep"), F.lit("1")),
               ("x-archive-size-hint", first & (F.col("bytes") > 0), F.col("bytes").cast("string")),
               ("x-archive-meta-title", first & F.col("_untitled"), F.col("item"))]
    applying = F.array_compact(F.array(*[F.when(applies, F.struct(F.lit(name).alias("header"), value.alias("value")))
                                         for name, applies, value in headers]))
    return (requests.join(untitled, "item").join(sizes.select("item", "bytes"), "item", "left")
            .select(*_ROW, "item", F.explode(applying).alias("_h")).select(*_ROW, "item", "_h.header", "_h.value"))


def upload_holdbacks(requests: DataFrame, merged: DataFrame, remote: DataFrame) -> DataFrame:
    """Items whose planned requests must wait, and why: their stored metadata could not be looked up
    (``remote``: items with their ``state``), or ``merged`` metadata lacks a required field."""
    planned = requests.where(F.col("item").isNotNull()).groupBy("item").agg(F.count(F.lit(1)).alias("requests"))
    failed = remote.where(F.col("state") == "failed").select(
        "item", F.lit("lookup_failed").alias("reason"), F.lit(None).cast("array<string>").alias("missing"))
    lacking = required_metadata_check(merged).select("item", F.lit("missing_metadata").alias("reason"), "missing")
    return planned.join(failed.unionByName(lacking), "item").select("item", "reason", "missing", "requests")


def archive_upload_plan(manifests: DataFrame, store_listing: DataFrame, client_logs: DataFrame,
                        remote_items: DataFrame, host: str | None = None, force: bool = False,
                        mode: str = "update", no_derive: bool = True, check_remote: bool = True,
                        inputs: ManifestInputs | None = None) -> DataFrame:
    """Every upload request with its headers and the local path to send, before anything is sent.

    Items whose stored state could not be fetched are held back; items still missing required
    metadata are flagged rather than dropped.
    """
    m = inputs or ManifestInputs(manifests, store_listing)
    journal = journal_load(client_logs)
    planned = changed_files(m.files, journal, host, force)
    if check_remote:
        planned = remote_freshness_filter(planned, remote_items)
    # The planned tasks and the merged metadata each feed several branches of the plan, so
    # they are materialised once rather than recomputed per branch.
    tasks = materialize(metadata_only_items(planned, m.filled))
    seq = (upload_sequence(tasks, no_derive).join(tasks.select(*_ROW, "file", "filename", "mtime"), _ROW)
           .join(m.files.select(*_ROW, "path"), _ROW, "left")
           .withColumn("path", F.when(F.col("task") == "file", F.col("path"))))
    stored = remote_metadata_load(remote_items)
    merged = materialize(metadata_merge(item_metadata_collect(m.cells, m.filled), stored, mode))
    meta_h = metadata_headers(merged).select("item", "header", "value")
    pair = F.collect_list(F.struct("header", "value"))
    headers = meta_h.groupBy("item").agg(pair.alias("item_headers"))
    control = (upload_control_headers(seq, merged, item_size(m.files), mode).groupBy(*_ROW)
               .agg(pair.alias("control")))
    missing = required_metadata_check(merged)
    plan = (seq.join(merged.select("item"), "item", "left_semi")
            .join(headers, "item", "left").join(missing, "item", "left").join(control, _ROW, "left"))
    none = F.array().cast("array<struct<header:string,value:string>>")
    control = F.coalesce("control", none)
    named = F.transform(control, lambda h: h["header"])
    metadata = F.when(F.col("sends_metadata"), F.filter(F.coalesce("item_headers", none),
                                                        lambda h: ~F.array_contains(named, h["header"]))).otherwise(none)
    return plan.select(*_ROW, "item", "task", "seq", "file", "filename", "path", "mtime", "sends_metadata", "derive",
                       F.array_sort(F.concat(control, metadata)).alias("headers"),
                       F.coalesce("missing", F.array().cast("array<string>")).alias("missing_metadata"))


# --- jobs over a tables folder ----------------------------------------------------------------

def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def license_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return license_enrich(read_table(spark, tables_dir, "catalog"))


def attribution_render_job(spark: SparkSession, tables_dir: str, escape: bool = True) -> DataFrame:
    return attribution_render(read_table(spark, tables_dir, "catalog"), escape=escape)


def archive_manifest_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_manifest_build(read_table(spark, tables_dir, "catalog"))


def manifest_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_export(archive_manifest_build(read_table(spark, tables_dir, "catalog")))


def manifest_fill_down_job(spark: SparkSession, tables_dir: str, default_item: str | None = None,
                           default_collections: str | None = None) -> DataFrame:
    m = ManifestInputs(read_table(spark, tables_dir, "manifests"), None, default_item, default_collections)
    return m.filled.drop("file_cell")


def manifest_file_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ManifestInputs(*_t(spark, tables_dir, "manifests", "store_listing")).files


def item_metadata_collect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = ManifestInputs(read_table(spark, tables_dir, "manifests"))
    return item_metadata_collect(m.cells, m.filled)


def item_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_size(ManifestInputs(*_t(spark, tables_dir, "manifests", "store_listing")).files)


def metadata_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metadata_headers(item_metadata_collect_job(spark, tables_dir))


def metadata_merge_job(spark: SparkSession, tables_dir: str, mode: str = "update") -> DataFrame:
    stored = remote_metadata_load(read_table(spark, tables_dir, "remote_items"))
    return metadata_merge(item_metadata_collect_job(spark, tables_dir), stored, mode)


def required_metadata_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return required_metadata_check(metadata_merge_job(spark, tables_dir, "update"))


def journal_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal_latest(journal_load(read_table(spark, tables_dir, "client_logs")))


def changed_files_job(spark: SparkSession, tables_dir: str, host: str | None = None, force: bool = False) -> DataFrame:
    m = ManifestInputs(*_t(spark, tables_dir, "manifests", "store_listing"))
    return changed_files(m.files, journal_load(read_table(spark, tables_dir, "client_logs")), host, force)


def remote_freshness_filter_job(spark: SparkSession, tables_dir: str, host: str | None = None,
                                force: bool = False) -> DataFrame:
    return remote_freshness_filter(changed_files_job(spark, tables_dir, host, force),
                                   read_table(spark, tables_dir, "remote_items"))


def metadata_only_items_job(spark: SparkSession, tables_dir: str, host: str | None = None, force: bool = False,
                            ignore_nofile: bool = False) -> DataFrame:
    m = ManifestInputs(*_t(spark, tables_dir, "manifests", "store_listing"))
    planned = changed_files(m.files, journal_load(read_table(spark, tables_dir, "client_logs")), host, force)
    return metadata_only_items(planned, m.filled, ignore_nofile)


def upload_sequence_job(spark: SparkSession, tables_dir: str, no_derive: bool = True, **options) -> DataFrame:
    """``options`` are those of ``metadata_only_items_job``."""
    return upload_sequence(metadata_only_items_job(spark, tables_dir, **options), no_derive)


def planned_requests(manifests: DataFrame, listing: DataFrame, logs: DataFrame, remote: DataFrame, mode: str = "update",
                     no_derive: bool = True, host: str | None = None, force: bool = False, ignore_nofile: bool = False):
    """The upload requests, their inputs, and every planned item's merged and stored metadata."""
    m = ManifestInputs(manifests, listing)
    planned = changed_files(m.files, journal_load(logs), host, force)
    requests = stored(upload_sequence(metadata_only_items(planned, m.filled, ignore_nofile), no_derive), "requests")
    found = item_metadata_collect(m.cells, m.filled)
    # an item may have no metadata of its own but what the archive stores
    bare = (requests.where(F.col("item").isNotNull()).select("item").distinct().join(found, "item", "left_anti")
            .withColumn("metadata", F.create_map().cast("map<string,array<string>>")))
    remote = remote_metadata_load(remote)
    return requests, m, stored(metadata_merge(found.unionByName(bare), remote, mode), "merged-metadata"), remote


UPLOAD_TABLES = ("manifests", "store_listing", "client_logs", "remote_items")


def upload_control_headers_job(spark: SparkSession, tables_dir: str, mode: str = "update", **options) -> DataFrame:
    """``options`` are those of ``planned_requests``, here and for the items held back."""
    requests, m, merged, _ = planned_requests(*_t(spark, tables_dir, *UPLOAD_TABLES), mode, **options)
    complete = merged.join(required_metadata_check(merged), "item", "left_anti")
    return upload_control_headers(requests, complete, item_size(m.files), mode)


def upload_holdbacks_job(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    requests, _, merged, remote = planned_requests(*_t(spark, tables_dir, *UPLOAD_TABLES), **options)
    return upload_holdbacks(requests, merged, remote)


def journal_append_job(spark: SparkSession, tables_dir: str, host: str | None = None, force: bool = False) -> DataFrame:
    return journal_append(changed_files_job(spark, tables_dir, host, force))


def manifest_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_health(*_t(spark, tables_dir, "manifests", "store_listing"))


def archive_upload_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_upload_plan(*_t(spark, tables_dir, "manifests", "store_listing", "client_logs", "remote_items"))
