"""Harvest reconciliation: conform, stack and deduplicate the harvested photo tables, append
only unseen photos to the catalogue, and audit what each load turned away.

Precedence between duplicate rows is explicit: source rank (by_date, by_date_1, date_slice,
from_queries, then the bulk dump) and the arrival order within a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.functions.ids import bigint_or_null, strip_ws
from snapharbor.functions.licenses import OPEN_LICENSES
from snapharbor.operators.ordering import dense_ids, first_per_key
from snapharbor.session import materialize, stored
from snapharbor.sources.dump import dump_attribution_load, dump_photos
from snapharbor.sources.search import qualifying_elements
from snapharbor.tables import read_table

# Harvest sources in order of precedence; the bulk dump ranks after them.
SOURCE_RANKS = {"by_date": 1, "by_date_1": 2, "date_slice": 3, "from_queries": 4}
DUMP_SOURCE, DUMP_RANK = "dump", 5
_LAST = 1 << 30

PHOTO_COLUMNS = ("photo_id", "license", "original_url", "owner", "owner_name", "title")
HARVEST_COLUMNS = PHOTO_COLUMNS + ("accessed", "source", "arrival_seq")


def source_rank(source="source") -> Column:
    m = F.create_map(*[x for k, v in SOURCE_RANKS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col(source) if isinstance(source, str) else source)


def _order_rank() -> Column:
    """Rank for ordering: unknown sources sort after every known one."""
    return F.coalesce(source_rank(), F.lit(_LAST))


def photo_id_of(c="photo_id") -> Column:
    """A harvested id: trimmed of white space, as bigint when it is ASCII digits fitting one."""
    return bigint_or_null(strip_ws(c))


def valid_incoming(harvest: DataFrame) -> DataFrame:
    """Harvest rows with a usable id, photo_id cast to bigint."""
    return harvest.withColumn("photo_id", photo_id_of()).where(F.col("photo_id").isNotNull())


# --- conform -----------------------------------------------------------------------------

WIDTHS = (("original_url", 255), ("owner", 14), ("owner_name", 255), ("title", 255))


def schema_conform(harvest: DataFrame) -> DataFrame:
    """Harvest rows cast to the catalogue schema with every broken rule listed in ``reasons``."""
    pid = photo_id_of()
    checks = [F.when(pid.isNull(), F.lit("photo_id_not_integer"))]
    checks += [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in PHOTO_COLUMNS[1:]]
    by_col = dict(WIDTHS)
    checks += [F.when(F.char_length(c) > by_col[c], F.lit(f"too_long_{c}"))
               for c in ("original_url", "owner", "owner_name", "title")]
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return harvest.select(pid.alias("photo_id"), *HARVEST_COLUMNS[1:], reasons.alias("reasons"))


def write_conformed(conformed: DataFrame, good_path: str, reject_path: str) -> None:
    """Conforming rows and rejects as two outputs."""
    conformed.where(F.size("reasons") == 0).drop("reasons").write.mode("error").parquet(good_path)
    conformed.where(F.size("reasons") > 0).write.mode("error").parquet(reject_path)


# --- stack and deduplicate ------------------------------------------------------------------

def unify_sources(harvest: DataFrame) -> DataFrame:
    """All harvest rows stacked on the six data columns, duplicates kept, with source rank."""
    return harvest.select(photo_id_of().alias("photo_id"), *PHOTO_COLUMNS[1:], "source",
                          source_rank().alias("source_rank"))


def unify_dedup(harvest: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """One row per photo over the harvests and the bulk dump, earliest source and arrival winning."""
    h = valid_incoming(harvest).select(
        *PHOTO_COLUMNS, "source", source_rank().alias("source_rank"),
        F.struct(_order_rank().alias("r"), F.col("arrival_seq").alias("s"),
                 F.lit(None).cast("string").alias("f"), F.lit(None).cast("bigint").alias("l")).alias("_ord"))
    d = dump_photos(dump_lines).select(
        "photo_id", F.lit(None).cast("int").alias("license"), "original_url",
        *[F.lit(None).cast("string").alias(c) for c in ("owner", "owner_name", "title")],
        F.lit(DUMP_SOURCE).alias("source"), F.lit(DUMP_RANK).alias("source_rank"),
        F.struct(F.lit(DUMP_RANK).alias("r"), F.lit(None).cast("bigint").alias("s"),
                 F.col("file_name").alias("f"), F.col("line_no").alias("l")).alias("_ord"))
    return first_per_key(h.unionByName(d), ["photo_id"], ["_ord"]).drop("_ord")


def catalog_unify(harvest: DataFrame) -> DataFrame:
    """One catalogue row per photo (earliest source, then arrival, wins), numbered 1, 2, ...
    in the winners' (rank, arrival) order."""
    rows = valid_incoming(harvest).withColumns({"source_rank": source_rank(), "_r": _order_rank()})
    winners = first_per_key(rows, ["photo_id"], ["_r", "arrival_seq"])
    numbered = dense_ids(winners, ["_r", "arrival_seq", "photo_id"])
    return numbered.select("id", *HARVEST_COLUMNS[:6], "accessed", "source", "source_rank", "arrival_seq")


def catalog_rejects(harvest: DataFrame) -> DataFrame:
    """Harvest rows left out of the catalogue because their id is unusable."""
    return harvest.where(photo_id_of().isNull()).withColumn("reason", F.lit("photo_id_not_integer"))


def dense_ids_harvest(harvest: DataFrame, start: int = 1) -> DataFrame:
    """Every harvest row numbered consecutively in (source rank, arrival) order from ``start``."""
    numbered = dense_ids(harvest.withColumn("_r", _order_rank()), ["_r", "arrival_seq"], start=start)
    return numbered.select("id", *HARVEST_COLUMNS)


# --- append to the catalogue ----------------------------------------------------------------

def _incoming_ranked(harvest: DataFrame) -> DataFrame:
    return valid_incoming(harvest).withColumn("_r", _order_rank())


def insert_ignore(catalog: DataFrame, harvest: DataFrame) -> DataFrame:
    """Rows to append: per photo absent from the catalogue, its first incoming row."""
    firsts = first_per_key(_incoming_ranked(harvest), ["photo_id"], ["_r", "arrival_seq"])
    known = catalog.select("photo_id")
    return firsts.join(known, "photo_id", "left_anti").select(*HARVEST_COLUMNS)


def duplicate_report(catalog: DataFrame, harvest: DataFrame) -> DataFrame:
    """Incoming rows the append turns away: 'in_target' or 'repeat' (not first of its photo)."""
    rows = _incoming_ranked(harvest).select(*HARVEST_COLUMNS, F.struct("_r", "arrival_seq").alias("_ord"))
    # Equal rows are counted and combined before any shuffle, and so is each photo's first position:
    # no task has to hold all rows of one photo.
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    firsts = rows.groupBy("photo_id").agg(F.min("_ord").alias("_first"))
    known = catalog.select("photo_id").distinct().withColumn("_known", F.lit(True))
    appended = F.col("_known").isNull() & (F.col("_ord") == F.col("_first"))
    turned_away = F.col("_n") - appended.cast("int")
    return (counted.join(firsts, "photo_id").join(known, "photo_id", "left").where(turned_away > 0)
            .withColumn("reason", F.when(F.col("_known"), "in_target").otherwise("repeat"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), turned_away))).select(*HARVEST_COLUMNS, "reason"))


def harvest_load(search_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """New catalogue photos from raw search pages: qualifying, not yet catalogued, first seen."""
    elements = qualifying_elements(search_pages)
    fresh = elements.join(catalog.select("photo_id"), "photo_id", "left_anti")
    firsts = first_per_key(fresh, ["photo_id"], ["fetched_at", "response_id", "position"])
    return firsts.select("photo_id", "license", "original_url", "owner", "owner_name", "title",
                         "response_id", "task_id", "page")


def download_queue_feed(search_pages: DataFrame, harvest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each qualifying photo flagged for the harvest store and for the numbered download queue."""
    elements = qualifying_elements(search_pages)
    firsts = first_per_key(elements.select("photo_id", "original_url", "fetched_at", "response_id", "position"),
                           ["photo_id"], ["fetched_at", "response_id", "position"])
    stored = valid_incoming(harvest).select("photo_id").distinct().withColumn("_stored", F.lit(True))
    queued = catalog.select("photo_id").distinct().withColumn("_queued", F.lit(True))
    # Written once: the numbered queue side and the rest both read it, and the numbering runs as
    # its own job, so without this the response pages would be parsed twice.
    flagged = materialize(firsts.join(stored, "photo_id", "left").join(queued, "photo_id", "left")
                          .withColumns({"to_store": F.col("_stored").isNull(), "to_queue": F.col("_queued").isNull()}))
    start = catalog.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] + 1
    queue = dense_ids(flagged.where("to_queue"), ["fetched_at", "response_id", "position"], start=start,
                      id_col="queue_id")
    rest = flagged.where(~F.col("to_queue")).withColumn("queue_id", F.lit(None).cast("bigint"))
    cols = ["photo_id", "original_url", "to_store", "to_queue", "queue_id"]
    return queue.select(*cols).unionByName(rest.select(*cols))


def dump_reconcile(dump_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every dump line sorted into new, duplicate or reject against the catalogue."""
    from snapharbor.sources.dump import dump_fields, field
    f = dump_lines.select("file_name", "line_no", dump_fields().alias("_f"))
    url = field(F.col("_f"), 15)
    pid = bigint_or_null(field(F.col("_f"), 1))
    valid = pid.isNotNull() & (url.startswith("http://") | url.startswith("https://"))
    lines = f.select("file_name", "line_no", F.when(valid, pid).alias("photo_id"),
                     F.when(valid, url).alias("original_url"))
    firsts = (lines.where(F.col("photo_id").isNotNull())
              .groupBy("photo_id").agg(F.min(F.struct("file_name", "line_no")).alias("_first")))
    known = catalog.select("photo_id").distinct().withColumn("_known", F.lit(True))
    # Rejects have no id. A unique negative stand-in key (ids are never negative) keeps them out
    # of every match and spreads them over partitions instead of one null-key partition.
    keyed = lines.withColumn("_k", F.coalesce(
        F.col("photo_id"), F.lit(-1) - F.xxhash64("file_name", "line_no").bitwiseAND(F.lit((1 << 62) - 1))))
    status = (F.when(F.col("photo_id").isNull(), F.lit("reject"))
              .when(F.coalesce(F.col("_known"), F.lit(False))
                    | (F.struct("file_name", "line_no") != F.col("_first")), F.lit("duplicate"))
              .otherwise(F.lit("new")))
    return (keyed.join(firsts.withColumnRenamed("photo_id", "_k"), "_k", "left")
            .join(known.withColumnRenamed("photo_id", "_k"), "_k", "left")
            .select("file_name", "line_no", status.alias("status"), "photo_id", "original_url"))


# --- reports ----------------------------------------------------------------------------------

def license_filter(harvest: DataFrame, licenses=OPEN_LICENSES) -> DataFrame:
    """Harvest rows whose licence is one of ``licenses``; null never matches."""
    return harvest.where(F.col("license").isin(list(licenses)))


def harvest_coverage_report(harvest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per source: rows, bad ids, distinct photos, usable photos and photos the catalogue lacks."""
    pid = photo_id_of()
    raw = harvest.groupBy("source").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_if(pid.isNull()).alias("bad_ids"))
    usable_row = (F.col("license").isin(list(OPEN_LICENSES)) & F.col("original_url").isNotNull()
                  & (F.col("original_url") != ""))
    per_photo = (valid_incoming(harvest).groupBy("source", "photo_id")
                 .agg(F.max(usable_row.cast("int")).alias("_usable")))
    known = catalog.select("photo_id").distinct().withColumn("_known", F.lit(1))
    counts = (per_photo.join(known, "photo_id", "left").groupBy("source")
              .agg(F.count(F.lit(1)).alias("photos"), F.sum("_usable").alias("usable"),
                   F.count_if(F.col("_known").isNull()).alias("new_photos")))
    return (raw.join(counts, "source", "left")
            .select("source", "rows", "bad_ids",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("photos", "usable",
                                                                                       "new_photos")]))


def distinct_photos_estimate(harvest: DataFrame, dump_lines: DataFrame, catalog: DataFrame,
                             lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct photo ids per scope and over all scopes, with mergeable HLL sketches.

    Each scope gets one sketch (map-side partial aggregation, no per-id shuffle); the overall
    figure is the union of the scope sketches. lgConfigK 14 gives about 0.8% standard error.
    """
    from snapharbor.sources.dump import bulk_dump_ingest
    ids = (valid_incoming(harvest).select(F.col("source").alias("scope"), "photo_id")
           .unionByName(bulk_dump_ingest(dump_lines).where(F.col("photo_id").isNotNull())
                        .select(F.lit("dump").alias("scope"), "photo_id"))
           .unionByName(catalog.select(F.lit("catalog").alias("scope"), "photo_id")
                        .where(F.col("photo_id") >= 0)))
    sketches = ids.groupBy("scope").agg(F.hll_sketch_agg("photo_id", lg_config_k).alias("sk"))
    overall = sketches.agg(F.hll_union_agg("sk").alias("sk")).select(F.lit("all").alias("scope"), "sk")
    return (sketches.unionByName(overall)
            .select("scope", F.hll_sketch_estimate("sk").cast("double").alias("estimate")))


# --- jobs over a tables folder ----------------------------------------------------------------

def schema_conform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_conform(read_table(spark, tables_dir, "harvest_photos"))


def unify_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unify_sources(read_table(spark, tables_dir, "harvest_photos"))


def unify_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unify_dedup(read_table(spark, tables_dir, "harvest_photos"), read_table(spark, tables_dir, "dump_lines"))


def catalog_unify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_unify(read_table(spark, tables_dir, "harvest_photos"))


def dense_ids_job(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    return dense_ids_harvest(read_table(spark, tables_dir, "harvest_photos"), start)


def insert_ignore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insert_ignore(read_table(spark, tables_dir, "catalog"), read_table(spark, tables_dir, "harvest_photos"))


def duplicate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_report(read_table(spark, tables_dir, "catalog"),
                            read_table(spark, tables_dir, "harvest_photos"))


def harvest_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harvest_load(read_table(spark, tables_dir, "search_pages"), read_table(spark, tables_dir, "catalog"))


def download_queue_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return download_queue_feed(read_table(spark, tables_dir, "search_pages"),
                               read_table(spark, tables_dir, "harvest_photos"),
                               read_table(spark, tables_dir, "catalog"))


def dump_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump_reconcile(read_table(spark, tables_dir, "dump_lines"), read_table(spark, tables_dir, "catalog"))


def license_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return license_filter(read_table(spark, tables_dir, "harvest_photos"))


def harvest_coverage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harvest_coverage_report(read_table(spark, tables_dir, "harvest_photos"),
                                   read_table(spark, tables_dir, "catalog"))


def distinct_photos_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_photos_estimate(read_table(spark, tables_dir, "harvest_photos"),
                                    read_table(spark, tables_dir, "dump_lines"),
                                    read_table(spark, tables_dir, "catalog"))


# --- everything known about a photo ---------------------------------------------------------------

def full_catalog_build(harvest: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """One row per photo of any source; each detail comes from the first source that knows it.

    Every detail is its own ``min_by`` aggregate, so a photo's rows are combined before the shuffle."""
    rows = valid_incoming(harvest).withColumn("_r", source_rank()).where(F.col("_r").isNotNull())
    details = PHOTO_COLUMNS[1:]
    records = rows.select("photo_id", *details, "source", F.struct("_r", "arrival_seq").alias("_o")).unionByName(
        dump_attribution_load(dump_lines).select("photo_id", *details, F.lit(DUMP_SOURCE).alias("source"),
                                                 F.struct(F.lit(DUMP_RANK).alias("_r"),
                                                          F.lit(0).cast("bigint").alias("arrival_seq")).alias("_o")))
    known = {c: F.col(c).isNotNull() if c == "license" else F.col(c) != "" for c in details}
    sources = F.array_sort(F.collect_set(F.struct(F.col("_o._r").alias("r"), "source")))
    return records.groupBy("photo_id").agg(
        *[F.min_by(c, F.when(known[c], F.col("_o"))).alias(c) for c in details],
        F.transform(sources, lambda s: s["source"]).alias("sources"))


def license_conflicts(catalog: DataFrame, harvest: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Photos recorded under several licences, with all their codes."""
    codes = (catalog.select("photo_id", "license").unionByName(valid_incoming(harvest).select("photo_id", "license"))
             .unionByName(dump_attribution_load(dump_lines).select("photo_id", "license")))
    found = codes.groupBy("photo_id").agg(F.array_sort(F.collect_set("license")).alias("licenses"))
    return found.where(F.size("licenses") > 1).withColumn(
        "all_open", F.forall("licenses", lambda c: c.isin(list(OPEN_LICENSES))))


def full_catalog_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined catalogue, written as a table under the checkpoint folder and read back."""
    return stored(full_catalog_build(*[read_table(spark, tables_dir, n) for n in ("harvest_photos", "dump_lines")]),
                  "full-catalog")


def license_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return license_conflicts(*[read_table(spark, tables_dir, n) for n in ("catalog", "harvest_photos", "dump_lines")])
