"""Search planning: the task tables (licence prefixes, time slices, phrases), their page
cursors, and what is left to fetch after a stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapharbor.functions.ids import bigint_or_null, int_or_null
from snapharbor.functions.licenses import OPEN_LICENSES
from snapharbor.functions.text import seeded_md5, tokens
from snapharbor.operators.ordering import dense_ids, last_per_key
from snapharbor.sources.dump import dump_fields, field
from snapharbor.sources.search import flatten_elements, is_answered, parse_pages
from snapharbor.tables import read_table

# The time-slice grid: inclusive 600-second slices from the first second after the bulk
# dump's last upload up to 2016-02-14 00:00:00 UTC, numbered from 1.
SLICE_FROM = 1398683777
SLICE_TO = 1455408000
SLICE_STRIDE = 600

MAX_QUERY_CHARS = 255
TITLE_PARTS = 16  # tasks that share the titles of one word
ALPHABET = "abcdefghijklmnopqrstuvwxyz"


# --- task generators ----------------------------------------------------------------------------

def time_slice_grid(spark: SparkSession, start: int = SLICE_FROM, end: int = SLICE_TO,
                    stride: int = SLICE_STRIDE) -> DataFrame:
    """Slices [s, s + stride - 1] for every s < end, numbered 1, 2, ... (a distributed range)."""
    return (spark.range(start, end, stride)
            .select(((F.col("id") - start) / stride + 1).cast("bigint").alias("time_slice_id"),
                    F.col("id").alias("start_date"), (F.col("id") + stride - 1).alias("end_date"),
                    F.lit(None).cast("string").alias("worker"), F.lit(0).alias("page_total"),
                    F.lit(1).alias("page_current")))


def license_prefix_grid(spark: SparkSession, alphabet: str = ALPHABET, licenses=OPEN_LICENSES) -> DataFrame:
    """Letter x letter x licence tasks, licence varying fastest."""
    n, k = len(alphabet), len(licenses)
    lic = F.array(*[F.lit(x) for x in licenses])
    return (spark.range(n * n * k)
            .select((F.col("id") + 1).alias("shard_id"),
                    F.get(lic, (F.col("id") % k).cast("int")).alias("license"),
                    F.concat(F.substring(F.lit(alphabet), (F.col("id") / (n * k)).cast("int") + 1, 1),
                             F.substring(F.lit(alphabet), ((F.col("id") / k) % n).cast("int") + 1, 1))
                    .alias("characters"),
                    F.lit(None).cast("string").alias("worker"), F.lit(0).alias("page_total"),
                    F.lit(1).alias("page_current")))


def slice_of(uploaded: Column, start: int = SLICE_FROM, end: int = SLICE_TO, stride: int = SLICE_STRIDE) -> Column:
    """The id of the grid slice holding an epoch second, or null. The grid is regular, so the
    range match is arithmetic: no join, no broadcast of the grid. The last slice may end after ``end``."""
    after = start - (start - end) // stride * stride
    k = F.floor((uploaded - F.lit(start)) / F.lit(stride))
    return F.when((uploaded >= start) & (uploaded < after), (k + 1).cast("bigint"))


def slice_assign(dump_lines: DataFrame) -> DataFrame:
    """Dump photos matched to the ten-minute slice holding their upload time."""
    f = dump_lines.select("file_name", "line_no", dump_fields().alias("_f"))
    up = field(F.col("_f"), 5)
    return (f.select("file_name", "line_no", bigint_or_null(field(F.col("_f"), 1)).alias("photo_id"),
                     F.when(up.rlike(r"^[0-9]+\z"), up.try_cast("bigint")).alias("uploaded"))
            .where(F.col("photo_id").isNotNull() & F.col("uploaded").isNotNull())
            .withColumn("time_slice_id", slice_of(F.col("uploaded"))))


# --- cursors ------------------------------------------------------------------------------------

def page_expand(tasks: DataFrame) -> DataFrame:
    """One row per page left in each task: from its cursor (at least 1) to its page count."""
    c = F.greatest(F.col("page_current"), F.lit(1))
    return (tasks.where(c <= F.col("page_total"))
            .select("task_id", "kind", F.explode(F.sequence(c, F.col("page_total"))).alias("page")))


def task_state() -> Column:
    return (F.when(F.col("worker").isNull(), "fresh")
            .when(F.col("page_total") == 0, "claimed")
            .when(F.col("page_current") < F.col("page_total"), "partial")
            .when(F.col("page_current") == F.col("page_total"), "last_page")
            .when(F.col("page_current") == F.col("page_total") + 1, "done")
            .otherwise("abandoned"))


def unfinished_tasks(tasks: DataFrame, worker: str | None = None) -> DataFrame:
    """Every task with its progress state; with ``worker``, that worker's tasks plus fresh ones."""
    out = tasks.select("task_id", "kind", "worker", "page_total", "page_current",
                       task_state().alias("state"))
    out = out.withColumn("resumable", F.col("state").isin("fresh", "claimed", "partial", "last_page"))
    if worker is not None:
        out = out.where((F.col("worker") == worker) | (F.col("state") == "fresh"))
    return out


def answered_pages(search_pages: DataFrame) -> DataFrame:
    """Rows that answered a page: (task_id, page, fetched_at, response_id, pages)."""
    return (parse_pages(search_pages).where(is_answered())
            .select("task_id", "page", "fetched_at", "response_id",
                    int_or_null("parsed.photos.pages").alias("pages")))


def _progress(tasks: DataFrame, answered: DataFrame) -> DataFrame:
    """Per task: latest answered page count, and the longest answered run 1..p."""
    latest = (last_per_key(answered.select("task_id", "fetched_at", "response_id", "pages"), ["task_id"],
                           ["fetched_at", "response_id"])
              .select("task_id", F.col("pages").alias("_latest_pages"), F.lit(True).alias("_answered")))
    # Distinct answered pages of a task are few (a page count), so ranking them per task is cheap.
    distinct_pages = answered.where(F.col("page") >= 1).select("task_id", "page").distinct()
    w = Window.partitionBy("task_id").orderBy("page")
    run = (distinct_pages.withColumn("_rn", F.row_number().over(w))
           .groupBy("task_id").agg(F.max(F.when(F.col("page") == F.col("_rn"), F.col("page"))).alias("_run")))
    return (tasks.join(latest, "task_id", "left").join(run, "task_id", "left")
            .withColumn("_run", F.coalesce("_run", F.lit(0))))


def task_progress_update(tasks: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Each task's newest page count and a cursor moved past its answered pages."""
    return cursors_after(tasks, answered_pages(search_pages))


def cursors_after(tasks: DataFrame, answered: DataFrame) -> DataFrame:
    """``task_progress_update`` from rows of ``answered_pages``."""
    p = _progress(tasks, answered)
    return p.select("task_id",
                    F.coalesce("_latest_pages", "page_total").cast("int").alias("page_total"),
                    F.greatest(F.col("page_current"), F.col("_run") + 1).cast("int").alias("page_current"),
                    (F.col("page_current") >= F.col("page_total") + 2).alias("abandoned"))


def harvest_resume(tasks: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Every page still to fetch per task, from the stored cursors and the answered pages."""
    return pages_due(tasks, answered_pages(search_pages))


def pages_due(tasks: DataFrame, answered: DataFrame) -> DataFrame:
    """``harvest_resume`` from rows of ``answered_pages``."""
    p = _progress(tasks, answered).where(F.col("page_current") < F.col("page_total") + 2)
    n = F.coalesce("_latest_pages", "page_total")
    lo = F.greatest(F.col("page_current"), F.lit(1))
    fresh = p.where(F.col("_answered").isNull() & (F.col("page_total") == 0)).select("task_id", "kind",
                                                                                      F.lit(1).alias("page"))
    ranged = (p.where(~(F.col("_answered").isNull() & (F.col("page_total") == 0)) & (lo <= n))
              .select("task_id", "kind", F.explode(F.sequence(lo, n)).alias("page")))
    done = answered.select("task_id", "page").distinct()
    return fresh.unionByName(ranged.join(done, ["task_id", "page"], "left_anti")).select(
        "task_id", "kind", F.col("page").cast("int").alias("page"))


# --- phrase tasks -------------------------------------------------------------------------------

# Lines starting with one of these characters are junk in the phrase log.
JUNK_LEADERS = ",`'~^<>.?/_=|\\:;-"


def _junk() -> Column:
    line = F.col("line")
    leader = F.substring(line, 1, 1)
    return (line.contains("http") | line.contains("}") | line.rlike(r"^\s*\z")
            | leader.isin(list(JUNK_LEADERS)))


def query_log_filter(phrase_log: DataFrame) -> DataFrame:
    """Drop links, code fragments, blank lines and lines led by punctuation."""
    return phrase_log.where(~_junk()).select("line_no", "line")


def singleton_queries(phrase_log: DataFrame, mode: str = "once") -> DataFrame:
    """Phrases occurring exactly once among kept lines (``once``) or one of each (``distinct``)."""
    g = query_log_filter(phrase_log).groupBy("line").agg(F.count(F.lit(1)).alias("_n"),
                                                           F.min("line_no").alias("line_no"))
    if mode == "once":
        g = g.where(F.col("_n") == 1)
    elif mode != "distinct":
        raise ValueError(f"unknown mode {mode!r}")
    return g.select("line", "line_no")


def clean_phrase(c="line") -> Column:
    """Strip surrounding white space and keep the first 255 characters."""
    stripped = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+\z", "")
    return F.substring(stripped, 1, MAX_QUERY_CHARS)


def query_task_load(phrase_log: DataFrame) -> DataFrame:
    """Numbered query tasks: cleaned phrases, case variants merged into their first line."""
    cleaned = phrase_log.select("line_no", clean_phrase().alias("query")).where(F.col("query") != "")
    firsts = cleaned.groupBy(F.lower("query").alias("_k")).agg(F.min(F.struct("line_no", "query")).alias("_w"))
    tasks = firsts.select("_w.line_no", "_w.query")
    return dense_ids(tasks, ["line_no"], id_col="query_id").select("query_id", "query", "line_no")


def query_shuffle(phrase_log: DataFrame, seed: str = "") -> DataFrame:
    """Every line with a repeatable seeded random position 1, 2, ..."""
    keyed = phrase_log.withColumn("_h", seeded_md5(seed, "line"))
    return dense_ids(keyed, ["_h", "line_no"], id_col="position").select("line_no", "line", "position")


def search_plan_build(phrase_log: DataFrame, seed: str = "") -> DataFrame:
    """Phrase search tasks: junk and repeated lines dropped, seeded order, case variants merged."""
    singles = singleton_queries(phrase_log, "once")
    keyed = singles.select("line_no", seeded_md5(seed, "line").alias("_h"), clean_phrase().alias("query"))
    firsts = (keyed.where(F.col("query") != "").groupBy(F.lower("query").alias("_k"))
              .agg(F.min(F.struct("_h", "line_no", "query")).alias("_w"))
              .select("_w._h", "_w.line_no", "_w.query"))
    return dense_ids(firsts, ["_h", "line_no"], id_col="query_id").select("query_id", "query")


def query_task_table(plan: DataFrame) -> DataFrame:
    """The stored form of phrase tasks: unclaimed, no pages yet, cursor at page 1."""
    return plan.select("query_id", "query", F.lit(None).cast("string").alias("worker"),
                       F.lit(0).alias("page_total"), F.lit(1).alias("page_current"))


def query_match(tasks: DataFrame, catalog: DataFrame) -> DataFrame:
    """(task_id, photo_id) for photos whose title holds every word of a phrase task.

    Each query meets the titles that hold its rarest word, which bring their other words along, so a
    match is checked and returned where it is found. The matches may far outnumber both inputs; they
    are never shuffled. Each is found once: a photo's titles travel together, and of several queries
    stored under one task the first that fits counts.
    """
    queries = (tasks.where(F.col("kind") == "query").select("task_id", F.sort_array(tokens("query")).alias("qt"))
               .where(F.size("qt") > 0).groupBy("task_id").agg(F.sort_array(F.collect_set("qt")).alias("_all"))
               .select("task_id", "_all", F.posexplode("_all").alias("_n", "qt"))
               .select("task_id", "qt", F.slice("_all", F.lit(1), F.col("_n")).alias("earlier")))
    titles = (catalog.where(F.col("photo_id").isNotNull()).select("photo_id", tokens("title").alias("tt"))
              .where(F.size("tt") > 0))
    freq = titles.select(F.explode("tt").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    rarest = (queries.select("task_id", "qt", "earlier", F.explode("qt").alias("token")).join(freq, "token", "left")
              .groupBy("task_id", "qt", "earlier")
              .agg(F.min_by("token", F.struct(F.coalesce("df", F.lit(0)).alias("df"), "token")).alias("token")))
    # A frequent word's titles are dealt out over several tasks, each of which gets its queries.
    rarest = rarest.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(TITLE_PARTS - 1))))
    photos = (titles.groupBy("photo_id").agg(F.collect_set("tt").alias("titles"))
              .select("photo_id", "titles", F.pmod(F.xxhash64("photo_id"), F.lit(TITLE_PARTS)).cast("int").alias("_part"),
                      F.explode(F.array_distinct(F.flatten("titles"))).alias("token")))
    fits = lambda words: F.exists("titles", lambda title: F.size(F.array_except(words, title)) == 0)
    return (photos.join(rarest, ["token", "_part"])
            .where(((F.size("qt") == 1) | fits(F.col("qt"))) & ~F.exists("earlier", fits))
            .select("task_id", "photo_id"))


# --- yield ----------------------------------------------------------------------------------------

def search_yield_by_kind(tasks: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Per task kind: tasks, answered tasks, pages, elements, elements with a URL, usable photos."""
    kinds = tasks.select("task_id", "kind")
    usable = parse_pages(search_pages).where(is_answered())
    latest = last_per_key(usable, ["task_id", "page"], ["fetched_at", "response_id"])
    latest = latest.join(kinds, "task_id")
    el = (flatten_elements(latest, keep=("kind", "page"))
          .select("kind", "task_id", F.col("_el.url_o").alias("url"), bigint_or_null("_el.id").alias("pid"),
                  int_or_null("_el.license").alias("lic")))
    has_url = F.col("url").isNotNull() & (F.col("url") != "")
    el_counts = el.groupBy("kind").agg(
        F.count(F.lit(1)).alias("elements"), F.count_if(has_url).alias("with_url"),
        F.count_distinct(F.when(has_url & F.col("lic").isin(list(OPEN_LICENSES)), F.col("pid"))).alias("qualifying"))
    page_counts = latest.groupBy("kind").agg(F.count_distinct("task_id").alias("answered"),
                                             F.count(F.lit(1)).alias("pages"))
    task_counts = kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("tasks"))
    out = task_counts.join(page_counts, "kind", "left").join(el_counts, "kind", "left")
    return out.select("kind", "tasks", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                         for c in ("answered", "pages", "elements", "with_url", "qualifying")])


# --- jobs over a tables folder ----------------------------------------------------------------

def page_expand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_expand(read_table(spark, tables_dir, "search_tasks"))


def unfinished_tasks_job(spark: SparkSession, tables_dir: str, worker: str | None = None) -> DataFrame:
    return unfinished_tasks(read_table(spark, tables_dir, "search_tasks"), worker)


def task_progress_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_progress_update(read_table(spark, tables_dir, "search_tasks"),
                                read_table(spark, tables_dir, "search_pages"))


def harvest_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harvest_resume(read_table(spark, tables_dir, "search_tasks"), read_table(spark, tables_dir, "search_pages"))


def query_log_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return query_log_filter(read_table(spark, tables_dir, "phrase_log"))


def singleton_queries_job(spark: SparkSession, tables_dir: str, mode: str = "once") -> DataFrame:
    return singleton_queries(read_table(spark, tables_dir, "phrase_log"), mode)


def query_task_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return query_task_load(read_table(spark, tables_dir, "phrase_log"))


def query_shuffle_job(spark: SparkSession, tables_dir: str, seed: str = "") -> DataFrame:
    return query_shuffle(read_table(spark, tables_dir, "phrase_log"), seed)


def search_plan_build_job(spark: SparkSession, tables_dir: str, seed: str = "") -> DataFrame:
    return search_plan_build(read_table(spark, tables_dir, "phrase_log"), seed)


def query_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return query_match(read_table(spark, tables_dir, "search_tasks"), read_table(spark, tables_dir, "catalog"))


def slice_assign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slice_assign(read_table(spark, tables_dir, "dump_lines"))


def search_yield_by_kind_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_yield_by_kind(read_table(spark, tables_dir, "search_tasks"),
                                read_table(spark, tables_dir, "search_pages"))
