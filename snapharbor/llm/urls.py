"""Allow and block rules for web addresses, matched by sorting instead of by trying every rule.

A rule names a host and the start of a path, and fits that host and its subdomains. Written with the
host's labels reversed (``net.example /en/``), the addresses a rule fits are one interval of the
sorted keys, and two intervals are nested or apart. So one sweep over rules and addresses in key
order finds, for each address, the last rule that starts before it; the rules open at that point are
this rule and those it is nested in, and the longest that still holds the address decides. An
address takes part once for each of its host's parents that a rule could name.

The sweep runs in ranges side by side; each starts with the last rule of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapharbor.llm.tables import read
from snapharbor.operators.ordering import range_bucket

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` and the path after it; both empty without one."""
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit(" "), path)


def _nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule's key with ``open``: the rule and all rules it is nested in."""
    keyed = rules.select(
        _key(F.reverse(F.split("host", "[.]", -1)), F.lit("")).alias("front"), "path",
        F.concat("host", "path").alias("rule"), "verdict").distinct()
    own = F.struct(F.length("rule").alias("size"), F.concat("front", "path").alias("key"), "rule", "verdict")
    outer = keyed.select(F.concat("front", "path").alias("outer"), own.alias("it"))
    inner = keyed.select(F.concat("front", "path").alias("key"), F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.concat("front", F.substring("path", F.lit(1), n)))).alias("outer"))
    return inner.join(outer, "outer").groupBy("key").agg(F.collect_set("it").alias("open"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule wins, among equals the one with
    the greater key. A null address, or one without ``://``, has an empty host that no rule fits.
    Repeated rows are judged alike; columns of ``pages`` named like a result are replaced. An empty table
    of pages gives an empty result, one of rules fits nothing.
    """
    host, path = host_and_path(F.col(url_col))
    cut = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    longest = rules.agg(F.max(F.size(F.split("host", "[.]", -1)))).first()[0] or 0
    labels = F.reverse(F.split("host", "[.]", -1))
    asked = (cut.select("host", "path").where("host != ''").distinct()
             .select("host", "path", F.explode(F.transform(
                 F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(longest, 1)))),
                 lambda n: _key(F.slice(labels, F.lit(1), n), F.col("path")))).alias("key")))
    starts = _nested_rules(rules)
    events = (asked.withColumns({"kind": F.lit(1), "open": F.lit(None).cast(starts.schema["open"].dataType)})
              .unionByName(starts.withColumn("kind", F.lit(0)), allowMissingColumns=True))
    events = events.withColumn("range", range_bucket(events, ["key", "kind", "host"]))
    so_far = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = events.groupBy("range").agg(F.max_by("open", F.when(F.col("kind") == 0, F.col("key"))).alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("range", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    swept = (events.withColumn("last", F.last("open", ignorenulls=True).over(so_far)).where("kind = 1")
             .join(F.broadcast(carried), "range"))
    fits = F.filter(F.coalesce("last", "before"), lambda r: F.col("key").startswith(r["key"]))
    found = (swept.select("host", "path", F.array_max(fits).alias("best")).groupBy("host", "path")
             .agg(F.max("best").alias("best")).where("best is not null"))
    others = [F.col("page").getField(c).alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return cut.join(found, ["host", "path"], "left").select(
        *others, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address against ``RULES``."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
        for host, path, verdict in RULES])))
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
