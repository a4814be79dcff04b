"""Search responses, harvest loads, task cursors and phrase matching on rows built here
(ids, titles and bodies are made up for the tests)."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from snapharbor.plans import harvest, reports, tasks

T0 = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
PAGES = "response_id bigint, task_kind string, task_id bigint, page int, fetched_at timestamp, status int, body string"


def body(photos, page=1, pages=1, stat="ok"):
    return json.dumps({"photos": {"page": page, "pages": str(pages), "photo": photos}, "stat": stat})


def test_harvest_load_first_occurrence_and_replay(spark):
    p1 = body([{"id": "10", "license": "4", "url_o": "a", "title": "first"},
               {"id": "11", "license": "0", "url_o": "b"}, {"id": "12", "license": "4", "url_o": ""}])
    p2 = body([{"id": 10, "license": 4, "url_o": "a2", "title": "later"}, {"id": "13", "license": 8, "url_o": "c"}])
    pages = spark.createDataFrame([(1, "q", 1, 1, T0 + dt.timedelta(1), 200, p1), (2, "q", 1, 1, T0, 200, p2),
                                   (3, "q", 1, 2, T0, 200, body([], stat="fail"))], PAGES)
    cat = spark.createDataFrame([(1, 13)], "id bigint, photo_id bigint")
    got = {r["photo_id"]: r["title"] for r in harvest.harvest_load(pages, cat).collect()}
    assert got == {10: "later"}
    again = harvest.harvest_load(pages, cat.unionByName(spark.createDataFrame([(2, 10)], "id bigint, photo_id bigint")))
    assert again.count() == 0


def test_insert_ignore_and_duplicate_report_partition_incoming(spark, sf01):
    cat = spark.read.parquet(f"{sf01}/catalog.parquet")
    inc = spark.read.parquet(f"{sf01}/harvest_photos.parquet")
    appended = harvest.insert_ignore(cat, inc)
    rejected = harvest.duplicate_report(cat, inc)
    valid = harvest.valid_incoming(inc)
    assert appended.count() + rejected.count() == valid.count()
    grown = cat.select("photo_id").unionByName(appended.select("photo_id"))
    assert harvest.insert_ignore(grown, inc).count() == 0


def test_task_progress_and_resume(spark):
    ts = spark.createDataFrame([(1, "time", "w", 3, 1), (2, "time", "w", 0, 1), (3, "query", "w", 2, 5),
                                (4, "query", None, 0, 1)],
                               "task_id bigint, kind string, worker string, page_total int, page_current int")
    pages = spark.createDataFrame([
        (1, "time", 1, 1, T0, 200, body([], pages=4)), (2, "time", 1, 3, T0 + dt.timedelta(1), 200, body([], pages=5)),
        (3, "time", 1, 2, T0, 500, None), (4, "time", 2, 1, T0, 200, body([], stat="fail"))], PAGES)
    prog = {r["task_id"]: (r["page_total"], r["page_current"], r["abandoned"])
            for r in tasks.task_progress_update(ts, pages).collect()}
    assert prog == {1: (5, 2, False), 2: (0, 1, False), 3: (2, 5, True), 4: (0, 1, False)}
    left = sorted((r["task_id"], r["page"]) for r in tasks.harvest_resume(ts, pages).collect())
    assert left == [(1, 2), (1, 4), (1, 5), (2, 1), (4, 1)]


def test_page_expand_and_states(spark):
    ts = spark.createDataFrame([(1, "t", "w", 3, 0), (2, "t", "w", 0, 1), (3, "t", "w", 2, 4), (4, "t", None, 1, 1)],
                               "task_id bigint, kind string, worker string, page_total int, page_current int")
    assert sorted((r[0], r[2]) for r in tasks.page_expand(ts).collect()) == [(1, 1), (1, 2), (1, 3), (4, 1)]
    states = {r["task_id"]: r["state"] for r in tasks.unfinished_tasks(ts).collect()}
    assert states == {1: "partial", 2: "claimed", 3: "abandoned", 4: "fresh"}
    assert {r["task_id"] for r in tasks.unfinished_tasks(ts, "nobody").collect()} == {4}


def _tok(s):
    return {t for t in re.split(r"[^\w]+|_", (s or "").lower()) if t}


def test_query_match_equals_brute_force(spark, sf01):
    ts = spark.read.parquet(f"{sf01}/search_tasks.parquet")
    cat = spark.read.parquet(f"{sf01}/catalog.parquet")
    got = {(r[0], r[1]) for r in tasks.query_match(ts, cat).collect()}
    qs = [(r["task_id"], _tok(r["query"])) for r in ts.where("kind = 'query'").collect()]
    photos = [(r["photo_id"], _tok(r["title"])) for r in cat.select("photo_id", "title").collect()]
    expect = {(t, p) for t, q in qs if q for p, words in photos if q <= words}
    assert got == expect


def test_query_match_returns_each_match_once_without_shuffling_matches(spark):
    ts = spark.createDataFrame([(1, "query", "Red fox"), (1, "query", "fox"), (1, "query", "fox"), (2, "query", "fox zebra"),
                                (3, "query", "snow red"), (4, "time", "fox"), (5, "query", None)], "task_id bigint, kind string, query string")
    cat = spark.createDataFrame([(7, "red FOX"), (7, "fox, red; snow"), (8, "a fox"), (9, "red"), (9, "snow"), (10, None)],
                                "photo_id bigint, title string")
    found = tasks.query_match(ts, cat)
    assert sorted(map(tuple, found.collect())) == [(1, 7), (1, 8), (3, 7)]
    # Matches may far outnumber both tables, so nothing regroups them after the join that finds them.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]


def test_failure_summary_zones(spark):
    lines = ["Sun Aug 30 02:06:24 PDT 2015 - h1: EXIT DUE TO ERROR:  - download",
             "Mon Dec 14 15:33:01 PST 2015 - h1: EXIT DUE TO ERROR:  - download",
             "Tue Apr 21 17:51:32 UTC 2015 - h2: EXIT DUE TO ERROR:  - rsync to store",
             "Tue Apr 21 17:51:32 CET 2015 - h2: EXIT DUE TO ERROR:  - upload", "Killed"]
    logs = spark.createDataFrame([("x", "error", i, l, T0) for i, l in enumerate(lines)],
                                 "host string, log string, line_no bigint, line string, collected_at timestamp")
    got = {(r["host"], r["stage"]): (r["failures"], r["first_at"], r["last_at"])
           for r in reports.failure_summary(logs).collect()}
    assert set(got) == {("h1", "download"), ("h2", "rsync to store")}
    n, first, last = got[("h1", "download")]
    assert n == 2
    assert first.astimezone(dt.timezone.utc) == dt.datetime(2015, 8, 30, 9, 6, 24, tzinfo=dt.timezone.utc)
    assert last.astimezone(dt.timezone.utc) == dt.datetime(2015, 12, 14, 23, 33, 1, tzinfo=dt.timezone.utc)


def test_task_grids(spark):
    slices = tasks.time_slice_grid(spark)
    assert slices.count() == 94541
    first, last = slices.orderBy("time_slice_id").first(), slices.orderBy(F.desc("time_slice_id")).first()
    assert (first["time_slice_id"], first["start_date"], first["end_date"]) == (1, 1398683777, 1398684376)
    assert last["start_date"] < tasks.SLICE_TO <= last["end_date"]
    # slice_of agrees with the grid for every bound
    chk = slices.select("time_slice_id", tasks.slice_of(F.col("start_date")).alias("a"),
                        tasks.slice_of(F.col("end_date")).alias("b"))
    assert chk.where("a is distinct from time_slice_id or b is distinct from time_slice_id").count() == 0
    grid = tasks.license_prefix_grid(spark)
    assert grid.count() == 5408 and grid.select("characters", "license").distinct().count() == 5408
    head = [(r["shard_id"], r["license"], r["characters"]) for r in grid.orderBy("shard_id").limit(9).collect()]
    assert head[:8] == [(i + 1, i + 1, "aa") for i in range(8)] and head[8] == (9, 1, "ab")
