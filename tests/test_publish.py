"""Journal round trips, change detection, upload sequencing and generated manifests (made-up rows)."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from snapharbor.plans import publish
from snapharbor.sources.journal import journal_load

T0 = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)


def test_journal_line_round_trip(spark):
    planned = spark.createDataFrame(
        [(1, 1, "it", "dir/a b+c.jpg", "a b+c.jpg", 20), (1, 2, "it", "ü/~x*.jpg", "~x*.jpg", 5)],
        "manifest_id bigint, row_no int, item string, file string, filename string, mtime bigint")
    lines = publish.journal_append(planned).collect()
    assert lines[0]["line"] == "U dir%2Fa%20b%2Bc.jpg 20 it a%20b%2Bc.jpg"
    logs = spark.createDataFrame([("h", "journal", i + 1, r["line"], T0) for i, r in enumerate(lines)],
                                 "host string, log string, line_no bigint, line string, collected_at timestamp")
    back = {(r["file"], r["mtime"], r["item"], r["filename"]) for r in journal_load(logs).collect()}
    assert back == {("dir/a b+c.jpg", 20, "it", "a b+c.jpg"), ("ü/~x*.jpg", 5, "it", "~x*.jpg")}


def _files(spark, rows):
    return spark.createDataFrame(
        [(1, i + 1, item, f, f.split("/")[-1], "p", 1, m, None) for i, (item, f, m) in enumerate(rows)],
        "manifest_id bigint, row_no int, item string, file string, filename string, path string, size bigint, "
        "mtime bigint, error string")


def _journal(spark, rows):
    return spark.createDataFrame([("h", i + 1, f, m, item, f.split("/")[-1]) for i, (f, m, item) in enumerate(rows)],
                                 "host string, line_no bigint, file string, mtime bigint, item string, filename string")


def test_changed_files_uses_last_entry(spark):
    files = _files(spark, [("i", "a.jpg", 15), ("i", "b.jpg", 10), ("j", "c.jpg", 10), ("i", "d.jpg", 10)])
    journal = _journal(spark, [("a.jpg", 20, "i"), ("a.jpg", 10, "i"), ("b.jpg", 10, "i"), ("c.jpg", 10, "other")])
    planned = {r["file"] for r in publish.changed_files(files, journal, "h").collect()}
    assert planned == {"a.jpg", "c.jpg", "d.jpg"}
    assert {r["file"] for r in publish.changed_files(files, journal, "h", force=True).collect()} == {
        "a.jpg", "b.jpg", "c.jpg", "d.jpg"}
    # a second run after journalling the planned files plans nothing
    sent = publish.journal_append(publish.changed_files(files, journal, "h"))
    logs = spark.createDataFrame([("h", "journal", 100 + i, r["line"], T0) for i, r in enumerate(sent.collect())],
                                 "host string, log string, line_no bigint, line string, collected_at timestamp")
    again = publish.changed_files(files, journal.unionByName(journal_load(logs)), "h")
    assert again.count() == 0


def test_upload_sequence_flags(spark):
    tasks = spark.createDataFrame(
        [(1, 1, "i", "file"), (1, 2, "i", "file"), (2, 1, "i", "file"), (1, 3, "m", "metadata")],
        "manifest_id bigint, row_no int, item string, task string")
    got = {(r["manifest_id"], r["row_no"]): (r["seq"], r["sends_metadata"], r["derive"])
           for r in publish.upload_sequence(tasks, no_derive=False).collect()}
    assert got == {(1, 1): (1, True, False), (1, 2): (2, False, False), (2, 1): (3, False, True),
                   (1, 3): (1, True, False)}
    assert not any(r["derive"] for r in publish.upload_sequence(tasks).collect())


def test_manifest_export_is_csv_with_url_column(spark):
    cat = spark.createDataFrame(
        [(1, 12345678, 4, "https://h/1/12345678_ab_o.jpg", "o@N0", 'Ann "A", B', 'Title, <b>&', T0),
         (2, 99, 9, "https://h/2/99_x_o.jpg", "o", None, None, T0)],
        "id bigint, photo_id bigint, license int, original_url string, owner string, owner_name string, "
        "title string, accessed timestamp")
    built = publish.archive_manifest_build(cat, contributor="C")
    rec = publish.manifest_export(built).where("batch_id = 0").orderBy("record_no").collect()
    text = "\n".join(r["record"] for r in rec) + "\n"
    rows = list(csv.reader(io.StringIO(text)))
    assert rows[0] == list(publish.MANIFEST_HEADER)
    assert rows[1][0] == "opensnaps-12345678" and rows[1][1] == "images/12345678_ab_o.jpg"
    assert rows[1][4] == "Title, <b>&" and rows[1][5] == 'Ann "A", B' and rows[1][11] == "https://h/1/12345678_ab_o.jpg"
    assert rows[1][9] == "2015-01-01 00:00:00"
    assert rows[2][10] == "" and rows[2][7] == ""


def test_attribution_escaping(spark):
    cat = spark.createDataFrame(
        [(1, 5, 4, "o@N0", "<b>&", "N&")],
        "id bigint, photo_id bigint, license int, owner string, title string, owner_name string")
    d = publish.attribution_render(cat, page_root="https://p/").collect()[0]["description"]
    assert ">&lt;b&gt;&amp;</span> by <a " in d and 'href="https://p/o@N0/5"' in d and ">N&amp;</a> is licensed" in d
    raw = publish.attribution_render(cat, page_root="https://p/", escape=False).collect()[0]["description"]
    assert "><b>&</span>" in raw and raw.endswith("2.0 Generic License</a>.")
    none = publish.attribution_render(cat.withColumn("license", F.lit(9))).collect()[0]["description"]
    assert none is None


def test_upload_plan_headers_on_first_request(spark, sf01):
    from snapharbor.tables import table_path
    tables = [spark.read.parquet(table_path(sf01, n)) for n in ("manifests", "store_listing", "client_logs",
                                                                 "remote_items")]
    m = publish.ManifestInputs(tables[0], tables[1])
    plan = publish.archive_upload_plan(*tables, inputs=m).collect()
    sizes = {r["item"]: r["bytes"] for r in publish.item_size(m.files).collect()}
    firsts = [r for r in plan if r["sends_metadata"]]
    assert len(firsts) == len({r["item"] for r in plan})
    assert all([tuple(h) for h in r["headers"]] == [("x-archive-queue-derive", "0")] for r in plan
               if not r["sends_metadata"])
    for r in firsts:
        hints = [h["value"] for h in r["headers"] if h["header"] == "x-archive-size-hint"]
        assert hints == ([str(sizes[r["item"]])] if sizes.get(r["item"]) else [])
    assert all(r["path"] is not None for r in plan if r["task"] == "file")


def test_control_headers_of_each_request(spark):
    requests = spark.createDataFrame(
        [(1, 1, "a", "file", 1, True, False), (1, 2, "a", "file", 2, False, False), (1, 3, "a", "file", 3, False, True),
         (2, 1, "b", "metadata", 1, True, False), (3, 1, "held", "file", 1, True, False)],
        "manifest_id bigint, row_no int, item string, task string, seq int, sends_metadata boolean, derive boolean")
    merged = spark.createDataFrame([("a", {"title": ["t"]}), ("b", {"title": [""]})],
                                   "item string, metadata map<string,array<string>>")
    sizes = spark.createDataFrame([("a", 3, 70)], "item string, n_files bigint, bytes bigint")

    def headers(mode):
        got = {}
        for r in publish.upload_control_headers(requests, merged, sizes, mode).collect():
            got.setdefault((r["manifest_id"], r["row_no"]), {})[r["header"]] = r["value"]
        return got

    wait, make, known = "x-archive-queue-derive", "x-amz-auto-make-bucket", "x-archive-ignore-preexisting-bucket"
    assert headers("update") == {
        (1, 1): {wait: "0", make: "1", known: "1", "x-archive-size-hint": "70"}, (1, 2): {wait: "0"},
        (2, 1): {wait: "0", make: "1", known: "1", "x-archive-meta-title": "b"}}
    assert all(known not in h for h in headers("keep").values())


def test_metadata_strings_that_look_like_lists(spark):
    from snapharbor.sources.remote import remote_metadata_load
    # made-up archive answer
    body = '{"metadata": {"date": "[2014]", "note": "[]", "subject": ["a", ""], "title": "t"}}'
    rows = spark.createDataFrame([("i", 1, 200, body)], "item string, fetched_at bigint, status int, body string")
    assert remote_metadata_load(rows).first()["metadata"] == {"date": ["[2014]"], "note": ["[]"],
                                                              "subject": ["a", ""], "title": ["t"]}
