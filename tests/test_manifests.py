"""Manifest parsing, fill-down, file checks, metadata collection and headers, on small manifests
built here (all values are made up for the tests)."""

import datetime as dt

from snapharbor.plans import publish
from snapharbor.sources.manifests import invalid_manifests, manifest_load, manifest_split

T0 = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)


def manifests(spark, rows):
    return spark.createDataFrame([(i, p, T0, c) for i, p, c in rows],
                                 "manifest_id bigint, path string, written_at timestamp, content string")


def cells_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_quoted_multiline_blank_rows_and_suffixes(spark):
    content = ('item,file,subject[0],subject[1],title\r\n'
               'a,x.jpg,"p, q","multi\nline",t\r\n'
               ' , ,,\n'
               ',y.jpg,"say ""hi""",,\n')
    got = cells_of(manifest_load(manifests(spark, [(1, "m/manifest.csv", content)])))
    assert (1, 1, 3, "subject", "p, q") in got
    assert (1, 1, 4, "subject", "multi line") in got
    assert (1, 2, 2, "file", "y.jpg") in got
    assert (1, 2, 3, "subject", 'say "hi"') in got
    assert (1, 2, 5, "title", "") in got
    assert max(r[1] for r in got) == 2


def test_invalid_headers_give_no_rows(spark):
    df = manifests(spark, [(1, "a/m.csv", "item,bad name,file\nx,y,z\n"), (2, "b/m.csv", "item,title\nx,y\n"),
                           (3, "c/m.csv", "file,file\nx,y\n"), (4, "d/m.csv", "item,file,,extra\ni,f,u,e\n")])
    assert manifest_load(df).where("manifest_id < 4").count() == 0
    reasons = dict((r[0], r[1]) for r in invalid_manifests(df).collect())
    assert set(reasons) == {1, 2, 3}
    # the unnamed third column is ignored
    assert {r["name"] for r in manifest_load(df).collect()} == {"item", "file", "extra"}


def test_fill_down_items_and_collections(spark):
    content = "item,file,collection,collection[1]\nx,1.jpg,c,\n,2.jpg,,\ny,3.jpg,,d\n0,4.jpg,,\n"
    cells = manifest_load(manifests(spark, [(1, "m/m.csv", content)]))
    got = {r["row_no"]: (r["item"], r["collections"], r["error"])
           for r in publish.manifest_fill_down(cells).collect()}
    assert got == {1: ("x", ["c"], None), 2: ("x", ["c"], None), 3: ("y", ["d"], None), 4: ("0", ["d"], None)}


def test_fill_down_defaults_and_missing_item(spark):
    cells = manifest_load(manifests(spark, [(1, "m/m.csv", "file,item\n1.jpg,\n2.jpg,z\n")]))
    got = {r["row_no"]: (r["item"], r["collections"], r["error"]) for r in
           publish.manifest_fill_down(cells, None, "a, b;;c").collect()}
    assert got[1] == (None, ["a", " b", "c"], "no_item")
    assert got[2] == ("z", ["a", " b", "c"], None)


def test_file_check_errors_and_clash(spark):
    content = "item,file\ni,img/a.jpg\ni,other/a.jpg\ni,img/b.jpg\ni,img/c.jpg\nj,\n"
    m = manifests(spark, [(1, "batches/1/manifest.csv", content)])
    listing = spark.createDataFrame([("batches/1/img/a.jpg", 10, 5), ("batches/1/other/a.jpg", 10, 5),
                                     ("batches/1/img/c.jpg", None, 5)], "path string, size bigint, mtime bigint")
    mi = publish.ManifestInputs(m, listing)
    got = {r["row_no"]: (r["filename"], r["error"]) for r in mi.files.collect()}
    assert got == {1: ("a.jpg", "name_clash"), 2: ("a.jpg", "name_clash"), 3: ("b.jpg", "missing"),
                   4: ("c.jpg", "unreadable"), 5: (None, None)}
    sizes = {r["item"]: (r["n_files"], r["bytes"]) for r in publish.item_size(mi.files).collect()}
    assert sizes == {}


def test_metadata_collect_order_and_headers(spark):
    content = "item,file,subject[0],subject[1],collection,my_tag\nx,1.jpg,a,b,c,\nx,2.jpg,a,,,0\n"
    mi = publish.ManifestInputs(manifests(spark, [(1, "m/m.csv", content)]),
                                spark.createDataFrame([], "path string, size bigint, mtime bigint"))
    items = publish.item_metadata_collect(mi.cells, mi.filled)
    meta = items.collect()[0]["metadata"]
    assert meta == {"subject": ["a", "b", "a"], "my_tag": ["0"], "collection": ["c"]}
    headers = {(r["header"], r["value"]) for r in publish.metadata_headers(items).collect()}
    assert ("x-archive-meta01-subject", "a") in headers and ("x-archive-meta03-subject", "a") in headers
    assert ("x-archive-meta-my--tag", "0") in headers


def test_header_value_encoding(spark):
    items = spark.createDataFrame([("i", {"my_tag": ["p", "q"], "d": ["a b\nc"], "v": ["x\u000by"]})],
                                  "item string, metadata map<string,array<string>>")
    got = {r["header"]: r["value"] for r in publish.metadata_headers(items).collect()}
    assert got["x-archive-meta01-my--tag"] == "p" and got["x-archive-meta02-my--tag"] == "q"
    assert got["x-archive-meta-d"] == "uri(a%20b%0ac)"
    assert got["x-archive-meta-v"] == "uri(x%0ay)"


def test_metadata_merge_modes(spark):
    new = spark.createDataFrame([("i", {"a": ["1"], "b": []}), ("g", {"a": ["2"]}), ("n", {"a": ["3"]})],
                                "item string, metadata map<string,array<string>>")
    stored = spark.createDataFrame([("i", "exists", {"a": ["9"], "b": ["2"], "identifier": ["x"]}),
                                    ("g", "failed", None)],
                                   "item string, state string, metadata map<string,array<string>>")
    upd = {r["item"]: r["metadata"] for r in publish.metadata_merge(new, stored, "update").collect()}
    assert upd == {"i": {"a": ["1"], "b": ["2"]}, "n": {"a": ["3"]}}
    keep = {r["item"]: r["metadata"] for r in publish.metadata_merge(new, stored, "keep").collect()}
    assert keep["i"] == {"a": ["9"], "b": ["2"], "identifier": ["x"]}
    rep = {r["item"]: r["metadata"] for r in publish.metadata_merge(new, stored, "replace").collect()}
    assert rep["i"] == {"a": ["1"], "b": []}
    missing = {r["item"]: r["missing"] for r in publish.required_metadata_check(
        publish.metadata_merge(new, stored, "update")).collect()}
    assert missing == {"i": ["mediatype", "collection"], "n": ["mediatype", "collection"]}


def test_manifest_split_lines(spark):
    content = "item,file\r\nx,a.jpg,https://h/p/1_o.jpg\ny,b.jpg,http://h/2.jpg,\nz,c.jpg\n\n"
    got = [tuple(r)[1:] for r in manifest_split(manifests(spark, [(1, "m", content)])).orderBy("line_no").collect()]
    assert got == [(1, "item,file", None), (2, "x,a.jpg", "https://h/p/1_o.jpg"), (3, "y,b.jpg,http://h/2.jpg,", None),
                   (4, "z,c.jpg", None), (5, "", None)]


def test_long_cells_stray_percent_signs_and_many_values(spark):
    from pyspark.sql import functions as F
    from snapharbor.functions.text import percent_decode
    from snapharbor.plans.publish import metadata_headers
    from snapharbor.sources.manifests import parse_manifest
    long = "x" * 200_000
    assert [r[4] for r in parse_manifest(1, f"file\n{long}\n")][1] == long
    assert spark.range(1).select(percent_decode(F.lit("a%20b%.jpg"))).first()[0] == "a b%.jpg"
    item = spark.createDataFrame([("i", {"subject": [str(n) for n in range(120)]})],
                                 "item string, metadata map<string,array<string>>")
    assert metadata_headers(item).select("header").distinct().count() == 120
