"""Branches of the download jobs not reached with default parameters."""

from pyspark.sql import functions as F

from snapharbor.plans import downloads
from snapharbor.tables import table_path


def test_page_equals_sorting_everything(spark, sf01):
    catalog = spark.read.parquet(table_path(sf01, "catalog"))
    ids = [r[0] for r in catalog.select("id").orderBy("id").collect()]
    for offset, count in ((0, 3), (100, 250), (len(ids) - 5, 10), (len(ids), 10), (10 ** 6, 10)):
        page = downloads.offset_page(catalog, offset, count).orderBy("position").collect()
        assert [(r["position"], r["id"]) for r in page] == list(enumerate(ids))[offset:offset + count]


def test_page_of_a_large_table_sorts_only_the_rows_around_it(spark):
    from snapharbor.operators.ordering import ordered_slice
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("k"))
    page = ordered_slice(rows, "k", 150_000, 5, "position")
    keys = sorted(i * 7919 % 200_003 for i in range(200_000))[150_000:150_005]
    assert [tuple(r) for r in page.collect()] == list(zip(keys, range(150_000, 150_005)))
    assert "k#" in (plan := page._jdf.queryExecution().optimizedPlan().toString()) and "<=" in plan


def test_next_batch_empty_and_range_scan(spark, sf01):
    catalog = spark.read.parquet(table_path(sf01, "catalog"))
    top = catalog.agg(F.max("id")).first()[0]
    offsets = spark.createDataFrame([(1, 5), (2, top + 1000)], "id bigint, ids_offset bigint")
    assert downloads.next_batch(catalog, offsets).count() == 0
    first = downloads.next_batch(catalog, spark.createDataFrame([(9, 1), (3, top)], "id bigint, ids_offset bigint"))
    assert [r["id"] for r in first.collect()] == [r["id"] for r in catalog.where("id >= 1 and id < 201").collect()]
    scan = downloads.catalog_scan(catalog, ("photo_id", "license"), lo=10, hi=20)
    assert scan.columns == ["id", "photo_id", "license"]
    assert sorted(r["id"] for r in scan.collect()) == sorted(
        r["id"] for r in catalog.where("id >= 10 and id < 20").collect())


def test_layouts_disagree_as_documented(spark):
    cat = spark.createDataFrame([(1, 12345678, "https://h/1/12345678_ab_o.jpg"),
                                 (2, 123456789012, "https://h/2/123456789012_cd_o.jpg"), (3, 5, "")],
                                "id bigint, photo_id bigint, original_url string")
    p11 = {r["id"]: (r["dir"], r["filepath"]) for r in downloads.storage_layout(cat).collect()}
    p10 = {r["id"]: (r["dir"], r["filepath"]) for r in downloads.storage_layout(cat, scheme="pad10").collect()}
    assert p11[1][0] == "store/0/0/0/1/2/3/4/5/6/7/8" and p10[1][0] == "store/0/0/1/2/3/4/5/6/7/8"
    assert p11[2][0] == "store/1/2/3/4/5/6/7/8/9/0/1" and p10[2][0] == "store/1/2/3/4/5/6/7/8/9/0/1/2"
    assert p11[3] == (None, None) and p10[3] == ("store/0/0/0/0/0/0/0/0/0/5", None)
