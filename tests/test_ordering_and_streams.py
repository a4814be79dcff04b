"""Dense ids, delimited round trips and the file-stream jobs (rows built here are made up)."""

import os

from pyspark.sql import functions as F

from snapharbor.operators.ordering import dense_ids
from snapharbor.plans import harvest
from snapharbor.sources.delimited import SLICE_EXPORT_COLUMNS, delimited_load, tsv_line
from snapharbor.streaming.ingest import stream_ingest
from snapharbor.streaming.slices import slice_totals, stream_slice_progress
from snapharbor.plans.tasks import slice_assign


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    a = {r["k"]: r["id"] for r in dense_ids(df.repartition(1), ["k"], start=10).collect()}
    b = {r["k"]: r["id"] for r in dense_ids(df.repartition(13), ["k"], start=10, num_partitions=5).collect()}
    assert a == b == {k: k + 10 for k in range(5000)}


def test_tsv_round_trip(spark, tmp_dir):
    rows = [(1, 4, "u\\1\t2", "o", None, "line\nbreak\r\\t"), (2, None, "", "o2", "", "naïve  ")]
    df = spark.createDataFrame(rows, "photo_id bigint, license int, original_url string, owner string, "
                                     "owner_name string, title string")
    path = os.path.join(tmp_dir, "export")
    df.select(tsv_line(*[c for c, _ in SLICE_EXPORT_COLUMNS]).alias("value")).repartition(2).write.text(path)
    back = sorted(tuple(r) for r in delimited_load(spark, path).collect())
    assert back == sorted(rows)


def test_stream_ingest_restart_equals_batch(spark, sf01, tmp_dir):
    pages = spark.read.parquet(f"{sf01}/search_pages.parquet")
    cat = spark.read.parquet(f"{sf01}/catalog.parquet")
    src = os.path.join(tmp_dir, "pages")
    os.makedirs(src)
    keyed = pages.withColumn("_k", F.col("response_id") % 3)
    # deliver the first files, stop, then deliver the rest plus a repeated file and restart
    keyed.where("_k = 0").drop("_k").coalesce(1).write.parquet(os.path.join(src, "a"))
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    stream_ingest(spark, os.path.join(src, "*"), cat, out, ckpt, max_files_per_trigger=1)
    keyed.where("_k > 0").drop("_k").repartition(2).write.parquet(os.path.join(src, "b"))
    keyed.where("_k = 0").drop("_k").coalesce(1).write.parquet(os.path.join(src, "c"))
    got = stream_ingest(spark, os.path.join(src, "*"), cat, out, ckpt, max_files_per_trigger=1)
    ids = [r["photo_id"] for r in got.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["photo_id"] for r in harvest.harvest_load(pages, cat).collect()}


def test_stream_slice_progress_equals_batch(spark, sf01, tmp_dir):
    lines = spark.read.parquet(f"{sf01}/dump_lines.parquet")
    src = os.path.join(tmp_dir, "lines")
    lines.repartition(4).write.parquet(src)
    got = stream_slice_progress(spark, src, os.path.join(tmp_dir, "pairs"), os.path.join(tmp_dir, "ck"),
                                max_files_per_trigger=1)
    pairs = slice_assign(lines).where("time_slice_id is not null").select("time_slice_id", "photo_id").distinct()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, slice_totals(pairs).collect()))


def test_anti_join_probe_matches_anti_join(spark):
    from snapharbor.operators.ordering import anti_join_probe
    small = spark.createDataFrame([(i % 7, i) for i in range(30)], "k int, v int")
    big = spark.createDataFrame([(i,) for i in range(0, 50, 3)], "k int")
    expect = sorted(map(tuple, small.join(big, "k", "left_anti").collect()))
    assert sorted(map(tuple, anti_join_probe(small, big, "k").collect())) == expect
    assert sorted(map(tuple, anti_join_probe(small, big, "k", max_rows=1).collect())) == expect


def test_replayed_batch_writes_nothing(spark, tmp_dir):
    from snapharbor.streaming.common import read_output, write_batch_once
    df = spark.createDataFrame([(1,), (2,)], "photo_id bigint")
    write_batch_once(df, f"{tmp_dir}/out", 0, ["photo_id"])
    write_batch_once(df, f"{tmp_dir}/out", 0, ["photo_id"])
    assert sorted(r[0] for r in read_output(spark, f"{tmp_dir}/out", "photo_id bigint").collect()) == [1, 2]


class CountingHost:
    """Made-up image host: a few bytes for every URL but those ending in 7, and a file per call."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, req):
        import uuid
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as call:
            call.write(req["url"])
        return {"status": 404 if req["url"].endswith("7_o.jpg") else 200, "content": b"img"}


def _calls(folder):
    return sorted(open(os.path.join(folder, f)).read() for f in os.listdir(folder))


def _queue_rows(spark, ids):
    """Photo i is queued under i and again under i + 1000, where its URL differs."""
    rows = [(i, i % 1000, f"https://h/{i % 1000}_{'b' * (i // 1000)}{i % 10}_o.jpg") for i in ids]
    rows += [(5000 + i, 5000 + i, u) for i, u in enumerate(["", None, "https://h/video/1"])]
    return spark.createDataFrame(rows, "id bigint, photo_id bigint, original_url string")


def test_replay_after_a_crash_in_commit_adds_only_what_is_missing(spark, sf01, tmp_dir):
    pages, lines = (f"{sf01}/{t}.parquet" for t in ("search_pages", "dump_lines"))
    catalog = spark.read.parquet(f"{sf01}/catalog.parquet").limit(0)
    for name, key, run in (
            ("photos", ["photo_id"], lambda out: stream_ingest(spark, pages, catalog, out, f"{out}-ckpt")),
            ("pairs", ["time_slice_id", "photo_id"], lambda out: stream_slice_progress(spark, lines, out, f"{out}-ckpt"))):
        whole, out = f"{tmp_dir}/{name}-whole", f"{tmp_dir}/{name}"
        run(whole)
        expect = spark.read.parquet(whole)
        # the crash left some of the batch's rows and no marker
        expect.where(F.col("photo_id") % 3 == 0).drop("batch_id").write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/batch_id=0")
        assert not os.path.exists(f"{out}/batch_id=0/_SUCCESS")
        run(out)
        got = spark.read.parquet(out)
        assert got.count() == got.select(*key).distinct().count() == expect.count() > 0


def test_batches_do_not_read_earlier_output(spark, sf01, tmp_dir):
    """Later batches know what was written even when the written files are out of reach."""
    pages, catalog = spark.read.parquet(f"{sf01}/search_pages.parquet"), spark.read.parquet(f"{sf01}/catalog.parquet").limit(0)
    pages.coalesce(1).write.parquet(f"{tmp_dir}/pages/a")
    first = stream_ingest(spark, f"{tmp_dir}/pages/*", catalog, f"{tmp_dir}/out", f"{tmp_dir}/ckpt").count()
    pages.coalesce(1).write.parquet(f"{tmp_dir}/pages/b")
    again = stream_ingest(spark, f"{tmp_dir}/pages/*", catalog, f"{tmp_dir}/elsewhere", f"{tmp_dir}/ckpt").count()
    assert first > 0 and again == 0
