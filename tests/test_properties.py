"""Properties over generated inputs; each generated list is checked in one Spark job."""

import re
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from snapharbor.functions.text import (header_value_encode, percent_decode, percent_encode, tsv_escape,
                                       tsv_unescape)
from snapharbor.operators.ordering import dense_ids
from snapharbor.plans.downloads import id_range_batch

FEW = settings(max_examples=8, deadline=None)
texts = st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30), min_size=1,
                 max_size=40)
urls = st.lists(st.from_regex(r"https?://h/[0-9]{1,3}/[0-9a-z_]{0,12}(\.jpg|_o\.jpg|\.JPG|\.png|\.jpgx|)",
                              fullmatch=True), min_size=1, max_size=40)


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


@FEW
@given(texts)
def test_tsv_and_percent_round_trips(spark, values):
    df = _frame(spark, values).select(
        "v", tsv_unescape(tsv_escape("v")).alias("t"), tsv_escape("v").alias("e"),
        percent_decode(percent_encode("v")).alias("p"), percent_encode("v").alias("pe"))
    for v, t, e, p, pe in df.collect():
        assert t == v and "\t" not in e and "\n" not in e and "\r" not in e
        assert p == v
        assert pe == urllib.parse.quote(v, safe="-_.~")


@FEW
@given(texts)
def test_header_value_encoding(spark, values):
    for v, got in _frame(spark, values).select("v", header_value_encode("v").alias("h")).collect():
        w = v.replace("\x0b", "\n")
        if re.search(r"[\x00-\x1f]", w):
            body = "".join(chr(b) if re.fullmatch(rb"[A-Za-z0-9_]", bytes([b])) else "%%%02x" % b
                           for b in w.encode("utf-8"))
            assert got == f"uri({body})"
        else:
            assert got == w


@FEW
@given(st.lists(st.integers(min_value=1, max_value=5000), min_size=1, max_size=60, unique=True),
       st.integers(min_value=1, max_value=50), st.integers(min_value=1, max_value=300))
def test_batches_cover_each_row_once(spark, ids, start, size):
    df = spark.createDataFrame([(i, i * 10, "u") for i in ids], "id bigint, photo_id bigint, original_url string")
    got = {r["id"]: r["batch_id"] for r in id_range_batch(df, start, size).collect()}
    assert got == {i: (i - start) // size for i in ids if i >= start}


@FEW
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50)), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=7))
def test_dense_ids_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int")
    one = sorted((r["a"], r["b"], r["id"]) for r in dense_ids(df.repartition(1), ["a", "b"]).collect())
    many = sorted((r["a"], r["b"], r["id"]) for r in dense_ids(df.repartition(parts), ["a", "b"],
                                                                num_partitions=parts).collect())
    assert one == many
    assert [x[2] for x in one] == list(range(1, len(rows) + 1))
    assert [x[:2] for x in one] == sorted(rows)
