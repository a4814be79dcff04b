"""One photo holding a third of all harvest rows (made-up rows): results stay exact."""

import pandas as pd

from snapharbor.plans import harvest

RANK = {"by_date": 1, "by_date_1": 2, "date_slice": 3, "from_queries": 4}


def _rows():
    rows = []
    sources = list(RANK)
    for i in range(3000):
        src = sources[i % 4]
        pid = "7" if i % 3 == 0 else str(1000 + i // 2)
        rows.append((pid, 4, f"https://h/{i}_o.jpg", "o", "n", f"t{i}", None, src, (i // 4) + 1))
    rows += [rows[0]] * 5   # exact copies of the hot photo's earliest row
    return rows


SCHEMA = ("photo_id string, license int, original_url string, owner string, owner_name string, title string, "
          "accessed timestamp, source string, arrival_seq bigint")


def test_hot_photo_results_are_exact(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    catalog = spark.createDataFrame([(1, 1001)], "id bigint, photo_id bigint")
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    pdf["pid"] = pdf["photo_id"].astype("int64")
    pdf["r"] = pdf["source"].map(RANK)
    first = pdf.sort_values(["r", "arrival_seq"]).groupby("pid").head(1)

    got_append = {r["photo_id"]: r["title"] for r in harvest.insert_ignore(catalog, df).collect()}
    assert got_append == {p: t for p, t in zip(first["pid"], first["title"]) if p != 1001}

    reasons = harvest.duplicate_report(catalog, df).groupBy("reason").count().collect()
    counts = {r["reason"]: r["count"] for r in reasons}
    assert counts["in_target"] == int((pdf["pid"] == 1001).sum())
    assert counts["repeat"] + counts["in_target"] + len(got_append) == len(rows)

    cat = harvest.catalog_unify(df)
    ids = sorted(r["id"] for r in cat.collect())
    assert ids == list(range(1, len(first) + 1))
    hot = cat.where("photo_id = 7").collect()[0]
    assert (hot["source"], hot["arrival_seq"]) == ("by_date", 1)
