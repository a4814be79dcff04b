"""The manifest and upload-planning chain against a plain-Python version written loop by loop
from the rules, over the stored tables (small scale and the odd-rows tables)."""

from __future__ import annotations

import csv
import io
import json
import os
import re
import urllib.parse
from collections import defaultdict

import pandas as pd
import pytest

from snapharbor.plans import publish
from snapharbor.sources.journal import journal_load
from snapharbor.sources.remote import remote_metadata_load
from snapharbor.tables import table_path


def _valid_name(n):
    return re.fullmatch(r"[-a-zA-Z_]+", n) is not None


def parse_all(manifests: pd.DataFrame):
    """manifest_id -> list of rows; a row is a list of (col_no, name, value)."""
    out = {}
    for mid, content in zip(manifests["manifest_id"], manifests["content"]):
        recs = list(csv.reader(io.StringIO(content, newline="")))
        if not recs:
            continue
        names = [re.sub(r"\[\d+\]$", "", h) for h in recs[0]]
        if any(n and not _valid_name(n) for n in names) or "file" not in names:
            continue
        if any(names.count(x) > 1 for x in ("item", "file", "mediatype")):
            continue
        rows = []
        for rec in recs[1:]:
            if not any(c.strip() for c in rec):
                continue
            rows.append([(j + 1, n, re.sub(r"\r\n|\n|\r", " ", rec[j]) if j < len(rec) else "")
                         for j, n in enumerate(names) if n])
        out[int(mid)] = rows
    return out


def fill_down(parsed):
    """(mid, row_no) -> (item, collections, file)"""
    res = {}
    for mid, rows in parsed.items():
        prev_item, prev_colls = None, []
        for i, row in enumerate(rows, start=1):
            item = next((v for _, n, v in row if n == "item"), "")
            colls = [v for _, n, v in sorted(row) if n == "collection" and v != ""]
            item = item if item != "" else prev_item
            colls = colls if colls else prev_colls
            f = next((v for _, n, v in row if n == "file"), "")
            res[(mid, i)] = (item, colls, f)
            prev_item, prev_colls = item, colls
    return res


def file_check(filled, paths, listing):
    rows = {}
    for (mid, r), (item, _, f) in filled.items():
        if f == "":
            rows[(mid, r)] = (item, None, None, None, None, None, None)
            continue
        folder = paths[mid].rsplit("/", 1)[0] if "/" in paths[mid] else ""
        path = folder + "/" + f
        rows[(mid, r)] = [item, f, f.split("/")[-1], path, *listing.get(path, (None, None)), path in listing]
    clash = defaultdict(int)
    for v in rows.values():
        if v[1] is not None and v[0] is not None:
            clash[(v[0], v[2])] += 1
    out = {}
    for k, v in rows.items():
        if v[1] is None:
            out[k] = v
            continue
        item, f, fn, path, size, mtime, listed = v
        err = ("missing" if not listed else "unreadable" if pd.isna(size) or pd.isna(mtime)
               else "name_clash" if item is not None and clash[(item, fn)] > 1 else None)
        out[k] = (item, f, fn, path, None if pd.isna(size) else int(size), None if pd.isna(mtime) else int(mtime), err)
    return out


def collect(parsed, filled):
    meta = defaultdict(lambda: defaultdict(list))
    last = {}
    for mid in sorted(parsed):
        for i, row in enumerate(parsed[mid], start=1):
            item, colls, _ = filled[(mid, i)]
            if item is None:
                continue
            meta[item]
            for _, n, v in sorted(row):
                if n not in ("file", "item", "collection") and v != "":
                    meta[item][n].append(v)
            last[item] = colls
    out = {}
    for item, m in meta.items():
        d = dict(m)
        if last[item]:
            d["collection"] = list(last[item])
        out[item] = d
    return out


def journal(logs: pd.DataFrame):
    latest = {}
    for host, log, line_no, line in zip(logs["host"], logs["log"], logs["line_no"], logs["line"]):
        if log != "journal" or not line.startswith("U "):
            continue
        f = line.split()
        if len(f) != 5 or not re.fullmatch(r"-?[0-9]+", f[2]):
            continue
        file = urllib.parse.unquote(f[1], errors="strict") if "%" in f[1] else f[1]
        entry = (int(line_no), int(f[2]), f[3], urllib.parse.unquote(f[4]))
        if (host, file) not in latest or latest[(host, file)][0] < entry[0]:
            latest[(host, file)] = entry
    return latest


def busiest_host(logs: pd.DataFrame) -> str:
    return logs[logs["log"] == "journal"]["host"].value_counts().idxmax()


def changed(files, latest):
    planned = {}
    for k, (item, f, fn, path, size, mtime, err) in files.items():
        if f is None or err is not None:
            continue
        skip = any(hf == f and e[2] == item and e[3] == fn and e[1] >= mtime for (h, hf), e in latest.items())
        if not skip:
            planned[k] = (item, f, fn, mtime)
    return planned


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    m = pd.read_parquet(table_path(d, "manifests"))
    listing_df = pd.read_parquet(table_path(d, "store_listing"))
    listing = {p: (s, t) for p, s, t in zip(listing_df["path"], listing_df["size"], listing_df["mtime"])}
    parsed = parse_all(m)
    filled = fill_down(parsed)
    files = file_check(filled, dict(zip(m["manifest_id"].astype(int), m["path"])), listing)
    return d, parsed, filled, files


def test_fill_down_and_file_check(spark, case):
    d, parsed, filled, files = case
    m = publish.ManifestInputs(spark.read.parquet(table_path(d, "manifests")),
                               spark.read.parquet(table_path(d, "store_listing")))
    got = {(r["manifest_id"], r["row_no"]): (r["item"], list(r["collections"])) for r in m.filled.collect()}
    assert got == {k: (v[0], v[1]) for k, v in filled.items()}
    got_files = {(r["manifest_id"], r["row_no"]): (r["item"], r["file"], r["filename"], r["path"], r["size"],
                                                   r["mtime"], r["error"]) for r in m.files.collect()}
    assert got_files == {k: tuple(v) for k, v in files.items()}


def test_metadata_collect_and_sizes(spark, case):
    d, parsed, filled, files = case
    m = publish.ManifestInputs(spark.read.parquet(table_path(d, "manifests")),
                               spark.read.parquet(table_path(d, "store_listing")))
    got = {r["item"]: {k: list(v) for k, v in r["metadata"].items()}
           for r in publish.item_metadata_collect(m.cells, m.filled).collect()}
    assert got == collect(parsed, filled)
    sizes = defaultdict(lambda: [0, 0])
    for item, f, fn, path, size, mtime, err in files.values():
        if f is not None and err is None:
            sizes[item][0] += 1
            sizes[item][1] += size
    assert {r["item"]: [r["n_files"], r["bytes"]] for r in publish.item_size(m.files).collect()} == dict(sizes)


def test_changed_files_of_one_host(spark, case):
    d, parsed, filled, files = case
    logs = pd.read_parquet(table_path(d, "client_logs"))
    host = busiest_host(logs)
    expect = changed(files, journal(logs[logs["host"] == host]))
    m = publish.ManifestInputs(spark.read.parquet(table_path(d, "manifests")),
                               spark.read.parquet(table_path(d, "store_listing")))
    entries = journal_load(spark.read.parquet(table_path(d, "client_logs")))
    for chosen, planned in ((host, expect), (None, changed(files, {}))):
        got = publish.changed_files(m.files, entries, chosen)
        assert {(r["manifest_id"], r["row_no"]): (r["item"], r["file"], r["filename"], r["mtime"])
                for r in got.collect()} == planned


def test_remote_state(spark, case):
    d = case[0]
    rem = pd.read_parquet(table_path(d, "remote_items"))
    latest = {}
    for item, ts, status, body in zip(rem["item"], rem["fetched_at"], rem["status"], rem["body"]):
        if item not in latest or latest[item][0] < ts:
            latest[item] = (ts, status, body)
    expect = {}
    for item, (_, status, body) in latest.items():
        try:
            obj = json.loads(body) if body is not None else None
        except ValueError:
            obj = None
        if status != 200 or not isinstance(obj, dict):
            expect[item] = ("failed", None)
        elif not obj:
            expect[item] = ("absent", None)
        else:
            md = obj.get("metadata") or {}
            expect[item] = ("exists", {k: ([x for x in v if isinstance(x, str)] if isinstance(v, list) else [v])
                                       for k, v in md.items()})
    got = {r["item"]: (r["state"], None if r["metadata"] is None else {k: list(v) for k, v in r["metadata"].items()})
           for r in remote_metadata_load(spark.read.parquet(table_path(d, "remote_items"))).collect()}
    assert got == expect


def _remote_files(d):
    rem = pd.read_parquet(table_path(d, "remote_items"))
    latest = {}
    for item, ts, status, body in zip(rem["item"], rem["fetched_at"], rem["status"], rem["body"]):
        if item not in latest or latest[item][0] < ts:
            latest[item] = (ts, status, body)
    files = defaultdict(list)
    for item, (_, status, body) in latest.items():
        if status != 200 or body is None:
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        for f in (obj.get("files") or []) if isinstance(obj, dict) else []:
            m = f.get("mtime")
            if isinstance(m, str) and re.fullmatch(r"-?[0-9]+", m):
                files[item].append((f.get("name"), int(m)))
    return files


def test_freshness_metadata_tasks_and_sequence(spark, case):
    d, parsed, filled, files = case
    logs = pd.read_parquet(table_path(d, "client_logs"))
    host = busiest_host(logs)
    planned = changed(files, journal(logs[logs["host"] == host]))
    remote = _remote_files(d)
    fresh = {k: v for k, v in planned.items()
             if not any(name == v[2] and m >= v[3] for name, m in remote.get(v[0], []))}
    items_first = {}
    for (mid, r) in sorted(filled):
        item = filled[(mid, r)][0]
        if item is not None and item not in items_first:
            items_first[item] = (mid, r)
    with_files = {v[0] for v in planned.values()}
    tasks_expect = {k: "file" for k in planned}
    tasks_expect.update({k: "metadata" for item, k in items_first.items() if item not in with_files})

    m = publish.ManifestInputs(spark.read.parquet(table_path(d, "manifests")),
                               spark.read.parquet(table_path(d, "store_listing")))
    jl = journal_load(spark.read.parquet(table_path(d, "client_logs")))
    got_planned = publish.changed_files(m.files, jl, host)
    got_fresh = publish.remote_freshness_filter(got_planned, spark.read.parquet(table_path(d, "remote_items")))
    assert {(r["manifest_id"], r["row_no"]) for r in got_fresh.collect()} == set(fresh)
    got_tasks = publish.metadata_only_items(got_planned, m.filled)
    assert {(r["manifest_id"], r["row_no"]): r["task"] for r in got_tasks.collect()} == tasks_expect

    by_item = defaultdict(list)
    for k, t in tasks_expect.items():
        item = planned[k][0] if t == "file" else next(i for i, kk in items_first.items() if kk == k)
        by_item[item].append((k, t))
    seq_expect = {}
    for item, rows in by_item.items():
        rows.sort()
        last_file = max((k for k, t in rows if t == "file"), default=None)
        for i, (k, t) in enumerate(rows, start=1):
            seq_expect[k] = (i, i == 1, k == last_file)
    got_seq = {(r["manifest_id"], r["row_no"]): (r["seq"], r["sends_metadata"], r["derive"])
               for r in publish.upload_sequence(got_tasks, no_derive=False).collect()}
    assert got_seq == seq_expect


def test_manifest_health(spark, case, data_root):
    d, parsed, filled, files = case
    m = pd.read_parquet(table_path(d, "manifests"))
    expect = {}
    for mid in m["manifest_id"].astype(int):
        if mid not in parsed:
            expect[mid] = (False, 0, 0, 0, 0, 0, 0, 0, 0)
            continue
        rows = [(k, v) for k, v in files.items() if k[0] == mid]
        errs = [v[6] for _, v in rows]
        expect[mid] = (True, len(rows), len({v[0] for _, v in rows if v[0] is not None}),
                       sum(v[1] is not None for _, v in rows), errs.count("missing"), errs.count("unreadable"),
                       errs.count("name_clash"), sum(v[1] is None for _, v in rows),
                       sum(filled[k][0] is None for k, _ in rows))
    got = {r["manifest_id"]: tuple(r)[1:] for r in publish.manifest_health(
        spark.read.parquet(table_path(d, "manifests")), spark.read.parquet(table_path(d, "store_listing"))).collect()}
    assert got == expect
