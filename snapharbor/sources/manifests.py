"""Upload manifests: CSV text, one manifest per row of the ``manifests`` table.

CSV records can span lines inside quotes, which Spark's ``from_csv`` cannot express, so each
manifest's text is parsed by Python's standard ``csv`` module inside ``mapInPandas``: Spark
spreads manifests over tasks, and each task parses whole manifests (a manifest is one batch,
a few hundred rows). The output is long form, one row per named cell, so everything after
parsing is plain DataFrame work.
"""

from __future__ import annotations

import csv
import io
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parser runs in executor Python workers. Shipping this module by value with the task
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_SCHEMA = ("manifest_id bigint, row_no int, col_no int, name string, value string, "
                "error string")

_NAME_OK = re.compile(r"[-a-zA-Z_]+")
_INDEX_SUFFIX = re.compile(r"\[\d+\]$")
_NEWLINES = re.compile(r"\r\n|\n|\r")
_SINGLE_NAMES = ("item", "file", "mediatype")


def header_names(header: list[str]) -> list[str]:
    return [_INDEX_SUFFIX.sub("", cell) for cell in header]


def header_error(names: list[str]) -> str | None:
    """Why a header is unusable, or None."""
    for name in names:
        if name and not _NAME_OK.fullmatch(name):
            return f"bad_name:{name}"
    if "file" not in names:
        return "no_file"
    for name in _SINGLE_NAMES:
        if names.count(name) > 1:
            return f"repeated:{name}"
    return None


def parse_manifest(manifest_id: int, content: str):
    """Yield (manifest_id, row_no, col_no, name, value, error) tuples for one manifest.

    Header cells come out as row 0. An invalid manifest yields a single row carrying its
    error and nothing else.
    """
    csv.field_size_limit(sys.maxsize)  # a cell may have any length
    records = csv.reader(io.StringIO(content or "", newline=""))
    header = next(records, None)
    names = header_names(header) if header is not None else []
    err = header_error(names) if header is not None else "no_header"
    if err:
        yield manifest_id, None, None, None, None, err
        return
    named = [(j, n) for j, n in enumerate(names, start=1) if n]
    for j, n in named:
        yield manifest_id, 0, j, n, header[j - 1], None
    row_no = 0
    for record in records:
        if not any(cell.strip() for cell in record):
            continue
        row_no += 1
        for j, n in named:
            value = record[j - 1] if j - 1 < len(record) else ""
            yield manifest_id, row_no, j, n, _NEWLINES.sub(" ", value), None


def _parse_batches(batches):
    cols = ["manifest_id", "row_no", "col_no", "name", "value", "error"]
    for pdf in batches:
        out = [t for mid, content in zip(pdf["manifest_id"], pdf["content"])
               for t in parse_manifest(int(mid), content)]
        frame = pd.DataFrame(out, columns=cols)
        yield frame.astype({"row_no": "Int32", "col_no": "Int32"})


def manifest_cells(manifests: DataFrame) -> DataFrame:
    """Every manifest parsed: header cells (row 0), body cells, or one error row."""
    return manifests.select("manifest_id", "content").mapInPandas(_parse_batches, CELLS_SCHEMA)


def manifest_load(manifests: DataFrame) -> DataFrame:
    """One row per named cell of valid manifests: (manifest_id, row_no, col_no, name, value)."""
    return (manifest_cells(manifests).where(F.col("error").isNull() & (F.col("row_no") >= 1))
            .select("manifest_id", "row_no", "col_no", "name", "value"))


def invalid_manifests(manifests: DataFrame) -> DataFrame:
    """Manifests whose header is rejected, with the reason."""
    return (manifest_cells(manifests).where(F.col("error").isNotNull())
            .select("manifest_id", F.col("error").alias("reason")))



def manifest_split(manifests: DataFrame) -> DataFrame:
    """Each manifest line split into metadata and a trailing http(s) URL field, as text."""
    body = F.regexp_replace("content", "\n\\z", "")
    lines = F.split(body, "\n", -1)
    exploded = manifests.select("manifest_id", F.posexplode(lines).alias("pos", "raw"))
    line = F.regexp_replace("raw", "\r\\z", "")
    url_re = r",(https?://[^,]+)\z"
    return exploded.select(
        "manifest_id", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.when(line.rlike(url_re), F.regexp_replace(line, url_re, "")).otherwise(line).alias("metadata"),
        F.when(line.rlike(url_re), F.regexp_extract(line, url_re, 1)).alias("url"))
