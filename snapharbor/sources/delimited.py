"""Headerless tab-separated exports, with backslash escapes and ``\\N`` for null.

Files are read as text lines: an escaped value never holds a raw tab or newline, so every
raw tab separates fields. Fields are decoded in the JVM (see ``tsv_unescape``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.functions.text import tsv_escape, tsv_unescape

SLICE_EXPORT_COLUMNS = (("photo_id", "bigint"), ("license", "int"), ("original_url", "string"),
                        ("owner", "string"), ("owner_name", "string"), ("title", "string"))


def delimited_load(spark: SparkSession, paths: Sequence[str] | str,
                   columns: Sequence[tuple[str, str]] = SLICE_EXPORT_COLUMNS,
                   defaults: dict | None = None) -> DataFrame:
    """Load headerless TSV files by position into declared (name, type) columns.

    ``defaults`` maps extra column names to Columns or Python values filled on every row.
    """
    lines = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    fields = F.split(F.regexp_replace("value", "\r\\z", ""), "\t", -1)
    decoded = lines.select(fields.alias("_f")).select(*[
        tsv_unescape(F.get("_f", i)).cast(t).alias(name) for i, (name, t) in enumerate(columns)])
    extra = {k: (v if hasattr(v, "alias") else F.lit(v)) for k, v in (defaults or {}).items()}
    return decoded.withColumns(extra) if extra else decoded


def tsv_line(*cols) -> F.Column:
    """One escaped TSV line from columns; null is written \\N."""
    return F.concat_ws("\t", *[F.coalesce(tsv_escape(F.col(c).cast("string")), F.lit("\\N")) for c in cols])


def delimited_export(catalog: DataFrame) -> DataFrame:
    """photo_id, a tab, then the escaped URL: one line per catalog row."""
    return catalog.select(F.concat(F.col("photo_id").cast("string"), F.lit("\t"),
                                   F.coalesce(tsv_escape("original_url"), F.lit(""))).alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "error") -> None:
    """Write a one-column text DataFrame as headerless text files."""
    lines.write.mode(mode).text(path)
