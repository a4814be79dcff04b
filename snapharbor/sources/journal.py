"""Upload journals and client error logs, collected as lines in ``client_logs``.

Journal lines read ``U {file} {mtime} {item} {filename}`` with file and filename
percent-encoded; file is the path exactly as the manifest spelled it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapharbor.functions.text import percent_decode, percent_encode


def journal_load(client_logs: DataFrame) -> DataFrame:
    """Typed journal entries: (host, line_no, file, mtime, item, filename)."""
    fields = F.split(F.regexp_replace("line", r"\s+\z", ""), r"\s+", -1)
    return (client_logs.where((F.col("log") == "journal") & F.col("line").startswith("U "))
            .select("host", "line_no", fields.alias("_f"))
            .where((F.size("_f") == 5) & F.get("_f", 2).rlike(r"^-?[0-9]+\z")
                   & F.get("_f", 2).try_cast("bigint").isNotNull())
            .select("host", "line_no",
                    percent_decode(F.get("_f", 1)).alias("file"),
                    F.get("_f", 2).cast("bigint").alias("mtime"),
                    F.get("_f", 3).alias("item"),
                    percent_decode(F.get("_f", 4)).alias("filename")))


def journal_line(file="file", mtime="mtime", item="item", filename="filename"):
    """The journal line recording one successful file upload."""
    return F.concat_ws(" ", F.lit("U"), percent_encode(file), F.col(mtime).cast("string"), F.col(item),
                       percent_encode(filename))
