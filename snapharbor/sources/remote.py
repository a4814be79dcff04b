"""Archive item metadata as fetched: JSON bodies with ``metadata`` (name to string or list)
and ``files`` (name, mtime, size as strings)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from snapharbor.operators.ordering import last_per_key

FILES_SCHEMA = StructType([StructField("files", ArrayType(StructType([
    StructField("name", StringType()), StructField("mtime", StringType()), StructField("size", StringType()),
])))])
_METADATA_SCHEMA = "metadata map<string,variant>"


def latest_fetch(remote_items: DataFrame) -> DataFrame:
    """Per item, only the latest fetch counts (rows equal in item and time are copies)."""
    return last_per_key(remote_items, ["item"], ["fetched_at"])


def _as_list(raw):
    """A metadata value as a list of strings: arrays keep their elements, scalars become one. The
    JSON type decides, so a string that looks like a list stays one value."""
    strings = F.filter(F.try_variant_get(raw, "$", "array<variant>"), lambda v: F.schema_of_variant(v) == "STRING")
    return (F.when(F.schema_of_variant(raw).startswith("ARRAY"),
                   F.transform(strings, lambda v: F.try_variant_get(v, "$", "string")))
            .otherwise(F.array(F.try_variant_get(raw, "$", "string"))))


def remote_metadata_load(remote_items: DataFrame) -> DataFrame:
    """(item, state, metadata): state exists, absent or failed; metadata only for exists."""
    latest = latest_fetch(remote_items)
    top = F.from_json("body", MapType(StringType(), StringType()))
    meta = F.from_json("body", _METADATA_SCHEMA).getField("metadata")
    state = (F.when((F.col("status") != 200) | F.col("_top").isNull(), "failed")
             .when(F.size("_top") == 0, "absent").otherwise("exists"))
    metadata = F.transform_values(F.coalesce(meta, F.create_map().cast("map<string,variant>")),
                                  lambda k, v: _as_list(v))
    return (latest.withColumn("_top", top)
            .select("item", state.alias("state"),
                    F.when(state == "exists", metadata).alias("metadata")))


def remote_files(remote_items: DataFrame) -> DataFrame:
    """Files of items whose latest fetch succeeded: (item, name, mtime)."""
    latest = latest_fetch(remote_items).where(F.col("status") == 200)
    return (latest.select("item", F.explode(F.from_json("body", FILES_SCHEMA).getField("files")).alias("f"))
            .select("item", F.col("f.name").alias("name"),
                    F.when(F.col("f.mtime").rlike(r"^-?[0-9]+\z"), F.col("f.mtime").try_cast("bigint"))
                    .alias("mtime")))
