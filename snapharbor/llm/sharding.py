"""Cutting a table into shards along a Hilbert curve through several of its columns.

Each column is cut into 16 ranges holding about equally many rows. A row's ranges name a cell of a
cube, and the curve visits all cells so that neighbours on it are neighbours in the cube. Rows in
the order of the curve, cut into runs of equal length, give files whose smallest and largest values
are close together in every one of the columns, so a reader can skip most files whichever of them it
filters on.

Nulls form the lowest range of a column. Repeated rows and ties follow each other; an empty table
gives an empty result; all columns are passed on.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapharbor.llm.tables import keep, read
from snapharbor.operators.ordering import dense_ids

BITS = 4


def curve_position(cell: Sequence[int], bits: int = BITS) -> int:
    """The place of a cell on the Hilbert curve: undo the rotations from the largest sub-cube to the
    smallest, then read the coordinates' bits across as a Gray code."""
    x = list(cell)
    for low in ((1 << b) - 1 for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            if x[i] & (low + 1):
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0], x[i] = x[0] ^ swap, x[i] ^ swap
    place, ones = 0, 0
    for b in reversed(range(bits)):
        for value in x:
            ones ^= value >> b & 1
            place = place << 1 | ones
    return place


def _string_edges(df: DataFrame, name: str) -> list[str]:
    """Whole values that cut a string column into ranges of about equally many rows: those at which
    the running row count of the sorted distinct values passes another sixteenth."""
    values = keep(df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
                  .repartitionByRange("value").withColumn("part", F.spark_partition_id()), "values")
    before, rows = {}, 0
    for part in values.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        before[part["part"]] = rows
        rows += part["n"]
    if not rows:
        return []
    start = F.get(F.lit([before.get(i, 0) for i in range(max(before) + 1)]), F.col("part"))
    upto = start + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    passed = lambda n: F.least(F.floor(n * (1 << BITS) / rows), F.lit((1 << BITS) - 1))
    found = values.withColumn("upto", upto).where(passed(F.col("upto")) > passed(F.col("upto") - F.col("n")))
    return [r["value"] for r in found.select("value").collect()]


def on_curve(df: DataFrame, columns: Sequence[str]) -> Column:
    """Each row's place on the curve through ``columns`` (at most four)."""
    if not 1 <= len(columns) <= 4:
        raise ValueError("one to four columns")
    cuts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    strings = {c for c in columns if df.schema[c].dataType.simpleString() == "string"}
    dates = {c for c in columns if df.schema[c].dataType.simpleString() == "date"}
    value = lambda c: F.col(c) if c in strings else (F.unix_date(c) if c in dates else F.col(c)).cast("double")
    numbers = [c for c in columns if c not in strings]
    edges = {c: _string_edges(df, c) for c in strings}
    if numbers:
        edges |= zip(numbers, df.agg(*[F.percentile_approx(value(c), cuts, 10_000).alias(f"e{i}")
                                       for i, c in enumerate(numbers)]).first())
    cell: Column = F.lit(0)
    for c in columns:
        above = sum((F.when(value(c) >= e, 1).otherwise(0) for e in sorted(set(edges[c] or []))), F.lit(0))
        cell = cell * (1 << BITS) + above
    places = [curve_position(x) for x in product(range(1 << BITS), repeat=len(columns))]
    return F.get(F.lit(places), cell.cast("int"))


def shard(df: DataFrame, columns: Sequence[str], ties: Sequence[str], shards: int = 16) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1, row counts at most one apart) and ``slot``, the
    row's place in its shard from 0. ``ties`` orders rows of one cell and should tell rows apart."""
    rows = df.count()
    ranked = dense_ids(df.withColumn("_curve", on_curve(df, columns)), ["_curve", *ties], start=0, id_col="_rank")
    number = F.floor(F.col("_rank") * shards / F.lit(max(rows, 1)))
    first = F.floor((number * rows + shards - 1) / shards)
    return (ranked.withColumns({"shard": number.cast("int"), "slot": F.col("_rank") - first})
            .drop("_curve", "_rank"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, each written in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, near in source, language and size."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = shard(keep(docs, "sizes"), ["source", "lang", "size"], ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
