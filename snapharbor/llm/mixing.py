"""Mixing sources to target weights by repeating their documents.

Every source has a weight and should supply that share of all words. A source whose documents would
have to be repeated more than ``most`` times stops there, and the other sources take over what it
lacks, again by weight. The rate of a source is its target over its size: each of its documents is
taken as often as the rate's whole part says, and once more with a chance equal to the fraction.

The chance is drawn from a hash of the document, so every run takes the same copies. One source may
hold a few very long documents, whose draws alone can miss the target. Hence each source tries
``SEEDS`` seeds in the one pass that totals them, and keeps the seed that comes nearest to its target.

Texts without words have size 0, also null ones; a null source is a source of its own, the last in
order; repeated rows are repeated alike, as their hashes agree; other columns are kept, whatever their
names; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.llm.tables import keep, read
from snapharbor.operators.ordering import dense_ids

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The rows as ``row``, with their source, size in words and a hash to draw by."""
    return docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                       F.xxhash64(id_col, text_col).alias("mark"))


def _drawn(seed: Column) -> Column:
    """A number from 0 up to 1 for the row and the seed."""
    return F.shiftrightunsigned(F.xxhash64("mark", seed), 11) / F.lit(float(1 << 53))


def _rates(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``rate`` and ``seed`` of every source."""
    totals = keep(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    order = [F.col("source").isNull(), "source"]
    shares = F.array(*[F.lit(float(w)) for w in weights])
    ranked = keep(dense_ids(totals, order, start=0, id_col="place")
                  .select("source", "source_size", F.get(shares, (F.col("place") % len(weights)).cast("int")).alias("weight")),
                  "source-weights")
    ceiling, total, level = most * F.col("source_size"), None, 0.0
    while True:  # each round stops at least one more source at its ceiling, or ends
        stopped = F.col("weight") * level > ceiling
        all_words, taken, open_weight = ranked.agg(
            F.sum("source_size"), F.sum(F.when(stopped, ceiling).otherwise(0.0)),
            F.sum(F.when(stopped, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, ((all_words or 0) - (taken or 0)) / open_weight if open_weight else level
        if level <= before:
            break
    target = F.least(F.col("weight") * level, ceiling)
    rates = (ranked.withColumn("target", target)
             .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    rates = keep(rates.drop("weight"), "source-rates")
    part = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(_drawn(F.lit(seed)) < part, F.col("size")).otherwise(0)).alias(f"s{seed}")
             for seed in range(SEEDS)]
    tried = _by_source(sizes, rates).groupBy("source", "source_size", "target", "rate").agg(*extra)
    missed = [F.struct(F.abs(F.floor("rate") * F.col("source_size") + F.col(f"s{seed}") - F.col("target")).alias("by"),
                       F.lit(seed).alias("seed")) for seed in range(SEEDS)]
    return keep(tried.select("source", "source_size", "target", "rate", F.array_min(F.array(*missed))["seed"].alias("seed")),
                "source-seeds")


def _by_source(rows: DataFrame, rates: DataFrame) -> DataFrame:
    return rows.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _with_copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    whole = F.floor("rate")
    once_more = (_drawn(F.col("seed")) < F.col("rate") - whole).cast("int")
    return _by_source(rows, rates).withColumn("copies", (whole + once_more).cast("int"))


def repetitions(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id_col``, ``size``, ``source_size``, ``target`` and ``copies`` of every document: how often the
    mix takes it. ``weights`` are dealt to the sources in their order, again and again."""
    rows = keep(_measured(docs, id_col, text_col, source_col)
                .select(F.col(f"row.{id_col}").alias("id"), "source", "size", "mark"), "document-sizes")
    return (_with_copies(rows, _rates(rows, weights, most))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``repetitions`` says."""
    rows = _measured(docs, id_col, text_col, source_col)
    rates = _rates(keep(rows.drop("row"), "document-sizes"), weights, most)
    return (_with_copies(rows, rates).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("row.*"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return (repetitions(read(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
