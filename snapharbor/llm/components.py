"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapharbor.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node with a link;
    roots themselves are left out. ``links`` has two columns of one type.

    Each round links every node's neighbours to the smallest of them, first the larger ones, then
    the smaller ones, until each component is a star around its smallest node. The number of rounds
    grows with the logarithm of the longest path, and no round makes more links than there were."""
    a, b = links.columns
    now = keep(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
               .where("node != root").distinct(), "links")
    mark = None
    while True:
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = (both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                  .where("node != root").distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(lowest, "node")
        now = keep(smaller.select(F.col("root").alias("node"), "least").union(lowest).where("node != least")
                   .distinct().withColumnRenamed("least", "root"), "links")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == mark:
            return now
        mark = state
