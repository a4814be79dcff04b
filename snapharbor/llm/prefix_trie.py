"""Conversations as a trie of shared openings, with totals for every subtree.

A node stands for one sequence of first turns; the conversations that start with it are its members,
and the node without turns holds them all. A training run that keeps the state of a shared opening
computes it once: a node saves its last text for all members but one.

Turns are reduced to hashes and lengths at once, so texts are never shuffled here. A node is named by
128 bits combined from the hashes of its turns and their places.

Subtree totals climb in bands of ``band`` levels. Within its band a node hands its values straight to
every node above it, at most ``band`` copies. The top nodes of all bands form a smaller trie, totalled
in the same way; then each hands its completed total to the nodes above it in the next band. Copies per
node stay below ``band``, and rounds grow with the logarithm of the longest conversation.

Turns are in the order of their number, null first; equal numbers go by role, then by a hash of the
text. Null roles and texts count as empty; a repeated row is one more turn; rows without a conversation
are left out; other columns are dropped; an empty table gives an empty trie.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapharbor.llm.tables import keep

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND = 8


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and number of first turns (``depth``, from 0): the ``node`` they make,
    the length of the last text, and whether the conversation ends there."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = keep(turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("kind"), "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).alias("length")), "turns")
    named = rows.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.where("conv_id is not null").select("conv_id"))
    starts = named.distinct().select("conv_id", F.lit(0).alias("kind"))
    line = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "role", "a")
    placed = (rows.unionByName(starts, allowMissingColumns=True)
              .withColumn("depth", (F.row_number().over(line) - 1).cast("bigint"))
              .withColumn("last", F.lead("kind").over(line).isNull()))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    name = [F.coalesce(F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64(h, "depth"))).over(so_far), F.lit(0)).alias(h)
            for h in ("a", "b")]
    return placed.select("conv_id", "depth", "last", F.coalesce("length", F.lit(0)).alias("length"),
                         F.struct(*name).alias("node"))


def _paths(prefixes: DataFrame, band: int, step: int) -> DataFrame:
    """For each node at a depth divisible by ``step``: the nodes ``above`` it at such depths, down from
    the top of the band, ``at_top`` if it is the top of its own band, whose path is that of the band before."""
    at = F.expr(f"depth div {step}")
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-band, -1)
    wanted = F.when(at > 0, (at - 1) % band + 1).otherwise(0).cast("int")
    return (prefixes.where(F.col("depth") % step == 0).withColumn("before", F.collect_list("node").over(before))
            .groupBy("node").agg(F.first((at % band == 0)).alias("at_top"),
                                 F.first(F.slice("before", F.size("before") - wanted + 1, wanted)).alias("above")))


def _subtree_sums(values: DataFrame, prefixes: DataFrame, deepest: int, band: int, step: int = 1) -> DataFrame:
    """``values`` (``node`` and numbers) of nodes at depths divisible by ``step``, summed over subtrees."""
    names = values.columns[1:]

    def climb(rows, start):
        up = rows.select(F.explode("above").alias("node"), *names)
        return start.unionByName(up).groupBy("node").agg(*[F.sum(n).alias(n) for n in names])

    rows = keep(_paths(prefixes, band, step).join(values, "node"), "trie-paths")
    within = climb(rows.where("not at_top"), values)
    if deepest < step * band:
        return within
    within = keep(within, "trie-bands")
    tops = rows.where("at_top").select("node", "above")
    completed = _subtree_sums(tops.join(within, "node").select("node", *names), prefixes, deepest, band, step * band)
    return climb(tops.join(completed, "node"), within)


def _digest_ids(batches):
    """SHA-256 of each node's ids, which arrive in order. Only the hash's state is kept between
    batches, so a node may have any number of ids."""
    node, state = None, None
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        a, b, ids = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        done = []
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(a)]):
            if i == j:
                continue
            text = ",".join(map(str, ids[i:j].tolist())).encode()
            if node == (a[i], b[i]):
                state.update(b"," + text)
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (a[i], b[i]), hashlib.sha256(text)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)] if done
                              else [pa.array([], f.type) for f in schema], schema=schema)
    if node:
        yield pa.record_batch([pa.array([c], f.type) for c, f in zip((*node, state.hexdigest()), schema)], schema=schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id`` a whole number, ``turn``, ``role``,
    ``text``). ``conversations`` may name further ``conv_id``, of conversations without turns. ``band`` is 2
    or more.

    ``conv_id``: the smallest member; ``depth``: its number of turns; ``parent_conv_id``: the smallest
    member of the node above; ``n_convs``: members; ``n_children``; ``n_leaves``: nodes without children
    in the subtree; ``saved_tokens``: characters of last texts that members share, over the subtree;
    ``ends_sha256``: a digest of the members that end here, in order, joined by commas.
    """
    prefixes = keep(_prefixes(turns, conversations), "prefixes")
    before = F.lag("node").over(Window.partitionBy("conv_id").orderBy("depth"))
    nodes = keep(prefixes.withColumn("parent", before).groupBy("node")
                 .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
                      F.first("length").alias("length"), F.first("parent").alias("parent")), "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children"))
    counted = keep(nodes.join(children.withColumnRenamed("parent", "node"), "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-children")
    sums = _subtree_sums(counted.select("node", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                                        ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens")),
                         prefixes, deepest, band)
    ends = (prefixes.where("last").select("node.a", "node.b", F.col("conv_id").cast("bigint").alias("conv_id"))
            .repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(_digest_ids, "a bigint, b bigint, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
