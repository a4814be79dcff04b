"""Finding all documents that share most of their word runs, exactly, by regions of a metric space.

A document is the set of its runs of a few words, and the distance of two sets is one minus their
Jaccard similarity, which is a metric. Documents within ``1 - similarity`` of each other are linked.

1. Copies are one set. A set with more runs of its own than a link allows has no neighbour at all;
   a quarter of all runs, chosen by hash, suffices to see that for most sets.
2. The remaining sets fall into regions around the runs themselves, the rarest first: two linked sets
   always share one of the first few. Regions that touch are joined, so a link never leaves one.
3. In a region too large for one task, some sets become pivots. Each set goes to the cell of its
   nearest pivot, and by the triangle inequality also to every cell whose pivot is at most twice the
   link distance further away: no link is lost. Cells are split again while that makes them smaller;
   what stays dense is dealt out in pairs of blocks.
4. Each task compares its sets exactly and returns links that connect them, not all pairs.

Runs are compared by 64-bit hashes. Documents without words are linked with nothing, also not with
each other. Nulls count as empty; repeated rows are copies; an empty table gives an empty result.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.llm.components import components
from snapharbor.llm.tables import keep, read
from snapharbor.llm.words import as_text, release_memory, shingle_sets

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REGION = 1000   # sets compared in one task
PIVOTS = 8
SAMPLED = 16    # 64ths of all runs that tell most sets without neighbours apart
DROPPED = 24    # lowest bits of a run's hash that are not shuffled
MARKS = 1 << 25  # bits sent to every task (4 MB) to tell most texts without candidates apart


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _sets(size: int, share: int):
    """Per document its set's size and identity, with ``share`` 64ths of its hashes, the lowest first."""
    def run(batches):
        for batch in batches:
            texts = as_text(batch.column(1))
            for k in range(0, max(len(texts), 1), 1000):
                sets = shingle_sets(texts[k:k + 1000], size)
                names = np.fromiter((xxhash.xxh3_64_intdigest(x.tobytes()) for x in sets), np.uint64, len(sets))
                kept = sets if share == 64 else [x[:np.searchsorted(x, np.uint64(share << 58))] for x in sets]
                yield pa.record_batch({"id": batch.column(0)[k:k + 1000], "n": pa.array([len(x) for x in sets], pa.int64()),
                                       "set_id": pa.array(names.view(np.int64)), "runs": _lists(kept)})
            batch = texts = sets = kept = None
            release_memory()
    return run


def _marks(bits: DataFrame) -> np.ndarray:
    """``MARKS`` bits, packed, with those set whose numbers the only column of ``bits`` holds."""
    parts = (bits.toDF("bit").select((F.col("bit") + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    marks = np.zeros((MARKS >> 15, 4096), np.uint8)
    for part in parts:
        marks[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return marks.ravel()


def _mark(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(MARKS))


def _set_mark(name: str) -> Column:
    return F.col(name).bitwiseAND(F.lit(MARKS - 1))


def _marked(marks: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (marks[bit >> 3] >> (bit & 7) & 1).astype(bool)


def _marked_sets(size: int, ids, sets):
    """Whole sets of the rows whose third column names a set bit of the broadcast ``ids``, if ``sets`` has
    the set's bit too; a set comes once from each task."""
    def run(batches):
        some, seen = (batch.filter(pa.array(_marked(ids.value, batch.column(2).to_numpy()))) for batch in batches), set()
        for batch in _sets(size, 64)(some):
            names = batch["set_id"].to_numpy()
            wanted = _marked(sets.value, names & (MARKS - 1))
            for k in np.flatnonzero(wanted).tolist():
                wanted[k] = names[k] not in seen
                seen.add(names[k])
            yield batch.filter(pa.array(wanted))
    return run


def _pieces(ids: DataFrame, bit: Column) -> DataFrame:
    """As many bits as ``_marks``, with each row's ``bit`` set, in pieces of 4 KB of which a row meets one."""
    return (ids.groupBy(F.bitmap_bucket_number(bit + 1).alias("piece"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits")))


def _with_marks(rows: DataFrame, pieces: DataFrame, bit: Column) -> DataFrame:
    """``rows`` with ``marked``: whether their ``bit`` is set. They are not shuffled."""
    at = F.bitmap_bit_position(bit + 1)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(pieces), F.bitmap_bucket_number(bit + 1) == F.col("piece"), "left")
            .withColumn("marked", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("piece", "bits"))


def _shared(n: Column, percent: int) -> Column:
    """How many runs a set of ``n`` must share with any set it is linked to."""
    return F.ceil(n * percent / 100)


def _short(runs: str) -> Column:
    """A row per run with the highest bits of its hash, which take less room in a shuffle. Where two runs
    look the same for it, a few more sets are compared in the end, whole; no link is lost."""
    return F.explode(F.transform(runs, lambda run: run.bitwiseAND(F.lit(-1 << DROPPED)))).alias("run")


def _survivors(sizes: DataFrame, some_runs: DataFrame, percent: int) -> DataFrame:
    """One document of each set that may have a link, going by ``some_runs`` of all sets."""
    runs = some_runs.select("set_id", _short("runs"))
    alone = (runs.groupBy("run").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
             .where("set_id = other").groupBy("set_id").agg(F.count("*").alias("alone")))
    sets = sizes.where("n > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.max("n").alias("n"))
    return (sets.join(alone, "set_id", "left")
            .where(F.coalesce("alone", F.lit(0)) <= F.col("n") - _shared(F.col("n"), percent)).select("set_id", "id"))


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id``, ``runs`` and ``region`` of the ``sets`` that share one of their rarest runs with another.

    Until those are known only short hashes travel, each with its row's number, which takes less room in a
    shuffle than ``set_id``. A run's frequency and hash share one number, so the rarest sort first."""
    runs = sets.select("row", _short("runs"))
    common = runs.groupBy("run").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = F.shiftleft(F.least("sets", F.lit((1 << DROPPED - 1) - 1)), 64 - DROPPED).bitwiseOR(F.shiftrightunsigned("run", DROPPED))
    ordered = (runs.join(common, "run").groupBy("row").agg(F.sort_array(F.collect_list(ranked)).alias("runs"))
               .join(sets.select("row", "set_id", "n"), "row"))
    spare = F.size("runs") - _shared(F.col("n"), percent) + 1
    first = keep(ordered.where(spare > 0).select("set_id", F.explode(F.slice("runs", F.lit(1), spare.cast("int"))).alias("run")),
                 "first-runs")
    hubs = first.groupBy("run").agg(F.min("set_id").alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    linked = first.join(hubs, "run").select("set_id", "hub")
    roots = components(linked)
    members = roots.union(roots.select("root", "root").distinct()).toDF("set_id", "region")
    bit = _set_mark("set_id")
    whole = _with_marks(sets.select("set_id", "runs"), _pieces(members, bit), bit).where("marked").drop("marked")
    return whole.join(members, "set_id").dropDuplicates(["set_id"])


def _split(regions: DataFrame, percent: int) -> DataFrame:
    """Regions of more than ``REGION`` sets cut into cells around pivots, then into blocks."""
    reach = 2 * (1 - percent / 100) + 1e-9
    done, now, last = [], regions, None
    while True:
        order = F.xxhash64("set_id", "region")
        counts = now.groupBy("region").agg(F.count("*").alias("sets"), F.min(order).alias("first"))
        large = counts.where(F.col("sets") > REGION)
        largest = large.agg(F.max("sets")).first()[0]
        if largest is None:
            done.append(now)
            break
        done.append(now.join(large, "region", "left_anti"))
        big = now.join(large, "region")
        if last is not None and largest > 0.7 * last:
            done.append(_blocks(big))
            break
        last = largest
        # the first in order is always a pivot, so no region is without one
        chosen = (order == F.col("first")) | (F.pmod(order, F.greatest(F.floor(F.col("sets") / PIVOTS), F.lit(1))) == 0)
        # a region's few pivots go to every part of it, so that no task gets a whole region
        part = F.floor(F.col("sets") / REGION)
        pivots = (big.where(chosen).groupBy("region").agg(F.collect_list(F.struct("set_id", "runs")).alias("pivots"),
                                                          F.first("sets").alias("sets"))
                  .select("region", "pivots", F.explode(F.sequence(F.lit(0), part)).alias("part")))
        both = lambda p: F.size(F.array_intersect("runs", p["runs"]))
        away = F.transform("pivots", lambda p: F.struct(
            (1 - both(p) / (F.size("runs") + F.size(p["runs"]) - both(p))).alias("d"), p["set_id"].alias("p")))
        placed = (big.withColumn("part", F.pmod(F.xxhash64("set_id"), part + 1)).join(pivots, ["region", "part"])
                  .withColumn("away", away).drop("pivots"))
        near = F.array_min("away")["d"] + reach
        now = keep(placed.withColumn("cell", F.explode(F.filter("away", lambda x: x["d"] <= near)))
                   .withColumn("region", F.xxhash64("region", "cell.p")).select(*regions.columns), "cells")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def _blocks(big: DataFrame) -> DataFrame:
    """Every two blocks of a region meet in one task."""
    blocks = F.ceil(F.col("sets") * 2 / REGION)
    own = F.pmod(F.xxhash64("set_id"), blocks)
    met = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(own, j), F.greatest(own, j)))
    return big.withColumn("met", F.explode(met)).withColumn("region", F.xxhash64("region", "met")).drop("met", "sets", "first")


def connect(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly those sets that are connected by similar pairs. The sizes of all
    intersections come from products of membership matrices, a few thousand runs at a time."""
    n = np.array([len(x) for x in sets])
    runs, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, column = np.repeat(np.arange(len(sets)), n), column.ravel()
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    same = np.zeros((len(sets), len(sets)), np.float32)
    for k in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [k, k + 4096])
        member = np.zeros((len(sets), 4096), np.float32)
        member[row[a:b], column[a:b] - k] = 1
        same += member @ member.T
    same = same.astype(np.int64)
    similar = 100 * same >= percent * (n[:, None] + n[None, :] - same)
    links, left = [], np.ones(len(sets), bool)
    for i in range(len(sets)):  # walk each component once
        if left[i]:
            left[i], todo = False, [i]
            while todo:
                found = np.flatnonzero(similar[todo.pop()] & left)
                left[found] = False
                links += [(i, int(j)) for j in found]
                todo += found.tolist()
    return links


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, runs = table["set_id"].to_numpy(), table["runs"].combine_chunks()
        flat, ends = runs.flatten().to_numpy(), runs.offsets.to_numpy() - runs.offsets[0].as_py()
        links = connect([flat[a:b] for a, b in zip(ends[:-1], ends[1:])], percent)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document: the smallest id reachable by
    links between documents whose runs of ``size`` words are at least ``percent`` % alike."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n bigint, set_id bigint, runs array<bigint>"
    sizes = keep(rows.mapInArrow(_sets(size, 0), schema).drop("runs"), "set-sizes")
    # the runs are made again instead of stored: they would take half the space of the texts
    some = keep(_survivors(sizes, rows.mapInArrow(_sets(size, SAMPLED), schema), percent), "candidates")
    # Texts and whole sets stay where they are: those of candidates, and of the very few others that share
    # both bits with one, which find no link.
    send = docs.sparkSession.sparkContext.broadcast
    ids, names = send(_marks(some.select(_mark("id")))), send(_marks(some.select(_set_mark("set_id"))))
    whole = (rows.where("id is not null").withColumn("mark", _mark("id"))
             .mapInArrow(_marked_sets(size, ids, names), schema))
    sets = keep(whole.select(F.monotonically_increasing_id().alias("row"), "set_id", "n", "runs"), "sets")
    ids.destroy()
    names.destroy()
    regions = _split(keep(_regions(sets, percent), "regions"), percent)
    links = regions.groupBy("region").applyInArrow(_compare(percent), "a bigint, b bigint")
    roots = components(links)
    firsts = sizes.groupBy("set_id").agg(F.min("id").alias("first"))
    joined = roots.union(roots.select("root", "root").distinct()).toDF("set_id", "root").join(firsts, "set_id")
    lowest = joined.groupBy("root").agg(F.min("first").alias("lowest"))
    component = (firsts.join(joined.join(lowest, "root").select("set_id", "lowest"), "set_id", "left")
                 .select("set_id", F.coalesce("lowest", "first").alias("component_id")))
    return (sizes.select("id", "n", "set_id").join(component, "set_id")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each component, that with the lowest ``doc_id``; a null id counts as the
    highest, and of rows that are equal in id and text one stays. Rows without words all stay.

    Only rows that may have to go are shuffled: those whose key shares a bit with one that does."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("a"),
                   F.xxhash64(F.lit(1), "text").alias("b"))
    found = near_duplicates(docs.select(key.alias("key"), "text"), id_col="key", **options)
    # whether one of the rows with this key stays, or none
    changed = keep(found.where("n_shingles > 0").groupBy("key").agg(F.count("*").alias("rows"), F.first("component_id").alias("first"))
                   .withColumn("one", F.col("key") == F.col("first")).where("rows > 1 or not one").select("key", "one"),
                   "rows-to-go")
    bits = keep(_pieces(changed, _mark("key")), "marks")
    rows = _with_marks(docs.select(F.struct("*").alias("row"), key.alias("key")), bits, _mark("key"))
    doubtful = rows.where("marked").join(changed, "key", "left")
    repeated = doubtful.where("one").groupBy("key").agg(F.first("row").alias("row"))
    return (rows.where("not marked").select("row.*").union(doubtful.where("one is null").select("row.*"))
            .union(repeated.select("row.*")))


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component by runs of four words that are at least 85 % alike."""
    return near_duplicates(read(spark, tables_dir, "documents"), size=4, percent=85)
