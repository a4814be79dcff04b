"""Order-dependent building blocks: survivors per key and consecutive surrogate ids.

Spark keeps no arrival order, so every function here takes the order as explicit columns.

* ``first_per_key`` / ``last_per_key`` aggregate with ``min_by`` / ``max_by`` over a struct of
  the ordering columns. The partial step keeps one row per key and task, so a hot key is
  reduced before the shuffle instead of being sorted whole in one task as a window would.
* ``dense_ids`` numbers rows 1, 2, 3... without a single-partition window: the rows are written in
  ranges of the order, each sorted and numbered by its own task, and a prefix sum over the sizes of
  the ranges says where each one starts.
* ``ordered_slice`` takes one page of an order by narrowing the scan to the keys around it.
* ``range_bucket`` cuts a table into ranges of an order at bounds that are fixed once, so
  every later pass over the table sees the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapharbor.session import stored


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, pick) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    winner = pick(F.struct(*[F.col(c) for c in payload]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(winner.alias("_winner")).select(*keys, *[F.col(f"_winner.{c}").alias(c)
                                                                          for c in payload])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the row with the smallest ``order``; every column kept."""
    return _pick_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the row with the largest ``order``; every column kept."""
    return _pick_per_key(df, keys, order, F.max_by)


def range_bucket(df: DataFrame, keys: Sequence[str], rows_per_bucket: int = 100_000,
                 buckets: int | None = None) -> Column:
    """An int column placing every row of ``df`` in one of many ranges of the ``keys`` order
    (ascending, nulls first): 0 holds the smallest keys, and equal keys share a range.

    The ranges are cut at sampled keys, about 50 per range, and the cuts become literals: the
    number of ranges follows the row count without a cap, and reading ``df`` again cannot move
    a row to another range.
    """
    rows = df.count()
    wanted = buckets or max(2, -(-rows // rows_per_bucket))
    sampled = df.select(*keys).sample(min(1.0, 50.0 * wanted / max(rows, 1)), seed=7).orderBy(*keys).collect()
    step = max(1, len(sampled) // wanted)
    cuts = sampled[step::step]
    types = [df.schema[k].dataType for k in keys]
    if not cuts:
        return F.lit(0)
    bounds = F.array(*[F.struct(*[F.lit(v).cast(t).alias(f"c{i}") for i, (v, t) in enumerate(zip(cut, types))])
                       for cut in cuts])
    key = F.struct(*[F.col(k).alias(f"c{i}") for i, k in enumerate(keys)])
    # binary search: how many cuts are at or below the key
    widths = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(widths, F.lit(0), lambda low, w: F.when(F.get(bounds, low + w - 1) <= key, low + w)
                       .otherwise(low))


def dense_ids(df: DataFrame, order: Sequence, start=1, id_col: str = "id",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... in ``order`` with no gaps.

    ``start`` may be an int or a Column holding a constant. The result does not depend on
    how the input is split: rows equal in ``order`` are equal rows or get ids in an order the
    caller declared irrelevant.

    The rows are dealt out by range and written once, with their range and their place in it; the only
    thing broadcast is one number per range. Nothing about the ranges passes through the driver, so the
    cost per row does not depend on how many there are.
    """
    okeys = [f"_o{i}" for i in range(len(order))]
    keyed = df.withColumns(dict(zip(okeys, _cols(order))))
    ranged = keyed.repartitionByRange(*([num_partitions] if num_partitions else []), *okeys).sortWithinPartitions(*okeys)
    place = F.monotonically_increasing_id()  # the partition's number in the upper bits, the row's in the lower 33
    ranged = stored(ranged.drop(*okeys).withColumns({"_part": F.shiftright(place, 33),
                                                     "_local": place.bitwiseAND(F.lit((1 << 33) - 1))}), "ranges")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start_col + F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_off"))


def ordered_slice(df: DataFrame, key: str, offset: int, count: int, position: str) -> DataFrame:
    """Rows offset .. offset + count - 1 of ``df`` in the order of a numeric ``key``, with their
    ``position`` from 0; rows without a key are left out.

    Approximate percentiles bound the page's keys, and rows below the bound are counted, so only the
    rows around the page are sorted and the bounds reach the scan."""
    found = df.where(F.col(key).isNotNull())
    rows = found.count()
    slack, accuracy = 0.0002, 10_000
    edges = [F.lit(min(max(at, 0.0), 1.0)) for at in (offset / max(rows, 1) - slack, (offset + count) / max(rows, 1) + slack)]
    low, high = found.agg(*[F.percentile_approx(key, e, accuracy) for e in edges]).first()
    around, before = found, 0
    if rows and offset:
        below, up_to = found.agg(F.count_if(F.col(key) < low), F.count_if(F.col(key) <= high)).first()
        if below <= offset and up_to >= min(offset + count, rows):
            around, before = found.where(F.col(key).between(low, high)), below
    first = around.orderBy(key).limit(offset - before + count)
    return (first.withColumn(position, F.row_number().over(Window.orderBy(key)) + F.lit(before - 1).cast("bigint"))
            .where(F.col(position) >= offset))


def anti_join_probe(small: DataFrame, big: DataFrame, keys, max_rows: int = 2_000_000) -> DataFrame:
    """``small`` rows whose keys are not in ``big``, without shuffling ``big``.

    When a count bounds ``small``'s distinct keys, they are broadcast and ``big`` is only
    scanned and probed (a semi-join), giving the few keys that exist; the anti-join is then
    between two small sides. Beyond the bound it is an ordinary shuffled anti-join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    wanted = small.select(*keys).distinct()
    if wanted.count() > max_rows:
        return small.join(big.select(*keys), keys, "left_anti")
    present = big.select(*keys).join(F.broadcast(wanted), keys, "left_semi").distinct()
    return small.join(F.broadcast(present), keys, "left_anti")
