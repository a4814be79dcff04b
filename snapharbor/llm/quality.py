"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Every document gets a few measures of junk, such as the share of symbols or of repeated words. A
rule rejects documents above a cutoff of one measure. Labelled documents decide the cutoffs, for
each stratum (a language) on its own: from the loosest cutoff on, each stricter one must pass an
exact binomial test that it rejects at most ``risk`` of the good documents; the first that fails
ends the search. The tests of all strata and rules together are wrong with a probability of at most
``error``, and all rules together reject at most ``risk``. A stratum with too few labels to prove
anything gets no rule, so its documents are kept.

Nulls count as texts without words. Repeated rows are judged alike. Labels of documents that are not
in the table have no effect; a document labelled twice counts once, as bad if any label says so.
Other columns are passed on by ``add_verdicts``.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.llm.tables import keep, read
from snapharbor.llm.words import as_text, release_memory, scramble, word_codes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
ROWS = 1000
STEPS = 200  # cutoffs tried per measure, evenly spaced from 1 down to 0


def _repeated(keys: np.ndarray, n: int) -> int:
    """How many of ``n`` words stand in a 3-word window that occurs again; ``keys``: its windows."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again, marked = np.isin(keys, twice), np.zeros(n, bool)
    for k in range(3):
        marked[k:n - 2 + k] |= again
    return int(marked.sum())


def _repeated_lines(text: str) -> int:
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    worded = [x for x in lines if x.strip(" \t\r\x0b\x0c")]
    return len(worded) - len(set(worded))


def _counts(column: pa.Array) -> pa.Array:
    """The ``COUNTS`` of each text, a thousand texts at a time."""
    parts = [_count_some(as_text(column[k:k + ROWS])) for k in range(0, max(len(column), 1), ROWS)]
    release_memory()
    return pa.concat_arrays(parts)


def _count_some(texts: pa.Array) -> pa.Array:
    starts, codes, distinct = word_codes(texts)
    of_word = [pc.utf8_length(distinct), *(pc.count_substring_regex(distinct, p) for p in
                                           (r"[#*$%&|<>]", r"\p{Lu}", r"[^\pL\pN]"))]
    chars, symbols, capitals, marks = (
        np.diff(np.concatenate([[0], np.cumsum(x.to_numpy()[codes], dtype=np.int64)])[starts]) for x in of_word)
    mixed = scramble(codes.astype(np.uint64) + np.uint64(1))
    windows = scramble(scramble(mixed[:-2] + np.uint64(1)) ^ scramble(mixed[1:-1] + np.uint64(2))
                       ^ scramble(mixed[2:] + np.uint64(3)))
    bounds = list(zip(starts[:-1].tolist(), starts[1:].tolist()))
    repeats = [_repeated(windows[a:b - 2], b - a) if b - a > 3 else 0 for a, b in bounds]
    lines = [_repeated_lines(t) for t in texts.to_pylist()]
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (
        np.diff(starts), chars, symbols, lines, repeats, capitals, marks)], COUNTS)


def _measure(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *_counts(batch.column(1)).flatten()],
                                         names=["id", "stratum", *COUNTS])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Per document its id, stratum and the ``COUNTS`` over the whole text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_measure, f"id {kind}, stratum string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _steps(part: str, whole: str):
    """A share as a number of steps, rounded up: above cutoff c exactly when this is above c."""
    return F.coalesce(F.ceil(F.least(F.col(part), F.col(whole)) * STEPS / F.nullif(F.col(whole), F.lit(0))), F.lit(0))


def _rules():
    return {"symbols": _steps("n_symbols", "word_chars"), "marks": _steps("n_marks", "word_chars"),
            "capitals": _steps("n_capitals", "word_chars"), "repeats": _steps("n_repeat_words", "n_words")}


def at_most(k: int, n: int, p: float) -> float:
    """The exact chance of at most ``k`` hits in ``n`` draws that each hit with chance ``p``, as an
    incomplete beta function by its continued fraction, so its cost does not grow with ``n``."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta(b, a, p)
    return _beta(a, b, x)


def _beta(a: float, b: float, x: float) -> float:
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    value = d
    for m in range(1, 100_000):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / (1 + term * d), 1 + term / c
            value *= c * d
        if abs(c * d - 1) < 1e-12:
            break
    return front * value


def choose_cutoff(good: dict[int, int], bad: dict[int, int], risk: float, error: float) -> int | None:
    """The cutoff that rejects most bad documents net of good ones, among those that provably
    reject at most ``risk`` of the good; None where no such cutoff helps. The dicts count
    documents by their measure in steps."""
    n, best, gain = sum(good.values()), None, 0
    lost = caught = 0
    for cutoff in range(STEPS - 1, -1, -1):
        lost += good.get(cutoff + 1, 0)
        caught += bad.get(cutoff + 1, 0)
        if n == 0 or at_most(lost, n, risk) > error:
            break
        if caught - lost > gain:
            best, gain = cutoff, caught - lost
    return best


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.1) -> dict:
    """``{(stratum, rule): cutoff in steps}`` from all labelled documents (``id``, ``good``).
    Only counts per stratum, rule and step reach the driver; strata must be few, like languages."""
    judged = labels.groupBy("id").agg(F.min(F.col("good").cast("int")).alias("good"))
    rules = _rules()
    long = measured.join(judged, "id").select("stratum", "good", F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), steps.alias("steps")) for name, steps in rules.items()])))
    seen: dict = {}
    for r in long.groupBy("stratum", "rule", "good", "steps").count().collect():
        seen.setdefault((r["stratum"], r["rule"]), ({}, {}))[1 - r["good"]][r["steps"]] = r["count"]
    each = {k: choose_cutoff(good, bad, risk / len(rules), error / len(seen)) for k, (good, bad) in seen.items()}
    return {k: c for k, c in each.items() if c is not None}


def apply_cutoffs(measured: DataFrame, cutoffs: dict) -> DataFrame:
    """``measured``, which has ``base_failed``, with ``failed_rules`` and ``kept``."""
    failed = [F.when(F.coalesce(*[F.when(F.col("stratum") == s, steps > c) for (s, r), c in sorted(cutoffs.items())
                                  if r == rule], F.lit(False)), F.lit(rule)) for rule, steps in _rules().items()]
    return (measured.withColumn("failed_rules", F.array_compact(F.array(*failed)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def add_verdicts(measured: DataFrame, labels: DataFrame, base_failed, **limits) -> DataFrame:
    """``measured`` with ``base_failed`` (any boolean column), ``failed_rules`` and ``kept``.
    The cutoffs are learnt from documents that pass the base rule."""
    checked = measured.withColumn("base_failed", base_failed)
    return apply_cutoffs(checked, fit_cutoffs(checked.where(~F.col("base_failed")), labels, **limits))


def _too_poor():
    """Texts of under 50 words, or with over half of their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _marked(labels: DataFrame) -> DataFrame:
    return labels.where("quality is not null").select(F.col("doc_id").alias("id"), (F.col("quality") > 0).alias("good"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdicts on ``docs`` by ``labels`` (``doc_id``, ``quality`` 0 or 1). Texts of under 50 words,
    or with over half of their words in repeated windows, fail whatever the labels say."""
    return add_verdicts(keep(measure(docs), "measures"), _marked(labels), _too_poor())


def only_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps. Once the cutoffs are known each row is measured again
    and judged where it stands, so texts are not shuffled and ids may be null or repeated."""
    measured = keep(measure(docs), "measures").withColumn("base_failed", _too_poor())
    cutoffs = fit_cutoffs(measured.where("not base_failed"), _marked(labels))
    counts = F.arrow_udf(_counts, "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">")
    rows = (docs.select(F.struct("*").alias("row"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"),
                        counts("text").alias("counts")).select("row", "stratum", "counts.*").withColumn("base_failed", _too_poor()))
    return apply_cutoffs(rows, cutoffs).where("kept").select("row.*")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    rows = judge(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return rows.select(F.col("id").alias("doc_id"), *COUNTS[:5], "base_failed", "kept", "failed_rules")
