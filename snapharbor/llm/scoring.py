"""Scoring documents by how well each word fits the words on both sides of it.

A small network reads the two words before and the two after a place and gives a chance to every
class of words that may stand there. The most frequent words are classes of their own; all others
share classes by their ending, and within a class a word's chance is its share of the class's
occurrences in the corpus. So every word has a chance of its own, and the chances of all words add up
to at most one. There are about as many classes as the square root of the number of distinct words.
They form groups of equal size, and the network first chooses a group, then a class in it, which
keeps a place cheap to score. A document's score is the sum of the logarithms of its words' chances;
divided by its word count, it tells fluent text from word salad.

Word counts come from all documents and stay a table: the most frequent sixteenth of the words is sent
to every task, the counts of the others are joined to the places where they stand. The training too
covers all documents: every task trains on its documents from the same start, and the results are
averaged by the number of words, for a few rounds over different documents. Another split of the table
into tasks gives slightly different scores. Words are told apart by 64-bit hashes.

A null or empty text has no words, a score of 0 and no mean. Repeated rows are scored alike; an empty
table gives an empty result; other columns are dropped.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.llm.tables import keep, read
from snapharbor.llm.words import as_text, lower, word_codes, word_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIDDEN = 16
SIDES = np.array([-2, -1, 1, 2])
BATCH = 8192
LEAST_GROUPS = 12
SENT = 1 / 16  # share of the distinct words whose counts every task holds
PART = 4096    # weights averaged in one row


def _endings(distinct: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh32_intdigest(w.rstrip(".,;:!?")[-3:]) for w in distinct.to_pylist()),
                       np.int64, len(distinct))


def _count(batches):
    for batch in batches:
        _, codes, distinct = word_codes(lower(as_text(batch.column(0))))
        yield pa.record_batch({"word": pa.array(word_hashes(distinct).view(np.int64)), "ending": pa.array(_endings(distinct)),
                               "n": pa.array(np.bincount(codes, minlength=len(distinct)))})


class Words:
    """The class of every word, and what is known of its chance within the class. Class 0 stands
    before and after a text, the next are frequent words, the last are endings."""

    def __init__(self, counts: DataFrame):
        distinct = counts.count()
        self.groups = max(LEAST_GROUPS, math.ceil(distinct ** 0.25))
        self.endings = self.groups ** 2 // 4
        frequent = self.groups ** 2 - self.endings
        share = max(SENT, 2 * frequent / max(distinct, 1))
        least = counts.agg(F.percentile_approx("n", 1 - share, 10_000)).first()[0] if share < 1 else 0
        sent = counts.where(F.col("n") > least).toArrow()
        words, ending, n = (sent[c].to_numpy() for c in ("word", "ending", "n"))
        top = np.lexsort((words, -n))[:frequent]
        self.first_ending = 1 + frequent
        totals = np.zeros(self.endings)
        for r in counts.groupBy((F.col("ending") % self.endings).alias("e")).agg(F.sum("n").alias("n")).collect():
            totals[r["e"]] = r["n"]
        totals -= np.bincount(ending[top] % self.endings, n[top], self.endings)
        self.log_totals = np.log(np.maximum(totals, 1))
        own = np.zeros(len(words), np.int32)
        own[top] = np.arange(1, len(top) + 1)
        order = np.argsort(words)
        self.sent = counts.sparkSession.sparkContext.broadcast(
            (words[order], own[order], np.log(n[order]).astype(np.float32)))

    def look_up(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per word its hash, its class, its log chance within the class, and whether the logarithm of
        its count is still to be added to that."""
        hashes, ending = word_hashes(distinct).view(np.int64), _endings(distinct) % self.endings
        words, classes, log_n = self.sent.value
        if not len(words):
            return hashes, self.first_ending + ending, -self.log_totals[ending], np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        sent = words[at] == hashes
        own = np.where(sent, classes[at], 0)
        within = np.where(own > 0, 0, np.where(sent, log_n[at], 0) - self.log_totals[ending])
        return hashes, np.where(own > 0, own, self.first_ending + ending), within, ~sent


def _class_type(groups: int) -> np.dtype:
    return np.min_scalar_type(groups ** 2)


def _lists(flat: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), pa.array(flat)).cast(pa.list_(pa.int64()))


def _classify(words: Words):
    def run(batches):
        kind = _class_type(words.groups)
        for batch in batches:
            starts, codes, distinct = word_codes(lower(as_text(batch.column(1))))
            hashes, classes, within, rare = words.look_up(distinct)
            offsets = pa.array(starts * kind.itemsize, pa.int64())
            total = np.concatenate([[0], np.cumsum(within[codes])])
            places = np.concatenate([[0], np.cumsum(rare[codes])])
            yield pa.record_batch({
                "id": batch.column(0),
                "classes": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [
                    None, offsets.buffers()[1], pa.py_buffer(classes.astype(kind)[codes])]).cast(pa.binary()),
                "within": pa.array(total[starts[1:]] - total[starts[:-1]]),
                "rare": _lists(hashes[codes[rare[codes]]], places[starts])})
    return run


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


class Network:
    """Embeddings of the four neighbours, summed and squashed, then one score per group of classes and
    one per class of the group."""

    def __init__(self, groups: int, weights: np.ndarray | None = None):
        self.classes = groups ** 2 + 1
        shapes = [(len(SIDES) * self.classes, HIDDEN), (HIDDEN, groups), (groups,), (groups, HIDDEN, groups), (groups, groups)]
        sizes = [math.prod(s) for s in shapes]
        if weights is None:
            weights = np.random.default_rng(1).normal(0, 0.1, sum(sizes))
        self.weights = weights.astype(np.float32)
        self.seen = np.full_like(self.weights, 1e-3)
        split = lambda x: [a.reshape(s) for a, s in zip(np.split(x, np.cumsum(sizes)[:-1]), shapes)]
        self.parts, self.squares = split(self.weights), split(self.seen)

    def _read(self, text: np.ndarray, at: np.ndarray):
        """The neighbours' embeddings, the hidden values, and each place's group and class in it."""
        near = text[at[:, None] + SIDES].astype(np.int64) + np.arange(len(SIDES)) * self.classes
        groups = self.parts[1].shape[1]
        return near, np.tanh(self.parts[0][near].sum(axis=1)), *np.divmod(text[at].astype(np.int64) - 1, groups)

    def _by_group(self, group: np.ndarray):
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group))
        for g in np.unique(group).tolist():
            yield g, order[ends[g - 1] if g else 0:ends[g]]

    def log_chances(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The log chance of the class that stands at each place."""
        _, top, top_bias, out, bias = self.parts
        _, hidden, group, member = self._read(text, at)
        chance = _softmax(hidden @ top + top_bias)[np.arange(len(at)), group].astype(np.float64)
        for g, rows in self._by_group(group):
            chance[rows] *= _softmax(hidden[rows] @ out[g] + bias[g])[np.arange(len(rows)), member[rows]]
        return np.log(chance + 1e-30)

    def learn(self, text: np.ndarray, at: np.ndarray, rate: float = 0.1) -> None:
        embeddings, top, top_bias, out, bias = self.parts
        near, hidden, group, member = self._read(text, at)
        error = _softmax(hidden @ top + top_bias)
        error[np.arange(len(at)), group] -= 1
        back = error @ top.T
        to_out, to_bias = np.zeros_like(out), np.zeros_like(bias)
        for g, rows in self._by_group(group):
            mine = hidden[rows]
            wrong = _softmax(mine @ out[g] + bias[g])
            wrong[np.arange(len(rows)), member[rows]] -= 1
            back[rows] += wrong @ out[g].T
            to_out[g], to_bias[g] = mine.T @ wrong, wrong.sum(axis=0)
        back *= 1 - hidden * hidden
        # the gradient of each embedding: the errors of all places that read it
        spread = np.repeat(back, len(SIDES), axis=0)
        flat = near.ravel()
        to_near = np.column_stack([np.bincount(flat, spread[:, k], len(embeddings)) for k in range(HIDDEN)])
        for part, square, step in zip(self.parts, self.squares,
                                      (to_near, hidden.T @ error, error.sum(axis=0), to_out, to_bias)):
            step = (step / len(at)).astype(np.float32)
            square += step * step
            part -= rate * step / np.sqrt(square)


def _joined(column, kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array with empty places between them, the places of their words, and how
    many words each has."""
    texts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    gap = np.zeros(2, kind)
    text = np.concatenate([gap, *(y for x in texts for y in (x, gap))])
    return text, np.flatnonzero(text), np.fromiter(map(len, texts), np.int64, len(texts))


def _mean(table: pa.Table) -> pa.Table:
    words = table["words"].to_numpy()
    weights = np.stack([np.frombuffer(x, np.float32) for x in table["weights"].to_pylist()])
    return pa.table({"part": table["part"][:1], "weights": [(words @ weights / words.sum()).astype(np.float32).tobytes()]})


def train(classified: DataFrame, groups: int, rounds: int = 2) -> np.ndarray:
    """The network's weights after every document was learnt from once, in ``rounds`` parts."""
    weights = Network(groups).weights
    for part in range(rounds):
        def run(batches, start=weights):
            net, words = Network(groups, start), 0
            for batch in batches:
                text, places, _ = _joined(batch.column(0), _class_type(groups))
                places = np.random.default_rng(len(places)).permutation(places)
                for k in range(0, len(places), BATCH):
                    net.learn(text, places[k:k + BATCH])
                words += len(places)
            if words:
                cut = [net.weights[k:k + PART].tobytes() for k in range(0, len(start), PART)]
                yield pa.record_batch({"part": pa.array(range(len(cut)), pa.int32()), "weights": pa.array(cut, pa.binary()),
                                       "words": pa.array([float(words)] * len(cut))})
        mine = classified.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == part).select("classes")
        mean = (mine.mapInArrow(run, "part int, weights binary, words double").groupBy("part")
                .applyInArrow(_mean, "part int, weights binary").collect())
        if mean:
            weights = np.frombuffer(b"".join(r["weights"] for r in sorted(mean, key=lambda r: r["part"])), np.float32)
    return weights


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``log_chance`` (the sum over all words) and ``mean_log_chance``."""
    counts = keep(docs.select(text_col).mapInArrow(_count, "word bigint, ending bigint, n bigint")
                  .groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    words = Words(counts)
    groups = words.groups
    rows = docs.select(F.col(id_col).alias("id"), text_col)
    kind = rows.schema["id"].dataType.simpleString()
    classified = keep(rows.mapInArrow(_classify(words), f"id {kind}, classes binary, within double, rare array<bigint>")
                      .withColumn("row", F.monotonically_increasing_id()), "word-classes")
    weights = train(classified, groups)

    def run(batches):
        net = Network(groups, weights)
        for batch in batches:
            text, places, sizes = _joined(batch.column(1), _class_type(groups))
            total = np.zeros(len(places) + 1)
            for k in range(0, len(places), BATCH):
                at = places[k:k + BATCH]
                total[k + 1:k + 1 + len(at)] = net.log_chances(text, at)
            total, ends = np.cumsum(total), np.cumsum(sizes)
            yield pa.record_batch({"id": batch.column(0), "n_words": pa.array(sizes), "row": batch.column(3),
                                   "known": pa.array(total[ends] - total[ends - sizes] + batch.column(2).to_numpy())})

    scored = (classified.select("id", "classes", "within", "row")
              .mapInArrow(run, f"id {kind}, n_words bigint, row bigint, known double"))
    rare = (classified.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("rare")))
    return (scored.join(rare, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", (F.col("known") + F.coalesce("rare", F.lit(0.0))).alias("log_chance"))
            .withColumn("mean_log_chance", F.when(F.col("n_words") > 0, F.col("log_chance") / F.col("n_words"))))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a network trained on all of them."""
    return score(read(spark, tables_dir, "documents"))
