"""Aligning the tokens of two tokenizers, and how often the corpus links their ids.

Both tokenizers spell out the same bytes, so wherever a token of each ends there is a cut, and the tokens
between two cuts form a group. A group links each of its tokens of one kind with each of the other.

Groups are found by divide and conquer: a common end near the middle of a stretch, looked up by bisection
among the other tokenizer's ends, splits it in two, and a stretch without one is a group. A single space
before a letter, digit or ASCII mark is always a cut, so texts are taken apart there first and every
distinct piece is encoded and aligned once per batch.

The support of a pair of ids is the number of documents that link it. The ``SENT`` pairs with the most
documents go to every task, which covers nearly all links; the others are joined as a table.

A text whose tokens do not spell it (the piece model writes a space as U+2581, so it cannot spell that
letter) counts as having none, like null and empty texts. Repeated rows are separate documents; other
columns are dropped; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import os
import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapharbor.llm.packing import byte_letters
from snapharbor.llm.tables import keep, read
from snapharbor.llm.words import as_text, lookup_runs, worker_cache

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS = 500       # texts aligned at once
LONG = 1 << 16   # links of one group that are written out one by one
SENT = 1 << 20   # pairs sent to every task: 17 MB
SPACE = "▁"
CUT = re.compile(r"(?<! ) (?=[!-~]|[^\W_])")


def groups(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends of the groups of two token sequences, as numbers of tokens of each. ``a`` and ``b`` are
    the tokens' ascending ends in bytes; the stretches between the known cuts ``i`` and ``j``, which
    count tokens from 0 on, are divided all at once."""
    stretch, away, out = np.array([i[:-1], i[1:], j[:-1], j[1:]]), np.zeros(len(i) - 1, np.int64), []
    while len(away):
        whole = (away >= stretch[1] - stretch[0] - 1) | (stretch[3] - stretch[2] < 2)
        out.append(stretch[1::2, whole])
        stretch, away = stretch[:, ~whole], away[~whole]
        # the next token end to either side of the middle one
        at = (stretch[0] + stretch[1] - 2) // 2 + np.where(away % 2, away // 2 + 1, -(away // 2))
        there = np.searchsorted(b, a[at])
        cut = b[there] == a[at]
        left, right = stretch[:, cut], stretch[:, cut]
        left[1], left[3] = right[0], right[2] = at[cut] + 1, there[cut] + 1
        away = np.concatenate([away[~cut] + 1, np.zeros(2 * left.shape[1], np.int64)])
        stretch = np.concatenate([stretch[:, ~cut], left, right], axis=1)
    i, j = np.concatenate(out, axis=1)
    order = np.argsort(i)
    return i[order], j[order]


def _links(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every group's pairs of ids end to end, how often each is meant, and the pairs per group. ``i`` and
    ``j`` are the groups' bounds. Only groups too long to write out repeat no pair."""
    n_a, n_b = np.diff(i), np.diff(j)
    sizes = n_a * n_b
    long = {g: [np.unique(x[k[g]:k[g + 1]], return_counts=True) for x, k in ((a, i), (b, j))]
            for g in np.flatnonzero(sizes > LONG).tolist()}
    for g, ((x, _), (y, _)) in long.items():
        sizes[g] = len(x) * len(y)
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    width = np.repeat(n_b, sizes)
    first, second = np.repeat(i[:-1], sizes) + place // width, np.repeat(j[:-1], sizes) + place % width
    if not long:
        return a[first] << 32 | b[second], np.ones(len(place), np.int64), sizes
    pairs, times = a[np.minimum(first, len(a) - 1)] << 32 | b[second], np.ones(len(place), np.int64)
    for g, ((x, n), (y, m)) in long.items():
        here = slice(ends[g] - sizes[g], ends[g])
        pairs[here], times[here] = (x[:, None] << 32 | y).ravel(), (n[:, None] * m).ravel()
    return pairs, times, sizes


def _joined(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Runs of large strings or bytes as one each: the same buffer, cut at fewer places."""
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset + bounds] if len(parts) else bounds
    return pa.Array.from_buffers(parts.type, len(bounds) - 1, [None, pa.py_buffer(offsets), parts.buffers()[2]])


def _bounds(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class Aligner:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        import sentencepiece
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        letter = {c: b for b, c in byte_letters().items()}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        a_bytes = [bytes(letter[c] for c in t) if set(t) <= letter.keys() else t.encode() for t in names]
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                   for i, p in enumerate(names)]
        self.bytes = [pa.array(x, pa.large_binary()) for x in (a_bytes, b_bytes)]
        self.lengths = [np.array([len(t) for t in x]) for x in (a_bytes, b_bytes)]
        # pieces that go on after a space would make the texts' pieces depend on each other
        self.apart = not any(SPACE in p.lstrip(SPACE) for p in names)
        # each id as text, followed by the mark for "more of this group", "now the other kind" or "next group"
        numbers = np.arange(max(map(len, self.bytes))).astype(str)
        self.written = pa.array(np.concatenate([np.char.add(numbers, mark) for mark in ",|;"]), pa.large_string())

    def split(self, text: str) -> list[str]:
        """Pieces that both tokenizers encode alike alone and in the text, each without a first space."""
        if not text:
            return []
        if not self.apart:
            return [text]
        parts = CUT.split(" " + text)
        return [parts[0][1:], *parts[1:]] if parts[0] else parts[1:]

    def encode(self, pieces: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of both kinds end to end, how many each piece has, and which pieces they spell."""
        of_a = [e.ids for e in self.a.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)]
        ids, counts = [], []
        for lists in (of_a, self.b.encode(pieces, num_threads=1)):
            counts.append(np.fromiter(map(len, lists), np.int64, len(lists)))
            ids.append(np.fromiter(itertools.chain.from_iterable(lists), np.int64, counts[-1].sum()))
        spelled = pa.array([" " + p for p in pieces], pa.large_string()).cast(pa.large_binary())
        right = np.ones(len(pieces), bool)
        for x, n, table in zip(ids, counts, self.bytes):
            right &= pc.equal(_joined(table.take(pa.array(x)), _bounds(n)), spelled).to_numpy(zero_copy_only=False)
        ids = [x[np.repeat(right, n)] for x, n in zip(ids, counts)]
        return ids, [n * right for n in counts], right

    def align(self, pieces: list[str]) -> dict:
        """Per piece: tokens of each kind, groups and the groups written out, and its links as pairs of
        ids; tokens that do not spell a piece are left out, and it is not ``right``."""
        (a, b), (n_a, n_b), right = self.encode(pieces)
        i, j = groups(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]), _bounds(n_a[right]), _bounds(n_b[right]))
        i, j = np.append(0, i), np.append(0, j)
        pairs, times, sizes = _links(a, b, i, j)
        owner = np.searchsorted(np.cumsum(n_a), i[1:], "left")  # the piece of each group
        # groups written out: the tokens of one kind, then of the other, each with the mark after it
        step = len(self.written) // 3
        a_marked, b_marked = a.copy(), b.copy()
        a_marked[i[1:] - 1] += step
        b_marked[j[1:] - 1] += 2 * step
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(j[:-1], np.diff(i))] = a_marked
        order[np.arange(len(b)) + np.repeat(i[1:], np.diff(j))] = b_marked
        return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner, minlength=len(pieces)), "right": right,
                "groups": _joined(self.written.take(pa.array(order)), _bounds(n_a + n_b)), "pairs": pairs, "times": times,
                "n_pairs": np.bincount(owner, sizes, len(pieces)).astype(np.int64)}


def _align(paths: tuple[str, str]):
    def run(batches):
        loaded = worker_cache("aligners")
        if paths not in loaded:
            loaded[paths] = Aligner(*paths)
        aligner = loaded[paths]
        for batch in (whole.slice(k, ROWS) for whole in batches for k in range(0, whole.num_rows, ROWS)):
            index: dict[str, int] = {}
            texts = [[index.setdefault(p, len(index)) for p in aligner.split(t)]
                     for t in as_text(batch.column(1)).to_pylist()]
            found = aligner.align(list(index))
            codes = np.fromiter(itertools.chain.from_iterable(texts), np.int64)
            owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            whole = np.ones(len(texts), bool)
            whole[owner[~found["right"][codes]]] = False
            codes, owner = codes[whole[owner]], owner[whole[owner]]
            starts = np.searchsorted(owner, np.arange(len(texts) + 1))
            sums = {n: np.diff(_bounds(found[n][codes])[starts]) for n in ("n_a", "n_b", "n_groups")}
            # every link of a text's pieces, then each distinct one of the text with its total
            pairs, rank = np.unique(found["pairs"], return_inverse=True)
            at, width = lookup_runs(found["n_pairs"], codes), max(len(pairs), 1)
            keys = np.repeat(owner, found["n_pairs"][codes]) * width + rank[at]
            keys, place = np.unique(keys, return_inverse=True)
            total = np.bincount(place, found["times"][at], len(keys)).astype(np.int64)
            ends = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * width).astype(np.int32))
            yield pa.record_batch({
                "id": batch.column(0), **{n: pa.array(s) for n, s in sums.items()},
                "groups": pc.utf8_rtrim(_joined(found["groups"].take(pa.array(codes)), starts), ";").cast(pa.string()),
                "pairs": pa.ListArray.from_arrays(ends, pa.array(pairs[keys % width] if len(keys) else pairs[:0])),
                "times": pa.ListArray.from_arrays(ends, pa.array(total))})
    return run


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its tokens of both kinds (``n_a``, ``n_b``), ``n_groups``, the ``groups`` written as
    ``a1,a2|b1;a3|b2``, and the distinct linked ``pairs`` (the first id in the upper 32 bits) with the
    ``times`` each is linked. The paths name a byte-level tokenizer, which gets each text with a space
    before it, and a piece model, which adds that space itself; every executor must see both files."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_align((byte_tokenizer, piece_model)), (
        f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<bigint>"))


def pair_support(aligned: DataFrame) -> DataFrame:
    """``pair``, ``docs`` (documents that link it) and ``best``: no pair with the same first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    rivals = Window.partitionBy(F.shiftright("pair", 32))
    return counts.select("pair", "docs", (F.col("docs") == F.max("docs").over(rivals)).alias("best"))


def _supported(sent):
    """Sums over the links whose pairs were sent; the other pairs are passed on."""
    def run(batches):
        pairs, docs, best = sent.value
        for batch in batches:
            links, times = batch["pairs"], batch["times"].flatten().to_numpy()
            flat, starts = links.flatten().to_numpy(), links.offsets.to_numpy() - links.offsets[0].as_py()
            at = np.minimum(np.searchsorted(pairs, flat), max(len(pairs) - 1, 0))
            known = pairs[at] == flat if len(pairs) else np.zeros(len(flat), bool)
            sums = {"n_links": times, "n_best": np.where(known, best[at] * times, 0) if len(pairs) else 0 * times,
                    "count_sum": np.where(known, docs[at] * times, 0) if len(pairs) else 0 * times}
            rest = pa.array(np.concatenate([[0], np.cumsum(~known)])[starts].astype(np.int32))
            yield pa.record_batch({
                "row": batch["row"],
                **{n: pa.array(np.diff(np.concatenate([[0], np.cumsum(v)])[starts]).astype(np.int64)) for n, v in sums.items()},
                "pairs": pa.ListArray.from_arrays(rest, pa.array(flat[~known])),
                "times": pa.ListArray.from_arrays(rest, pa.array(times[~known]))})
    return run


def link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links whose pair is the best of its first id) and
    ``count_sum``, the support of all links, in place of the pairs."""
    rows = keep(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    support = keep(pair_support(rows), "pair-support")
    top = support.orderBy(F.desc("docs"), "pair").limit(SENT).toArrow().sort_by("pair")
    sent = aligned.sparkSession.sparkContext.broadcast(
        tuple(top[c].to_numpy() for c in ("pair", "docs", "best")))
    sums = keep(rows.select("row", "pairs", "times").mapInArrow(
        _supported(sent), "row bigint, n_links bigint, n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>"),
        "link-support")
    rare = (sums.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair").join(support, "pair")
            .select("row", F.lit(0).cast("bigint").alias("n_links"), (F.col("best").cast("int") * F.col("times")).alias("n_best"),
                    (F.col("docs") * F.col("times")).alias("count_sum")))
    totals = sums.drop("pairs", "times").unionByName(rare).groupBy("row").agg(
        *[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
    return rows.drop("pairs", "times").join(totals, "row").drop("row")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment of byte-level tokens with pieces, its groups as a digest."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align(read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                    os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return (link_support(aligned.withColumn("groups_sha256", digest).drop("groups")).withColumnRenamed("id", "doc_id")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
