"""Byte-level byte-pair encoding and decoding of whole texts, as arrays instead of token objects.

A text is split into small pieces that never merge with each other. The distinct pieces of a batch
are put into matrices, one row per piece and one token per column, pieces of similar length
together. In each round every row merges its leftmost pair of lowest rank and closes the gap; a row
leaves once none of its pairs is in the vocabulary. Pairs are looked up in a hash table held in two
arrays. A piece too long for a matrix goes through a heap instead, with the same result.

Nulls are encoded like empty texts; other columns are dropped.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from snapharbor.llm.tables import read
from snapharbor.llm.words import as_text, lookup_runs, worker_cache

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space is spelled out: the short form differs between regular-expression libraries.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A single space before a visible character always starts a new piece. In texts that hold any other
# kind of space after a space, nothing is cut before the pattern above has seen the whole text.
ODD_SPACE = r" ([^!-~\pL\pN\pP\pS]|$)"
LONGEST_ROW = 256
ROWS = 1000  # texts encoded or decoded at once
NO_PAIR = np.int32(2**31 - 1)


class Vocabulary:
    """Tokens of a rank file, and the table of pairs that merge into a token."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.sizes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        self.shift = np.uint64(64 - max(4, (8 * len(pairs)).bit_length()))
        self.keys = np.full((1 << (64 - int(self.shift))) + 64, -1, np.int64)
        self.merged = np.full(len(self.keys), NO_PAIR, np.int32)
        self.probes = 1
        for key, slot in zip(pairs, self._slot(np.fromiter(pairs, np.int64, len(pairs))).tolist()):
            tries = 1
            while self.keys[slot] != -1:
                slot, tries = slot + 1, tries + 1
            self.keys[slot], self.merged[slot] = key, pairs[key]
            self.probes = max(self.probes, tries)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token each pair merges into, which is also its rank; ``NO_PAIR`` where there is none."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.merged[slot], NO_PAIR)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = slot[open_] + step
            hit = self.keys[at] == keys[open_]
            out[open_[hit]] = self.merged[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
        return out


def vocabulary(path: str) -> Vocabulary:
    loaded = worker_cache("vocabularies")
    if path not in loaded:
        loaded[path] = Vocabulary(path)
    return loaded[path]


def _merge_rows(rows: np.ndarray, voc: Vocabulary) -> np.ndarray:
    """Merge every row to the end; ``rows`` holds tokens, padded with -1 on the right."""
    done = rows
    active = np.arange(len(rows))
    ranks = voc.merge(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(len(rows), -1)
    column = np.arange(rows.shape[1])
    while len(active):
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(at)), at]
        open_ = best != NO_PAIR
        if not open_.all():
            done[active[~open_]] = rows[~open_]
            active, rows, ranks, at, best = active[open_], rows[open_], ranks[open_], at[open_], best[open_]
            if not len(active):
                break
        row = np.arange(len(at))
        # close the gap: what stands right of the pair moves one column to the left
        padded = np.column_stack([rows, np.full(len(rows), -1, np.int32)])
        rows = np.where(column > at[:, None], padded[:, 1:], rows)
        rows[row, at] = best
        padded = np.column_stack([ranks, np.full(len(rows), NO_PAIR)])
        ranks = np.where(column[:-1] > at[:, None], padded[:, 1:], ranks)
        last = np.minimum(at + 1, rows.shape[1] - 1)
        right = np.where(at + 1 < rows.shape[1], rows[row, last], -1)
        inner = at < ranks.shape[1]
        ranks[row[inner], at[inner]] = voc.merge(best, right)[inner]
        left = np.flatnonzero(at > 0)
        ranks[left, at[left] - 1] = voc.merge(rows[left, at[left] - 1], best[left])
    return done


def _merge_long(piece: bytes, voc: Vocabulary) -> np.ndarray:
    """The same merges for one long piece: a heap of pairs by rank and place, in a linked list."""
    tokens = voc.of_byte[np.frombuffer(piece, np.uint8)]
    pairs = voc.merge(tokens[:-1], tokens[1:])
    tokens, n = tokens.tolist(), len(tokens)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(int(r), i, tokens[i], tokens[i + 1]) for i, r in enumerate(pairs.tolist()) if r != NO_PAIR]
    heapq.heapify(heap)
    known: dict[tuple[int, int], int] = {}

    def offer(i: int) -> None:
        j = after[i]
        if j < n:
            pair = (tokens[i], tokens[j])
            if pair not in known:
                known[pair] = int(voc.merge(np.array(pair[:1], np.int32), np.array(pair[1:], np.int32))[0])
            if known[pair] != NO_PAIR:
                heapq.heappush(heap, (known[pair], i, *pair))

    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if tokens[i] != left or j >= n or tokens[j] != right:
            continue
        tokens[i], tokens[j], after[i] = rank, -1, after[j]
        if after[j] < n:
            before[after[j]] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    return np.array([t for t in tokens if t >= 0], np.int32)


def encode_pieces(pieces: list[bytes], voc: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each piece, end to end, and how many each has."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    starts = np.cumsum(sizes) - sizes
    symbols = voc.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    counts = np.zeros(len(pieces), np.int64)
    found, low = [], 0
    for width in (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 16, 20, 24, 32, 64, LONGEST_ROW):
        bucket = np.flatnonzero((sizes > low) & (sizes <= width))
        low = width
        for part in np.array_split(bucket, len(bucket) * width // 4_000_000 + 1):
            if not len(part):
                continue
            column = np.arange(width)
            inside = column < sizes[part, None]
            rows = np.where(inside, symbols[np.where(inside, starts[part, None] + column, 0)], np.int32(-1))
            rows = _merge_rows(rows, voc) if width > 1 else rows
            counts[part] = (rows >= 0).sum(axis=1)
            found.append((part, rows[rows >= 0]))
    for i in np.flatnonzero(sizes > LONGEST_ROW):
        tokens = _merge_long(pieces[i], voc)
        counts[i] = len(tokens)
        found.append((np.array([i]), tokens))
    flat, at = np.zeros(counts.sum(), np.int32), np.cumsum(counts) - counts
    for part, tokens in found:
        n = counts[part]
        flat[np.repeat(at[part] - (np.cumsum(n) - n), n) + np.arange(len(tokens))] = tokens
    return flat, counts


def _runs(keys: pa.Array, split, voc: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and token counts of each distinct stretch of text in ``keys``."""
    found = [split(k) for k in keys.to_pylist()]
    many = np.fromiter(map(len, found), np.int64, len(found))
    small = pa.array([x for f in found for x in f], pa.large_string()).dictionary_encode()
    flat, lengths = encode_pieces([x.encode() for x in small.dictionary.to_pylist()], voc)
    codes = small.indices.to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths[codes])])
    stop = np.cumsum(many)
    return flat[lookup_runs(lengths, codes)], ends[stop] - ends[stop - many]


def encode_texts(texts: pa.Array, voc: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All texts' token ids end to end, and the bounds of each text in them."""
    split = regex.compile(SPLIT).findall
    odd = pc.match_substring_regex(texts, ODD_SPACE)
    # every stretch that starts at a space; an odd text is one stretch
    cut = pc.split_pattern(pc.if_else(odd, "", texts), " ")
    stretches, bounds = cut.flatten(), cut.offsets.to_numpy().astype(np.int64)
    first = np.zeros(len(stretches), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    whole = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
    coded = stretches.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    n = len(coded.dictionary)
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.binary_join_element_wise(empty, coded.dictionary, space)
    opening = np.unique(codes[first])
    keys = pa.concat_arrays([spaced, coded.dictionary.take(pa.array(opening)), texts.take(pa.array(whole))])
    place = np.zeros(n, np.int64)
    place[opening] = n + np.arange(len(opening))
    codes = np.where(first, place[codes], codes)
    codes[bounds[whole]] = n + len(opening) + np.arange(len(whole))
    flat, lengths = _runs(keys, split, voc)
    ends = np.concatenate([[0], np.cumsum(lengths[codes])])
    return flat[lookup_runs(lengths, codes)], ends[bounds]


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.array(bounds * values.itemsize, pa.int64())
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1,
                                            [None, offsets.buffers()[1], pa.py_buffer(values)]).cast(pa.binary())


def _parts(batches):
    return (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS))


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of each text.

    ``ranks_path`` names a file of base64 tokens and ranks that every executor can read."""
    def run(batches):
        voc = vocabulary(ranks_path)
        for batch in _parts(batches):
            ids, bounds = encode_texts(as_text(batch.column(1)), voc)
            yield pa.record_batch({id_col: batch.column(0), "n_tokens": pa.array(np.diff(bounds)),
                                   "ids": _binaries(ids, bounds)})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``content``, the bytes that each row's ``ids`` stand for."""
    schema = StructType([*encoded.schema.fields, StructField("content", BinaryType())])

    def run(batches):
        voc = vocabulary(ranks_path)
        for batch in _parts(batches):
            column = batch.column(batch.schema.get_field_index("ids"))
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy() // 4
            ids = np.frombuffer(b"".join(x or b"" for x in column.to_pylist()), np.uint32).astype(np.int64)
            content = voc.bytes[lookup_runs(voc.sizes, ids)]
            ends = np.concatenate([[0], np.cumsum(voc.sizes[ids])])
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.RecordBatch.from_arrays([*batch.columns, _binaries(content, ends[bounds])], names=schema.names)

    return encoded.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of its token ids and of its bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    both = decode(encode(read(spark, tables_dir, "documents"), ranks), ranks)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("content", 256).alias("decoded_sha256"))
