"""Splitting whole texts into words, a batch at a time, for tasks that work on words.

A word is a run of characters other than the six ASCII white-space characters. The Arrow
kernels used here do not build a Python object per word.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIX = np.uint64(0x9E3779B97F4A7C15)


def as_text(column: pa.Array) -> pa.Array:
    """The column as large strings, null as empty, so no batch can overflow 32-bit offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def lower(texts: pa.Array) -> pa.Array:
    """ASCII letters in lower case. The texts are copied first, as Arrow's kernel misreads large
    strings that were cut from a longer array."""
    return pc.ascii_lower(texts.take(pa.array(np.arange(len(texts)))))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(starts, codes, distinct)``: the words of text i are
    ``distinct[codes[starts[i]:starts[i + 1]]]``."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    full = pc.greater(pc.binary_length(words), 0)  # a text's leading and trailing space gives empty words
    before = np.zeros(len(words) + 1, np.int64)
    np.cumsum(full.to_numpy(zero_copy_only=False), out=before[1:])
    coded = words.filter(full).dictionary_encode()
    return before[bounds], coded.indices.to_numpy().astype(np.int64), coded.dictionary


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()), np.uint64, len(distinct))


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct 64-bit hashes of its runs of ``size`` words, ASCII letters
    lower-cased; a text with fewer words has one run holding them all, one without words none."""
    starts, codes, distinct = word_codes(lower(texts))
    hashed = word_hashes(distinct)[codes] if len(codes) else np.zeros(0, np.uint64)
    runs = np.zeros(max(0, len(hashed) - size + 1), np.uint64)
    for k in range(size):
        runs = scramble(runs * _MIX + hashed[k:k + len(runs)] + np.uint64(k + 1))
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = scramble(whole * _MIX + hashed[k:k + 1] + np.uint64(k - a + 1))
            out.append(whole)
        else:
            out.append(runs[:0])
    return out


def lookup_runs(lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Positions that copy, for each code in turn, its whole run out of runs laid end to end."""
    ends = np.cumsum(lengths)
    sizes = lengths[codes]
    done = np.cumsum(sizes)
    return np.repeat(ends[codes] - sizes - (done - sizes), sizes) + np.arange(done[-1] if len(done) else 0)


def release_memory() -> None:
    """Give back what Arrow holds for later use; a worker stays alive, idle, beside the next stages."""
    pa.default_memory_pool().release_unused()


def worker_cache(name: str) -> dict:
    """A dict that lives as long as this Python worker, so that later tasks reuse its entries."""
    return vars(sys).setdefault(f"_snapharbor_{name}", {})
