"""Token alignment against whole texts encoded at once and merged by a plain walk. All texts are made up."""

import collections
import os
import random

import numpy as np
import pytest

from snapharbor.llm import alignment

PARTS = ["a", "b", " ", "  ", "\n", "\t", "é", "　", "中", "\x1c", "\x85", "'s", "!", "<s>", "<|endoftext|>", "▁",
         "12", "The", " of", "-", "_", "\x00", "🙂"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(aligner, text):
    if not text:
        return []
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    a_bytes, b_bytes = ([spelled[i].as_py() for i in ids] for spelled, ids in zip(aligner.bytes, (a, b)))
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    out, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b:
            at_a, i = at_a + len(a_bytes[i]), i + 1
            out[-1][0].append(a[i - 1])
        else:
            at_b, j = at_b + len(b_bytes[j]), j + 1
            out[-1][1].append(b[j - 1])
        if at_a == at_b:
            out.append(([], []))
    return out[:-1]


@pytest.mark.parametrize("sent", [1 << 20, 20, 0])
def test_groups_and_support(spark, paths, sent, monkeypatch):
    monkeypatch.setattr(alignment, "SENT", sent)
    rng, aligner = random.Random(1), alignment.Aligner(*paths)
    rows = [(i, "".join(rng.choice(PARTS) for _ in range(rng.choice([1, 2, 5, 30]))), 0) for i in range(1500)]
    rows += [(1, None, 0), (1, "", 0), (None, "a b", 0), (3, "=a " * 3000, 0), (4, "中文" * 3000, 0), (5, " " * 1000, 0)] + rows[-1:]
    found = [plain_groups(aligner, t) for _, t, _ in rows]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in found]
    docs, top = collections.Counter(p for l in links for p in set(l)), collections.Counter()
    for (x, _), n in docs.items():
        top[x] = max(top[x], n)
    want = [(i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g),
             ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g),
             len(l), sum(docs[p] == top[p[0]] for p in l), sum(docs[p] for p in l))
            for (i, _, _), g, l in zip(rows, found, links)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, pairs int").repartition(3)
    got = alignment.link_support(alignment.align(table, *paths)).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)


def test_groups_far_from_the_middle():
    a, b = np.array([1, *range(100, 200), 203]), np.array([1, 3, 4, 199, 201, 202, 203])
    i, j = alignment.groups(a, b, np.array([0, len(a)]), np.array([0, len(b)]))
    assert list(zip(i, j)) == [(1, 1), (101, 4), (102, 7)]


def test_long_groups_count_each_pair_once(monkeypatch):
    a, b = np.array([5, 6, 5, 9, 5]), np.array([1, 1, 2, 7])
    bounds = np.array([0, 3, 5]), np.array([0, 3, 4])
    totals = []
    for longest in (1 << 16, 4):
        monkeypatch.setattr(alignment, "LONG", longest)
        pairs, times, sizes = alignment._links(a, b, *bounds)
        totals.append(collections.Counter())
        for g, pair, n in zip(np.repeat([0, 1], sizes), pairs, times):
            totals[-1][int(g), int(pair)] += int(n)
    assert totals[0] == totals[1] and totals[0].total() == 11


def test_empty_table(spark, paths):
    table = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.link_support(alignment.align(table, *paths)).count() == 0
