"""The mix of sources against targets worked out by hand and by a plain loop. All texts are made up."""

import collections
import random
import re

import pytest

from snapharbor.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size string"


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Deal out all words by weight, stop what is above its ceiling, and deal the rest again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left = {}, sum(sizes.values())
    while True:
        still = [s for s in sizes if s not in target]
        shares = {s: left * weight[s] / sum(weight[x] for x in still) for s in still}
        over = [s for s in still if shares[s] > most * sizes[s]]
        if not over:
            return target | shares
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    many = [(i, "w " * rng.choice([1, 5, 40, 300]), rng.choice(["a", "a", "a", "b", "c", "é", None]), "x") for i in range(900)]
    odd = [(900, None, "a", None), (901, "", "a", None), (902, " \n\x1c　", "b", None), (None, "one two", "b", None),
           (903, "three words here", "tiny", None), (903, "three words here", "tiny", None), (904, None, "silent", None)]
    return many + odd


def test_targets_and_copies(spark, rows):
    got = [r.asDict() for r in mixing.repetitions(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    assert len(got) == len(rows)
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = collections.Counter()
    for _, text, source, _ in rows:
        sizes[source] += size(text)
    want = plain_targets(sizes)
    assert (collections.Counter((r["doc_id"], r["size"], r["source_size"], round(r["target"], 6)) for r in got)
            == collections.Counter((i, size(t), sizes[s], round(want[s], 6)) for i, t, s, _ in rows))
    source = {i: s for i, _, s, _ in rows}
    taken = collections.Counter()
    for r in got:
        rate = r["target"] / r["source_size"] if r["source_size"] else 0
        assert int(rate) <= r["copies"] <= -(-rate // 1) and r["copies"] <= 3
        taken[source[r["doc_id"]]] += r["copies"] * r["size"]
    for s in ("a", "b", "c", "é", None):
        assert abs(taken[s] - want[s]) <= 0.01 * want[s] + 10


def test_mix_repeats_whole_rows_and_reruns_agree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = collections.Counter()
    for r in mixing.repetitions(docs).collect():
        copies[r["doc_id"]] += r["copies"]
    mixed = mixing.mix(docs.repartition(5))
    assert mixed.columns == docs.columns
    assert collections.Counter(r["doc_id"] for r in mixed.collect()) == +copies


def test_empty_table(spark):
    assert mixing.repetitions(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
