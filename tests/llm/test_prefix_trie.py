"""The trie of shared openings against a dictionary of all prefixes. All chat turns are made up."""

import collections
import hashlib
import random

import pytest

from snapharbor.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def plain_trie(conversations):
    nodes = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    children, leaves, saved = collections.Counter(n[:-1] for n in nodes if n), collections.Counter(), collections.Counter()
    for node, members in nodes.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members) - 1) * len(node[-1][1]) if node else 0
    return collections.Counter(
        (min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(n)))).encode()).hexdigest())
        for n, m in nodes.items())


@pytest.mark.parametrize("band", [2, 8])
def test_every_node(spark, band):
    rng, rows, made = random.Random(3), [], collections.defaultdict(list)
    for c in range(200):
        for turn in range(rng.choice([1, 3, 4, 4, 20])):
            rows.append((c, turn or None, rng.choice(["user", None]), rng.choice(["", None, "hi", "é🙂"]) if turn < 3 else "on", "x"))
    rows += rows[-1:] + [(None, 1, "user", "hi", "x")]  # a repeated turn, and one without a conversation
    for c, turn, role, text, _ in rows:
        if c is not None:
            made[c].append((role or "", text or ""))
    made[900], made[901] = [], []  # conversations without turns
    others = spark.createDataFrame([(900,), (901,), (0,), (None,)], "conv_id bigint")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), others, band=band)
    assert collections.Counter(map(tuple, got.collect())) == plain_trie(made)


def test_long_conversation_and_empty_table(spark):
    turns = spark.range(3000).selectExpr("7 conv_id", "id turn", "'user' role", "'ab' text")
    top = prefix_trie(turns).where("depth = 0").first()
    assert (top["n_convs"], top["n_leaves"], top["saved_tokens"]) == (1, 1, 0)
    assert prefix_trie(turns.limit(0)).count() == 0
