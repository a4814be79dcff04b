"""Text jobs against plain versions that try everything, on made-up rows."""

import base64
import datetime
import os
import random

import numpy as np
import tiktoken

from snapharbor.llm import bpe, sharding, urls

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_equal_those_of_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f)}
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    parts = ["the", "Tokens", " ", "  ", "\n", "\t\n ", "'ll", "'LL", "42", "٣", "é", "é", "漢字", "🙂", " ", " ",
             "\x1c", "\x85", "<|endoftext|>", "...", "=" * 300, "unbelievably", "a" * 300]
    texts = ["", *("".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() for r in bpe.encode(docs, path).collect()}
    assert got == {i: library.encode_ordinary(text) for i, text in enumerate(texts)}


def test_rules_equal_trying_every_one(spark):
    rng = random.Random(6)
    hosts = ["a", "b.a", "c.b.a", "ab", "b.ab", "x-b.a", "d.c.b.a"]
    paths = ["/", "/p", "/p/", "/p/q", "/pq", "/q/", ""]
    rules = sorted({(h, p): (h, p, rng.choice(["allow", "block"])) for h in hosts for p in paths if rng.random() < 0.5}.values())
    asked = [(i, f"http://{rng.choice(['', 'w.', 'c.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'x', '/q/r', '?p', '#p'])}", "own")
             for i in range(400)] + [(400, None, "own"), (401, "a/p", None), (402, "://", "own")]
    pages = spark.createDataFrame(asked, "page_id bigint, url string, best string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = urls.judge_urls(pages, table, otherwise="none").collect()
    assert len(rows) == len(asked)
    for r in rows:
        fits = [(len(h + p), v) for h, p, v in rules
                if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        longest = {v for n, v in fits if n == max(fits)[0]} or {"none"}
        assert r.verdict in longest and r.best == asked[r.page_id][2]
        assert (r.rule is None) == (not fits) and (not fits or len(r.rule) == max(fits)[0])


def test_dates_order_shards(spark):
    days = [None, *(datetime.date(2020, 1, 1) + datetime.timedelta(days=i) for i in range(63))]
    docs = spark.createDataFrame(list(enumerate(days)), "doc_id bigint, day date").repartition(3)
    rows = sharding.shard(docs, ["day"], ["doc_id"], shards=4).collect()
    assert {r.doc_id: r.shard for r in rows} == {i: i // 16 for i in range(64)}
