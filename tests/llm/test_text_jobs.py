"""Each text job against a plain version of its rules. All texts, addresses and numbers here are made up."""

import collections
import math
import os
import random
import re
import types

import numpy as np
import pyarrow as pa
import pytest

from snapharbor.llm import (bpe, html_text, near_duplicates, packing, pseudonyms, quality, scoring, sharding,
                            urls)

LOWER = {a: a + 32 for a in range(65, 91)}
ODD = [None, "", " ", "a", "The the THE\nthe the the\nthe the the", "é́ ß x\x1cy z  \n q ", "=" * 700, "w " * 3000]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, texts):
    """The texts with a column whose name clashes with results, and the last row twice."""
    rows = [(i, t, "en", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id bigint, text string, lang string, n bigint").repartition(3)


@pytest.fixture(scope="module")
def varied():
    rng, base = random.Random(2), [f"w{i}" for i in range(60)]
    out = list(ODD)
    for _ in range(300):
        text = list(base)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            text[rng.randrange(60)] = f"x{rng.randrange(40)}"
        out.append(" ".join(text))
    return out


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("region", [1000, 60])
def test_near_duplicates_link_exactly_the_similar(spark, varied, region, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION", region)
    sets = []
    for t in varied:
        w = words((t or "").translate(LOWER))
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicates(table(spark, varied), 4, 85).distinct().collect()
    assert sorted(map(tuple, got)) == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_regions_keep_their_sets_when_hashes_choose_no_pivot(spark, monkeypatch):
    """With one pivot expected in each of 40 regions, about a third of them draw none."""
    monkeypatch.setattr(near_duplicates, "REGION", 20)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1)
    regions = spark.range(1200).selectExpr("id AS set_id", "array(id % 40, id, -id - 1) AS runs", "id % 40 AS region")
    assert near_duplicates._split(regions, 80).select("set_id").distinct().count() == 1200


def test_one_of_each_keeps_rows_with_null_or_repeated_ids(spark):
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (None, "m n o p q r"), (None, "s t u v w x"), (None, "a b c d e f"),
            (2, "g h i j k l"), (3, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = near_duplicates.one_of_each(docs, size=5, percent=80).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(rows[:4] + rows[6:])


def test_packing_holds_every_token_once(spark, varied, tokenizers):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pieces = packing.pack(table(spark, varied), path, size=256).collect()
    tokens = collections.defaultdict(dict)
    for p in pieces:
        tokens[p.sequence_id][p.offset] = np.frombuffer(p.ids, np.uint32).tolist()
        expect = whole.encode(varied[p.doc_id] or "", add_special_tokens=False).ids + [1]
        assert expect[p.start:p.start + p.length] == tokens[p.sequence_id][p.offset] and len(expect) == p.doc_tokens
    sizes = [sum(map(len, s.values())) for _, s in sorted(tokens.items())]
    assert set(sizes[:-1]) == {256} and all(o == 0 or any(a + len(x) == o for a, x in s.items())
                                            for s in tokens.values() for o in s)


def test_encoding_round_trip(spark, varied, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    back = bpe.decode(bpe.encode(table(spark, varied), path), path).collect()
    assert all(r.content.decode() == (varied[r.doc_id] or "") and len(r.ids) == 4 * r.n_tokens for r in back)


def test_exact_binomial_chance():
    for n, k, p in [(50, 0, .02), (50, 3, .1), (400, 30, .05), (10, 10, .5)]:
        plain = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        assert quality.at_most(k, n, p) == pytest.approx(plain, rel=1e-8)
    assert quality.choose_cutoff({0: 1000}, {50: 10}, 0.01, 0.01) == 49
    assert quality.choose_cutoff({0: 20}, {50: 10}, 0.01, 0.01) is None


def test_near_duplicates_stay_exact_when_short_hashes_of_runs_collide(spark, monkeypatch):
    # Made-up texts of thirty words: each group of three differs in its last word only.
    docs = table(spark, [" ".join(f"w{i // 3}x{k}" for k in range(29)) + f" end{i}" for i in range(60)])
    for dropped in (24, 58):
        monkeypatch.setattr(near_duplicates, "DROPPED", dropped)
        got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
        assert got == {i: i // 3 * 3 for i in range(60)}


def test_only_sets_with_a_link_in_sight_are_shuffled_whole(spark, monkeypatch):
    # Made-up texts of thirty words: the first two differ in their last word only.
    docs = table(spark, [" ".join(f"w{max(i, 1)}x{k}" for k in range(29)) + f" end{i}" for i in range(40)])
    plans, keep = {}, near_duplicates.keep

    def watched(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return keep(df, purpose)

    monkeypatch.setattr(near_duplicates, "keep", watched)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: 0 if i == 1 else i for i in range(40)}
    assert "hashpartitioning" not in plans["sets"]


def test_pseudonyms_keep_format_and_links(spark):
    text = "und.34@mail7.example.com 97.51.17.173 4539578763621486 2015-03-28 30.02.2015 +1 (017) 555-7713 v2.0.1"
    rows = pseudonyms.pseudonymise(table(spark, [text, "x " + text, None, ""]), "key").collect()
    new = {r.doc_id: r.text for r in rows}
    assert new[1] == "x " + new[0] and new[2] is None and new[3] == ""
    same = [a == b for a, b in zip(text.split(), new[0].split())]
    assert same == [False, False, False, False, True, True, False, False, True]
    assert re.sub(r"\d", "9", new[0])[-40:] == re.sub(r"\d", "9", text)[-40:]
    digits = [int(d) for d in reversed(new[0].split()[2])]
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def test_pseudonyms_link_all_spellings(spark):
    """Made-up phone numbers and dates, and the card number of a public example."""
    same = [["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "4111 1111 1111 1111 123",
             "41111111 11111111"],
            ["(743) 555-3824", "743-555-3824", "743.555.3824", "+1 743 555 3824", "+17435553824"],
            ["03/28/2015", "3/28/2015", "28/03/2015"], ["2015-03-28", "2015/03/28"], ["3782 822463 10005"],
            ["020 7946 0958"], ["2027 4111 1111 1111 1111"], ["0171/2345678"], ["01 23 45 67 89"]]
    kept = ["1990 1991 1992 1994", "4111 1111 1111 1112", "100 200 300 400 500 600 700", "13/32/2015", "1/2", "/2015/03/28/"]
    texts = [f"a {x}, b" for x in [*sum(same, []), *kept]]
    new = [r.text for r in pseudonyms.pseudonymise(table(spark, texts), "key").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]
    assert new[-len(kept):] == texts[-len(kept):]
    for group in same:
        got, new = new[:len(group)], new[len(group):]
        assert all(a != f"a {b}, b" for a, b in zip(got, group))
        if "/" not in group[0]:
            assert [re.sub(r"\d", "9", a) for a in got] == [re.sub(r"\d", "9", f"a {b}, b") for b in group]
            digits = [re.sub(r"\D", "", re.sub(r"\+1| 123,", "", a)) for a in got]
        else:
            digits = [sorted(int(x) for x in re.findall(r"\d+", a)) for a in got]
        assert all(d == digits[0] for d in digits)


def test_url_rules(spark):
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    cases = {"http://A.Example.NET/en/1?x": "example.net/en/", "https://net/": "net/", "http://x.net?/": None, None: None,
             "no address": None, "http://example.com/de/#a": "example.com/de/", "http://notexample.com/de/": None}
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    assert {r.url: r.rule for r in urls.judge_urls(pages, rules).collect()} == cases


def test_page_layout():
    page = ("<head><title>t</title></head><ul><li>One<li>Two</ul><p>a &amp; b<p style='display: none'>no</p>"
            "<table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3</table>1 < 2<!-- open")
    assert html_text.visible_text(page) == "- One\n- Two\n\na & b\n\nName       Qty\nApple pie  3\n\n1 < 2"
    assert html_text.visible_text("") == ""


@pytest.mark.parametrize("page, text", [
    ("<head><title>T</title><p>Hello", "Hello"), ("<head><title>T</title> Hello<p>you", "Hello\n\nyou"),
    ("<head><noscript><img src=x></noscript><style>a</style></head>b", "b"),
    ('<a href="x"">One</a><a href="y"">Two</a>', "OneTwo"), ('<a title="1 > 0" href=a"b>One</a>', "One"),
    ("a<b>&#1;</b>", "a"), ("a <b>&#1;</b>b", "a b")])
def test_broken_markup_keeps_its_text(page, text):
    """Deliberately broken pages, made up for the test."""
    assert html_text.visible_text(page) == text


def test_curve_visits_neighbours():
    cells = sorted(((sharding.curve_position((x, y, z), 2), (x, y, z)) for x in range(4) for y in range(4) for z in range(4)))
    assert [p for p, _ in cells] == list(range(64))
    assert all(sum(abs(a - b) for a, b in zip(c, d)) == 1 for (_, c), (_, d) in zip(cells, cells[1:]))


def test_strings_with_one_beginning_are_told_apart(spark):
    docs = spark.range(1600).selectExpr("concat('https://example.com/', lpad(id, 4, '0')) AS source")
    counts = docs.groupBy(sharding.on_curve(docs, ["source"]).alias("place")).count().collect()
    assert len(counts) == 16 and all(99 <= r["count"] <= 101 for r in counts)


def test_shards_and_scores_of_odd_rows(spark, varied):
    docs = table(spark, varied)
    rows = sharding.shard(docs, ["lang", "text"], ["doc_id"], shards=4).collect()
    counts = collections.Counter(r.shard for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    scored = {r.doc_id: r for r in scoring.score(docs).collect()}
    assert scored[1].n_words == 0 and scored[1].mean_log_chance is None and scored[20].log_chance < 0


def test_rare_words_are_scored_by_their_own_counts(spark):
    """Words alone in their text have the same neighbours, so within a class only their counts differ."""
    times = {f"w{i}ing": 2 + i // 10 for i in range(600)}
    texts = [*times, *(" ".join([w] * (n - 1)) for w, n in times.items())]
    got = {r.doc_id: r.log_chance for r in scoring.score(table(spark, texts[:-1] + ["other"])).collect()}
    for i in range(1, 400):
        assert got[i] - got[0] == pytest.approx(math.log(times[f"w{i}ing"] / times["w0ing"]), abs=1e-4)


def test_class_chances_add_up_to_one():
    net = scoring.Network(5)
    text = np.concatenate([[0, 0], *([3, 7, c, 9, 1] for c in range(1, 26)), [0, 0]]).astype(np.uint8)
    assert np.exp(net.log_chances(text, 4 + 5 * np.arange(25))).sum() == pytest.approx(1, abs=1e-5)


def test_unclosed_tags_and_comments_take_no_longer_than_others():
    import time
    start = time.monotonic()
    assert html_text.visible_text("<p>Hi</p>" + "<a " * 350_000).startswith("Hi\n\n<a <a")
    assert html_text.visible_text("Hi" + "<!x " * 250_000).startswith("Hi<!x")
    assert time.monotonic() - start < 1
    assert html_text.visible_text("a<!-- b <i>c</i> d") == "a" == html_text.visible_text("a<!-- b")
    assert html_text.visible_text("<b>a</b> <!-- b --> c < d") == "a c < d"
