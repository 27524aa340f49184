"""URL rules and top-k search against brute force, on rows made up here."""

import random
from fnmatch import fnmatchcase

import numpy as np
import pytest

from rankflow.llm.topk_search import ImpactIndex, top_k
from rankflow.llm.url_rules import UrlRule, judge_urls, parse_rules, split_url


def test_split_url():
    assert split_url("HTTP://A.Org/Xy?q#f") == ("a.org", "/Xy")
    assert split_url("x://É.org#a/b") == ("É.org", "")
    assert [split_url(u) for u in (None, "", "no.scheme/x")] == [("", "")] * 3


def test_url_verdicts(spark):
    rules = [UrlRule("org/", "allow"), UrlRule("b.org/en/1", "block"), UrlRule("a-b.*/", "block", named=False), UrlRule("*tracker*/", "block", named=False)]
    want = {
        "http://x.org/a": ("org/", "allow"),
        "http://x.org": (None, "allow"),
        "http://b.org/en/19": ("b.org/en/1", "block"),
        "http://sub.B.org/en/1": ("b.org/en/1", "block"),
        "http://bb.org/en/1": ("org/", "allow"),
        "http://b.org/EN/1": ("org/", "allow"),
        "http://a-b.net/": (None, "block"),
        "http://mytrackers.net/": (None, "block"),
        "http://a-b.org/": ("org/", "allow"),
        "http://net/org/": (None, "allow"),
        None: (None, "allow"),
        "junk": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(want)] + [(0, "http://x.org/a", "clash")], "page_id long, url string, rule string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(want) + 1
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(want.values()))
    assert judge_urls(pages.limit(0), rules).count() == 0


def plain_verdict(url, rules):
    """Every rule tried on the URL, without any index."""
    host, path = split_url(url)
    fitting = []
    for rule in rules:
        rule_host, _, rule_path = rule.pattern.partition("/")
        hosts = [host[i:] for i in range(len(host)) if i == 0 or host[i - 1] == "."]
        if path.startswith("/" + rule_path) and any(fnmatchcase(h, rule_host) for h in hosts):
            fitting.append((rule.named, len(rule.pattern), rule))
    best = max(fitting, key=lambda r: r[:2], default=(False, 0, None))
    return best[2].pattern if best[0] else None, best[2].verdict if best[2] else "allow"


def test_verdicts_equal_those_of_all_rules_tried(spark):
    words = ["casino", "ads", "news", "org", "com", "shop", "casinos"]
    rules = parse_rules("# house rules\nallow org/\nblock news.org/a\nblock com/ads/\n\nblock word casino\nblock word ads\n")
    assert len(rules) == 11
    draw = random.Random(5)
    host = lambda: "".join(draw.choice(words) + draw.choice("-..") for _ in range(draw.randint(1, 4))) + draw.choice(["org", "com", "net"])
    urls = [f"https://{host()}/" + draw.choice(["", "a", "ads/", "ads", "b/casino/"]) for _ in range(600)]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    want = {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert {r.page_id: (r.rule, r.verdict) for r in got} == want
    assert {(rule is None, verdict) for rule, verdict in want.values()} == {(a, b) for a in (True, False) for b in ("allow", "block")}


@pytest.mark.parametrize("line", ["allow", "block a.org", "block word", "block a/ b/"])
def test_lines_that_are_no_rules(line):
    with pytest.raises(ValueError):
        parse_rules(line)


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_index_finds_the_best(spread):
    draw = np.random.default_rng(2)
    values = np.floor(256 * draw.normal(0, spread, (700, 12)).clip(-1, 1)).astype(np.int64)
    values[300:340] = values[5]
    ids = draw.permutation(700)
    index = ImpactIndex(ids, values)
    rows = np.arange(0, 700, 23)
    query, found, best = index.search(ids[rows], values[rows], 5)
    for place, row in enumerate(rows):
        scores = values @ values[row]
        order = [i for i in np.lexsort([ids, -scores]) if i != row][:5]
        assert found[query == place].tolist() == ids[order].tolist()
        assert best[query == place].tolist() == scores[order].tolist()


def test_top_k_of_odd_vectors(spark):
    draw = random.Random(1)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(4)]) for i in range(60)]
    rows += [(100, None), (101, []), (102, [1.0, float("nan"), 0.0, 0.0]), (103, [1.0, None, 0.0, 0.0]), (104, [0.5, 0.5]), (105, [0.0] * 4), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in top_k(table, table.where("vec_id in (0, 20, 100, 104, 105)"), 3).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v in rows if i < 60 or i == 105}
    for query in (0, 20, 105):
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:3]
        assert got.pop(query) == {n: (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == {}
    assert top_k(table.limit(0), table.limit(0), 3).count() == 0


def test_repeated_ids_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.0])] * 5 + [(2, [0.9 - i / 100, 0.1]) for i in range(5)] + [(i, [1 - i / 10, 0.0]) for i in range(3, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    got = top_k(table, table.where("vec_id = 0"), 5, scale=1_000).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5]


def test_search_sends_no_table_whole_to_every_task(spark):
    draw = random.Random(3)
    table = spark.createDataFrame([(i, [draw.uniform(-1, 1) for _ in range(4)]) for i in range(60)], "vec_id long, embedding array<float>")
    found = top_k(table, table.where("vec_id < 9"), 3)
    assert found.count() == 27
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
