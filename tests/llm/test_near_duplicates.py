"""SimHash groups against brute force, on texts and fingerprints made up here."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rankflow.llm import simhash
from rankflow.llm.components import connected_components
from rankflow.llm.simhash import fingerprint, group_near_duplicates, keep_one_per_group, link_fingerprints, plan_lookups


def plain_fingerprint(text, width=4):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(links, nodes):
    """Smallest reachable node of each, by following links."""
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in sorted(nodes):
        todo = [] if start in out else [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo.extend(near[node])
    return out


def odd_texts():
    draw = random.Random(4)
    base = [" ".join(draw.choice(["the", "Cat", "ÉTÉ", "dog.", "x", "sat"]) + str(draw.randint(0, 30)) for _ in range(300)) for _ in range(6)]
    texts = [*base, None, "", " \t\n", "one", "one two", "A  b\x0bC d\x85e f", " lead and trail ", "long " * 40_000]
    for text in base * 5:
        words = text.split()
        words[draw.randrange(300)] = "changed"
        texts.append("\n".join(words))
    return texts


def test_fingerprints_and_groups(docs_of):
    texts = odd_texts()
    assert [fingerprint((t or "").encode(), 4) for t in texts[:-25]] == [plain_fingerprint(t) for t in texts[:-25]]
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[1]), (None, "nobody else")]
    got = group_near_duplicates(docs_of(rows, component="clash", fingerprint="clash")).collect()
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = plain_groups(links, prints)
    assert len(set(want.values())) < len(want) - 20
    assert len(got) == len(rows)
    assert all(r.component_id == want[r.doc_id] and int(r.fingerprint, 16) == prints[r.doc_id] for r in got if r.doc_id is not None)
    assert sorted(r.component_id or -1 for r in got if r.doc_id is None) == [-1, want[3]]
    kept = keep_one_per_group(docs_of(rows, _key="clash"))
    assert kept.columns == ["doc_id", "text", "_key"]
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, *sorted(set(want.values()))]
    assert group_near_duplicates(docs_of([])).count() == 0 and keep_one_per_group(docs_of([])).count() == 0


def test_all_columns_stay(docs_of):
    kept = keep_one_per_group(docs_of([(1, "one"), (2, "one"), (3, "another text")], _key="clash"))
    assert kept.columns == ["doc_id", "text", "_key"]
    assert sorted(map(tuple, kept.collect())) == [(1, "one", "clash"), (3, "another text", "clash")]


def near_prints(count, crowd, seed):
    """Made-up fingerprints: scattered ones, pairs 0 to 6 bits apart, and a crowd around one."""
    draw = np.random.default_rng(seed)
    flip = lambda x, n: x ^ sum(1 << int(b) for b in draw.choice(64, n, replace=False))
    out = {int(x) for x in draw.integers(0, 2**64, count, dtype=np.uint64)}
    out |= {flip(x, int(draw.integers(0, 7))) for x in list(out)}
    out |= {flip(12345, int(draw.integers(0, 6))) for _ in range(crowd)}
    return sorted(out)


@pytest.mark.parametrize("lookups, group_rows", [(None, 40_000), ("wide", 40_000), (None, 60)])
def test_links_connect_exactly_the_near_fingerprints(spark, monkeypatch, lookups, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    if lookups:  # two parts, the second looked up within two bits
        monkeypatch.setattr(simhash, "plan_lookups", lambda *_: [((1 << 32) - 1, 1), ((1 << 64) - (1 << 32), 2)])
    prints = near_prints(150, 250, 9)
    signed = [simhash._signed(p) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = connected_components(link_fingerprints(table, 4)).collect()
    got = {r.node: r.component for r in found}
    links = [(simhash._signed(a), simhash._signed(b)) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    want = plain_groups(links, signed)
    assert {n: got.get(n, n) for n in signed} == want


@pytest.mark.parametrize("total", [10, 10**6, 10**10])
def test_lookup_plans_cover_the_distance(total):
    sample = np.array(near_prints(300, 50, 1), np.uint64)
    for distance in (0, 3, 4):
        plan = plan_lookups(sample, total, distance)
        assert sum(limit + 1 for _, limit in plan) == distance + 1
        assert all(a & b == 0 for (a, _), (b, _) in combinations(plan, 2))


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 99)] + [(200, 300), (300, 250), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(100)}, 200: 200, 250: 200, 300: 200}
