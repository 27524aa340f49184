"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter
from itertools import combinations

import pytest

from rankflow.llm import spelling
from rankflow.llm.spelling import group_spellings, words_of


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(words, shortest, least):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= shortest and n >= least}
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best is not None and counts[best] >= 10 * counts[w]:
            forms[w] = best
    out = set()
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, counts[w], len(near[w]), counts[forms[w]] if w in forms else None))
    return out


def made_up_words():
    """Words of few letters, so that many are near, with chains of ever more frequent forms."""
    draw = random.Random(5)
    words = []
    for _ in range(250):
        word = "".join(draw.choice("abéÿÀ") for _ in range(draw.randint(2, 8)))
        words += [word] * draw.choice([1, 2, 3, 30, 40])
    words += ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 20 + ["aaaaaaab"] * 200 + ["aaaaabab"] * 2000
    words += ["z" * 90] * 2 + ["z" * 91] * 20 + ["z" * 40_000 + "y"] * 2 + ["z" * 40_001] * 3
    return words + [None] * 5 + ["", "a", "b"] * 4


@pytest.mark.parametrize("shortest, blocks", [(1, 4_096), (7, 4_096), (3, 1)])
def test_all_near_words(spark, monkeypatch, shortest, blocks):
    monkeypatch.setattr(spelling, "LEAST_BLOCKS", blocks)  # one block lets through many false candidates
    words = [w for w in made_up_words() if blocks > 1 or len(w or "") < 1_000]
    table = spark.createDataFrame([(w, "clash") for w in words], "word string, form string")
    got = [tuple(r) for r in group_spellings(table, shortest=shortest).collect()]
    want = plain_groups(words, max(shortest, 1), 2)
    assert len(got) == len(set(got)) and set(got) == want
    assert any(r[1] and r[1] != r[2] for r in want)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []


def test_words_of_texts(docs_of):
    docs = docs_of([(1, "Été ÀB-ab×c ſ x1Y"), (2, None), (3, ""), (None, "Ünlü éa")], word="clash")
    got = [tuple(r) for r in words_of(docs).collect()]
    assert got == [(1, "Été"), (1, "Àb"), (1, "ab×c"), (1, "x"), (1, "y"), (None, "Ünlü"), (None, "e"), (None, "a")]
    assert [r.word for r in words_of(docs, shortest=4).collect()] == ["ab×c", "Ünlü"]
