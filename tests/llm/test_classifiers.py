"""Language and toxicity models: exact code lengths and held-out accuracy."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rankflow.llm.language import fit_languages, identify_languages
from rankflow.llm.queries import document_languages, toxicity_scores
from rankflow.llm.toxicity import fit_toxicity, score_toxicity

# Made-up sentences.
SAMPLE = [("en", "the cat sat on the mat with the hat"), ("en", "then that thing"), ("de", "der hund und die katze"), ("de", "das ist der mund")]


def plain_length(texts, word):
    """Code length of a word under one language's texts, context by context."""
    seen = defaultdict(Counter)
    for text in texts:
        for w in text.split():
            data = f" {w} ".encode()
            for i in range(1, len(data)):
                for order in range(min(i, 4) + 1):
                    seen[data[i - order : i]][data[i]] += 1
    data, total = f" {word} ".encode(), 0.0
    for i in range(1, len(data)):
        for order in range(min(i, 4), -1, -1):
            here = seen.get(data[i - order : i])
            if here and data[i] in here:
                total -= math.log(here[data[i]] / (here.total() + len(here)))
                break
            if here:
                total -= math.log(len(here) / (here.total() + len(here)))
        else:
            total += math.log(256)
    return total


def test_code_lengths_are_exact():
    models = fit_languages(SAMPLE)
    words = ["the", "thund", "ä", "zzzzzz", "", "katze", "x", "that"]
    want = [[plain_length([t for k, t in SAMPLE if k == lang], w) for lang in ("de", "en")] for w in words]
    assert models.languages == ["de", "en"]
    np.testing.assert_allclose(models.word_lengths(words), want)


def test_languages_of_odd_texts(docs_of):
    rows = [(1, None), (2, ""), (3, "12 34 !?"), (4, "THE HAT"), (4, "THE HAT"), (5, "und der"), (6, "the mat " * 20_000), (None, "日本")]
    docs = docs_of(rows, lang_pred="clash", score="clash")
    got = [(r.doc_id, r.lang_pred) for r in identify_languages(docs, fit_languages(SAMPLE)).collect()]
    assert got[:7] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de"), (6, "en")]
    assert got[7][1] in ("de", "en")
    assert {r.lang_pred for r in identify_languages(docs, fit_languages([])).collect()} == {"und"}
    assert identify_languages(docs_of([]), fit_languages(SAMPLE)).count() == 0


def test_toxicity_reaches_unseen_misspellings(docs_of):
    draw = random.Random(3)
    plain = lambda n: [draw.choice("alpha beta gamma delta table chair window river".split()) + draw.choice("abcdef") for _ in range(n)]

    def text(toxic, endings):
        words = plain(draw.randint(5, 60))
        if toxic:  # an invented insult with varying endings
            words[draw.randrange(len(words))] = "grumblork" + draw.choice(endings)
        return " ".join(words)

    sample = [(k % 2, text(k % 2, ["", "s", "er"])) for k in range(200)]
    model = fit_toxicity(sample)
    fresh = [(k, text(k % 2, ["ing", "ed", "z"])) for k in range(100)] + [(101, " ".join(plain(30_000)) + " grumblorky")]
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs_of(fresh, toxicity="clash"), model).collect()}
    assert sum((score >= 0.5) == k % 2 for k, score in got.items()) >= 97
    odd = score_toxicity(docs_of([(1, None), (2, ""), (2, ""), (3, "?")]), model).collect()
    assert all(0 <= r.toxicity < 0.5 for r in odd)
    assert fit_toxicity([]).bias == 0 and fit_toxicity([(1, "a")]).bias > 0
    assert score_toxicity(docs_of([]), model).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_languages(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "lang").distinct()
    found = document_languages(spark, f"{data_root}/{folder}").where("held_out").join(docs, "doc_id")
    right, total = found.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right / total > 0.97


def test_held_out_toxicity(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").groupBy("doc_id").max("toxic").toDF("doc_id", "toxic")
    found = toxicity_scores(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in found if r.toxic == 1]
    clean = [r.predicted for r in found if r.toxic == 0]
    assert sum(toxic) / len(toxic) > 0.7 and sum(clean) / len(clean) < 0.03
