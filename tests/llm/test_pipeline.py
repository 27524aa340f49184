"""The corpus pipeline stage by stage, over a small folder of documents made up here."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import STAGES, known_language

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string, toxicity string, _key string"


def made_up_documents():
    draw = random.Random(8)
    words = {"en": "the house and garden with water under sky".split(), "de": "das haus und der garten mit wasser unter himmel".split()}
    rows = []
    for i in range(400):
        lang = ("en", "de")[i % 2]
        text = [draw.choice(words[lang]) + draw.choice(["", "", "s", "en"]) for _ in range(60)]
        if i % 8 == 0:  # an invented insult
            text[draw.randrange(60)] = "grumblork"
        rows.append((i, " ".join(text), lang))
    rows += [(1000, None, "en"), (1001, "", None), (1002, "12 ?", "en"), (None, rows[1][1], "de"), (1003, rows[3][1], "de"), (3, rows[3][1], "de")]
    return [(*r, None, 5, "mine", "own", "kept", "key") for r in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = made_up_documents()
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int("grumblork" in r[1])) for r in rows if r[1] and r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages(spark, folder, tokenizer_folder):
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.schema == before.schema
        assert {tuple(r)[3:] for r in docs.collect()} == {(None, 5, "mine", "own", "kept", "key")}
        kept[name] = [(r.doc_id, r.text) for r in docs.collect()]
    everything = [(r[0], r[1]) for r in made_up_documents()]
    with_letters = [r for r in everything if r[0] not in (1000, 1001, 1002)]
    assert sorted(map(repr, kept["language"])) == sorted(map(repr, with_letters))
    assert sorted(map(repr, kept["toxicity"])) == sorted(repr(r) for r in with_letters if "grumblork" not in r[1])
    assert len(kept["near duplicates"]) == len({text for _, text in kept["toxicity"]})
    # Training sequences hold the tokens of all documents that are left.
    pieces = {}
    for r in STAGES[-1][1](spark, docs, folder).collect():
        assert zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 and len(r.ids) == r.length
        pieces.setdefault(r.doc_id, {})[r.start] = r.ids
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / "word_bpe_49k.json"))
    got = {doc_id: [i for start in sorted(parts) for i in parts[start]] for doc_id, parts in pieces.items()}
    assert got == {doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for doc_id, text in kept["near duplicates"]}


def test_only_wanted_languages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert {r.lang for r in known_language(spark, docs, folder, wanted=["de"]).collect()} == {"de"}
    assert known_language(spark, docs, folder, wanted=[]).count() == 0


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, folder).count() == 0
