"""Piece encoding against the library and embedding links against brute force."""

import random

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rankflow.llm import sentence_pieces
from rankflow.llm.embedding_links import link_embeddings
from rankflow.llm.sentence_pieces import PieceModel, encode_and_decode

NAME = "piece_bpe_32k.model"
ODD_TEXTS = ["", None, " ", "   ", "a  b\tc\n▁d 😀x", "the theory of everything", " lead, trail ", "日本語テスト", "aaaaaaaaaaaaaaaaaaaaaaaa", "x\0y\0", "word " * 3_000, "ab" * 9_000, "a\U0010ffffb the\U0010ffff\U0010ffff", "\U0010ffff"]


def test_pieces_of_odd_texts(docs_of, tokenizer_folder):
    library = sentencepiece.SentencePieceProcessor(model_file=str(tokenizer_folder / NAME))
    rows = [*enumerate(ODD_TEXTS), (5, ODD_TEXTS[5])]
    got = encode_and_decode(docs_of(rows, piece_ids="clash"), (tokenizer_folder / NAME).read_bytes()).collect()
    assert len(got) == len(rows)
    for r in got:
        text = ODD_TEXTS[r.doc_id] or ""
        if "\0" not in text:
            assert r.piece_ids == library.encode(text)
        assert r.decoded == text.replace("▁", " ")


def test_no_texts(docs_of, tokenizer_folder):
    assert encode_and_decode(docs_of([]), (tokenizer_folder / NAME).read_bytes()).count() == 0


def test_very_long_words_in_parts(tokenizer_folder, monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=str(tokenizer_folder / NAME))
    model = PieceModel((tokenizer_folder / NAME).read_bytes())
    monkeypatch.setattr(sentence_pieces, "WHOLE_WORD", 400)
    draw = random.Random(6)
    syllables = ["the", "ing", "ation", "e", "a", "ss", "é", "日本", "0", "===", "\n"]
    words = ["a" * 5_003, "ab" * 2_000, "-" * 3_001, *("".join(draw.choices(syllables, k=2_500)) for _ in range(4))]
    assert all(len(model._parts(w)) > 5 and "".join(model._parts(w)) == w for w in words)
    assert [ids.tolist() for ids in model.encode(words)] == [library.encode(w) for w in words]


def test_pieces_of_any_text(tokenizer_folder):
    library = sentencepiece.SentencePieceProcessor(model_file=str(tokenizer_folder / NAME))
    model = PieceModel((tokenizer_folder / NAME).read_bytes())

    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.text(st.sampled_from("abcdeinorst  .,é日\n▁"), max_size=60), max_size=5))
    def check(texts):
        assert [ids.tolist() for ids in model.encode(texts)] == [library.encode(t) for t in texts]

    check()


def test_embedding_links(spark):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(500, 16))
    near = base[:200] + draw.normal(0, 0.12, (200, 16))
    vectors = np.concatenate([base, near, near[:60] + draw.normal(0, 0.12, (60, 16)), np.repeat(base[:1], 40, axis=0)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9_000, None), (9_001, []), (9_002, [0.0] * 16), (9_003, [float("nan")] * 16), (9_004, [None] + [1.0] * 15), (9_005, [1.0, 2.0]), (9_005, [1.0, 2.0])]
    got = link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r.vec_id: r for r in got}
    found = np.array([by_id[i].n_links for i in range(len(vectors))])
    assert found.tolist() == linked.sum(axis=1).tolist()
    assert all(by_id[i].n_links == 0 and by_id[i].kept for i in range(9_000, 9_005)) and by_id[9_005].n_links == 1
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_every_link_of_a_crowd(spark):
    draw = np.random.default_rng(3)
    crowd = draw.normal(size=16) + draw.normal(0, 0.1, (4_500, 16))
    unit = crowd / np.linalg.norm(crowd, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert np.median(want) > 4_000
    got = link_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(crowd)], "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(want.tolist()))


def test_pairs_alone_among_many_vectors(spark):
    draw = np.random.default_rng(4)
    many = draw.normal(size=(20_000, 32))
    partners = many[:60] + draw.normal(0, 0.42, (60, 32))
    vectors = np.concatenate([many, partners])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = [int((unit @ u >= 0.9).sum()) - 1 for u in unit[:60]]
    assert sum(want) > 30
    got = link_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    assert [r.n_links for r in got.where("vec_id < 60").orderBy("vec_id").collect()] == want
