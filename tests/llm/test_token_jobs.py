"""Packing, token files and sharding, on rows made up for these tests."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankflow.llm.packing import Packer, pack_documents
from rankflow.llm.sharding import shard_documents
from rankflow.llm.token_files import read_token_files, write_token_files
from rankflow.llm.token_ids import TextEncoder, read_tokenizer
from rankflow.llm.word_packing import BLOCK_WORDS, pack, unpack

NAME = "word_bpe_49k.json"
ODD_TEXTS = [
    "", None, " a ", "ΑΣ ΣΑΣ İx don't we'll 12ab_c ½ Ⅷ٣ é é Å　x\x1fy", "<|endoftext|> x",
    "  zz ***,,a.b", "日本語 テスト 😀😀", "ﬁ Å ẞ ǅ", "ͅ  b c", "same text", "same text",
    "word " * 30_000, "x" * 5_000,
]


@pytest.fixture(scope="module")
def spec(tokenizer_folder):
    return read_tokenizer(NAME, str(tokenizer_folder))


def true_ids(spec, text, end):
    return [*Tokenizer.from_str(spec).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [NAME, "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_the_library(tokenizer_folder, name):
    spec = read_tokenizer(name, str(tokenizer_folder))
    encoder = TextEncoder(spec, 7)
    for texts in ([t] for t in ODD_TEXTS):
        ids, starts = encoder.encode(pa.array(texts, pa.string()))
        assert ids.tolist() == true_ids(spec, texts[0], 7) and starts.tolist() == [0, len(ids)]
    ids, starts = encoder.encode(pa.array(ODD_TEXTS))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:], strict=False)] == [true_ids(spec, t, 7) for t in ODD_TEXTS]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 70), max_size=120), st.sampled_from([8, 16, 24]))
def test_packer_uses_every_token_once_and_leaves_no_padding(sizes, length):
    packer = Packer(length)
    for doc, size in enumerate(sizes):
        packer.add(doc, np.arange(size, dtype=np.uint32))
    packer.finish()
    seen, fill = defaultdict(list), Counter()
    for doc, start, n, digest, doc_tokens, sequence, offset in sorted(packer.rows, key=lambda r: r[5:]):
        assert doc_tokens == sizes[doc] and offset == fill[sequence]
        assert digest == crc(range(start, start + n))
        seen[doc] += range(start, start + n)
        fill[sequence] += n
    assert {d: sorted(x) for d, x in seen.items()} == {d: list(range(n)) for d, n in enumerate(sizes)}
    assert all(n == length or n < length and n & (n - 1) == 0 for n in fill.values())


def test_packed_documents_keep_short_documents_whole():
    draw = random.Random(5)
    packer = Packer(64)
    for doc in range(5_000):
        packer.add(doc, np.zeros(draw.randint(1, 63), np.uint32))
    packer.finish()
    cut = sum(n > 1 for n in Counter(r[0] for r in packer.rows).values())
    assert cut < 250


def test_pack_documents(spark, docs_of, spec):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "no id")]
    out = pack_documents(docs_of(rows, length="clash"), spec, end_id=2, length=256).collect()
    by_doc = defaultdict(list)
    for r in out:
        by_doc[r.doc_id].append(r)
    for doc, text in rows:
        ids, at = true_ids(spec, text, 2), 0
        for r in sorted(by_doc[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc(ids[at : at + r.length]))
            at += r.length
        assert at == len(ids)
    assert pack_documents(docs_of([]), spec, 2).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 2), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=400), st.data())
def test_word_packing_round_trip(values, data):
    packed = pack(np.array(values, np.uint64))
    assert unpack(packed).tolist() == values
    a, b = sorted(data.draw(st.tuples(*[st.integers(0, len(values))] * 2)))
    assert unpack(packed, a, b).tolist() == values[a:b]


def test_word_packing_reads_ranges_over_many_blocks():
    values = np.random.default_rng(1).integers(0, 50_000, 20_000).astype(np.uint64)
    values[::977] = 2**63
    packed = pack(values)
    assert len(packed.words) > 5 * BLOCK_WORDS and len(packed.words) < len(values) / 2.5
    for a, b in [(0, 1), (5_000, 5_001), (3_333, 17_777), (19_999, 20_000)]:
        assert (unpack(packed, a, b) == values[a:b]).all()


def test_token_files_round_trip(spark, docs_of, spec, scratch):
    rows = [(doc * 3 - 5, text) for doc, text in enumerate(ODD_TEXTS)]
    random.Random(2).shuffle(rows)
    write_token_files(docs_of([*rows, rows[0]], part="clash").repartition(3), f"{scratch}/t", spec, end_id=1)
    got = sorted(map(tuple, read_token_files(spark, f"{scratch}/t").collect()))
    want, before = [], 0
    for doc, text in sorted([*rows, rows[0]], key=lambda r: r[0]):
        ids = true_ids(spec, text, 1)
        want.append((doc, before, len(ids), crc(ids)))
        before += len(ids)
    assert got == want
    write_token_files(docs_of([]), f"{scratch}/none", spec, end_id=1)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_shards(docs_of):
    rows = [(i, f"té{i % 7}") for i in range(4_000)] + [(5, None), (5, None), (None, "")]
    out = shard_documents(docs_of(rows, shard="clash").repartition(5), [1.0] * 8).collect()
    slots, by_doc = defaultdict(list), defaultdict(set)
    for r in out:
        slots[r.shard].append(r.slot)
        by_doc[r.doc_id].add(r.shard)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(out) == len(rows) and all(len(s) == 1 for s in by_doc.values())
    assert all(400 < len(s) < 600 for s in slots.values())
    assert 350 < sum(r.grown_shard == 8 for r in out) < 550
    assert {(r.size, r.text_crc32) for r in out if r.doc_id == 5} == {(20, zlib.crc32("té5".encode())), (16, 0)}
    assert shard_documents(docs_of([]), [1.0]).count() == 0


def test_shards_follow_their_weights(docs_of):
    out = shard_documents(docs_of([(i, "") for i in range(6_000)]), [1.0, 0.0, 3.0])
    got = {r["shard"]: r["count"] for r in out.groupBy("shard").count().collect()}
    assert set(got) == {0, 2} and 2.7 < got[2] / got[0] < 3.3
