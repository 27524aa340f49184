"""The manifest against a plain version that builds whole trees in memory."""

import re
from hashlib import sha256

import pytest

from rankflow.llm import merkle
from rankflow.llm.merkle import prove_records


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    texts = [None if v is None else str(v) for v in values]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def plain_paths(nodes):
    """The root, and for each node what stands beside it on the way there."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    paths = []
    for place in range(len(nodes)):
        path = []
        for level in levels[:-1]:
            first = place // 16 * 16
            path.append((level[first:place], level[place + 1 : first + 16]))
            place //= 16
        paths.append(path)
    return levels[-1][0], paths


def plain_manifest(rows):
    """rows of (doc_id, source, text, received text)."""
    groups = {}
    for doc_id, source, text, received in rows:
        leaf = (doc_id, plain_leaf(doc_id, source, text), plain_leaf(doc_id, source, received))
        groups.setdefault(source, []).append(leaf)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        groups[source].sort(key=lambda x: (x[0] is not None, *[v for v in x if v is not None]))
        trees[source] = plain_paths([leaf for _, leaf, _ in groups[source]])
    root, outer = plain_paths([trees[source][0] for source in order])
    out = []
    for source, above in zip(order, outer, strict=True):
        subroot, paths = trees[source]
        for (doc_id, leaf, folded), path in zip(groups[source], paths, strict=True):
            proof = digest(*["".join(before + after) for before, after in path + above])
            for before, after in path + above:
                folded = digest(*before, folded, *after)
            out.append((doc_id, leaf, subroot, root, proof, folded, folded == root))
    return out


def odd_rows():
    rows = [(i, "large", f"text {i} É", f"text {i} É" if i % 7 else f"changed {i}") for i in range(600)]
    rows += [(1000 + i, f"one-{i}", None if i % 3 else "", None if i % 3 else "") for i in range(20)]
    rows += [(5, None, "no source", "no source"), (None, None, "no id", "no id"), (7, "", "empty name", "Empty name"), (8, "=", "x" * 300_000, "x" * 300_000)]
    return rows + [(2000, "twice", "same", "same")] * 18


@pytest.mark.parametrize("block_levels", [1, 3])
def test_every_proof(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    for rows in (odd_rows(), [(1, "alone", "x", "y")], [(i, f"s{i}", "x", "x") for i in range(17)]):
        docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, received string, leaf string")
        got = prove_records(docs, ["doc_id", "source", "text"], claimed=["doc_id", "source", "received"])
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plain_manifest(rows)))


def test_a_record_proves_itself_and_no_records_give_no_rows(spark):
    docs = spark.createDataFrame([(i, "a", f"t{i}") for i in range(40)], "doc_id long, source string, text string")
    got = prove_records(docs, ["text"]).collect()
    assert len(got) == 40 and all(r.verified and re.fullmatch("[0-9a-f]{64}", r.root) for r in got)
    assert prove_records(docs.limit(0), ["text"]).collect() == []
