"""A Merkle manifest of a dataset: one digest that stands for every record.

Records are the leaves of one tree per group, in the order of their ids, and
the groups' roots are the leaves of one more tree.  Each run of ``FANOUT`` nodes
becomes the digest of all of them.  Whoever holds the root can check a single
record with its proof, the other nodes of every run on the way up.

A tree is cut into blocks of three levels, so no task ever holds more than 4,096
nodes of it, however large the group.  Blocks are first reduced from the leaves
to the root.  Then, from the root down, each block meets the nodes that its own
path needs from outside, and finishes its proofs in one go.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.sharding import with_slots
from rankflow.operators.joins import join_small
from rankflow.session import materialize

#: Nodes that become one, and levels that a block spans.
FANOUT, BLOCK_LEVELS = 16, 3

_OUTER = "tree string, block long, before array<string>, after array<string>, subroot string, root string"


def record_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a record, in hexadecimal.  Every value goes in as its UTF-8 length,
    ``:`` and its text, null as ``-``, so different records give different bytes."""

    def field(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """A block's nodes, level by level up to the one that stands for it.  A tree of
    ``size`` nodes that fits into one block ends as soon as one node is left."""
    levels, width = [nodes], size
    for _ in range(BLOCK_LEVELS):
        if width == 1:
            break
        nodes = [_digest("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        levels.append(nodes)
        width = -(-width // FANOUT)
    return levels


def _siblings(levels: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """What stands before and after a node in its run, on every level of its block."""
    for nodes in levels[:-1]:
        first = place - place % FANOUT
        yield "".join(nodes[first:place]), "".join(nodes[place + 1 : first + FANOUT])
        place //= FANOUT


def _top_of_block(nodes: pd.DataFrame) -> pd.DataFrame:
    size = int(nodes["size"].iloc[0])
    top = _levels(nodes.sort_values("slot")["digest"].tolist(), size)[-1]
    slot = int(nodes["slot"].iloc[0]) // FANOUT**BLOCK_LEVELS
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "slot": slot, "digest": top, "size": -(-size // FANOUT**BLOCK_LEVELS)})


def _outer_nodes(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """For every node, the outer nodes of the block that lies below it."""
    nodes, above = nodes.sort_values("slot"), outer.iloc[0]
    levels = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))
    paths = [list(zip(*_siblings(levels, i), strict=True)) or [(), ()] for i in range(len(nodes))]
    return pd.DataFrame(
        {
            "tree": nodes["below"],
            "block": nodes["below_block"],
            "before": [[*before, *above["before"]] for before, _ in paths],
            "after": [[*after, *above["after"]] for _, after in paths],
            "subroot": nodes["subroot"].fillna(above["subroot"]) if above["subroot"] else nodes["subroot"],
            "root": above["root"],
        }
    )


def _proofs(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Finishes a block of records: proof, and the root that the claimed record leads to."""
    nodes, above = nodes.sort_values("slot"), outer.iloc[0]
    levels = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))
    outside = list(zip(above["before"], above["after"], strict=True))
    proofs, folded = [], []
    for place, claimed in enumerate(nodes["claimed"]):
        path = [*_siblings(levels, place), *outside]
        proofs.append(_digest("".join([before + after for before, after in path])))
        for before, after in path:
            claimed = _digest(before + claimed + after)
        folded.append(claimed)
    columns = {"doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": above["subroot"], "root": above["root"]}
    return pd.DataFrame({**columns, "proof_sha256": proofs, "folded_root": folded, "verified": [f == above["root"] for f in folded]})


def _in_blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"slot div {FANOUT**BLOCK_LEVELS}")).groupBy("tree", "block")


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """The stored tables of block tops above ``nodes``, up to one node per tree."""
    tables = []
    while not tables or not tables[-1].where("size > 1").isEmpty():
        below = tables[-1] if tables else nodes
        tops = _in_blocks(below.select("tree", "slot", "digest", "size")).applyInPandas(_top_of_block, "tree string, slot long, digest string, size long")
        tables.append(materialize(tops))
    return tables


def _down(tables: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Outer nodes of the blocks below ``tables``, given those of the highest table's."""
    for table in reversed(tables):
        inside = {"below": F.col("tree"), "below_block": F.col("slot"), "subroot": F.lit(None).cast("string")}
        nodes = table if "below" in table.columns else table.withColumns(inside)
        outer = materialize(_in_blocks(nodes).cogroup(outer.groupBy("tree", "block")).applyInPandas(_outer_nodes, _OUTER))
    return outer


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``slot``, a node's place in its tree, and ``size``, the tree's nodes."""
    placed = with_slots(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order), "tree")
    return materialize(join_small(placed, nodes.groupBy("tree").agg(F.count("*").alias("size")), ["tree"]))


def prove_records(docs: DataFrame, columns: Sequence[str], claimed: Sequence[str] | None = None, group: str = "source") -> DataFrame:
    """The manifest of ``docs`` with a proof for every record, checked against it.

    A leaf is the digest of ``columns``; leaves ascend by ``doc_id`` in the tree of
    their ``group``.  ``claimed`` names the columns to check instead, in the same order,
    as received from elsewhere; by default a record is checked against itself.

    Returns doc_id, leaf, subroot (the group's), root, proof_sha256 (digest of all
    nodes of the proof from leaf to root), folded_root (what the claimed record
    and the proof lead to) and verified.  A null group is a group of its own and comes
    first, a null doc_id comes first in its group, and rows that repeat an id are
    leaves each, by their digest.  An empty table gives no rows; other columns are
    ignored.
    """
    leaf = record_digest(columns)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = materialize(docs.select(tree, "doc_id", leaf.alias("digest"), (record_digest(claimed) if claimed else leaf).alias("claimed")))
    nodes = _placed(leaves, ["doc_id", "digest", "claimed"])
    trees = _grown(nodes)
    groups = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("below"), F.lit(0).cast("long").alias("below_block"), "digest", F.col("digest").alias("subroot"))
    groups = _placed(groups, ["below"])
    forest = _grown(groups)
    top = forest[-1].selectExpr("tree", "slot as block", "array() as before", "array() as after", "string(null) as subroot", "digest as root")
    outer = _down(trees[:-1], _down([groups, *forest[:-1]], top))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _in_blocks(nodes).cogroup(outer.groupBy("tree", "block")).applyInPandas(_proofs, schema)
