"""Maximum matching between two kinds of rows, as joins and aggregations.

Each phase grows alternating paths from all unmatched left nodes at once, level by
level.  A right node joins the path that reaches it first, so paths of different
starts never share a node.  A path that ends at an unmatched right node gives one
pair more, and one such path per start is applied.  When no path ends that way, the
matching is as large as any can be.

Every level and phase is stored, so plans stay small and a lost executor repeats one
level.  Parts of few edges are matched one by one instead, each path after the other,
and are shuffled once.  No larger part is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.operators.joins import join_small
from rankflow.session import materialize


#: Edges up to which a part is matched by itself.
FEW_EDGES = 1_000


def maximum_matching(edges: DataFrame, few_edges: int = FEW_EDGES) -> DataFrame:
    """Pairs ``left``, ``right`` of a largest set of ``edges`` without a shared node.

    ``edges`` has ``part``, ``left`` and ``right``.  Parts must not share nodes; those of
    more than ``few_edges`` edges are matched together, in phases.  The same edges always
    give the same pairs.
    """
    edges = materialize(edges.select("part", "left", "right").distinct())
    large = materialize(edges.groupBy("part").count().where(F.col("count") > few_edges).select("part"))
    rest = join_small(edges, large, ["part"], "left_anti").groupBy("part").agg(F.array_sort(F.collect_list(F.struct("left", "right"))).alias("edges"))
    matched = rest.select("edges.left", "edges.right").mapInArrow(_match_each, T.StructType(edges.schema.fields[1:]))
    if large.isEmpty():
        return materialize(matched)
    return materialize(matched).unionByName(_match_in_phases(materialize(join_small(edges, large, ["part"], "left_semi"))))


def _match_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each row's edges."""
    for batch in batches:
        lefts, rights = [], []
        for left, right in zip(*batch.columns, strict=True):
            pairs = match_part(left.as_py(), right.as_py())
            lefts += pairs.keys()
            rights += pairs.values()
        types = [column.type.value_type for column in batch.columns]
        yield pa.record_batch([pa.array(lefts, types[0]), pa.array(rights, types[1])], names=["left", "right"])


def match_part(lefts: list, rights: list) -> dict:
    """A largest matching of the edges from ``lefts`` to ``rights``, by one shortest
    alternating path after the other."""
    choices: dict = {}
    for left, right in zip(lefts, rights, strict=True):
        choices.setdefault(left, []).append(right)
    pairs, owners = {}, {}
    for start in choices:
        tips, via, end = [start], {}, None
        for left in tips:
            for right in choices[left]:
                if right not in via:
                    via[right] = left
                    if right not in owners:
                        end = right
                        break
                    tips.append(owners[right])
            if end is not None:
                break
        while end is not None:
            left = via[end]
            owners[end] = left
            pairs[left], end = end, pairs.get(left)
    return pairs


def _match_in_phases(edges: DataFrame) -> DataFrame:
    """A part whose matching can't grow is left out of later phases."""
    pairs = edges.select("left", "right").where("false")
    while True:
        levels = _alternating_paths(edges, pairs)
        ends = reduce(DataFrame.unionByName, levels).where("owner is null")
        chosen = materialize(ends.groupBy("part", "root").agg(F.min(F.struct(F.size("path"), F.col("right"), F.col("path"))).alias("end")))
        if chosen.isEmpty():
            return pairs
        gained = materialize(chosen.select(F.inline("end.path")))
        pairs = materialize(pairs.join(gained, "right", "left_anti").select("left", "right").unionByName(gained))
        edges = materialize(join_small(edges, chosen.select("part").distinct(), ["part"], "left_semi"))


def _alternating_paths(edges: DataFrame, pairs: DataFrame) -> list[DataFrame]:
    """Right nodes in the order in which they are reached: ``part``, ``right``, ``root`` (the
    left node that the path starts from), ``path`` (the pairs it would make) and
    ``owner`` (the left node now paired with ``right``, null if none)."""
    no_pairs = F.array().cast(f"array<struct<left:{edges.schema['left'].dataType.simpleString()},right:{edges.schema['right'].dataType.simpleString()}>>")
    lone = edges.select("part", "left").distinct().join(pairs, "left", "left_anti")
    tips = lone.select("part", "left", F.col("left").alias("root"), no_pairs.alias("path"))
    levels: list[DataFrame] = []
    while True:
        steps = edges.join(tips, ["part", "left"])
        if levels:
            steps = steps.join(reduce(DataFrame.unionByName, levels).select("right"), "right", "left_anti")
        # Drawn by a hash, so that one left node isn't the first for all its neighbours.
        first = F.min(F.struct(F.xxhash64("left", "right"), "left", "root", "path")).alias("via")
        reached = steps.groupBy("part", "right").agg(first).join(pairs.withColumnRenamed("left", "owner"), "right", "left")
        pair = F.struct(F.col("via.left").alias("left"), F.col("right"))
        level = materialize(reached.select("part", "right", "via.root", F.array_append("via.path", pair).alias("path"), "owner"))
        levels.append(level)
        tips = level.where("owner is not null").select("part", F.col("owner").alias("left"), "root", "path")
        if tips.isEmpty():
            return levels
