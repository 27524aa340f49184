"""Near-duplicate embeddings by comparing all vectors, block by block.

Vectors are dealt into blocks that fit in memory, and every two blocks are
compared by one matrix product.  No pair is left out, so links are neither lost in
crowds of similar vectors nor between two that are alone in a large table; the work
grows with the square of the number of different vectors.  Links aren't listed: of
two blocks only the number of links per vector is kept, and which vectors they
connect, so a crowd takes no more room than as many scattered vectors.

Equal vectors count as one throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.components import connected_components
from rankflow.llm.vectors import matrix, usable
from rankflow.session import materialize

#: Mean size of a block's vectors, and the rows compared at a time.
BLOCK_BYTES, STRIP = 4 << 20, 256

BLOCKS = "length int, block long, ids binary, copies binary, vectors binary"


def _packed(rows: pa.Table) -> pa.Table:
    """A block as one row, its vectors scaled to length one."""
    vectors = matrix(rows.column("vector").combine_chunks())
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme values would overflow
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    numbers = [rows.column(name).to_numpy().tobytes() for name in ("id", "copies")]
    keys = [rows.column(name)[:1].combine_chunks() for name in ("length", "block")]
    return pa.table([*keys, *(pa.array([x], pa.binary()) for x in (*numbers, vectors.tobytes()))], names=["length", "block", "ids", "copies", "vectors"])


def link_blocks(unit: np.ndarray, copies: np.ndarray, others: np.ndarray, other_copies: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, ...]:
    """How many copies each row of both blocks links with, and its hub: a row of
    ``others`` shared by all rows that links between the blocks connect, or -1.

    With ``same``, both are one block, and each pair of its rows is taken once.
    """
    # Single precision decides all but the pairs within its rounding error.
    doubt = (unit.shape[1] + 2) * 2.0**-23
    short, wide = unit.astype(np.float32), others.astype(np.float32).T
    found, other_found = np.zeros(len(unit), np.int64), np.zeros(len(others), np.int64)
    first, hubs = np.full(len(unit), -1), np.arange(len(others))
    for at in range(0, len(unit), STRIP):
        cosine = short[at : at + STRIP] @ wide
        close = cosine >= threshold - doubt
        for row in np.flatnonzero(close.any(axis=1)):
            near = np.flatnonzero(close[row])
            if same:
                near = near[near > at + row]
            unsure = cosine[row, near] < threshold + doubt
            if unsure.any():
                unsure[unsure] = others[near[unsure]] @ unit[at + row] < threshold
                near = near[~unsure]
            if not len(near):
                continue
            found[at + row] = other_copies[near].sum()
            other_found[near] += copies[at + row]
            first[at + row] = near[0]
            joined = hubs[near]
            if (joined != joined[0]).any():
                hubs[np.isin(hubs, joined)] = joined.min()
    return found, np.where(first >= 0, hubs[first], -1), other_found, np.where(other_found > 0, hubs, -1)


def _compare(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                length, same, *packed = (column[at].as_py() for column in batch.columns)
                ids, copies, other_ids, other_copies = (np.frombuffer(packed[k], np.int64) for k in (0, 1, 3, 4))
                unit, others = (np.frombuffer(packed[k]).reshape(-1, length) for k in (2, 5))
                found, hubs, other_found, other_hubs = link_blocks(unit, copies, others, other_copies, threshold, same)
                for own, count, hub in ((ids, found, hubs), (other_ids, other_found, other_hubs)):
                    linked = np.flatnonzero(count)
                    yield pa.record_batch([pa.array(x) for x in (own[linked], count[linked], other_ids[hub[linked]])], names=["id", "others", "hub"])

    return compare


def _linked(alike: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``others`` and ``hub`` of linked vectors, a row for each two blocks
    that link them: the number of links, and a vector that they lead to."""
    size = alike.agg(F.sum(8 * F.col("length").cast("long"))).first()[0] or 0
    dealt = alike.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(size // BLOCK_BYTES + 1)))
    blocks = materialize(dealt.select("length", "block", "id", "copies", "vector").groupBy("length", "block").applyInArrow(_packed, BLOCKS))
    others = blocks.toDF("length", "other_block", "other_ids", "other_copies", "other_vectors")
    # Blocks are read where they are compared; a join by length would send all to one task.
    pairs = blocks.join(others.hint("shuffle_replicate_nl"), (blocks.length == others.length) & (F.col("block") <= F.col("other_block")))
    same = (F.col("block") == F.col("other_block")).alias("same")
    pairs = pairs.select(blocks.length, same, "ids", "copies", "vectors", "other_ids", "other_copies", "other_vectors")
    return materialize(pairs.mapInArrow(_compare(threshold), "id long, others long, hub long"))


def link_embeddings(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors``, which
    needs ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows with a cosine of ``threshold`` or more,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept`` tells
    whether that is the row's own.  Vectors that are null, empty, zero or not finite
    link with nothing, nor do vectors of different length.  Rows that repeat a
    vec_id count as vectors of their own.  All links are found.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    good = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    alike = materialize(rows.where(good).groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    alike = materialize(alike.withColumn("id", F.monotonically_increasing_id()).withColumn("length", F.size("vector")))
    links = _linked(alike, threshold)
    others = links.groupBy("id").agg(F.sum("others").alias("others"))
    parts = connected_components(links.selectExpr("id as a", "hub as b")).withColumnRenamed("node", "id")
    classes = alike.join(others, "id", "left").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = classes.join(names, "component").select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where(good).join(found, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(good, F.lit(False))).selectExpr("vec_id", "0L as n_links", "vec_id as component_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
