"""Exact top-k search by inner product over an impact-ordered index.

Vectors are indexed in blocks, as whole numbers.  Each number is cut into parts of
descending size, its quantised impact first, and a segment of the index holds one such
part of all numbers of the block.  Segments are added to the scores of a whole block of
queries at once.  After each, what the later segments can still add is bounded.  Only
when that proves all but a few vectors out does a search stop, and the possible members
are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.vectors import matrix, usable
from rankflow.session import materialize

#: Vectors in an index block, queries in a query block.
BLOCK, QUERIES = 8_192, 256
#: Bits of impact in the first segment and in each later one.
FIRST_BITS, MORE_BITS = 5, 3
#: Possible members per wanted result at which scoring them exactly is cheaper.
FEW = 16
#: Parts that the vectors are divided into, and query blocks that meet a part together.
PARTS, MET_TOGETHER = 256, 32


class ImpactIndex:
    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        #: Most vectors that share an id: k ids are among the best k times as many.
        self.repeats = int(np.unique(ids, return_counts=True)[1].max())
        #: (most that later segments add to a number, this segment's part of all numbers).
        self.segments = []
        rest, shift = values, max(int(np.abs(values).max(initial=0)).bit_length() - FIRST_BITS, 0)
        while True:
            part = rest >> shift << shift
            rest = rest - part
            self.segments.append(((1 << shift) - 1, part.T.astype(np.float64)))
            if not shift:
                break
            shift = max(shift - MORE_BITS, 0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best ids of each query by their best score, ties to the smaller id: positions
        of the queries, ids and scores.  A query's own id takes no part."""
        reach = k * self.repeats
        other = self.ids[None, :] != query_ids[:, None]
        scores = np.where(other, 0.0, -np.inf)
        asked = queries.astype(np.float64)
        rising, falling = asked.clip(0).sum(axis=1, keepdims=True), asked.clip(None, 0).sum(axis=1, keepdims=True)
        possible = other
        for left, segment in self.segments:
            scores += asked @ segment
            if len(self.ids) > reach:
                # The best of so many stretches, each with a vector that is sure of its score.
                stretches = np.linspace(0, len(self.ids), min(16 * reach, len(self.ids)), endpoint=False).astype(int)
                bests = np.maximum.reduceat(scores, stretches, axis=1)
                sure = np.partition(bests, -reach, axis=1)[:, -reach, None] + left * falling
                possible = other & (scores + left * rising >= sure)
                if possible.sum() <= FEW * reach * len(queries):
                    break
        query, place = np.nonzero(possible)
        exact = np.einsum("ij,ij->i", queries[query], self.values[place])
        return _best(query, self.ids[place], exact, k)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best ids of each query, ties to the smaller id."""
    order = np.lexsort([ids, -scores, query])
    query, ids, scores = query[order], ids[order], scores[order]
    # An id that repeats counts once, by its best score.
    first = np.sort(np.unique(np.stack([query, ids]), axis=1, return_index=True)[1])
    query, ids, scores = query[first], ids[first], scores[first]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], ids[best], scores[best]


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes each that hold all of them."""
    kinds = (np.int8, np.int16, np.int32, np.int64)
    low, high = numbers.min(), numbers.max()
    return numbers.astype(next(kind for kind in kinds if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max)).tobytes()


def _unpacked(packed: bytes, rows: int, length: int) -> np.ndarray:
    return np.frombuffer(packed, f"i{len(packed) // (rows * length)}").astype(np.int64).reshape(rows, length)


def _in_blocks(rows: DataFrame, size: int, scale: int) -> DataFrame:
    """Vectors as integers ``floor(scale * x)``, many to a row."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(length: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*waiting.pop(length), strict=True))
            return pa.record_batch([pa.array([length], pa.int32()), pa.array([ids.tobytes()]), pa.array([_packed(values)])], names=["length", "ids", "numbers"])

        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                for at in range(0, own.num_rows, size):
                    part = own.slice(at, size)
                    numbers = np.floor(scale * matrix(part.column("vector"))).astype(np.int64)
                    waiting.setdefault(length, []).append((part.column("id").to_numpy(), numbers))
                    if sum(len(ids) for ids, _ in waiting[length]) >= size:
                        yield block(length)
        for length in list(waiting):
            yield block(length)

    return rows.mapInArrow(gather, "length int, ids binary, numbers binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best vectors.

    Both tables need ``vec_id`` and ``embedding``.  A vector's own id is never
    among its results, and an id that repeats is one result, with the best score of
    its vectors.  Vectors that are null, empty or not finite take no part; vectors of
    different length aren't compared.  With fewer than k others, all are returned.
    """
    tables = []
    for table, size in ((vectors, BLOCK), (queries, QUERIES)):
        rows = table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), F.size("embedding").alias("length"))
        rows = materialize(rows.distinct())
        # Dealt evenly, as every block costs a search per query, however small it is.
        tables.append(materialize(_in_blocks(rows.repartition(rows.count() // size + 1), size, scale)))
    vector_blocks, query_blocks = tables
    # Every vector block meets every query block, spread over a grid of cells.
    parts, groups = max(min(vector_blocks.count(), PARTS), 1), query_blocks.count() // MET_TOGETHER + 1
    cell = lambda cells: F.pmod(F.xxhash64("ids"), F.lit(cells)).cast("int")
    every = lambda cells: F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))
    asking = query_blocks.withColumn("asks", F.lit(True)).withColumn("group", cell(groups)).withColumn("part", every(parts))
    held = vector_blocks.withColumn("asks", F.lit(False)).withColumn("group", every(groups)).withColumn("part", cell(parts))
    # Both are dealt out by cell, queries first, so no table is sent whole to the driver or a task.
    place = ["length", "part", "group"]
    met = asking.unionByName(held).repartition(parts * groups, *place).sortWithinPartitions(*place, F.desc("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, asked = None, []

        def found() -> Iterator[pa.RecordBatch]:
            for query_ids, _, (query, ids, scores) in asked:
                yield pa.record_batch([pa.array(query_ids[query]), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if here != (now := tuple(row[name] for name in place)):
                    yield from found()
                    here, asked = now, []
                ids = np.frombuffer(row["ids"], np.int64)
                numbers = _unpacked(row["numbers"], len(ids), row["length"])
                if row["asks"]:
                    asked.append((ids, numbers, (np.empty(0, np.int64),) * 3))
                elif asked:
                    index = ImpactIndex(ids, numbers)
                    for i, (query_ids, queries, before) in enumerate(asked):
                        more = index.search(query_ids, queries, k)
                        asked[i] = query_ids, queries, _best(*map(np.concatenate, zip(before, more, strict=True)), k)
        yield from found()

    found = met.select(*place, "asks", "ids", "numbers").mapInArrow(search, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.selectExpr("query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
