"""Near-duplicate documents by SimHash, linked exactly within a bit distance.

Two fingerprints that differ in at most t bits must, for any division of the
bits into parts and any limits t_i with sum(t_i + 1) = t + 1, differ in at most
t_i bits of some part i.  (If every part had more, they would add up to more
than t.)  A part of limit -1 is not looked at.  So candidates are found by
looking up, part by part, all values within t_i bits, and are then compared in full.

How the parts are cut and how the limits are spread changes the work and never
the result.  Bits that are set together go into one part, which leaves the
others more selective, and dynamic programming picks the limits with the least
expected work, as estimated on a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.components import connected_components
from rankflow.operators.joins import join_small
from rankflow.session import materialize

BITS = 64
#: Fingerprints on which the work is estimated; results don't depend on them.
ESTIMATE_ON = 4_000
#: Looking up one more value costs about as much as comparing this many pairs.
LOOKUP_COST = 100
#: Rows under one looked-up value that a task compares; larger groups are divided.
GROUP_ROWS = 40_000
#: In groups up to this size all links are given, in larger ones enough to connect.
SMALL_GROUP = 100
_HASHED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int, seed: int = 42) -> int:
    """SimHash of a text over its shingles of ``words`` words, repeats included.

    A-Z count as lower case and words end at ASCII white space.  A text of
    fewer words is one shingle, and a text without words has fingerprint 0.
    """
    data = np.frombuffer(text.lower(), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    after_space = np.concatenate([[True], space[:-1]])
    kept = ~(space & after_space)
    line = np.where(space, 32, data)[kept].astype(np.uint8).tobytes().rstrip(b" ")
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(line)]])
    width = min(words, len(starts))
    starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _HASHED_AT_ONCE):
        spans = zip(starts[at : at + _HASHED_AT_ONCE].tolist(), ends[at : at + _HASHED_AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash and fingerprint (a signed long with the 64 bits) of each row."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in pc.cast(batch.column("text"), pa.binary())]
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.array(prints, np.uint64).view(np.int64))]
            yield pa.record_batch(columns, names=["doc_id", "text_hash", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return narrow.mapInArrow(digest, "doc_id long, text_hash long, fingerprint long")


def plan_lookups(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, int]]:
    """(mask of a part's bits, bits that may differ in it), for the parts in use.

    ``sample`` holds fingerprints from a table of ``total`` of them.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits - bits.mean(axis=0) if len(bits) else np.zeros((1, BITS))
    size = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    together = np.abs(spread.T @ spread) / np.outer(size, size)
    pairs = np.random.default_rng(3).integers(0, max(len(sample), 1), (2, 200_000))
    differing = sample[pairs[0]] ^ sample[pairs[1]] if len(sample) > 1 else np.zeros(0, np.uint64)
    differing = differing[differing != 0]
    best = (np.inf, [])
    for parts in range(1, distance + 2):
        masks, free = [], list(range(BITS))
        for part in range(parts):
            own = [min(free, key=lambda b: size[b])]
            free.remove(own[0])
            while len(own) < BITS // parts + (part < BITS % parts):
                own.append(max(free, key=lambda b: together[b, own].sum()))
                free.remove(own[-1])
            masks.append(sum(1 << b for b in own))
        # cheapest[s]: least work with sum(limit + 1) = s over the parts so far.
        cheapest = {0: (0.0, [])}
        for mask in masks:
            near = np.bitwise_count(differing & np.uint64(mask))
            width, step = mask.bit_count(), {}
            for limit in range(-1, distance + 1):
                lookups = sum(comb(width, k) for k in range(1, limit + 1)) + (limit >= 0)
                # Between close and equally likely: no estimate may be zero.
                share = max((near <= limit).mean() if len(near) else 0, lookups / 2.0**width) if limit >= 0 else 0
                work = total * lookups * LOOKUP_COST + total**2 / 2 * share
                for spent, (cost, chosen) in cheapest.items():
                    new = (cost + work, [*chosen, (mask, limit)])
                    if spent + limit + 1 <= distance + 1 and new[0] < step.get(spent + limit + 1, (np.inf,))[0]:
                        step[spent + limit + 1] = new
            cheapest = step
        best = min(best, cheapest[distance + 1], key=lambda c: c[0])
    return [(mask, limit) for mask, limit in best[1] if limit >= 0]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _groups(prints: DataFrame, lookups: list[tuple[int, int]]) -> DataFrame:
    """Every fingerprint under its own value of each part (``home``) and under the
    values within that part's limit."""
    tables = []
    for part, (mask, limit) in enumerate(lookups):
        bits = [1 << b for b in range(BITS) if mask >> b & 1]
        flips = [_signed(sum(c)) for k in range(1, limit + 1) for c in combinations(bits, k)]
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
        tables.append(prints.select(F.lit(part).alias("part"), own.alias("value"), F.lit(True).alias("home"), "fingerprint"))
        if flips:
            near = F.explode(F.array(*map(F.lit, flips))).alias("flip")
            probes = prints.select("fingerprint", own.alias("own"), near)
            tables.append(probes.select(F.lit(part), F.col("own").bitwiseXOR(F.col("flip")), F.lit(False), "fingerprint"))
    out = tables[0]
    for table in tables[1:]:
        out = out.union(table)
    return out


def _divided(groups: DataFrame) -> DataFrame:
    """Adds ``piece``: 0, or for groups too large for a task one of the pieces
    that together bring every two of its rows together."""
    large = groups.groupBy("part", "value").count().where(F.col("count") > GROUP_ROWS)
    large = materialize(large.selectExpr("part", "value", f"cast(ceil(2 * count / {GROUP_ROWS}) as int) as blocks"))
    if large.isEmpty():
        return groups.withColumn("piece", F.lit(0))
    sized = join_small(groups, large, ["part", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = sized.withColumn("block", F.expr("cast(pmod(xxhash64(fingerprint), blocks) as int)"))
    pieces = F.expr("transform(sequence(0, blocks - 1), b -> least(b, block) * blocks + greatest(b, block))")
    return own.withColumn("piece", F.explode(pieces)).drop("blocks", "block")


def _links_in_groups(distance: int):
    """Compares the rows of each group, which follow each other."""

    def links_of(prints: np.ndarray, home: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        ends = np.cumsum(sizes)
        small = np.repeat(sizes <= SMALL_GROUP, sizes)
        first = np.flatnonzero(home & small)
        counts = np.repeat(ends, sizes)[first] - first - 1
        for part in np.array_split(np.arange(len(first)), counts.sum() // 4_000_000 + 1):
            n = counts[part]
            a = np.repeat(first[part], n)
            b = a + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
            yield np.stack([prints[a[near]], prints[b[near]]])
        for end, size in zip(ends[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
            # Visits each fingerprint once and links those not reached before.
            left, found = np.unique(prints[end - size : end]), []
            while len(left):
                reached, left = [left[0]], left[1:]
                while reached and len(left):
                    one = reached.pop()
                    near = np.bitwise_count(left ^ one) <= distance
                    if near.any():
                        new = left[near]
                        found.append(np.stack([np.full(len(new), one), new]))
                        reached.extend(new)
                        left = left[~near]
            yield np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.uint64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "value", "piece", "home", "fingerprint"]
        waiting = [np.zeros(0, np.int64)] * len(names)
        for batch in chain(batches, [None]):
            if batch is not None:
                new = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
                waiting = [np.concatenate(x) for x in zip(waiting, new, strict=True)]
            size = len(waiting[0])
            changes = np.flatnonzero(np.any([x[1:] != x[:-1] for x in waiting[:3]], axis=0)) + 1
            # The last group may go on in the next batch.
            done = size if batch is None else int(changes[-1]) if len(changes) else 0
            if done:
                bounds = np.concatenate([[0], changes[changes < done], [done]])
                prints = waiting[4][:done].astype(np.int64).view(np.uint64)
                for a, b in links_of(prints, waiting[3][:done].astype(bool), np.diff(bounds)):
                    yield pa.record_batch([pa.array(x.view(np.int64)) for x in (np.ascontiguousarray(a), np.ascontiguousarray(b))], names=["a", "b"])
                waiting = [x[done:] for x in waiting]

    return compare


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``distance`` bits
    apart.  ``prints`` holds each ``fingerprint`` once.

    All links of a crowded group aren't given, only enough to connect the same
    fingerprints, so the rows stay in proportion to the input.
    """
    total = prints.count()
    if total < 2:
        return prints.selectExpr("fingerprint as a", "fingerprint as b").limit(0)
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(ESTIMATE_ON).collect()
    lookups = plan_lookups(np.array([r.fingerprint for r in sample], np.int64).view(np.uint64), total, distance)
    order = ["part", "value", "piece"]
    groups = _divided(_groups(prints, lookups)).repartition(*order).sortWithinPartitions(*order, F.desc("home"))
    return groups.mapInArrow(_links_in_groups(distance), "a long, b long")


def _grouped(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """The fingerprint table with ``component``, a number shared by a group, and
    ``component_id``, the group's smallest doc_id."""
    prints = materialize(with_fingerprints(docs, words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    nodes = connected_components(link_fingerprints(distinct.select("fingerprint"), distance))
    members = distinct.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(members.join(smallest, "component").select("fingerprint", "component", "component_id"))
    return prints.join(named, "fingerprint")


def group_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row.

    ``component_id`` is the smallest doc_id that links of at most ``distance``
    differing bits lead to.  Rows without a doc_id are grouped too, but never
    name a group, so one of only such rows has a null component_id.  Null texts
    count as empty, and all empty texts are alike.  Repeated rows are returned as
    often as they occur.  An empty table gives no rows; other columns are ignored.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _grouped(docs, words, distance).select("doc_id", digits, "component_id")


def keep_one_per_group(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with
    the smallest doc_id stays, and of rows that repeat it, one.

    Texts are not shuffled unless the keys of the dropped rows are too many to
    broadcast.
    """
    name = "_key"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    grouped = _grouped(docs, words, distance)
    rows = grouped.groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    # Ids sort before null, so a group with any id keeps a row that has one.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    stays = rows.groupBy("component").agg(F.min(key).alias("stays"))
    judged = rows.join(stays, "component").withColumn("goes", ~key.eqNullSafe(F.col("stays")))
    judged = materialize(judged.where("goes or rows > 1").select(F.struct("doc_id", "text_hash").alias(name), "goes"))
    keyed = docs.withColumn(name, F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")))
    kept = join_small(keyed, judged, [name], "left_anti")
    repeated = judged.where("not goes").select(name)
    if not repeated.isEmpty():
        kept = kept.unionByName(join_small(keyed, repeated, [name], "left_semi").dropDuplicates([name]))
    return kept.drop(name)
