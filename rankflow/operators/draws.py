"""Seeded draws that pick one winner per contest.

Two lotteries are offered:

* ``positional``: the winner of a contest with n bidders is the bidder at
  0-based position p(n) in the bidders' input order, where p(n) is the first
  entry of a Fisher-Yates shuffle of 0..n-1 driven by a 32-bit MT19937
  generator seeded with ``seed`` (masked rejection sampling, taking
  i = n-1 down to 1).  This is NumPy's legacy ``RandomState(seed)
  .permutation(n)[0]``, which is also what a seeded pandas ``sample(n=1)``
  draws.  Because the generator restarts for every contest, the winning
  position depends only on n.
* ``hash``: the winner is the bidder with the smallest MD5 digest of
  ``'<seed>|<round>|<team id>'``, ties to the smaller id.  It needs no input
  order and no size limit, and changes with the seed, so it can be rerun with
  many seeds to study fairness.

Both return one row per contest and are built from aggregations with
map-side combining; no contest is gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators.ordinal import group_stats, pick_nth
from rankflow.session import materialize

#: Bidders up to which a contest's positions are shuffled in memory (8 bytes each).
SHUFFLED_IN_MEMORY = 1 << 22
#: Random numbers drawn at a time for larger contests, whose draws are traced instead.
TRACE_BLOCK = 1 << 20


def draw_position(n: int, seed: int) -> int:
    """p(n): the 0-based winning position in a contest of n bidders (below 2^32,
    the range of the generator's numbers)."""
    if not 0 < n < 1 << 32:
        raise ValueError("a contest has between 1 and 2^32 - 1 bidders")
    if n <= SHUFFLED_IN_MEMORY:
        return int(np.random.RandomState(seed).permutation(n)[0])
    return traced_position(n, seed)


def traced_position(n: int, seed: int, block: int = TRACE_BLOCK) -> int:
    """p(n) without the shuffled positions.

    The shuffle swaps i with a drawn j(i) <= i, for i from n-1 down to 1.  Read
    backwards, the entry that ends at 0 moves to i whenever j(i) is where it
    stands.  So the draws are made once to keep the generator's state before
    every block, then block by block from the last to the first.
    """
    generator = np.random.RandomState(seed)
    numbers = lambda: generator.randint(0, 1 << 32, block, dtype=np.uint32)
    i, blocks = n - 1, []
    while i > 0:
        blocks.append((generator.get_state(), i))
        i -= len(_swaps(numbers(), i))
    place = 0
    for state, i in reversed(blocks):
        generator.set_state(state)
        swaps = _swaps(numbers(), i)
        while len(hits := np.flatnonzero(swaps == place)):
            swaps, place = swaps[: hits[-1]], i - int(hits[-1])
    return place


def _swaps(numbers: np.ndarray, i: int) -> np.ndarray:
    """j(i), j(i-1), ... as far as the random ``numbers`` reach: each is cut to the
    bits of the current i and passed over when still above it."""
    parts = [numbers[:0]]
    while len(numbers) and i > 0:
        bits = i.bit_length()
        wanted = i - (1 << (bits - 1)) + 1  # draws with this many bits
        drawn = numbers[: min(2 * wanted + 16, 1 << 16)] & np.uint32((1 << bits) - 1)
        taken, before = drawn <= i, None
        while before is None or not np.array_equal(taken, before):
            before = taken
            taken = drawn <= i - (np.cumsum(before) - before)
        places = np.flatnonzero(taken)[:wanted]
        numbers = numbers[places[-1] + 1 if len(places) == wanted else len(drawn) :]
        parts.append(drawn[places])
        i -= len(places)
    return np.concatenate(parts)


def draw_positions(sizes: DataFrame, size_col: str, seed: int, out_col: str = "_p") -> DataFrame:
    """Adds ``out_col`` = p(size) to a DataFrame of distinct contest sizes.

    Distinct sizes of contests over N bidders number at most sqrt(2N), so
    this table stays small; each size is computed once, in parallel.
    """

    @F.pandas_udf("bigint")
    def _p(s: pd.Series) -> pd.Series:
        memo: dict[int, int] = {}

        def one(n: int) -> int:
            if n not in memo:
                memo[n] = draw_position(n, seed)
            return memo[n]

        return s.map(lambda n: one(int(n))).astype("int64")

    # Marked nondeterministic only so the optimizer keeps it on this small
    # table instead of moving it above joins onto every contest row.
    return sizes.withColumn(out_col, _p.asNondeterministic()(F.col(size_col)))


def positional_winners(
    bidders: DataFrame, keys: list[str], order_col: str, seed: int, rows_per_bucket: int = 1 << 15
) -> DataFrame:
    """One row per contest: ``keys``, ``bidders`` (count) and the winning row's
    columns, the bidder at position p(count) in ``order_col`` order.

    The per-contest targets (one row per contest) are checkpointed when the
    session has a checkpoint folder, so the draw table is computed once."""
    stats = group_stats(bidders, keys, order_col)
    sizes = draw_positions(stats.select("_n").distinct(), "_n", seed)
    targets = materialize(stats.join(sizes, "_n"))
    won = pick_nth(bidders, keys, order_col, targets, rows_per_bucket)
    return won.withColumnRenamed("_n", "bidders")


def digest_of(seed: int | Column, round_no: int, id_col: str) -> Column:
    """What a bidder draws in the ``hash`` lottery: the smallest of a contest wins."""
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat(seed_text, F.lit(f"|{round_no}|"), F.col(id_col)))


def hash_winners(bidders: DataFrame, keys: list[str], id_col: str, seed: int | Column, round_no: int) -> DataFrame:
    """One row per contest: ``keys``, ``bidders`` (count) and the winning
    row's columns, the bidder with the smallest digest of
    ``'<seed>|<round_no>|<id>'``, ties to the smaller id.  ``seed`` may be a
    column, so one job can run a lottery per seed value."""
    digest = digest_of(seed, round_no, id_col)
    cols = [c for c in bidders.columns if c not in keys]
    best = bidders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bidders"),
        F.min(F.struct(digest.alias("_d"), F.col(id_col).alias("_id"), *[F.col(c) for c in cols])).alias("_w"),
    )
    return best.select(*keys, "bidders", *[F.col("_w")[c].alias(c) for c in cols])


def hash_winners_by_seed(
    bidders: DataFrame, keys: list[str], id_col: str, line_col: str, seeds: Sequence[int], round_no: int, bids_col: str
) -> DataFrame:
    """The ``hash`` lottery held once per seed, for at most 63 seeds: ``keys``, ``line_col``
    and ``won``, one row per contest and bidder that wins it under some seed.

    Bit i of ``bids_col`` and of ``won`` stands for ``seeds[i]``: whether the row bids,
    and whether it wins.  So a bidder is one row, however many lotteries it takes part
    in.  Digests are compared by their first 60 bits, as numbers, which aggregate without
    sorting; of n bidders, two share the smallest with a chance of about n in 2^60, and
    then either one wins.
    """
    bit = [F.lit(1 << i).cast("bigint") for i in range(len(seeds))]
    drawn = [F.conv(F.substring(digest_of(seed, round_no, id_col), 1, 15), 16, 10).cast("bigint") for seed in seeds]
    lines = [f"_line{i}" for i in range(len(seeds))]
    best = bidders.groupBy(*keys).agg(
        *[F.min_by(line_col, F.when(F.col(bids_col).bitwiseAND(b) != 0, d)).alias(c) for b, d, c in zip(bit, drawn, lines)]
    )
    won = reduce(Column.bitwiseOR, [F.when(F.col(c) == F.col(line_col), b).otherwise(F.lit(0).cast("bigint")) for b, c in zip(bit, lines)])
    winners = best.select(*keys, *lines, F.explode(F.array_distinct(F.array(*lines))).alias(line_col))
    return winners.where(F.col(line_col).isNotNull()).select(*keys, line_col, won.alias("won"))
