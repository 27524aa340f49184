"""The allocation under many lottery seeds at once.

Every seed is an allocation of its own, with the hash draw and the three rounds of
:mod:`rankflow.plans.allocation`.  A team is one row here: bit i of a ``bigint`` says
what holds for it under ``seeds[i]``, so the joins between rounds carry as many rows as
one allocation does.

Round one leaves the same domains taken under every seed, all that were bid for, and
the same cohorts with teams waiting.  So the fallback step after it is done once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators.draws import hash_winners_by_seed
from rankflow.plans.allocation import promote_fallback, taken_domains
from rankflow.session import materialize

#: Seeds that one pass can hold: the bits of a bigint without its sign.
MOST_SEEDS = 63


def allocate_by_seed(prepared: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """One row per team of :func:`rankflow.plans.allocation.prepare_preferences`: line_no,
    team_id, and ``first``, ``second`` and ``third``, the seeds under which it is given the
    domain that it ranks there.  First choices are given in round one, and nothing else is."""
    if not 0 < len(seeds) <= MOST_SEEDS:
        raise ValueError(f"takes 1 to {MOST_SEEDS} seeds")
    every_seed = F.lit((1 << len(seeds)) - 1).cast("bigint")
    teams = prepared.select("line_no", "team_id", "cohort", "d1", "d2", "d3", every_seed.alias("waiting"))
    state = materialize(_award(teams, _contests(teams, "d1", 1, seeds), "round1"))

    under_one_seed = F.when(F.col("round1").bitwiseAND(F.lit(1)) != 0, F.col("d1"))
    taken = materialize(taken_domains(state.withColumn("award", under_one_seed)))
    state = promote_fallback(state.drop("d1").withColumn("_d2", F.col("d2")), taken)
    state = materialize(state.withColumn("kept", F.col("d2") == F.col("_d2")).drop("_d2"))

    contests = materialize(_contests(state, "d2", 2, seeds))
    taken_by_seed = taken.select("cohort", "domain", every_seed.alias("taken")).unionByName(
        contests.groupBy("cohort", "domain").agg(F.bit_or("won").alias("taken"))
    )
    state = _award(state.drop("d2"), contests, "round2").join(
        taken_by_seed.withColumnRenamed("domain", "d3"), ["cohort", "d3"], "left"
    )
    state = materialize(state.withColumn("waiting", _without(F.col("waiting"), F.coalesce("taken", _none()))).drop("taken"))

    state = _award(state, _contests(state, "d3", 3, seeds), "round3")
    in_round2 = lambda kept: F.when(F.col("kept") == kept, F.col("round2")).otherwise(_none())
    return state.select(
        "line_no", "team_id", F.col("round1").alias("first"), in_round2(True).alias("second"),
        in_round2(False).bitwiseOR(F.col("round3")).alias("third"),
    )


def _none() -> Column:
    return F.lit(0).cast("bigint")


def _without(seeds: Column, others: Column) -> Column:
    return seeds.bitwiseAND(F.bitwise_not(others))


def _contests(state: DataFrame, bid_col: str, round_no: int, seeds: Sequence[int]) -> DataFrame:
    """The winners of a round.  A team bids ``bid_col`` under the seeds in ``waiting``."""
    bidders = state.filter((F.col("waiting") != 0) & (F.col(bid_col) != "")).select(
        "line_no", "team_id", "cohort", F.col(bid_col).alias("domain"), "waiting"
    )
    return hash_winners_by_seed(bidders, ["cohort", "domain"], "team_id", "line_no", seeds, round_no, "waiting")


def _award(state: DataFrame, contests: DataFrame, round_col: str) -> DataFrame:
    """Adds the seeds under which a team wins this round, and takes them from ``waiting``."""
    awarded = state.join(contests.select("line_no", "won"), "line_no", "left").withColumn(round_col, F.coalesce("won", _none()))
    return awarded.withColumn("waiting", _without(F.col("waiting"), F.col(round_col))).drop("won")
