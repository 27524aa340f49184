"""Ranked-choice allocation of project domains to teams, as Spark jobs.

Teams of a cohort rank project topics ``<domain>-<topic>``; within a cohort
each domain goes to at most one team.  Three rounds run in order:

1. every team bids its first domain ``d1``;
2. a fallback step rewrites every team's ``(d2, d3)``: when ``d2`` is taken,
   ``d3`` moves up if it is free, otherwise both are cleared.  "Taken" means
   awarded in the cohort, and the empty domain counts as taken while some
   team of the cohort has no award.  Teams still without award bid ``d2``;
3. ``d3`` is cleared when taken; teams still without award bid ``d3``.

Each contest (round, cohort, domain) has exactly one winner, chosen by a
seeded draw (:mod:`rankflow.operators.draws`); awards are final.  A team's
topic is its first token whose domain equals the award.

The whole job is joins and aggregations keyed by ``(cohort, domain)`` or by
``line_no``: no cohort is gathered into one task, so a cohort holding a large
share of all teams still spreads over the cluster.  Round states are
checkpointed so the plan does not grow round after round.

``compat=True`` selects the compatible mode, for results that must match
files made by earlier allocation runs: tokens are not trimmed, round 3
awards nothing, and topics match the award as a text prefix.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.preferences import (
    MANUAL_TOPIC,
    cohort_of,
    dedupe_three,
    ranked_domain,
    split_tokens,
    topic_for,
)
from rankflow.operators.draws import hash_winners, positional_winners
from rankflow.operators.joins import join_small
from rankflow.session import materialize

DEFAULT_SEED = 139


@dataclass(frozen=True)
class AllocationOptions:
    seed: int = DEFAULT_SEED
    draw: str = "positional"  # or "hash"
    compat: bool = False
    #: Extra key columns that separate independent allocations run in one
    #: job (for example a ``seed`` column: each value is its own lottery, and
    #: with the hash draw that column's value replaces ``seed``).
    scope: tuple[str, ...] = ()
    #: Contests with more bidders than this are ranked in range buckets of
    #: about this many rows instead of in one window partition.
    rows_per_bucket: int = 1 << 15

    def __post_init__(self):
        if self.draw not in ("positional", "hash"):
            raise ValueError(f"unknown draw {self.draw!r}")


# ---------------------------------------------------------------- acceptance

def _is_blank(team_id: F.Column) -> F.Column:
    return F.btrim(team_id, F.lit(" ")) == ""


def _repeated_ids(lines: DataFrame) -> DataFrame:
    """Team ids on two or more lines (partial aggregation, one row per id)."""
    return (
        lines.filter(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .filter(F.col("_lines") > 1)
        .select("team_id")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the allocation leaves out, with the first reason that applies:
    ``null_team_id``, ``blank_team_id`` or ``repeated_team_id`` (every line of
    an id used more than once, compared as exact text)."""
    rep = _repeated_ids(lines).withColumn("_rep", F.lit(True))
    tid = F.col("team_id")
    return (
        lines.select("line_no", "team_id")
        .join(rep, "team_id", "left")
        .withColumn(
            "reason",
            F.when(tid.isNull(), F.lit("null_team_id"))
            .when(_is_blank(tid), F.lit("blank_team_id"))
            .when(F.col("_rep"), F.lit("repeated_team_id")),
        )
        .filter(F.col("reason").isNotNull())
        .select("line_no", "team_id", "reason")
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines with a present, non-blank team id used on no other line."""
    ok = lines.filter(F.col("team_id").isNotNull() & ~_is_blank(F.col("team_id")))
    return join_small(ok, materialize(_repeated_ids(lines)), ["team_id"], "left_anti").select(*lines.columns)


# ---------------------------------------------------------------- preparation

def with_cohort(lines: DataFrame) -> DataFrame:
    return lines.withColumn("cohort", cohort_of("team_id"))


def with_choices(lines: DataFrame, trim: bool = True) -> DataFrame:
    return lines.withColumn("choices", split_tokens("options", trim=trim))


def with_ranked_domains(lines: DataFrame) -> DataFrame:
    """Adds d1, d2, d3: domains of the first three tokens, before repeats are
    removed.  Needs ``choices``."""
    return lines.withColumns({f"d{k}": ranked_domain("choices", k) for k in (1, 2, 3)})


def with_distinct_domains(lines: DataFrame) -> DataFrame:
    """Rewrites d1, d2, d3 keeping first occurrences and closing gaps."""
    d1, d2, d3 = dedupe_three("d1", "d2", "d3")
    return lines.withColumns({"d1": d1, "d2": d2, "d3": d3})


def rank_preferences(accepted: DataFrame, compat: bool = False) -> DataFrame:
    """Adds cohort, tokens and up to three distinct domains to accepted lines."""
    return (
        accepted.transform(with_cohort)
        .transform(lambda df: with_choices(df, trim=not compat))
        .transform(with_ranked_domains)
        .transform(with_distinct_domains)
    )


def prepare_preferences(lines: DataFrame, compat: bool = False) -> DataFrame:
    """Accepted lines with cohort, tokens and up to three distinct domains.
    Other input columns pass through."""
    return rank_preferences(accepted_lines(lines), compat)


# ---------------------------------------------------------------- rounds

def start_state(prepared: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """What the rounds work on: ids, ranked domains and awards.  The wide columns
    stay behind and are joined back once, after the last round."""
    return prepared.select(
        *scope, "line_no", "team_id", "cohort", "d1", "d2", "d3",
        F.lit(None).cast("string").alias("award"), F.lit(None).cast("int").alias("award_round"),
    )


def round_contests(state: DataFrame, bid_col: str, round_no: int, opts: AllocationOptions) -> DataFrame:
    """One row per contest of this round: round_no, cohort, domain, bidders,
    winner_line_no, winner_team_id.  Bidders are teams without award whose
    ``bid_col`` is not ''."""
    scope = list(opts.scope)
    bidders = state.filter(F.col("award").isNull() & (F.col(bid_col) != "")).select(
        *scope, "line_no", "team_id", "cohort", F.col(bid_col).alias("domain")
    )
    keys = [*scope, "cohort", "domain"]
    if opts.draw == "positional":
        won = positional_winners(bidders, keys, "line_no", opts.seed, opts.rows_per_bucket)
    else:
        seed = F.col("seed") if "seed" in scope else opts.seed
        won = hash_winners(bidders, keys, "team_id", seed, round_no)
    return won.select(
        *scope,
        F.lit(round_no).alias("round_no"),
        "cohort",
        "domain",
        F.col("bidders").cast("bigint").alias("bidders"),
        F.col("line_no").alias("winner_line_no"),
        F.col("team_id").alias("winner_team_id"),
    )


def apply_awards(state: DataFrame, contests: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Gives each contest's winner its domain and round; others keep theirs.
    Joined on the unique ``line_no``, so no key is hot."""
    won = contests.select(
        *scope, F.col("winner_line_no").alias("line_no"), F.col("domain").alias("_won"), F.col("round_no").alias("_r")
    )
    return (
        state.join(won, [*scope, "line_no"], "left")
        .withColumn("award", F.coalesce("award", "_won"))
        .withColumn("award_round", F.coalesce("award_round", "_r"))
        .drop("_won", "_r")
    )


def taken_domains(state: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Rows (cohort, domain): the cohort's awards, plus '' while some team of
    the cohort has no award."""
    awarded = (
        state.filter(F.col("award").isNotNull())
        .select(*scope, "cohort", F.col("award").alias("domain"))
        .distinct()
    )
    still_open = (
        state.groupBy(*scope, "cohort")
        .agg(F.bool_or(F.col("award").isNull()).alias("_open"))
        .filter("_open")
        .select(*scope, "cohort", F.lit("").alias("domain"))
    )
    return awarded.unionByName(still_open)


def _flag_taken(state: DataFrame, taken: DataFrame, col: str, flag: str) -> DataFrame:
    keys = [c for c in taken.columns if c not in ("cohort", "domain")]
    t = taken.select(*keys, "cohort", F.col("domain").alias(col), F.lit(True).alias(flag))
    return state.join(t, [*keys, "cohort", col], "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def promote_fallback(state: DataFrame, taken: DataFrame) -> DataFrame:
    """(d2, d3) -> (d3, '') when d2 is taken and d3 is not; ('', '') when both
    are; unchanged when d2 is free.  Applies to every team, winners too."""
    s = _flag_taken(_flag_taken(state, taken, "d2", "_t2"), taken, "d3", "_t3")
    return s.withColumns(
        {
            "d2": F.when(F.col("_t2"), F.when(F.col("_t3"), F.lit("")).otherwise(F.col("d3"))).otherwise(F.col("d2")),
            "d3": F.when(F.col("_t2"), F.lit("")).otherwise(F.col("d3")),
        }
    ).drop("_t2", "_t3")


def drop_taken_choice(state: DataFrame, taken: DataFrame) -> DataFrame:
    """Blanks d3 when the cohort has taken it."""
    s = _flag_taken(state, taken, "d3", "_t3")
    return s.withColumn("d3", F.when(F.col("_t3"), F.lit("")).otherwise(F.col("d3"))).drop("_t3")


class AllocationRun:
    """Every stage of one allocation, computed on first use.

    Round states are checkpointed when first built, so reports that need
    only the first round never run the later ones, and later stages start
    from stored state instead of re-planning earlier rounds.  So are the states that
    teams bid from, as a draw and its awards read them several times.
    """

    def __init__(self, prepared: DataFrame, opts: AllocationOptions):
        self.prepared = prepared
        self.opts = opts

    @cached_property
    def contests1(self) -> DataFrame:
        return round_contests(start_state(self.prepared, self.opts.scope), "d1", 1, self.opts)

    @cached_property
    def round1(self) -> DataFrame:
        return materialize(apply_awards(start_state(self.prepared, self.opts.scope), self.contests1, self.opts.scope))

    @cached_property
    def taken1(self) -> DataFrame:
        return taken_domains(self.round1, self.opts.scope)

    @cached_property
    def promoted(self) -> DataFrame:
        return materialize(promote_fallback(self.round1, self.taken1))

    @cached_property
    def contests2(self) -> DataFrame:
        return round_contests(self.promoted, "d2", 2, self.opts)

    @cached_property
    def round2(self) -> DataFrame:
        return materialize(apply_awards(self.promoted, self.contests2, self.opts.scope))

    @cached_property
    def taken2(self) -> DataFrame:
        return taken_domains(self.round2, self.opts.scope)

    @cached_property
    def dropped(self) -> DataFrame:
        return materialize(drop_taken_choice(self.round2, self.taken2))

    @cached_property
    def contests3(self) -> DataFrame | None:
        """None in compat mode, where round 3 awards nothing."""
        return None if self.opts.compat else round_contests(self.dropped, "d3", 3, self.opts)

    @cached_property
    def round3(self) -> DataFrame:
        c3 = self.contests3
        return self.dropped if c3 is None else apply_awards(self.dropped, c3, self.opts.scope)

    @cached_property
    def final(self) -> DataFrame:
        """The prepared lines with their award and topic."""
        keys = [*self.opts.scope, "line_no"]
        placed = self.round3.select(*keys, "d1", "d2", "d3", "award", "award_round")
        everything = self.prepared.drop("d1", "d2", "d3").join(placed, keys)
        return everything.withColumn("topic", topic_for("choices", "award", by_prefix=self.opts.compat))

    @cached_property
    def contests(self) -> DataFrame:
        out = self.contests1.unionByName(self.contests2)
        return out if self.contests3 is None else out.unionByName(self.contests3)


def allocate_stages(lines: DataFrame, opts: AllocationOptions = AllocationOptions()) -> AllocationRun:
    """All stages of the allocation of raw sign-up lines."""
    return allocate_prepared(materialize(prepare_preferences(lines, compat=opts.compat)), opts)


def allocate_prepared(prepared: DataFrame, opts: AllocationOptions = AllocationOptions()) -> AllocationRun:
    """All stages over :func:`prepare_preferences` output (with the
    ``opts.scope`` columns added when several allocations run together)."""
    return AllocationRun(prepared, opts)


ALLOCATION_COLUMNS = [
    "line_no", "team_id", "members", "team_size", "options", "cohort", "award", "award_round", "topic",
]


def final_awards(prepared: DataFrame, opts: AllocationOptions = AllocationOptions()) -> DataFrame:
    """The awards of all rounds: line_no, award and award_round of every team that has one.

    For when only the outcome is wanted: :class:`AllocationRun` keeps every team in
    every state, while here a team leaves once it has its award.
    """
    waiting, contests = start_state(prepared), []
    steps = [("d1", lambda state, taken: state), ("d2", promote_fallback), ("d3", drop_taken_choice)]
    for round_no, (bid_col, rewrite) in enumerate(steps[: 2 if opts.compat else 3], 1):
        if contests:
            won = reduce(DataFrame.unionByName, contests)
            waiting = waiting.join(contests[-1].select(F.col("winner_line_no").alias("line_no")), "line_no", "left_anti")
            # Whoever is left waits, so the empty domain counts as taken in each of their cohorts.
            unplaced = waiting.select("cohort", F.lit("").alias("domain")).distinct()
            waiting = materialize(rewrite(waiting, won.select("cohort", "domain").unionByName(unplaced)))
        contests.append(materialize(round_contests(waiting, bid_col, round_no, opts)))
    return reduce(DataFrame.unionByName, contests).select(
        F.col("winner_line_no").alias("line_no"), F.col("domain").alias("award"), F.col("round_no").alias("award_round")
    )


def allocate(lines: DataFrame, opts: AllocationOptions = AllocationOptions()) -> DataFrame:
    """One row per accepted line: its passthrough columns, cohort, award,
    award_round and topic (``MANUAL_TOPIC`` without award).

    The wide columns are read once more at the end instead of being stored with the
    ranked domains, and are hashed to their awards, which sorts none of them."""
    accepted = accepted_lines(lines)
    prepared = materialize(rank_preferences(accepted, opts.compat).select("line_no", "team_id", "cohort", "d1", "d2", "d3"))
    placed = accepted.join(final_awards(prepared, opts).hint("shuffle_hash"), "line_no", "left")
    topic = topic_for("choices", "award", by_prefix=opts.compat)
    return with_choices(with_cohort(placed), trim=not opts.compat).withColumn("topic", topic).select(*ALLOCATION_COLUMNS)


__all__ = [
    "AllocationOptions", "AllocationRun", "MANUAL_TOPIC", "DEFAULT_SEED", "ALLOCATION_COLUMNS",
    "rejected_lines", "accepted_lines", "rank_preferences", "prepare_preferences", "final_awards", "allocate", "allocate_stages",
    "taken_domains", "promote_fallback", "drop_taken_choice", "round_contests",
    "apply_awards", "start_state", "allocate_prepared", "with_cohort", "with_choices", "with_ranked_domains",
    "with_distinct_domains",
]
