"""Reports over an allocation run: who won what, where demand piles up,
how the draw behaves and what changes between modes.

Each report is a small aggregation or join over the stage frames of
:class:`rankflow.plans.allocation.AllocationRun`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.preferences import MANUAL_TOPIC, cohort_of, topic_for
from rankflow.operators.draws import digest_of, draw_positions
from rankflow.operators.joins import join_small
from rankflow.plans.allocation import (
    AllocationRun,
    prepare_preferences,
)
from rankflow.plans.lotteries import MOST_SEEDS, allocate_by_seed
from rankflow.session import materialize

_OUTCOME = ["award", "award_round", "topic"]


def first_choice_teams(run: AllocationRun) -> DataFrame:
    won = run.round1.filter(F.col("award").isNotNull()).select("line_no", "award")
    topic = topic_for("choices", "award", by_prefix=run.opts.compat)
    return run.prepared.join(won, "line_no").select("line_no", "team_id", "cohort", "award", topic.alias("topic"))


def state_after(state: DataFrame) -> DataFrame:
    return state.select("line_no", "team_id", "cohort", "award", "award_round")


def round_one_bidders(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("d1") != "").select("line_no", "team_id", "cohort", F.col("d1").alias("bid"))


def round_one_draws(run: AllocationRun, seed: int) -> DataFrame:
    c1 = run.contests1
    sizes = draw_positions(c1.select("bidders").distinct(), "bidders", seed, out_col="winner_position")
    return c1.join(sizes, "bidders").select(
        "cohort", "domain", "bidders", "winner_position", "winner_line_no", "winner_team_id"
    )


def taken_after_round_one(run: AllocationRun) -> DataFrame:
    """Per cohort, the sorted taken list after round one.  One row per
    cohort; its size is the number of distinct domains awarded there."""
    return run.taken1.groupBy("cohort").agg(F.array_sort(F.collect_list("domain")).alias("taken"))


def promoted_choices(run: AllocationRun) -> DataFrame:
    return run.promoted.select("line_no", "team_id", "d2", "d3")


def dropped_choice(run: AllocationRun) -> DataFrame:
    return run.dropped.select("line_no", "team_id", "d3")


def allocation_summary(final: DataFrame) -> DataFrame:
    r = F.col("award_round")
    return final.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("teams"),
        F.count(F.when(r == 1, 1)).alias("round1"),
        F.count(F.when(r == 2, 1)).alias("round2"),
        F.count(F.when(r == 3, 1)).alias("round3"),
        F.count(F.when(F.col("award").isNull(), 1)).alias("manual"),
    )


def outcome_changes(a: DataFrame, b: DataFrame, a_name: str, b_name: str) -> DataFrame:
    """Lines whose award, round or topic differ (nulls equal) between two
    allocations of the same lines."""
    left = a.select("line_no", "team_id", *[F.col(c).alias(f"{a_name}_{c}") for c in _OUTCOME])
    right = b.select("line_no", *[F.col(c).alias(f"{b_name}_{c}") for c in _OUTCOME])
    differs = F.lit(False)
    for c in _OUTCOME:
        differs = differs | ~F.col(f"{a_name}_{c}").eqNullSafe(F.col(f"{b_name}_{c}"))
    out = left.join(right, "line_no").filter(differs)
    rename = {"award": "award", "award_round": "round", "topic": "topic"}
    return out.select(
        "line_no",
        "team_id",
        *[F.col(f"{a_name}_{c}").alias(f"{a_name}_{rename[c]}") for c in _OUTCOME],
        *[F.col(f"{b_name}_{c}").alias(f"{b_name}_{rename[c]}") for c in _OUTCOME],
    )


def contest_sizes(run: AllocationRun) -> DataFrame:
    return run.contests.select(
        F.col("round_no").cast("int"), "cohort", "domain", "bidders", "winner_line_no", "winner_team_id"
    )


def _place_of_award(d1: Column, d2: Column, d3: Column) -> Column:
    aw = F.col("award")
    return F.when(aw.isNull(), F.lit(None)).when(aw == d1, 1).when(aw == d2, 2).when(aw == d3, 3).cast("int")


def domain_demand(run: AllocationRun) -> DataFrame:
    p = run.prepared
    ranked = p.select(
        "cohort",
        F.explode(F.array(*[F.struct(F.lit(k).alias("place"), F.col(f"d{k}").alias("domain")) for k in (1, 2, 3)])).alias("r"),
    ).select("cohort", "r.place", "r.domain").filter(F.col("domain") != "")
    demand = ranked.groupBy("cohort", "domain").agg(
        *[F.count(F.when(F.col("place") == k, 1)).alias(n) for k, n in ((1, "first"), (2, "second"), (3, "third"))]
    )
    won = run.round3.filter(F.col("award").isNotNull()).select("cohort", F.col("award").alias("domain"), F.lit(True).alias("awarded")).distinct()
    return demand.join(won, ["cohort", "domain"], "left").withColumn("awarded", F.coalesce("awarded", F.lit(False)))


def topic_demand(prepared: DataFrame) -> DataFrame:
    ranked = prepared.select(
        "line_no",
        F.explode(F.array(*[F.struct(F.lit(k).alias("place"), F.get(F.col("choices"), k - 1).alias("token")) for k in (1, 2, 3)])).alias("r"),
    ).select("line_no", "r.place", "r.token").filter(F.col("token").isNotNull() & (F.col("token") != ""))
    return ranked.groupBy("token").agg(
        *[F.count(F.when(F.col("place") == k, 1)).alias(f"rank{k}") for k in (1, 2, 3)],
        F.count_distinct("line_no").alias("lines"),
    )


def unallocated_teams(run: AllocationRun) -> DataFrame:
    first = run.prepared.select("line_no", "d1", "d2", "d3")
    return (
        run.final.filter(F.col("award").isNull())
        .select("line_no", "team_id", "cohort", "options")
        .join(first, "line_no")
        .withColumn(
            "reason",
            F.when((F.col("d1") == "") & (F.col("d2") == "") & (F.col("d3") == ""), F.lit("no_domains")).otherwise(
                F.lit("outbid")
            ),
        )
    )


def rank_achieved(run: AllocationRun) -> DataFrame:
    first = run.prepared.select("line_no", F.col("d1").alias("_d1"), F.col("d2").alias("_d2"), F.col("d3").alias("_d3"))
    return (
        run.round3.select("line_no", "award", "award_round")
        .join(first, "line_no")
        .withColumn("rank", _place_of_award(F.col("_d1"), F.col("_d2"), F.col("_d3")))
        .groupBy("award_round", "rank")
        .agg(F.count(F.lit(1)).alias("teams"))
    )


def cohort_load(lines: DataFrame, run: AllocationRun) -> DataFrame:
    raw = (
        lines.filter(F.col("team_id").isNotNull())
        .withColumn("cohort", cohort_of("team_id"))
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    acc = run.prepared.groupBy("cohort").agg(F.count(F.lit(1)).alias("accepted"))
    largest = run.contests1.groupBy("cohort").agg(F.max("bidders").alias("largest_contest"))
    zero = F.lit(0).cast("bigint")
    return raw.join(acc, "cohort", "left").join(largest, "cohort", "left").select(
        "cohort", "lines", F.coalesce("accepted", zero).alias("accepted"), F.coalesce("largest_contest", zero).alias("largest_contest")
    )


def draw_position_bias(run: AllocationRun, seed: int) -> DataFrame:
    sizes = run.contests.groupBy("bidders").agg(F.count(F.lit(1)).alias("contests"))
    with_p = draw_positions(sizes, "bidders", seed, out_col="winner_position")
    return with_p.select(
        "bidders",
        "contests",
        "winner_position",
        F.when(F.col("bidders") > 1, F.col("winner_position") / (F.col("bidders") - 1)).cast("double").alias("later_share"),
    )


def topic_awards(final: DataFrame) -> DataFrame:
    return (
        final.filter(F.col("topic") != MANUAL_TOPIC)
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("teams"), F.count_distinct("cohort").alias("cohorts"))
    )


def award_odds_over_seeds(lines: DataFrame, seeds: Sequence[int] = range(1, 21)) -> DataFrame:
    """Runs the hash-draw allocation once per seed, and reports each line's share of
    first-choice and of any award, and its mean place of award."""
    prepared = materialize(prepare_preferences(lines).select("line_no", "team_id", "cohort", "d1", "d2", "d3"))
    places = ["first", "second", "third"]
    passes = [allocate_by_seed(prepared, seeds[i : i + MOST_SEEDS]) for i in range(0, len(seeds), MOST_SEEDS)]
    wins = reduce(DataFrame.unionByName, [p.select("line_no", "team_id", *[F.bit_count(c).alias(c) for c in places]) for p in passes])
    if len(passes) > 1:
        wins = wins.groupBy("line_no", "team_id").agg(*[F.sum(c).alias(c) for c in places])
    first, second, third = map(F.col, places)
    placed = first + second + third
    return wins.select(
        "line_no",
        "team_id",
        (first / F.lit(len(seeds))).alias("first_choice_share"),
        (placed / F.lit(len(seeds))).alias("placed_share"),
        F.when(placed > 0, (first + 2 * second + 3 * third) / placed).alias("mean_rank"),
    )


def fallback_outcomes(run: AllocationRun) -> DataFrame:
    """How the fallback step between rounds one and two resolved each team
    left without a round-1 award, per cohort: 'kept' (its second domain was
    free), 'promoted' (its third domain moved up), 'cleared' (both taken) or
    'no_choices' (it ranked no second or third domain); with how many of
    them then won in round 2."""
    before = run.round1.filter(F.col("award").isNull()).select(
        "line_no", "cohort", F.col("d2").alias("_d2"), F.col("d3").alias("_d3")
    )
    after = run.promoted.select("line_no", F.col("d2").alias("_n2"))
    won = run.round2.select("line_no", (F.col("award_round") == 2).alias("_won"))
    outcome = (
        F.when((F.col("_d2") == "") & (F.col("_d3") == ""), F.lit("no_choices"))
        .when(F.col("_n2") == F.col("_d2"), F.lit("kept"))
        .when((F.col("_n2") == F.col("_d3")) & (F.col("_n2") != ""), F.lit("promoted"))
        .otherwise(F.lit("cleared"))
    )
    return (
        before.join(after, "line_no")
        .join(won, "line_no")
        .withColumn("outcome", outcome)
        .groupBy("cohort", "outcome")
        .agg(F.count(F.lit(1)).alias("teams"), F.count(F.when(F.col("_won"), 1)).alias("won_round2"))
    )


def gain_from_reordering(run: AllocationRun) -> DataFrame:
    """The place of each team's award among its ranked domains, and the best place
    that it could have had by ranking the same domains in another order, all other
    teams bidding as they did.  Teams with fewer than two domains are left out.

    ``run`` must use the hash draw.  Then the first round answers this, and no
    cohort is allocated again: a domain that is still free after it had no bidder,
    so it would have gone to the team had the team ranked it first.  A domain that
    was awarded in it stays taken whatever the team does, unless the team's own
    digest beats the winner's.
    """
    if run.opts.draw != "hash" or run.opts.scope:
        raise ValueError("needs one allocation with the hash draw")
    ranked = F.array(*[F.struct(F.lit(k).alias("place"), F.col(f"d{k}").alias("domain")) for k in (1, 2, 3)])
    wishes = (
        run.prepared.withColumn("_ranked", F.filter(ranked, lambda r: r["domain"] != ""))
        .filter(F.size("_ranked") > 1)
        .select("line_no", "team_id", "cohort", F.inline("_ranked"))
    )
    winners = run.contests1.select("cohort", "domain", "winner_team_id")
    own, best = (F.struct(digest_of(run.opts.seed, 1, name).alias("digest"), F.col(name).alias("id")) for name in ("team_id", "winner_team_id"))
    within_reach = F.col("winner_team_id").isNull() | (own <= best)
    reach = (
        join_small(wishes, winners, ["cohort", "domain"], "left")
        .groupBy("line_no", "team_id", "cohort")
        .agg(F.min(F.when(within_reach, F.col("place"))).alias("best_place"))
    )
    first = run.prepared.select("line_no", F.col("d1").alias("_d1"), F.col("d2").alias("_d2"), F.col("d3").alias("_d3"))
    actual = run.round3.select("line_no", "award").join(first, "line_no").select(
        "line_no", _place_of_award(F.col("_d1"), F.col("_d2"), F.col("_d3")).alias("actual_place")
    )
    return reach.join(actual, "line_no").select("line_no", "team_id", "cohort", "actual_place", "best_place")
