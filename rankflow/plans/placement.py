"""What can still be done for teams that the three allocation rounds leave out.

* :func:`allocate_leftovers` goes on with further rounds, over all ranked options.
* :func:`place_repeated_signups` then serves teams that signed up more than once.
* :func:`place_most_teams` allocates anew, so that as few teams as possible are left.
* :func:`fairness_by_position` shows whom the order of the sign-up lines favours.

As in the allocation itself, everything is keyed by line or by (cohort, domain), so a
cohort that holds a large share of all teams spreads over the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.preferences import cohort_of, domain_of, split_tokens, topic_for
from rankflow.operators.draws import positional_winners
from rankflow.operators.joins import join_small
from rankflow.operators.matching import maximum_matching
from rankflow.operators.ordinal import positions_in_groups
from rankflow.operators.topk import first_k_per_group
from rankflow.plans.allocation import (
    AllocationOptions,
    AllocationRun,
    allocate_prepared,
    prepare_preferences,
    rejected_lines,
)
from rankflow.session import materialize


def serve_in_rounds(teams: DataFrame, taken: DataFrame, first_round: int, opts: AllocationOptions = AllocationOptions()) -> DataFrame:
    """Rounds of bids until no team can bid: line_no, award and award_round of the winners.

    ``teams`` has line_no, cohort and choices; ``taken`` has cohort and domain.  In
    each round every team without award bids for the first of its choices whose domain
    is free in its cohort, and the positional draw picks a winner per contest.
    """
    wishes = teams.select("line_no", "cohort", F.posexplode("choices").alias("place", "token"))
    wishes = wishes.select("line_no", "cohort", "place", domain_of(F.col("token")).alias("domain")).where("domain <> ''")
    wishes = materialize(join_small(wishes, taken.select("cohort", "domain").distinct(), ["cohort", "domain"], "left_anti"))
    awards, round_no = [], first_round
    while not wishes.isEmpty():
        bids = wishes.groupBy("line_no", "cohort").agg(F.min_by("domain", "place").alias("domain"))
        won = positional_winners(bids, ["cohort", "domain"], "line_no", opts.seed, opts.rows_per_bucket)
        won = materialize(won.select("line_no", "cohort", "domain", F.lit(round_no).alias("award_round")))
        awards.append(won)
        wishes = join_small(wishes, won.select("cohort", "domain"), ["cohort", "domain"], "left_anti")
        wishes = materialize(wishes.join(won.select("line_no"), "line_no", "left_anti"))
        round_no += 1
    if not awards:
        return wishes.select("line_no", F.col("domain").alias("award"), F.lit(round_no).alias("award_round"))
    return reduce(DataFrame.unionByName, awards).select("line_no", F.col("domain").alias("award"), "award_round")


def _outcomes(run: AllocationRun) -> DataFrame:
    return materialize(run.final.select("line_no", "team_id", "cohort", "choices", "award"))


def _awarded(outcomes: DataFrame) -> DataFrame:
    return outcomes.where("award is not null").select("cohort", F.col("award").alias("domain"))


def allocate_leftovers(run: AllocationRun) -> DataFrame:
    """The teams without award after ``run``, with what rounds 4 and later give them:
    line_no, team_id, cohort, award, award_round and topic."""
    outcomes = _outcomes(run)
    return _leftovers(outcomes, run.opts)


def _leftovers(outcomes: DataFrame, opts: AllocationOptions) -> DataFrame:
    left = outcomes.where("award is null").drop("award")
    awards = serve_in_rounds(left, _awarded(outcomes), 4, opts)
    return left.join(awards, "line_no", "left").select(
        "line_no", "team_id", "cohort", "award", "award_round", topic_for("choices", "award").alias("topic")
    )


def place_repeated_signups(lines: DataFrame, run: AllocationRun) -> DataFrame:
    """Teams whose id stands on several lines, served last by their latest line.

    ``run`` is the allocation of ``lines``; its awards and those of its leftover rounds
    stay.  Returns team_id, line_no (the line that counts), cohort, lines, award,
    award_round (from 1) and topic.
    """
    outcomes = _outcomes(run)
    taken = _awarded(outcomes).unionByName(_awarded(_leftovers(outcomes, run.opts)))
    repeated = rejected_lines(lines).where("reason = 'repeated_team_id'").select("line_no", "team_id")
    latest = repeated.groupBy("team_id").agg(F.max("line_no").alias("line_no"), F.count("*").alias("lines"))
    teams = latest.join(lines.select("line_no", "options"), "line_no").select(
        "team_id", "line_no", cohort_of("team_id").alias("cohort"), "lines", split_tokens("options").alias("choices")
    )
    teams = materialize(teams)
    return teams.join(serve_in_rounds(teams, taken, 1, run.opts), "line_no", "left").select(
        "team_id", "line_no", "cohort", "lines", "award", "award_round", topic_for("choices", "award").alias("topic")
    )


def place_most_teams(prepared: DataFrame) -> DataFrame:
    """Awards that leave as few teams as possible without one of their ranked domains.

    Returns line_no, team_id, cohort, award, topic and placeable, the number of teams
    of the cohort with an award.  Of several such allocations, the same lines always get
    the same one.
    """
    prepared = materialize(prepared.select("line_no", "team_id", "cohort", "choices", "d1", "d2", "d3"))
    domains = F.array_sort(F.filter(F.array("d1", "d2", "d3"), lambda d: d != ""))
    ranked = prepared.select("line_no", "cohort", domains.alias("domains")).where("size(domains) > 0")
    # Teams with the same domains are interchangeable, and get at most one award for each.
    needed = first_k_per_group(ranked, ["cohort", "domains"], ["line_no"], 3)
    edges = needed.select(F.col("cohort").alias("part"), F.col("line_no").alias("left"), F.explode("domains").alias("domain"))
    # A cohort holds no '-', so this tells the domains of all cohorts apart.
    placed = maximum_matching(edges.select("part", "left", F.concat("part", F.lit("-"), "domain").alias("right")))
    domain = F.substring("right", F.char_length("cohort") + 2, F.char_length("right"))
    awards = prepared.join(placed.withColumnRenamed("left", "line_no"), "line_no", "left").withColumn("award", domain).drop("right")
    awards = materialize(awards)
    sizes = awards.groupBy("cohort").agg(F.count("award").alias("placeable"))
    return join_small(awards, sizes, ["cohort"]).select(
        "line_no", "team_id", "cohort", "award", topic_for("choices", "award").alias("topic"), "placeable"
    )


def fairness_by_position(lines: DataFrame) -> DataFrame:
    """Share of teams with an award by their place in their cohort's line order, under
    the positional and the digest draw: position, teams, positional_rate, hash_rate."""
    prepared = materialize(prepare_preferences(lines))
    won = lambda draw: allocate_prepared(prepared, AllocationOptions(draw=draw)).round3.select("line_no", F.col("award").isNotNull().cast("int").alias(draw))
    places = positions_in_groups(prepared.select("cohort", "line_no"), ["cohort"], ["line_no"])
    both = places.join(won("positional"), "line_no").join(won("hash"), "line_no")
    return both.groupBy("position").agg(
        F.count(F.lit(1)).alias("teams"), F.avg("positional").alias("positional_rate"), F.avg("hash").alias("hash_rate")
    )
