"""The allocation against a line-by-line Python version of its rules."""

import brute
import pytest
from helpers import rows_of
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rankflow.plans.allocation import (
    AllocationOptions,
    allocate,
    allocate_prepared,
    allocate_stages,
    prepare_preferences,
    rejected_lines,
)
from rankflow.plans.allocation_reports import award_odds_over_seeds
from rankflow.sources.tables import TEAM_OPTIONS, read_team_options

MODES = [AllocationOptions(), AllocationOptions(compat=True), AllocationOptions(draw="hash")]


def _check(spark, lines, opts):
    rows = [r.asDict() for r in lines.collect()]
    teams, contests = brute.allocate(rows, draw=opts.draw, compat=opts.compat)
    run = allocate_stages(lines, opts)
    got = rows_of(run.final.select("line_no", "team_id", "cohort", "award", "award_round", "topic"))
    want = sorted(
        ((t["line_no"], t["team_id"], t["cohort"], t["award"], t["award_round"], t["topic"]) for t in teams), key=repr
    )
    assert got == want
    assert rows_of(run.contests) == sorted(contests, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("opts", MODES, ids=["positional", "compat", "hash"])
def test_allocation_matches_rules(spark, data_root, folder, opts):
    _check(spark, read_team_options(spark, f"{data_root}/{folder}"), opts)


# Invented sign-up lines reaching every fallback branch and the three
# differences of the compatible mode.
EDGE = [
    ("51-E1", "D1-T1,D2-T1,D3-T1"), ("51-E2", "D1-T2"), ("51-E3", "D2-*"),
    ("52-E1", "D1-T1,D2-T1,D3-T1"), ("52-E2", "D1-T2,D2-T2,D3-T2"), ("52-E3", "D1-T3,D2-T3,D3-T3"),
    ("53-E1", "D1-T1,D1-T2,D2-T1"), ("53-E2", "D1-T3"), ("53-E3", "D4-T1,D4-T2,D4-T3,D5-T1"),
    ("53-E4", "D4-T2,D6-T1,D4-T1"), ("54-E1", "D10-T1,D1-T2"), ("54-E2", "D10-T"),
    ("55-E1", "D1-T1, D2-T1"), ("55-E2", "D1-T2"), ("55-E3", "D2-T2"),
    ("56-E1", None), ("56-E2", "D1-T1,D2-T1,D3-T1"), ("56-E3", "D1-T2"), ("56-E4", "D2-T1"),
    ("56-E5", "D3-T1"), ("57-E1", ",D1-T1"),
]

EXPECTED_DEFAULT = {
    "51-E1": ("D3", 2, "D3-T1"), "51-E2": ("D1", 1, "D1-T2"), "51-E3": ("D2", 1, "D2-*"),
    "52-E1": ("D3", 3, "D3-T1"), "52-E2": ("D1", 1, "D1-T2"), "52-E3": ("D2", 2, "D2-T3"),
    "53-E1": ("D2", 2, "D2-T1"), "53-E2": ("D1", 1, "D1-T3"), "53-E3": (None, None, "De alocat manual"),
    "53-E4": ("D4", 1, "D4-T2"), "54-E1": ("D1", 2, "D1-T2"), "54-E2": ("D10", 1, "D10-T"),
    "55-E1": (None, None, "De alocat manual"), "55-E2": ("D1", 1, "D1-T2"), "55-E3": ("D2", 1, "D2-T2"),
    "56-E1": (None, None, "De alocat manual"), "56-E2": (None, None, "De alocat manual"),
    "56-E3": ("D1", 1, "D1-T2"), "56-E4": ("D2", 1, "D2-T1"), "56-E5": ("D3", 1, "D3-T1"),
    "57-E1": ("D1", 2, "D1-T1"),
}
COMPAT_CHANGES = {
    "52-E1": (None, None, "De alocat manual"),
    "54-E1": ("D1", 2, "D10-T1"),
    "55-E1": (" D2", 2, " D2-T1"),
}


def _edge_lines(spark):
    rows = [(i + 1, t, "Made-up member", 2, o) for i, (t, o) in enumerate(EDGE)]
    return spark.createDataFrame(rows, TEAM_OPTIONS)


@pytest.mark.parametrize("compat", [False, True])
def test_edge_rows(spark, compat):
    out = allocate(_edge_lines(spark), AllocationOptions(compat=compat))
    got = {r.team_id: (r.award, r.award_round, r.topic) for r in out.collect()}
    want = dict(EXPECTED_DEFAULT)
    if compat:
        want.update(COMPAT_CHANGES)
    assert got == want


def test_edge_rows_match_rules_in_all_modes(spark):
    for opts in MODES:
        _check(spark, _edge_lines(spark), opts)


def test_properties_at_sf001(spark, data_root):
    lines = read_team_options(spark, f"{data_root}/sf0.01")
    run = allocate_stages(lines)
    final = run.final
    prepared = run.prepared
    n_lines = lines.count()
    n_rejected = rejected_lines(lines).count()
    assert final.count() == n_lines - n_rejected
    # at most one award per (cohort, domain)
    assert final.filter("award is not null").groupBy("cohort", "award").count().filter("count > 1").count() == 0
    # an award is one of the team's three distinct ranked domains
    joined = final.select("line_no", "award").join(prepared.select("line_no", "d1", "d2", "d3"), "line_no")
    assert joined.filter("award is not null and award not in (d1, d2, d3)").count() == 0
    # every first-choice domain is awarded in round 1
    firsts = prepared.filter("d1 != ''").select("cohort", F.col("d1").alias("award")).distinct()
    r1 = final.filter("award_round = 1").select("cohort", "award")
    assert firsts.join(r1, ["cohort", "award"], "left_anti").count() == 0


def test_results_ignore_partitioning(spark, data_root):
    lines = read_team_options(spark, f"{data_root}/sf0.001")
    a = rows_of(allocate(lines))
    b = rows_of(allocate(lines.repartition(13, "options")))
    assert a == b


def test_hash_draw_ignores_line_order(spark, data_root):
    lines = read_team_options(spark, f"{data_root}/sf0.001")
    renumbered = lines.withColumn("line_no", F.lit(10_000_000) - F.col("line_no"))
    cols = ["team_id", "award", "award_round", "topic"]
    a = rows_of(allocate(lines, AllocationOptions(draw="hash")).select(*cols))
    b = rows_of(allocate(renumbered, AllocationOptions(draw="hash")).select(*cols))
    assert a == b


def test_rejected_lines(spark):
    rows = [(1, None, None, None, "D1-T1"), (2, "  ", None, None, "D1-T1"), (3, "9-E1", None, None, "D1-T1"),
            (4, "9-E1", None, None, "D2-T1"), (5, " 9-E1", None, None, "D1-T1"), (6, "", None, None, None)]
    got = rows_of(rejected_lines(spark.createDataFrame(rows, TEAM_OPTIONS)))
    assert got == sorted([(1, None, "null_team_id"), (2, "  ", "blank_team_id"), (3, "9-E1", "repeated_team_id"),
                          (4, "9-E1", "repeated_team_id"), (6, "", "blank_team_id")], key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_fallback_outcomes(spark, data_root, folder):
    from rankflow.plans.allocation_reports import fallback_outcomes

    lines = read_team_options(spark, f"{data_root}/{folder}")
    teams, _ = brute.allocate([r.asDict() for r in lines.collect()])
    want = {}
    for t in teams:
        if "fallback" in t:
            k = (t["cohort"], t["fallback"])
            n, w = want.get(k, (0, 0))
            want[k] = (n + 1, w + (t["award_round"] == 2))
    got = {(r.cohort, r.outcome): (r.teams, r.won_round2) for r in fallback_outcomes(allocate_stages(lines)).collect()}
    assert got == want


@pytest.mark.parametrize("rows_per_bucket", [2, 5])
def test_large_contest_path(spark, data_root, rows_per_bucket):
    """With tiny buckets every contest above a few bidders is ranked in
    range buckets; results stay those of the rules."""
    _check(spark, read_team_options(spark, f"{data_root}/sf0.001"), AllocationOptions(rows_per_bucket=rows_per_bucket))


def test_award_odds_equal_one_run_per_seed(spark, data_root):
    lines = read_team_options(spark, f"{data_root}/odd")
    rows, seeds = [r.asDict() for r in lines.collect()], range(1, 21)
    runs = [{t["line_no"]: t["award_round"] for t in brute.allocate(rows, seed=s, draw="hash")[0]} for s in seeds]
    want = {n: (sum(r[n] == 1 for r in runs) / 20, sum(r[n] is not None for r in runs) / 20) for n in runs[0]}
    got = {r.line_no: (r.first_choice_share, r.placed_share) for r in award_odds_over_seeds(lines).collect()}
    assert got == want


def test_award_odds_over_more_seeds_than_one_pass_holds(spark, data_root):
    lines = read_team_options(spark, f"{data_root}/odd")
    rows, seeds, places = [r.asDict() for r in lines.collect()], range(5, 75), {}
    for s in seeds:
        for t in brute.allocate(rows, seed=s, draw="hash")[0]:
            ranked = brute.dedupe([brute.dom(c) for c in t["choices"][:3]])
            places.setdefault(t["line_no"], []).extend([ranked.index(t["award"]) + 1] if t["award"] is not None else [])
    want = {n: (len(p) / 70, sum(p) / len(p) if p else None) for n, p in places.items()}
    assert {r.line_no: (r.placed_share, r.mean_rank) for r in award_odds_over_seeds(lines, seeds).collect()} == want


@pytest.fixture()
def stored(monkeypatch):
    """The folders that a job has stored tables in."""
    paths, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: (write(self, path, *a, **k), paths.append(path))[0])
    return paths


def test_award_odds_store_no_team_once_per_seed(spark, stored):
    lines = spark.createDataFrame([(i, f"1-E{i}", None, 1, f"D{i % 4}-T1,D4-T1,D5-T1") for i in range(30)], TEAM_OPTIONS)
    assert award_odds_over_seeds(lines).count() == 30
    assert stored and max(spark.read.parquet(path).count() for path in stored) == 30


def test_allocation_stores_no_wide_columns_and_no_placed_team_again(spark, stored):
    lines = spark.createDataFrame([(i, f"{i}-E1", None, 1, "D1-T1,D2-T1") for i in range(30)], TEAM_OPTIONS)
    assert allocate(lines).where("award = 'D1'").count() == 30
    tables = [spark.read.parquet(path) for path in stored]
    assert not {"members", "options", "choices"} & {c for t in tables for c in t.columns}
    assert [t.count() for t in tables if "d1" in t.columns] == [30, 0, 0]


@pytest.mark.parametrize("scope", [(), ("seed",)])
def test_rounds_carry_no_wide_columns(spark, scope):
    prepared = prepare_preferences(_edge_lines(spark)).withColumn("seed", F.lit(1))
    run = allocate_prepared(prepared, AllocationOptions(draw="hash", scope=scope))
    assert not {"members", "options", "choices"} & set(run.round1.columns + run.round2.columns)


def test_states_that_teams_bid_from_are_computed_once(spark):
    lines = spark.createDataFrame([(i, f"1-E{i}", None, 1, f"D{i % 2}-T1,D2-T1,D3-T1") for i in range(6)], TEAM_OPTIONS)
    run = allocate_stages(lines)
    for state in (run.promoted, run.dropped):
        assert "Join" not in state._jdf.queryExecution().optimizedPlan().toString()
