"""Matching and the jobs for teams left over, against plain versions."""

import random
from collections import Counter, defaultdict

import brute
import pytest
from helpers import rows_of

from rankflow import queries as q
from rankflow.operators import joins, matching
from rankflow.operators.matching import maximum_matching
from rankflow.plans import allocation as alloc
from rankflow.plans import placement as pl
from rankflow.session import materialize
from rankflow.sources.tables import read_team_options

FOLDERS = ["sf0.001", "odd"]


def largest_matching(wishes):
    """Size of a maximum matching, growing one path at a time; wishes: left -> rights."""
    owner = {}

    def place(left, seen):
        for right in wishes[left]:
            if right not in seen:
                seen.add(right)
                if right not in owner or place(owner[right], seen):
                    owner[right] = left
                    return True
        return False

    return sum(place(left, set()) for left in wishes)


def made_up_edges():
    draw = random.Random(2)
    edges = []
    for part in range(30):  # random parts, some sparse and some crowded
        edges += [(part, part * 1000 + draw.randrange(12), f"{part}-{draw.randrange(9)}") for _ in range(draw.randint(1, 40))]
    # A chain that greedy choices leave unfinished, a cycle, and a crowd for two places.
    edges += [(90, 90_000 + i, f"90-{j}") for i in range(12) for j in (i, i + 1) if j < 12]
    edges += [(91, 91_000 + i, f"91-{(i + j) % 7}") for i in range(7) for j in (0, 1)]
    edges += [(92, 92_000 + i, f"92-{j}") for i in range(900) for j in range(2)]
    return edges + edges[:5]


def test_matching_is_as_large_as_can_be(spark):
    edges = made_up_edges()
    got = [tuple(r) for r in maximum_matching(spark.createDataFrame(edges, "part int, left long, right string")).collect()]
    assert len({left for left, _ in got}) == len({right for _, right in got}) == len(got)
    assert set(got) <= {(left, right) for _, left, right in edges}
    parts = defaultdict(lambda: defaultdict(set))
    for part, left, right in edges:
        parts[part][left].add(right)
    sizes = Counter(int(right.split("-")[0]) for _, right in got)
    assert sizes == {part: largest_matching(wishes) for part, wishes in parts.items()}
    assert maximum_matching(spark.createDataFrame([], "part int, left long, right string")).collect() == []


def _accepted(spark, folder):
    rows = [r.asDict() for r in read_team_options(spark, folder).collect()]
    return rows, brute.allocate(rows)[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_most_teams(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, teams = _accepted(spark, tables)
    got = {r.line_no: r for r in q.place_most_teams(spark, tables).collect()}
    assert got.keys() == {t["line_no"] for t in teams}
    cohorts = defaultdict(dict)
    for t in teams:
        cohorts[t["cohort"]][t["line_no"]] = {d for d in (t["p1"], t["p2"], t["p3"]) if d}
    for cohort, wishes in cohorts.items():
        awards = {n: got[n].award for n in wishes if got[n].award is not None}
        assert len(set(awards.values())) == len(awards) == largest_matching(wishes)
        assert all(a in wishes[n] for n, a in awards.items())
        assert {got[n].placeable for n in wishes} == {len(awards)}
    for t in teams:
        award = got[t["line_no"]].award
        assert got[t["line_no"]].topic == next((c for c in t["choices"] if brute.dom(c) == award), brute.MANUAL)
    assert rows_of(q.place_most_teams(spark, tables)) == sorted((tuple(r) for r in got.values()), key=repr)


def further_rounds(teams, taken, round_no):
    """teams: dicts with line_no, cohort and choices; taken: set of (cohort, domain)."""
    awards = {}
    while True:
        bids = defaultdict(list)
        for t in sorted(teams, key=lambda t: t["line_no"]):
            free = [d for d in map(brute.dom, t["choices"]) if d and (t["cohort"], d) not in taken]
            if free and t["line_no"] not in awards:
                bids[t["cohort"], free[0]].append(t["line_no"])
        if not bids:
            return awards
        for (cohort, domain), lines in bids.items():
            awards[lines[brute.draw_position(len(lines))]] = (domain, round_no)
            taken.add((cohort, domain))
        round_no += 1


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("small_joins", [True, False])
def test_leftover_and_repeated_teams(spark, data_root, folder, small_joins, monkeypatch):
    if not small_joins:
        monkeypatch.setattr(joins.join_small, "__defaults__", ("inner", 0))
    tables = f"{data_root}/{folder}"
    rows, teams = _accepted(spark, tables)
    taken = {(t["cohort"], t["award"]) for t in teams if t["award"] is not None}
    left = [t for t in teams if t["award"] is None]
    topic = lambda t, award: next((c for c in t["choices"] if brute.dom(c) == award), brute.MANUAL)
    awards = further_rounds(left, taken, 4)
    want = [(t["line_no"], t["team_id"], t["cohort"], *awards.get(t["line_no"], (None, None)), topic(t, awards.get(t["line_no"], [None])[0])) for t in left]
    assert rows_of(q.allocate_leftover_teams(spark, tables)) == sorted(want, key=repr)
    assert awards and max(r for _, r in awards.values()) >= 4

    repeated = defaultdict(list)
    for line_no, team_id, reason in brute.accept(rows)[1]:
        if reason == "repeated_team_id":
            repeated[team_id].append(line_no)
    options = {r["line_no"]: r["options"] for r in rows}
    last = [{"line_no": max(n), "team_id": t, "cohort": brute.cohort(t), "choices": brute.tokens(options[max(n)]), "lines": len(n)} for t, n in repeated.items()]
    awards = further_rounds(last, taken, 1)
    want = [(t["team_id"], t["line_no"], t["cohort"], t["lines"], *awards.get(t["line_no"], (None, None)), topic(t, awards.get(t["line_no"], [None])[0])) for t in last]
    assert rows_of(q.place_repeated_signups(spark, tables)) == sorted(want, key=repr)


def test_no_teams_left_over(spark):
    lines = spark.createDataFrame([(1, "1-E1", None, 2, "D1-T1"), (2, "1-E2", None, 2, "D2-T1")], "line_no long, team_id string, members string, team_size int, options string")
    assert pl.allocate_leftovers(alloc.allocate_stages(lines)).collect() == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_fairness_by_position(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows, teams = _accepted(spark, tables)
    hashed = {t["line_no"]: t["award"] for t in brute.allocate(rows, draw="hash")[0]}
    seen, places = Counter(), defaultdict(list)
    for t in sorted(teams, key=lambda t: t["line_no"]):
        places[seen[t["cohort"]]].append((t["award"] is not None, hashed[t["line_no"]] is not None))
        seen[t["cohort"]] += 1
    want = [(p, len(x), round(sum(a for a, _ in x) / len(x), 9), round(sum(b for _, b in x) / len(x), 9)) for p, x in places.items()]
    assert rows_of(q.allocation_fairness_by_position(spark, tables)) == sorted(want, key=repr)


def test_small_parts_need_no_phases_and_large_ones_find_as_much(spark, monkeypatch):
    edges = [(part, part * 10 + i, f"{part}-{j}") for part in range(3) for i in range(5) for j in (i, i + 1) if j < 5]
    table = spark.createDataFrame(edges, "part int, left long, right string")
    stored = []
    monkeypatch.setattr(matching, "materialize", lambda df: stored.append(df) or materialize(df))
    assert maximum_matching(table).count() == 15
    assert len(stored) == 3
    pairs = [tuple(r) for r in maximum_matching(table, few_edges=0).collect()]
    assert len(pairs) == len({left for left, _ in pairs}) == len({right for _, right in pairs}) == 15
    assert set(pairs) <= {edge[1:] for edge in edges}
