"""What teams gain by ranking otherwise, against allocating again for every order."""

import random
from itertools import permutations

import brute
import pytest
from helpers import rows_of

from rankflow.plans import allocation as alloc
from rankflow.plans.allocation_reports import gain_from_reordering

SCHEMA = "line_no long, team_id string, members string, team_size int, options string"


def place_in(domains, award):
    return None if award is None else domains.index(award) + 1


def gains_by_allocating_again(rows):
    outcome = lambda lines: {t["line_no"]: t for t in brute.allocate(lines, draw="hash")[0]}
    out = []
    for line, team in outcome(rows).items():
        submitted = [team["p1"], team["p2"], team["p3"]]
        own = [d for d in submitted if d]
        if len(own) < 2:
            continue
        actual = place_in(submitted, team["award"])
        places = [actual]
        for order in permutations(own):
            changed = [{**r, "options": ",".join(order)} if r["line_no"] == line else r for r in rows]
            places.append(place_in(submitted, outcome(changed)[line]["award"]))
        out.append((line, team["team_id"], team["cohort"], actual, min((p for p in places if p), default=None)))
    return out


def made_up_lines():
    """Cohorts of 1 to 14 teams with two to nine domains, some tokens empty, repeated or missing."""
    draw, rows = random.Random(12), []
    for cohort in range(24):
        domains = [f"D{k}" for k in range(1, draw.randint(3, 10))]
        for k in range(draw.randint(1, 14)):
            tokens = [draw.choice([*domains, ""]) for _ in range(draw.randint(0, 4))]
            rows.append((len(rows), f"{cohort}-E{k}", None, 3, ",".join(f"{d}-T1" if d else d for d in tokens) or None))
    return [*rows, (len(rows), None, None, 1, "D1-T1,D2-T1"), (len(rows) + 1, "0-E0", None, 1, "D1-T1,D2-T1")]


@pytest.mark.parametrize("shuffled", [False, True])
def test_best_places_equal_those_of_new_allocations(spark, shuffled):
    rows = made_up_lines()
    want = gains_by_allocating_again([dict(zip(("line_no", "team_id", "members", "team_size", "options"), r)) for r in rows])
    assert any(actual != best for *_, actual, best in want) and any(best is None for *_, best in want)
    if shuffled:
        random.Random(1).shuffle(rows)
    run = alloc.allocate_stages(spark.createDataFrame(rows, SCHEMA), alloc.AllocationOptions(draw="hash"))
    assert rows_of(gain_from_reordering(run)) == sorted(want, key=repr)


def test_needs_the_hash_draw(spark):
    with pytest.raises(ValueError):
        gain_from_reordering(alloc.allocate_stages(spark.createDataFrame([], SCHEMA)))
