"""Positions within groups, with buckets small enough that every group is
split, checked against sorting in Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankflow.operators.draws import draw_position, positional_winners, traced_position
from rankflow.operators import ordinal
from rankflow.operators.ordinal import dense_row_numbers, group_stats, pick_nth, positions_in_groups


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 2) + [f"k{i % 17}" for i in range(n - n // 2)]
    orders = rnd.sample(range(-10**12, 10**12), n)
    return [(k, o) for k, o in zip(keys, orders)]


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 50, 1 << 15])
def test_pick_nth_matches_sorting(spark, rows_per_bucket):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o bigint")
    stats = group_stats(df, ["g"], "o")
    targets = stats.withColumn("_p", (F.col("_n") * 7 + 3) % F.col("_n"))
    got = {r.g: r.o for r in pick_nth(df, ["g"], "o", targets, rows_per_bucket).collect()}
    by_group = {}
    for g, o in rows:
        by_group.setdefault(g, []).append(o)
    want = {g: sorted(os)[(len(os) * 7 + 3) % len(os)] for g, os in by_group.items()}
    assert got == want


def test_positional_winners_follow_the_draw(spark):
    rows = _rows(11, 300)
    df = spark.createDataFrame(rows, "g string, o bigint")
    got = {r.g: (r.o, r.bidders) for r in positional_winners(df, ["g"], "o", 139).collect()}
    by_group = {}
    for g, o in rows:
        by_group.setdefault(g, []).append(o)
    want = {g: (sorted(os)[draw_position(len(os), 139)], len(os)) for g, os in by_group.items()}
    assert got == want


def test_draw_positions_known_prefix():
    assert [draw_position(n, 139) for n in range(1, 17)] == [0, 1, 1, 1, 1, 2, 3, 6, 7, 6, 7, 2, 2, 2, 2, 2]


def test_draw_position_equals_explicit_shuffle():
    import brute

    assert all(draw_position(n, 139) == brute.draw_position(n, 139) for n in range(1, 400))
    assert all(draw_position(n, 5) == brute.draw_position(n, 5) for n in (1, 2, 1000, 4097))


@pytest.mark.parametrize("n", [1, 2, 17, 1000, 4097, 300_000])
def test_traced_position_equals_the_shuffle(n):
    want = np.random.RandomState(139).permutation(n)[0]
    assert traced_position(n, 139) == traced_position(n, 139, block=97 if n < 5000 else 5000) == want


def test_large_contests_are_not_shuffled_by_group(spark):
    """Only the small groups' rows may be dealt by group alone."""
    df = spark.createDataFrame(_rows(), "g string, o bigint")
    stats = group_stats(df, ["g"], "o").withColumn("_p", F.lit(0))
    plan = pick_nth(df, ["g"], "o", stats, 50)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "rightHint=(strategy=broadcast)" in plan


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1 << 20])
def test_dense_row_numbers(spark, rows_per_bucket):
    rnd = random.Random(3)
    values = sorted({rnd.randint(-(2**62), 2**62) for _ in range(500)} | {-(2**63), 2**63 - 1})
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(5)
    got = {r.v: r.row_id for r in dense_row_numbers(df, "v", rows_per_bucket=rows_per_bucket).collect()}
    assert got == {v: i for i, v in enumerate(sorted(values))}


def test_one_far_off_value_leaves_the_pieces_even(spark, monkeypatch):
    stored = []
    keep = ordinal.materialize
    monkeypatch.setattr(ordinal, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
    df = spark.range(20_000).unionByName(spark.range(2**62, 2**62 + 1))
    got = dense_row_numbers(df, "id", rows_per_bucket=2_000)
    assert got.agg(F.max("row_id"), F.count_distinct("row_id")).first() == (20_000, 20_001)
    pieces = stored[0].groupBy(F.shiftright("_row", 33)).count().agg(F.max("count"), F.count("*")).first()
    assert pieces[0] < 4_000 and pieces[1] > 8


def test_positions_in_groups(spark):
    rows = sorted(_rows(5, 600))
    df = spark.createDataFrame(rows, "g string, o bigint").repartition(6)
    got = sorted(tuple(r) for r in positions_in_groups(df, ["g"], ["o"], partitions=9).collect())
    assert got == [(g, o, sum(x == g for x, _ in rows[:i])) for i, (g, o) in enumerate(rows)]
