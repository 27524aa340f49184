"""Sums of squares against Python integers."""

from pyspark.sql import functions as F

from rankflow.functions.numeric import square_sum_below
from rankflow.plans.squares import square_sums, square_sums_by_batch, square_sums_per_input
from rankflow.sources.tables import SQUARE_INPUTS, read_square_inputs

LIMIT = 10**38 - 1


def exact(n):
    if n is None:
        return None
    if n <= 0:
        return 0
    t = (n - 1) * n * (2 * n - 1) // 6
    return t if t <= LIMIT else None


def test_known_values(spark):
    ns = [-3, 0, 1, 10, 20, 30, 40, 3024618, 1000000000, 6694329500822, 6694329500823, 2**62, 2**63 - 1, -(2**63), None]
    got = {r.n: r.total for r in spark.createDataFrame([(n,) for n in ns], "n bigint").select("n", square_sum_below("n").alias("total")).collect()}
    assert got[10] == 285 and got[40] == 20540
    assert got[3024618] == 9223380536828333485
    assert got[1000000000] == 333333332833333333500000000
    assert got[6694329500823] is None and got[6694329500822] is not None
    assert {n: (None if v is None else int(v)) for n, v in got.items()} == {n: exact(n) for n in ns}


def test_literal_sum_small(spark):
    df = spark.range(-5, 300).select(F.col("id").alias("n"))
    for r in df.select("n", square_sum_below("n").alias("t")).collect():
        assert int(r.t) == sum(i * i for i in range(max(r.n, 0)))


def test_tables(spark, data_root):
    for folder in ("odd", "sf0.01"):
        inputs = read_square_inputs(spark, f"{data_root}/{folder}")
        rows = inputs.collect()
        got = {r.n: r.total for r in square_sums(inputs).collect()}
        assert got == {n: exact(n) for n in {r.n for r in rows if r.n is not None}}
        per = {r.input_id: r.total for r in square_sums_per_input(inputs).collect()}
        assert per == {r.input_id: exact(r.n) for r in rows}
        by = {r.batch_id: (dict(r.totals), r.inputs) for r in square_sums_by_batch(inputs).collect()}
        want = {}
        for r in rows:
            m, c = want.get(r.batch_id, ({}, 0))
            if r.n is not None:
                m[r.n] = exact(r.n)
            want[r.batch_id] = (m, c + 1)
        assert by == want


def test_batch_with_only_nulls(spark):
    df = spark.createDataFrame([(1, 7, None), (2, 7, None), (3, 8, 10), (4, 8, 10)], SQUARE_INPUTS)
    got = {r.batch_id: (dict(r.totals), r.inputs) for r in square_sums_by_batch(df).collect()}
    assert got == {7: ({}, 2), 8: ({10: 285}, 2)}
