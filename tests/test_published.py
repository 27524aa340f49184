"""Tables that one run after another replaces."""

import pytest

from rankflow.plans import jobs
from rankflow.sources.published import publish, read_published


def test_each_version_replaces_the_last(spark, scratch):
    table = f"{scratch}/table"
    assert read_published(spark, table) is None
    first = publish(spark.range(5), table)
    second = publish(read_published(spark, table).selectExpr("id + 10 as id").limit(2), table)
    assert first.count() == 5 and second.count() == read_published(spark, table).count() == 2
    # A run that fails leaves the table as it was.
    with pytest.raises(Exception, match="made up"):
        publish(spark.range(3).selectExpr("raise_error('made up') as id"), table)
    assert read_published(spark, table).count() == 2


def test_republished_allocation(spark, scratch):
    table = f"{scratch}/allocation"
    schema = "line_no long, team_id string, members string, team_size int, options string"
    early = [(1, "1-E1", None, 2, "D1-T1"), (2, "1-E2", None, 2, "D1-T2"), (3, "1-E3", None, 2, "D3-T1"), (4, "1-E4", None, 2, None)]
    assert jobs.republish_job(spark.createDataFrame(early, schema), table).collect() == []
    # Of two bidders the second wins; once it signs up twice, the first gets its domain.
    late = spark.createDataFrame([*early, (5, "1-E2", None, 2, "D5-T1"), (6, "1-E6", None, 2, "D6-T1")], schema)
    assert sorted(map(tuple, jobs.republish_job(late, table).collect())) == [
        (1, "1-E1", "1", "changed", None, None, "De alocat manual", "D1", 1, "D1-T1"),
        (2, "1-E2", "1", "withdrawn", "D1", 1, "D1-T2", None, None, None),
    ]
    assert {r.line_no for r in read_published(spark, table).collect()} == {1, 3, 4, 6}
    assert jobs.republish_job(late, table).collect() == []
