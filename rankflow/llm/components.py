"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``links``, a table of undirected links ``a``, ``b``.

    Each round connects a node's larger neighbours, then its smaller ones, to
    the smallest of them, until every component is a star around its smallest
    node.  The rounds grow with the logarithm of the longest chain.  Every round
    is stored, so a lost executor repeats only what it did in that round, and the
    driver sees one count and one checksum.
    """
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    pairs, before = materialize(pairs), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return pairs.selectExpr("high as node", "low as component").union(
                pairs.select("low", F.col("low").alias("component")).distinct()
            )
        before = state
        ends = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        hubs = ends.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("hub"))
        wide = materialize(ends.join(hubs, "node").where("other > node").selectExpr("other as high", "hub as low").distinct())
        hubs = wide.groupBy("high").agg(F.min("low").alias("hub"))
        small = wide.join(hubs, "high").where("low > hub").select("low", "hub")
        pairs = materialize(small.union(hubs).toDF("high", "low").distinct())
