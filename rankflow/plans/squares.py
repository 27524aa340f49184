"""Exact sums of squares keyed by the submitted integer.

For each n the total is the sum of i*i over 0 <= i < n, computed in closed
form as a built-in expression (:func:`rankflow.functions.numeric.square_sum_below`).
Repeated n are reduced before any arithmetic, with a partial aggregation,
so a value submitted millions of times costs one row after the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.numeric import TOTAL_TYPE, square_sum_below
from rankflow.operators.keyed import keyed_map


def square_sums(inputs: DataFrame) -> DataFrame:
    """One row per distinct non-null n: (n, total)."""
    return (
        inputs.select("n")
        .filter(F.col("n").isNotNull())
        .distinct()
        .select("n", square_sum_below("n").alias("total"))
    )


def square_sums_per_input(inputs: DataFrame) -> DataFrame:
    """Every input row with its total (null n gives a null total)."""
    return inputs.select("input_id", "batch_id", "n", square_sum_below("n").alias("total"))


def square_sums_by_batch(inputs: DataFrame) -> DataFrame:
    """Per batch: a map from each distinct n to its total, and the batch's
    input row count.  Distinct (batch, n) pairs are found with a partial
    aggregation first, so only one entry per pair reaches the map."""
    counts = inputs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("inputs"))
    pairs = inputs.filter(F.col("n").isNotNull()).select("batch_id", "n").distinct()
    maps = keyed_map(pairs.withColumn("total", square_sum_below("n")), "n", "total", ["batch_id"])
    empty = F.create_map().cast(f"map<bigint,{TOTAL_TYPE}>")
    return counts.join(maps, "batch_id", "left").select(
        "batch_id", F.coalesce("totals", empty).alias("totals"), "inputs"
    )
