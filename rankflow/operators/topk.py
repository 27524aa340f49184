"""First k rows per group in a given order.

A ``row_number() <= k`` filter over a window lets Spark insert a
WindowGroupLimit before the shuffle, so each map task sends at most k rows
per group even when one group is very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_k_per_group(df: DataFrame, keys: list[str], order: list[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
