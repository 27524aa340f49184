"""Fold (key, value) rows into one map per group.

Repeated keys collapse to one entry first, with a partial aggregation, so a
key repeated millions of times reaches the map once; only the distinct
entries of a group are collected, which is the size of the result itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_map(df: DataFrame, key: str, value: str, by: list[str], out_col: str = "totals") -> DataFrame:
    """One row per ``by`` group: ``out_col`` maps each distinct non-null
    ``key`` to its ``value`` (values must agree for equal keys)."""
    entries = df.filter(F.col(key).isNotNull()).select(*by, key, value).dropDuplicates([*by, key])
    return entries.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias(out_col))
