"""Latest version of each key, by aggregation instead of a window.

``max_by`` over a struct ordering is a partial aggregate: each map task keeps
one candidate per key before the shuffle, so a key with very many versions
does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_cols`` tuple.

    Rows equal in the whole ordering tuple must be equal in every column
    (exact copies), which makes the pick deterministic.
    """
    rest = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order_cols])).alias("_r")
    )
    return best.select(*[F.col(key) if c == key else F.col("_r")[c].alias(c) for c in df.columns])
