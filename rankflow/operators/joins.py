"""Joins whose small side is broadcast only after its size is checked.

The small side is counted first (one cheap job over a narrow table).  When it
has at most ``max_rows`` rows it is broadcast, so the large side (for example
a page store with its markup) is filtered where it lies and never shuffled;
beyond that limit the join is planned normally (shuffle join with adaptive
skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default row limit for broadcasting a key set (a few columns per row).
BROADCAST_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner", max_rows: int = BROADCAST_ROWS, *, otherwise: str | None = None) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when its row count
    is at most ``max_rows``.  ``how`` must keep ``big`` on the left (inner,
    left, left_semi or left_anti).  ``otherwise`` is the join hint for a larger side,
    such as ``shuffle_hash``, which never sorts ``big``'s rows."""
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"join type {how!r} cannot broadcast the right side")
    if small.count() <= max_rows:
        small = F.broadcast(small)
    elif otherwise:
        small = small.hint(otherwise)
    return big.join(small, on, how)
