"""Positions in an ordering, computed without putting a whole group in one task.

A window ``row_number() over (partition by g order by o)`` sends every row of
a group to one task.  When one group holds a large share of the table that
task becomes the whole job.  These operators split each large group into
ordered range buckets of about ``rows_per_bucket`` rows, count the buckets
(a partial aggregation), turn counts into offsets over the small count
table, and rank only inside buckets.

``pick_nth`` needs one row per group, so only the single bucket holding the
wanted position is ranked; groups small enough to rank in one task skip the
buckets.  Its ordering column must be an integral type and unique within a group.

``positions_in_groups`` and ``dense_row_numbers`` number every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.operators.joins import join_small
from rankflow.session import materialize

_WIDE = "decimal(38,0)"


def _bucket_plan(stats: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Adds ``_width`` so that (o - _lo) div _width spreads a group over
    about ceil(_n / rows_per_bucket) buckets."""
    span = (F.col("_hi").cast(_WIDE) - F.col("_lo").cast(_WIDE)) + F.lit(1)
    nb = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_bucket)))
    return stats.withColumn("_width", F.greatest(F.lit(1).cast(_WIDE), F.ceil(span / nb).cast(_WIDE)))


def _bucket_of(order_col: str) -> F.Column:
    return F.floor((F.col(order_col).cast(_WIDE) - F.col("_lo").cast(_WIDE)) / F.col("_width")).cast("bigint")


def pick_nth(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    targets: DataFrame,
    rows_per_bucket: int = 1 << 15,
) -> DataFrame:
    """Rows of ``df`` at a wanted 0-based position within their group.

    ``targets`` has the ``keys`` columns, ``_lo``, ``_hi``, ``_n`` (min, max
    and count of ``order_col`` in the group, as from :func:`group_stats`) and
    ``_p``, the wanted position.  Returns the matching rows of ``df`` with
    ``_n`` added, one per target group with ``0 <= _p < _n``.

    Groups of at most ``rows_per_bucket`` rows are ranked with a plain window
    (each window partition is bounded by that size).  Larger groups go
    through range buckets.  The largest group size is read from ``targets``
    first (pass a stored table: it is one row per group), so the bucket stages
    are planned only when some group needs them.
    """
    small_targets = targets.filter(F.col("_n") <= rows_per_bucket)
    largest = targets.agg(F.max("_n")).first()[0]
    if largest is None or largest <= rows_per_bucket:
        return _pick_in_small_groups(df, keys, order_col, small_targets)
    # Large groups are few (at most one per rows_per_bucket rows), so their rows
    # are told apart where they lie, before anything is shuffled by group.
    large = targets.filter(F.col("_n") > rows_per_bucket)
    rest = join_small(df, large.select(*keys), keys, "left_anti")
    small = _pick_in_small_groups(rest, keys, order_col, small_targets)
    return small.unionByName(_pick_in_buckets(df, keys, order_col, large, rows_per_bucket))


def _pick_in_small_groups(df: DataFrame, keys: list[str], order_col: str, targets: DataFrame) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order_col)
    return (
        df.join(targets.select(*keys, "_n", "_p"), keys)
        .withColumn("_pos", F.row_number().over(w) - 1)
        .filter(F.col("_pos") == F.col("_p"))
        .drop("_p", "_pos")
    )


def _pick_in_buckets(df: DataFrame, keys: list[str], order_col: str, targets: DataFrame, rows_per_bucket: int) -> DataFrame:
    plan = _bucket_plan(targets, rows_per_bucket).select(*keys, "_n", "_lo", "_width", "_p")
    tagged = join_small(df, plan, keys).withColumn("_b", _bucket_of(order_col)).drop("_lo", "_width")
    counts = tagged.groupBy(*keys, "_p", "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_b")
    offsets = (
        counts.withColumn("_off", F.sum("_c").over(w) - F.col("_c"))
        .filter((F.col("_off") <= F.col("_p")) & (F.col("_p") < F.col("_off") + F.col("_c")))
        .select(*keys, "_b", "_off")
    )
    inner = Window.partitionBy(*keys, "_b").orderBy(order_col)
    picked = (
        join_small(tagged, offsets, [*keys, "_b"])
        .withColumn("_pos", F.col("_off") + F.row_number().over(inner) - 1)
        .filter(F.col("_pos") == F.col("_p"))
    )
    return picked.drop("_p", "_b", "_off", "_pos")


def group_stats(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Per group: ``_n`` rows and ``_lo``/``_hi``, the min and max of ``order_col``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(order_col).alias("_lo"),
        F.max(order_col).alias("_hi"),
    )


def positions_in_groups(
    df: DataFrame, keys: list[str], order_cols: list[str], out_col: str = "position", partitions: int | None = None
) -> DataFrame:
    """Adds ``out_col``: how many rows of the same group come earlier in the order.

    Rows are dealt over tasks by ranges of (keys, order), which Spark samples, so a
    group of any size and spread is cut into even pieces.  Each piece numbers its
    own rows, and the sizes of a group's earlier pieces are added.  The dealt rows
    are stored once.  Keys must not be null, and the order must tell a group's rows
    apart.
    """
    columns = [*keys, *order_cols]
    dealt = df.repartitionByRange(partitions, *columns) if partitions else df.repartitionByRange(*columns)
    # The generated id holds the task's number above 33 bits of row number.
    placed = materialize(dealt.sortWithinPartitions(*columns).withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_piece", F.shiftright("_row", 33))
    pieces = placed.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = F.sum("_n").over(Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_piece")) - F.col("_n")
    starts = pieces.select(*keys, "_piece", (earlier - F.col("_first")).alias("_shift"))
    return join_small(placed, starts, [*keys, "_piece"]).withColumn(out_col, F.col("_row") + F.col("_shift")).drop("_row", "_piece", "_shift")


def dense_row_numbers(df: DataFrame, order_col: str, out_col: str = "row_id", rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Adds ``out_col``: the number of rows with a smaller ``order_col``
    (0..N-1 without gaps), numbered in pieces of about ``rows_per_bucket`` rows.
    ``order_col`` must be unique and non-null.  The result depends only on the
    values, not on how the input is split into files or partitions.
    """
    return positions_in_groups(df, [], [order_col], out_col, df.count() // rows_per_bucket + 1)
