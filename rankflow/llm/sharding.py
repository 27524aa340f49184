"""Assigning records to weighted shards by rendezvous hashing.

Every shard draws a number for every key from a hash of key and shard, scaled
by the shard's weight, and the largest draw takes the record.  A key's draws
don't depend on other shards.  So when a shard is added, the only records that
move are those the new shard wins, and a removed shard's records spread over
the rest by weight.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.session import materialize


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``.

    A shard with weight w draws ``-w / ln(u)``, u uniform in (0, 1), and so wins
    a share of keys in proportion to w.  A shard of weight 0 gets none.  Null is
    a key like any other.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """Adds ``slot``: a record's place in its shard, from 0 without gaps.

    ``rows`` should be narrow, as they are stored once.  Places are counted per
    input partition and shard and then shifted by the counts of earlier
    partitions, so no task ever holds a whole shard.
    """
    placed = materialize(rows.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    counts = placed.groupBy(shard, "_part").agg(F.count("*").alias("_n"))
    before = counts.selectExpr(
        shard, "_part", f"sum(_n) over (partition by {shard} order by _part) - _n as _before"
    )
    local = placed.selectExpr("*", f"row_number() over (partition by {shard}, _part order by _row) - 1 as _local")
    return local.join(before, [shard, "_part"]).withColumn("slot", F.col("_before") + F.col("_local")).drop("_part", "_row", "_before", "_local")


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Shard and slot of every document by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 16 for its record
    header), text_crc32, law (``key``: key and weights alone decide), shard,
    slot, and grown_shard: the shard if one more of the last weight were added.
    A null text counts as empty.  Repeated rows share a shard and get a slot
    each.  An empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return with_slots(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
            rendezvous_shard(F.col("doc_id"), [*weights, weights[-1]]).alias("grown_shard"),
        )
    ).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, weights: Sequence[float], path: str, files_per_shard: int = 8) -> None:
    """Writes documents to one folder per shard (``shard=0``, ...) under ``path``."""
    spread = F.pmod(F.xxhash64(*docs.columns), F.lit(files_per_shard))
    docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights)).repartition("shard", spread).write.partitionBy("shard").parquet(path)
