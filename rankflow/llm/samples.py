"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, label: str, per_label: int, max_bytes: int) -> list[tuple]:
    """(label, text) of up to ``per_label`` documents of every label.

    Documents are taken in the order of a hash of their id, among those with a
    text of 1 to ``max_bytes`` bytes, so the driver gets at most ``per_label *
    max_bytes`` bytes for each label.  Rows with a null label or id are passed over.
    """
    size = F.octet_length("text")
    ranked = (
        docs.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (size > 0) & (size <= max_bytes))
        .select("doc_id", F.col(label).alias("_label"), F.xxhash64("doc_id").alias("_order"))
        .selectExpr("doc_id", "_label", "row_number() over (partition by _label order by _order, doc_id) as _rank")
        .where(F.col("_rank") <= per_label)
    )
    chosen = ranked.groupBy("doc_id").agg(F.min("_label").alias("_label"))
    texts = docs.where((size > 0) & (size <= max_bytes)).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Rows that repeat an id count once.
    rows = texts.groupBy("doc_id").agg(F.min("_label").alias("label"), F.min("text").alias("text")).collect()
    return [(r.label, r.text) for r in sorted(rows, key=lambda r: r.doc_id)]
