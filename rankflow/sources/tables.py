"""Readers for the job inputs, always with a declared schema.

A declared schema means no inference pass over the data and a stable result
type; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEAM_OPTIONS = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("team_id", T.StringType()),
        T.StructField("members", T.StringType()),
        T.StructField("team_size", T.IntegerType()),
        T.StructField("options", T.StringType()),
    ]
)

STORED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("html", T.StringType()),
    ]
)

CRAWL_STARTS = T.StructType(
    [
        T.StructField("start_id", T.LongType(), False),
        T.StructField("start_url", T.StringType(), False),
        T.StructField("prefix", T.StringType()),
        T.StructField("added_at", T.TimestampType(), False),
    ]
)

SQUARE_INPUTS = T.StructType(
    [
        T.StructField("input_id", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("n", T.LongType()),
    ]
)

SCHEMAS = {
    "team_options": TEAM_OPTIONS,
    "stored_pages": STORED_PAGES,
    "crawl_starts": CRAWL_STARTS,
    "square_inputs": SQUARE_INPUTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_team_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "team_options")


def read_stored_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_pages")


def read_crawl_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_starts")


def read_square_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "square_inputs")
