"""Harvest images for crawl start pages as they are registered.

crawl_starts is read as a stream; the page store is a fixed table whose
current fetches are picked once, before the stream starts.  Only their ids are
stored, and the pages are read where they lie.  Each micro-batch harvests its start rows against them, writes the image rows and
appends their sources to the text log, in folders named by the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rankflow.operators.joins import join_small
from rankflow.plans.harvest import current_keys, harvest_images
from rankflow.session import materialize
from rankflow.sources.tables import CRAWL_STARTS
from rankflow.streaming.batches import batch_path, read_batches, read_stream, run_until_caught_up

HARVEST_ROWS = T.StructType(
    [
        T.StructField("start_id", T.LongType()),
        T.StructField("start_url", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("src", T.StringType()),
    ]
)


def stream_start_harvest(
    spark: SparkSession, stored: DataFrame, starts_path: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    pages = join_small(stored, materialize(current_keys(stored).select("page_id")), ["page_id"], "left_semi")

    def emit(batch: DataFrame, batch_id: int) -> None:
        path = batch_path(f"{out_dir}/rows", batch_id)
        # One fetch per url is left, so the harvest's own latest-fetch step keeps it.
        harvest_images(pages, batch).write.mode("overwrite").parquet(path)
        spark.read.parquet(path).select("src").write.mode("overwrite").text(batch_path(f"{out_dir}/image_log", batch_id))

    run_until_caught_up(read_stream(spark, starts_path, CRAWL_STARTS, files_per_batch), emit, f"{out_dir}/_checkpoint")
    return read_batches(spark, f"{out_dir}/rows", HARVEST_ROWS).drop("batch_id")
