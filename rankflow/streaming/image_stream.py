"""Extract https image sources from pages as they arrive in the page store.

Each distinct page_id is handled once: a streaming de-duplication on
page_id (its state is one key per page fetch) drops exact repeated rows,
while a later fetch of the same url under a new page_id is a new page.
Each batch writes its (page_id, url, pos, src) rows and appends the sources
to the text image log, both in folders named by the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.plans.harvest import IMAGE_PREFIX
from rankflow.operators.elements import extract_attributes
from rankflow.sources.tables import STORED_PAGES
from rankflow.streaming.batches import batch_path, read_batches, read_stream, run_until_caught_up

IMAGE_ROWS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("src", T.StringType()),
    ]
)


def stream_image_urls(spark: SparkSession, pages_path: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    pages = read_stream(spark, pages_path, STORED_PAGES, files_per_batch).dropDuplicates(["page_id"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        els = extract_attributes(batch, {"img": "src"}, keep=["page_id", "url"])
        rows = els.filter((F.col("tag") == "img") & F.col("value").startswith(IMAGE_PREFIX)).select(
            "page_id", "url", "pos", F.col("value").alias("src")
        )
        path = batch_path(f"{out_dir}/rows", batch_id)
        rows.write.mode("overwrite").parquet(path)
        spark.read.parquet(path).select("src").write.mode("overwrite").text(batch_path(f"{out_dir}/image_log", batch_id))

    run_until_caught_up(pages, emit, f"{out_dir}/_checkpoint")
    return read_batches(spark, f"{out_dir}/rows", IMAGE_ROWS).drop("batch_id")
