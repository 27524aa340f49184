"""Keep the current-pages table up to date from the page store read as a
stream.

Each micro-batch is reduced to its latest fetch per url and appended to a
change log (one folder per batch).  The kept table is the latest row per url
over the change log: an arriving fetch replaces the kept one only when it is
later, or equally late with a larger page_id, so repeated rows and late older
fetches change nothing, whatever the arrival order or batch sizes.  Reading
the kept table is a partial aggregation over the log; ``compact`` rewrites it
as one table when the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankflow.operators.latest import latest_per_key
from rankflow.plans.harvest import current_pages
from rankflow.sources.tables import STORED_PAGES
from rankflow.streaming.batches import batch_path, read_batches, read_stream, run_until_caught_up

_ORDER = ["fetched_at", "page_id"]


def upsert_current_pages(spark: SparkSession, pages_path: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Runs the stream over ``pages_path`` into ``out_dir`` and returns the
    kept table (one row per url)."""
    log = f"{out_dir}/changes"

    def merge(batch: DataFrame, batch_id: int) -> None:
        current_pages(batch).write.mode("overwrite").parquet(batch_path(log, batch_id))

    run_until_caught_up(read_stream(spark, pages_path, STORED_PAGES, files_per_batch), merge, f"{out_dir}/_checkpoint")
    return kept_pages(spark, out_dir)


def kept_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = read_batches(spark, f"{out_dir}/changes", STORED_PAGES).drop("batch_id")
    return latest_per_key(changes, "url", _ORDER)


def compact(spark: SparkSession, out_dir: str, target: str) -> DataFrame:
    """Writes the kept table to ``target`` as a single snapshot."""
    kept_pages(spark, out_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
