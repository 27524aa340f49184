"""Shared pieces of the streaming jobs.

Each job reads its input folder as a file stream and handles micro-batches in
``foreachBatch``.  Every batch writes into folders named by its batch id with
``overwrite``, so when a stopped query resumes from its checkpoint and replays
the last uncommitted batch, the replay rewrites the same folders: nothing is
lost and nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_exact_glob(path))


def _exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.  File streams need a directory or a
    glob; a glob works whether the table is one file or a folder of parts."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes everything available now, batch by batch, then stops.
    Rerunning with the same checkpoint resumes after the last committed
    batch."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` as one table (with ``batch_id``)."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(with_batch).parquet(root)
