"""Tables that stay: a folder that jobs publish to, each run replacing the last one's rows.

A run writes its rows to a new folder and then adds a line to the table's list of
versions.  Readers take the last version listed, so they see either all of the old
rows or all of the new ones, a run that fails halfway changes nothing, and a
DataFrame of an older version stays readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(number, folder) of the published versions, oldest first."""
    try:
        listed = spark.read.schema("number long, folder string").parquet(f"{path}/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(map(tuple, listed.collect()))


def publish_files(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Lets ``write`` fill a new folder, which then becomes the current version of the
    table at ``path``, and returns the folder."""
    folder = uuid.uuid4().hex
    write(f"{path}/{folder}")
    number = max([number for number, _ in _versions(spark, path)], default=0) + 1
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{folder}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replaces all rows of the table at ``path`` by those of ``df``, and returns them as
    stored.  ``df`` may be made from the table's current rows."""
    return df.sparkSession.read.parquet(publish_files(df.sparkSession, path, df.write.parquet))


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's current rows; None if nothing was ever published there."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path}/{versions[-1][1]}") if versions else None
