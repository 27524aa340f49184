"""An append-only text log: one value per line, UTF-8, LF line ends.

Each run adds new part files to the folder and never touches earlier ones,
so concurrent or repeated runs keep every line they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_lines(df: DataFrame, col: str, path: str, run: str | None = None) -> None:
    """Appends a column's values.  With ``run``, a name for these lines, a repeated
    attempt replaces what an earlier one of the same name wrote, so a retry adds no
    line twice."""
    lines = df.select(F.col(col).cast("string").alias("value")).write.option("lineSep", "\n")
    if run is None:
        lines.mode("append").text(path)
    else:
        lines.mode("overwrite").text(f"{path}/{run}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")
