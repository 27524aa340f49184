"""Session settings and lineage cutting.

``build_session`` gives the settings the jobs are tuned for: adaptive query
execution (runtime broadcast of small sides, skew-join splitting, partition
coalescing), UTC timestamps and Arrow transfer for the few Python steps.

``materialize`` cuts a DataFrame's lineage by writing it as a table in the
folder the cluster names in ``spark.checkpoint.dir``.  Multi-round jobs call it
between rounds so plans stay small and a lost executor only recomputes the
current round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages can be large; keep Arrow batches to the Python parser modest.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
    # Streaming state (one key per page fetch for de-duplication) kept in
    # RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rankflow", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when it has none."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return d or None


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table under the session's checkpoint folder
    and returns a DataFrame reading it back, cutting the lineage.

    One pass computes and stores the data (a reliable ``checkpoint()`` would
    compute it twice unless cached).  Steps that number or deal rows rely on reading
    the same rows again, so a session without a checkpoint folder is an error.
    """
    root = checkpoint_dir(df.sparkSession)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root.rstrip('/')}/rankflow-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
