"""Keep the allocation table current while sign-up lines arrive.

Each micro-batch (a) stores its lines in a folder named by the batch id,
partitioned by a hash bucket of the cohort, (b) finds the cohorts it
touches, (c) re-allocates each touched cohort from all of its lines seen so
far (reading back only the touched buckets), by the batch allocation's rules, and (d) writes
those cohorts' rows and rejected lines under the batch id.  The kept table
holds, for every cohort, the rows of the latest batch that touched it, so
other cohorts stay as they are.  A repeated team id always shares its cohort,
so acceptance is decided within the cohort.

Lines are never gathered per cohort into one task: the re-allocation is the
same distributed job as the batch allocation, restricted by a semi-join to
the touched cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.plans.allocation import ALLOCATION_COLUMNS, AllocationOptions, allocate, rejected_lines
from rankflow.sources.tables import TEAM_OPTIONS
from rankflow.streaming.batches import batch_path, read_batches, read_stream, run_until_caught_up

ALLOCATION_ROWS = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("members", T.StringType()),
        T.StructField("team_size", T.IntegerType()),
        T.StructField("options", T.StringType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("award", T.StringType()),
        T.StructField("award_round", T.IntegerType()),
        T.StructField("topic", T.StringType()),
    ]
)
QUARANTINE_ROWS = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("cohort", T.StringType()),
    ]
)
_SCOPE = "_scope"
_BUCKET = "_bucket"

#: Stored lines are partitioned by a hash bucket of their cohort, so a batch
#: reads back only the buckets of the cohorts it touched.
LINE_BUCKETS = 64

_LINE_STORE = T.StructType(
    [
        *TEAM_OPTIONS.fields,
        T.StructField(_SCOPE, T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField(_BUCKET, T.LongType()),
    ]
)


def _scope_of(team_id: F.Column) -> F.Column:
    """The cohort, with lines without team id kept in a scope of their own."""
    return F.coalesce(F.substring_index(team_id, "-", 1), F.lit("\u0000null"))


def stream_allocate_cohorts(
    spark: SparkSession, lines_path: str, out_dir: str, opts: AllocationOptions = AllocationOptions(), files_per_batch: int | None = None
) -> DataFrame:
    lines_root, alloc_root, quarantine_root = f"{out_dir}/lines", f"{out_dir}/allocation", f"{out_dir}/quarantine"

    def reallocate(batch: DataFrame, batch_id: int) -> None:
        scoped = batch.withColumn(_SCOPE, _scope_of(F.col("team_id")))
        bucketed = scoped.withColumn(_BUCKET, F.pmod(F.xxhash64(_SCOPE), F.lit(LINE_BUCKETS)))
        bucketed.write.mode("overwrite").partitionBy(_BUCKET).parquet(batch_path(lines_root, batch_id))
        stored = spark.read.schema(_LINE_STORE).parquet(batch_path(lines_root, batch_id))
        touched = stored.select(_SCOPE).distinct()
        # At most LINE_BUCKETS small integers: the buckets to read back.
        buckets = [r[0] for r in stored.select(_BUCKET).distinct().collect()]
        seen = (
            spark.read.schema(_LINE_STORE)
            .parquet(lines_root)
            .filter((F.col("batch_id") <= batch_id) & F.col(_BUCKET).isin(buckets))
            .join(touched, _SCOPE, "left_semi")
            .select(*TEAM_OPTIONS.fieldNames())
        )
        allocate(seen, opts).select(*ALLOCATION_COLUMNS).withColumn(_SCOPE, _scope_of(F.col("team_id"))).write.mode(
            "overwrite"
        ).parquet(batch_path(alloc_root, batch_id))
        rejected_lines(seen).withColumn(_SCOPE, _scope_of(F.col("team_id"))).write.mode("overwrite").parquet(
            batch_path(quarantine_root, batch_id)
        )
        # Mark which scopes this batch re-allocated, also when all their lines were rejected.
        touched.write.mode("overwrite").parquet(batch_path(f"{out_dir}/touched", batch_id))

    run_until_caught_up(read_stream(spark, lines_path, TEAM_OPTIONS, files_per_batch), reallocate, f"{out_dir}/_checkpoint")
    return kept_allocation(spark, out_dir)


def _kept(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    touched = read_batches(spark, f"{out_dir}/touched", T.StructType([T.StructField(_SCOPE, T.StringType())]))
    latest = touched.groupBy(_SCOPE).agg(F.max("batch_id").alias("batch_id"))
    rows = read_batches(spark, f"{out_dir}/{name}", T.StructType([*schema.fields, T.StructField(_SCOPE, T.StringType())]))
    return rows.join(latest, [_SCOPE, "batch_id"], "left_semi").drop(_SCOPE, "batch_id")


def kept_allocation(spark: SparkSession, out_dir: str) -> DataFrame:
    """For every cohort, the rows of the latest batch that touched it."""
    return _kept(spark, out_dir, "allocation", ALLOCATION_ROWS)


def kept_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _kept(spark, out_dir, "quarantine", T.StructType(QUARANTINE_ROWS.fields[:3]))


__all__ = ["stream_allocate_cohorts", "kept_allocation", "kept_quarantine"]
