"""End-to-end jobs that read inputs, write their tables and return them.

Every job writes to a folder the caller names (on a cluster, a shared
location).  Its tables there are replaced by each run (:mod:`rankflow.sources.published`),
so a rerun on the same input leaves identical rows, except for the image log, which
only grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.plans import allocation as alloc
from rankflow.plans import harvest as hv
from rankflow.sources import csv_files
from rankflow.sources.published import publish, publish_files, read_published
from rankflow.sources.text_log import append_lines


def allocation_job(lines: DataFrame, out_dir: str, opts: alloc.AllocationOptions = alloc.AllocationOptions()) -> DataFrame:
    """Quarantines rejected lines to ``<out_dir>/quarantine``, writes the
    allocation to ``<out_dir>/allocation`` and returns it."""
    publish(alloc.rejected_lines(lines), f"{out_dir}/quarantine")
    return publish(alloc.allocate(lines, opts), f"{out_dir}/allocation")


def export_allocation_job(lines: DataFrame, out_dir: str, opts: alloc.AllocationOptions = alloc.AllocationOptions()) -> DataFrame:
    """Writes the allocation file to ``<out_dir>/allocation_csv`` and returns
    the file's rows read back as text."""
    spark = lines.sparkSession
    publish(alloc.rejected_lines(lines), f"{out_dir}/quarantine")
    final = alloc.allocate_stages(lines, opts).final
    path = publish_files(spark, f"{out_dir}/allocation_csv", lambda folder: csv_files.write_allocations_csv(final, folder))
    return csv_files.read_allocations_csv(spark, path)


def csv_allocation_job(spark: SparkSession, export_path: str, out_dir: str) -> DataFrame:
    """Reads a sign-up CSV export, allocates, writes the allocation CSV and
    returns its rows read back as text."""
    lines = csv_files.read_team_options_csv(spark, export_path)
    return export_allocation_job(lines, out_dir)


def harvest_job(stored: DataFrame, starts: DataFrame, out_dir: str, limit: int = hv.FOLLOW_LIMIT) -> DataFrame:
    """Writes harvested image rows to ``<out_dir>/harvest``, appends their
    sources to the log folder ``<out_dir>/image_log`` and returns the rows."""
    images = publish(hv.harvest_images(stored, starts, limit), f"{out_dir}/harvest")
    append_lines(images, "src", f"{out_dir}/image_log")
    return images


def republish_job(lines: DataFrame, table: str, opts: alloc.AllocationOptions = alloc.AllocationOptions()) -> DataFrame:
    """Allocates ``lines`` and replaces the allocation published at ``table``.

    Returns the lines published before whose outcome changed: line_no, team_id, cohort,
    change (``withdrawn`` if the line is no longer accepted, else ``changed``), and award,
    round and topic as they were (``old_``) and are (``new_``).  The first run changes nothing.
    """
    before = read_published(lines.sparkSession, table)
    now = publish(alloc.allocate(lines, opts), table)
    old = (now.where("false") if before is None else before).select(
        "line_no", "team_id", "cohort", F.col("award").alias("old_award"), F.col("award_round").alias("old_round"), F.col("topic").alias("old_topic")
    )
    new = now.select(
        "line_no", F.lit(True).alias("stays"), F.col("award").alias("new_award"), F.col("award_round").alias("new_round"), F.col("topic").alias("new_topic")
    )
    same = reduce(lambda a, b: a & b, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in ("award", "round", "topic")])
    change = F.when(F.col("stays").isNull(), "withdrawn").when(~same, "changed").alias("change")
    return old.join(new, "line_no", "left").select(
        "line_no", "team_id", "cohort", change, "old_award", "old_round", "old_topic", "new_award", "new_round", "new_topic"
    ).where("change is not null")


def recurring_harvest_job(
    stored: DataFrame, starts: DataFrame, moments: Sequence[datetime | None], out_dir: str, log: str, run: str, limit: int = hv.FOLLOW_LIMIT
) -> DataFrame:
    """Harvests as of several moments, every harvest adding its sources to one lasting log.

    A harvest sees the pages fetched and the starts added before its moment; None is
    now.  Rows go to ``<out_dir>/<run>``, and are returned with ``run``, the number of
    the harvest from 1.  ``run`` names this call: repeated after a failure, it writes the
    same rows and lines once more in place of the failed attempt's.
    """
    harvests = []
    for number, moment in enumerate(moments, 1):
        known = lambda df, when: df if moment is None else df.where(F.col(when) < F.lit(moment))
        images = hv.harvest_images(known(stored, "fetched_at"), known(starts, "added_at"), limit)
        images = publish(images.select(F.lit(number).alias("run"), "*"), f"{out_dir}/{run}/{number}")
        append_lines(images, "src", log, run=f"{run}-{number}")
        harvests.append(images)
    return reduce(DataFrame.unionByName, harvests)


def start_validation_job(stored: DataFrame, starts: DataFrame, out_dir: str) -> DataFrame:
    """Writes flagged crawl starts to ``<out_dir>/start_quarantine``."""
    return publish(hv.start_validation(starts, stored), f"{out_dir}/start_quarantine")


def validation_job(lines: DataFrame, out_dir: str) -> DataFrame:
    return publish(alloc.rejected_lines(lines), f"{out_dir}/quarantine")


__all__ = [
    "allocation_job", "export_allocation_job", "csv_allocation_job", "harvest_job",
    "republish_job", "recurring_harvest_job", "start_validation_job", "validation_job",
]
