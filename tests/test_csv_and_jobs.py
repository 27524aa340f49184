"""CSV exports, job outputs and the image log."""

import glob

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from rankflow.plans import allocation as alloc
from rankflow.plans import harvest as hv
from rankflow.plans import jobs
from rankflow.sources import csv_files
from rankflow.sources.tables import TEAM_OPTIONS, read_crawl_starts, read_stored_pages, read_team_options
from rankflow.sources.published import read_published
from rankflow.sources.text_log import read_lines

# Made-up sign-up lines with spaces, quotes, commas and diacritics.
TRICKY = [
    (10, " 11-E7", "Ană Ștefan, Ion \"Nelu\" Pop", 2, " D1-T1, D2-T2 "),
    (20, "11-E8", "Maria, Ioana", None, 'D3-"x",D4-T1'),
    (30, None, None, 3, None),
    (40, "", "  ", 1, ""),
    (50, "12-E1", "Țuțu", 2, "D5-*,,D6-T1,"),
]


def _expected_lines(df):
    rows = sorted(df.collect(), key=lambda r: r.line_no)

    def nz(v):
        return None if v == "" else v

    return [(i + 1, nz(r.team_id), nz(r.members), r.team_size, nz(r.options)) for i, r in enumerate(rows)]


def test_line_breaks_inside_fields(spark, scratch):
    members = ["Ana Pop\nIon Ene", "\r\nMaria, \"Nelu\"\n\n", "plain", "a\rb"]
    lines = spark.createDataFrame([(i, f"1-E{i}", m, 2, f"D{i}-T1,\nD9-T1") for i, m in enumerate(members)], TEAM_OPTIONS)
    csv_files.write_team_options_csv(lines, f"{scratch}/export")
    assert rows_of(csv_files.read_team_options_csv(spark, f"{scratch}/export")) == sorted(_expected_lines(lines), key=repr)
    got = jobs.csv_allocation_job(spark, f"{scratch}/export", scratch).collect()
    assert sorted((int(r.row_index), r.members, r.award) for r in got) == [(i, m, f"D{i}") for i, m in enumerate(members)]


@pytest.mark.parametrize("split_bytes", [None, 700])
def test_team_options_csv_round_trip(spark, scratch, split_bytes):
    lines = spark.createDataFrame(TRICKY, TEAM_OPTIONS)
    path = f"{scratch}/export"
    csv_files.write_team_options_csv(lines, path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = rows_of(csv_files.read_team_options_csv(spark, path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(_expected_lines(lines), key=repr)


def test_table_csv_round_trip_in_many_splits(spark, data_root, scratch):
    lines = read_team_options(spark, f"{data_root}/sf0.01")
    path = f"{scratch}/export"
    csv_files.write_team_options_csv(lines.repartition(7), path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.csv(path).rdd.getNumPartitions() > 1
        got = rows_of(csv_files.read_team_options_csv(spark, path, splittable=True))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(_expected_lines(lines), key=repr)


def test_allocation_csv_layout(spark, data_root, scratch):
    lines = read_team_options(spark, f"{data_root}/odd")
    got = jobs.export_allocation_job(lines, scratch)
    final = alloc.allocate_stages(lines).final.collect()

    def nz(v):
        return None if v in ("", None) else v

    want = []
    for i, r in enumerate(sorted(final, key=lambda r: r.line_no)):
        want.append((
            str(i), nz(r.team_id), nz(r.members), None if r.team_size is None else f"{float(r.team_size):.1f}",
            nz(r.options), nz(r.cohort), "[" + ", ".join(f"'{t}'" for t in r.choices) + "]",
            nz(r.d1), nz(r.d2), nz(r.d3), nz(r.award), None if r.award_round is None else str(r.award_round), nz(r.topic),
        ))
    assert rows_of(got) == sorted(want, key=repr)
    first_part = sorted(glob.glob(f"{scratch}/allocation_csv/*/part-*.csv"))[0]
    with open(first_part, encoding="utf-8") as fh:
        header = fh.readline()
    assert header == ",Echipa,Lista nume,No stud,Optiuni,grupa,domenii,d1,d2,d3,alocare,runda,tema_proiect\n"


def test_allocation_job_writes_and_reruns_identically(spark, data_root, scratch):
    lines = read_team_options(spark, f"{data_root}/odd")
    a = rows_of(jobs.allocation_job(lines, f"{scratch}/a"))
    b = rows_of(jobs.allocation_job(lines, f"{scratch}/a"))
    assert rows_of(read_published(spark, f"{scratch}/a/allocation")) == b
    assert a == b == rows_of(alloc.allocate(lines))
    assert rows_of(read_published(spark, f"{scratch}/a/quarantine")) == rows_of(alloc.rejected_lines(lines))


def test_image_log_appends(spark, data_root, scratch):
    d = f"{data_root}/odd"
    pages, starts = read_stored_pages(spark, d), read_crawl_starts(spark, d)
    rows = jobs.harvest_job(pages, starts, scratch).collect()
    jobs.harvest_job(pages, starts, scratch)
    lines = sorted(r.line for r in read_lines(spark, f"{scratch}/image_log").collect())
    assert lines == sorted([r.src for r in rows] * 2)


def test_start_validation_quarantine(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    out = jobs.start_validation_job(read_stored_pages(spark, d), read_crawl_starts(spark, d), scratch)
    assert rows_of(out) == rows_of(read_published(spark, f"{scratch}/start_quarantine"))
    assert out.filter(F.col("reason") == "prefix_mismatch").count() >= 1


def test_plans_have_no_cartesian_product_or_python_over_teams(spark, data_root):
    lines = read_team_options(spark, f"{data_root}/sf0.001")
    for opts in (alloc.AllocationOptions(), alloc.AllocationOptions(draw="hash")):
        plan = alloc.allocate(lines, opts)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    hplan = hv.harvest_images(read_stored_pages(spark, f"{data_root}/sf0.001"), read_crawl_starts(spark, f"{data_root}/sf0.001"))
    text = hplan._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text
