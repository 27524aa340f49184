"""Streaming jobs: fed in shuffled, uneven batches and stopped halfway, the
final tables equal the batch jobs' results."""

import os
import random

import pyarrow.parquet as pq
import pytest
from helpers import rows_of

from rankflow.plans import allocation as alloc
from rankflow.plans import harvest as hv
from rankflow.sources.tables import read_crawl_starts, read_stored_pages, read_team_options
from rankflow.streaming.allocation_stream import kept_quarantine, stream_allocate_cohorts
from rankflow.streaming.current_pages import upsert_current_pages
from rankflow.streaming.harvest_stream import stream_start_harvest
from rankflow.streaming.image_stream import stream_image_urls


def _split(src, folder, parts, seed):
    """Writes the rows of ``src`` shuffled into ``parts`` uneven files."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    cuts = sorted(random.Random(seed + 1).sample(range(1, len(idx)), parts - 1)) if len(idx) > parts else []
    bounds = [0, *cuts, len(idx)]
    os.makedirs(folder, exist_ok=True)
    files = []
    for k in range(len(bounds) - 1):
        chunk = table.take(idx[bounds[k] : bounds[k + 1]])
        files.append((f"{folder}/part-{k:03d}.parquet", chunk))
    return files


def _write(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


def _feed_and_resume(files, run):
    """Runs the stream on the first half of the files, then resumes it after
    the rest arrive."""
    half = len(files) // 2
    _write(files[:half])
    run()
    _write(files[half:])
    return run()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_upsert_current_pages(spark, data_root, scratch, folder):
    files = _split(f"{data_root}/{folder}/stored_pages.parquet", f"{scratch}/in", 5, 1)
    out = f"{scratch}/out"
    kept = _feed_and_resume(files, lambda: upsert_current_pages(spark, f"{scratch}/in", out, files_per_batch=2))
    assert rows_of(kept) == rows_of(hv.current_pages(read_stored_pages(spark, f"{data_root}/{folder}")))


def test_stream_image_urls(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    files = _split(f"{folder}/stored_pages.parquet", f"{scratch}/in", 4, 2)
    out = f"{scratch}/out"
    got = _feed_and_resume(files, lambda: stream_image_urls(spark, f"{scratch}/in", out, files_per_batch=1))
    stored = read_stored_pages(spark, folder).dropDuplicates(["page_id"])
    els = hv.extract_attributes(stored, {"img": "src"}, keep=["page_id", "url"])
    want = els.filter("tag = 'img' and startswith(value, 'https')").selectExpr("page_id", "url", "pos", "value AS src")
    assert rows_of(got) == rows_of(want)
    log = spark.read.text(f"{out}/image_log").collect()
    assert sorted(r.value for r in log) == sorted(r.src for r in want.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stream_allocate_cohorts(spark, data_root, scratch, folder):
    src = f"{data_root}/{folder}"
    files = _split(f"{src}/team_options.parquet", f"{scratch}/in", 4, 3)
    out = f"{scratch}/out"
    got = _feed_and_resume(files, lambda: stream_allocate_cohorts(spark, f"{scratch}/in", out, files_per_batch=1))
    lines = read_team_options(spark, src)
    assert rows_of(got) == rows_of(alloc.allocate(lines).select(*alloc.ALLOCATION_COLUMNS))
    assert rows_of(kept_quarantine(spark, out)) == rows_of(alloc.rejected_lines(lines))


def test_stream_start_harvest(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    files = _split(f"{src}/crawl_starts.parquet", f"{scratch}/in", 3, 4)
    out = f"{scratch}/out"
    stored = read_stored_pages(spark, src)
    got = _feed_and_resume(files, lambda: stream_start_harvest(spark, stored, f"{scratch}/in", out, files_per_batch=1))
    assert rows_of(got) == rows_of(hv.harvest_images(stored, read_crawl_starts(spark, src)))


def test_repeated_jobs_go_on_where_they_stopped(spark, data_root):
    from rankflow import queries as q

    tables = f"{data_root}/sf0.001"
    for job in (q.upsert_current_pages, q.stream_image_urls):
        assert rows_of(job(spark, tables)) == rows_of(job(spark, tables)) != []
