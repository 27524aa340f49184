"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables (``team_options``, ``stored_pages``, ``crawl_starts``,
``square_inputs`` as Parquet) and returns a DataFrame.

Jobs that write tables (allocation, quarantine, harvest, image log, CSV
files) write under :func:`output_root`, which is ``rankflow.output.dir`` when
the session sets it and otherwise a folder inside the session's checkpoint
folder, the shared location the cluster names.  A job has a folder of its own there
for each folder of input tables: every run replaces the tables of the one before,
logs grow, and streams go on where they stopped.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.plans import allocation as alloc
from rankflow.plans import allocation_reports as rep
from rankflow.plans import harvest as hv
from rankflow.plans import jobs
from rankflow.plans import link_depth
from rankflow.plans import page_history as ph
from rankflow.plans import page_rank
from rankflow.plans import placement as pl
from rankflow.plans import squares as sq
from rankflow.plans import students
from rankflow.operators.ordinal import dense_row_numbers
from rankflow.session import checkpoint_dir, materialize
from rankflow.sources.tables import (
    read_crawl_starts,
    read_square_inputs,
    read_stored_pages,
    read_team_options,
    table_path,
)
from rankflow.sources.text_log import read_lines


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("rankflow.output.dir", None)
    if root:
        return root.rstrip("/")
    cp = checkpoint_dir(spark)
    if not cp:
        raise RuntimeError("set rankflow.output.dir or spark.checkpoint.dir to a shared folder for job outputs")
    return f"{cp.rstrip('/')}/rankflow-output"


def job_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """The lasting folder of ``job`` for the tables in ``base_dir``."""
    return f"{output_root(spark)}/{job}/{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` (never reused, never deleted)."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


# ---------------------------------------------------------------- allocation

_DEFAULT = alloc.AllocationOptions()
_COMPAT = alloc.AllocationOptions(compat=True)
_HASH = alloc.AllocationOptions(draw="hash")


def _run(spark: SparkSession, base_dir: str, opts: alloc.AllocationOptions = _DEFAULT) -> alloc.AllocationRun:
    return alloc.allocate_stages(read_team_options(spark, base_dir), opts)


def allocate_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocation with the positional seed-139 draw; writes quarantine and
    allocation tables."""
    return jobs.allocation_job(read_team_options(spark, base_dir), job_dir(spark, "allocation", base_dir), _DEFAULT)


def allocate_topics_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocation keeping untrimmed tokens, no round-3 awards and prefix topics."""
    return jobs.allocation_job(read_team_options(spark, base_dir), job_dir(spark, "allocation_compat", base_dir), _COMPAT)


def allocate_topics_hash_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocation with the order-free digest lottery."""
    return jobs.allocation_job(read_team_options(spark, base_dir), job_dir(spark, "allocation_hash", base_dir), _HASH)


def export_allocations_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocation written as the CSV file layout, read back as text."""
    return jobs.export_allocation_job(read_team_options(spark, base_dir), job_dir(spark, "allocation_csv", base_dir))


def validate_team_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected sign-up lines with their reason, written to quarantine."""
    return jobs.validation_job(read_team_options(spark, base_dir), job_dir(spark, "validation", base_dir))


def number_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based row number of every line in line_no order."""
    return dense_row_numbers(read_team_options(spark, base_dir).select("line_no"), "line_no")


def derive_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return alloc.with_cohort(read_team_options(spark, base_dir).select("line_no", "team_id"))


def split_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    return alloc.with_choices(read_team_options(spark, base_dir)).select("line_no", "choices")


def rank_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_team_options(spark, base_dir)
    return alloc.with_ranked_domains(alloc.with_choices(lines)).select("line_no", "d1", "d2", "d3")


def dedupe_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_team_options(spark, base_dir)
    return (
        alloc.with_choices(lines)
        .transform(alloc.with_ranked_domains)
        .transform(alloc.with_distinct_domains)
        .select("line_no", "d1", "d2", "d3")
    )


def prepare_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    return alloc.prepare_preferences(read_team_options(spark, base_dir)).select(
        "line_no", "team_id", "cohort", "choices", "d1", "d2", "d3"
    )


def round_one_bidders(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.round_one_bidders(alloc.prepare_preferences(read_team_options(spark, base_dir)))


def round_one_draws(spark: SparkSession, base_dir: str) -> DataFrame:
    run = alloc.allocate_prepared(alloc.prepare_preferences(read_team_options(spark, base_dir)))
    return rep.round_one_draws(run, _DEFAULT.seed)


def round_one_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.state_after(_run(spark, base_dir).round1)


def taken_after_round_one(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.taken_after_round_one(_run(spark, base_dir))


def promote_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.promoted_choices(_run(spark, base_dir))


def round_two_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.state_after(_run(spark, base_dir).round2)


def drop_taken_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.dropped_choice(_run(spark, base_dir))


def first_choice_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.first_choice_teams(_run(spark, base_dir))


def allocation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.allocation_summary(_run(spark, base_dir).final)


def allocation_changes_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_team_options(spark, base_dir).select("line_no", "team_id", "options")
    a, b = (alloc.allocate_stages(lines, opts).final for opts in (_DEFAULT, _COMPAT))
    return rep.outcome_changes(a, b, "default", "compat")


def allocation_changes_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_team_options(spark, base_dir).select("line_no", "team_id", "options")
    prepared = materialize(alloc.prepare_preferences(lines).drop("options"))
    a, b = (alloc.allocate_prepared(prepared, opts).final for opts in (_DEFAULT, _HASH))
    return rep.outcome_changes(a, b, "positional", "hash")


def contest_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.contest_sizes(_run(spark, base_dir))


def domain_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.domain_demand(_run(spark, base_dir))


def topic_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.topic_demand(alloc.prepare_preferences(read_team_options(spark, base_dir)))


def unallocated_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.unallocated_teams(_run(spark, base_dir))


def rank_achieved(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.rank_achieved(_run(spark, base_dir))


def cohort_load(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_team_options(spark, base_dir)
    return rep.cohort_load(lines, alloc.allocate_stages(lines))


def draw_position_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.draw_position_bias(_run(spark, base_dir), _DEFAULT.seed)


def topic_awards(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.topic_awards(_run(spark, base_dir).final)


def award_odds_over_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.award_odds_over_seeds(read_team_options(spark, base_dir))


def fallback_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort, how the fallback step resolved unplaced teams' second
    choices and how many of them won in round 2."""
    return rep.fallback_outcomes(_run(spark, base_dir))


def allocate_leftover_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Further rounds for the teams that the allocation leaves without award."""
    return pl.allocate_leftovers(_run(spark, base_dir))


def place_repeated_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teams that signed up more than once, served after all others."""
    return pl.place_repeated_signups(read_team_options(spark, base_dir), _run(spark, base_dir))


def place_most_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The allocation that gives the most teams one of their ranked domains."""
    return pl.place_most_teams(alloc.prepare_preferences(read_team_options(spark, base_dir)))


def allocation_fairness_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award rates by a team's place in its cohort's line order, under both draws."""
    return pl.fairness_by_position(read_team_options(spark, base_dir))


def gain_from_reordering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a team would have done better, under the digest lottery, by ranking its
    domains in another order."""
    return rep.gain_from_reordering(_run(spark, base_dir, _HASH))


def student_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic of every student's team, and who is named in several teams."""
    return students.student_assignments(alloc.allocate(read_team_options(spark, base_dir)))


# ---------------------------------------------------------------- harvest

def _pages(spark, base_dir):
    return read_stored_pages(spark, base_dir)


def current_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return hv.current_pages(_pages(spark, base_dir))


def extract_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return hv.current_elements(_pages(spark, base_dir))


def image_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return hv.image_urls(hv.current_elements(_pages(spark, base_dir), {"img": "src"}))


def harvest_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvest rows, written to a table, with sources appended to the log."""
    return jobs.harvest_job(_pages(spark, base_dir), read_crawl_starts(spark, base_dir), job_dir(spark, "harvest", base_dir))


def append_image_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the harvest twice into one fresh log folder and reads the log."""
    out = fresh_output_dir(spark, "image_log")
    pages, starts = _pages(spark, base_dir), read_crawl_starts(spark, base_dir)
    jobs.harvest_job(pages, starts, out)
    jobs.harvest_job(pages, starts, out)
    return read_lines(spark, f"{out}/image_log")


def _harvest_run(spark: SparkSession, base_dir: str) -> hv.HarvestRun:
    return hv.HarvestRun(_pages(spark, base_dir), read_crawl_starts(spark, base_dir))


def start_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return _harvest_run(spark, base_dir).links


def capped_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    return _harvest_run(spark, base_dir).frontier


def reached_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _harvest_run(spark, base_dir).reached


def dangling_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return _harvest_run(spark, base_dir).dangling


def frontier_overflow(spark: SparkSession, base_dir: str) -> DataFrame:
    return hv.frontier_overflow(_harvest_run(spark, base_dir).links)


def start_image_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hv.start_image_counts(_harvest_run(spark, base_dir))


def image_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hv.image_hosts(image_urls(spark, base_dir))


def approx_distinct_images_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return hv.approx_distinct_images_per_site(image_urls(spark, base_dir))


def skipped_image_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return hv.skipped_image_tags(hv.current_elements(_pages(spark, base_dir), {"img": "src"}))


def site_link_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return hv.site_link_graph(hv.parsed_current(_pages(spark, base_dir), {"a": "href"}))


def link_in_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return hv.link_in_degree(site_link_graph(spark, base_dir), hv.current_keys(_pages(spark, base_dir)))


def pages_without_images(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    return hv.pages_without_images(pages, hv.current_elements(pages, {"img": "src"}))


def shared_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images shown on two or more current pages of the same site."""
    return hv.shared_images(image_urls(spark, base_dir))


def click_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest clicks from every crawl start to each page it leads to."""
    return link_depth.click_depth(_pages(spark, base_dir), read_crawl_starts(spark, base_dir))


def rank_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How central each current page is in its site's links."""
    return page_rank.rank_pages(_pages(spark, base_dir))


def refetch_image_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images that appeared or went between two fetches of a page."""
    return ph.refetch_image_changes(_pages(spark, base_dir))


def recover_skipped_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web addresses of images that the harvest passes over."""
    return ph.recover_skipped_images(_pages(spark, base_dir))


def image_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every image ever seen, with its description, first and last sighting and pages."""
    return ph.image_catalogue(_pages(spark, base_dir))


def start_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.start_validation_job(_pages(spark, base_dir), read_crawl_starts(spark, base_dir), job_dir(spark, "start_validation", base_dir))


# ---------------------------------------------------------------- streams

def upsert_current_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page store read as a stream, merged into a kept current-pages table."""
    from rankflow.streaming.current_pages import upsert_current_pages as run

    return run(spark, table_path(base_dir, "stored_pages"), job_dir(spark, "current_pages_stream", base_dir))


def stream_image_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image sources of every page fetch as it arrives, appended to the log."""
    from rankflow.streaming.image_stream import stream_image_urls as run

    return run(spark, table_path(base_dir, "stored_pages"), job_dir(spark, "image_stream", base_dir))


def stream_allocate_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-up lines read as a stream; touched cohorts re-allocated per batch."""
    from rankflow.streaming.allocation_stream import stream_allocate_cohorts as run

    return run(spark, table_path(base_dir, "team_options"), job_dir(spark, "allocation_stream", base_dir))


def stream_start_harvest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawl starts read as a stream, each harvested once on arrival."""
    from rankflow.streaming.harvest_stream import stream_start_harvest as run

    return run(spark, _pages(spark, base_dir), table_path(base_dir, "crawl_starts"), job_dir(spark, "harvest_stream", base_dir))


# ---------------------------------------------------------------- square sums

def square_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    return sq.square_sums(read_square_inputs(spark, base_dir))


def square_sums_per_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return sq.square_sums_per_input(read_square_inputs(spark, base_dir))


def square_sums_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return sq.square_sums_by_batch(read_square_inputs(spark, base_dir))

