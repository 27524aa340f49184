"""How central pages are in the links of their own site."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.urls import site_root_of
from rankflow.operators.joins import join_small
from rankflow.plans.harvest import current_keys
from rankflow.plans.link_depth import page_links
from rankflow.session import materialize

#: Share of a page's score that goes on along its links.
FOLLOWED = 0.85
#: Steps computed before scores are judged.
_STEPS_PER_ROUND = 4
#: Pages and links up to which a site is scored in one piece.
SMALL_SITE = 50_000


def rank_pages(stored: DataFrame, tolerance: float = 1e-3, small_site: int = SMALL_SITE) -> DataFrame:
    """url, site and score of every current page; a site's scores add up to 1.

    A page hands ``FOLLOWED`` of its score to the pages of its site that it links to, in
    equal parts, or to all pages of the site if it links to none; the rest is spread
    evenly over the site.  Links to other sites and to the page itself don't count.

    Scores are within ``tolerance`` of the exact ones, relative to them.  Every step moves
    a site's scores by at most ``FOLLOWED`` times as much as the one before, so what the
    last step moved bounds all that later ones could.  Sites of up to ``small_site`` pages
    and links are shuffled once and scored one by one, larger ones step by step together.
    """
    keys = materialize(current_keys(stored))
    sites = keys.select("page_id", "url", site_root_of("url").alias("site"))
    links = page_links(stored, keys).join(sites.select("page_id", "site"), "page_id")
    links = links.where((F.col("page_id") != F.col("to_page_id")) & (site_root_of("to_url") == F.col("site"))).select("page_id", "to_page_id")
    targets = links.groupBy("page_id").agg(F.collect_list("to_page_id").alias("targets"))
    pages = materialize(sites.join(targets, "page_id", "left").select("site", "page_id", F.coalesce("targets", F.array().cast("array<bigint>")).alias("targets")))
    sizes = materialize(pages.groupBy("site").agg(F.count("*").alias("n"), F.min("page_id").alias("site_no"), F.sum(1 + F.size("targets")).alias("size")))
    large = sizes.where(F.col("size") > small_site)
    small = join_small(pages, large.select("site"), ["site"], "left_anti")
    small = small.groupBy("site").agg(F.collect_list(F.struct("page_id", "targets")).alias("pages")).select("pages.page_id", "pages.targets")
    scores = small.mapInArrow(lambda batches: _score_each(batches, tolerance), "page_id long, score double")
    if not large.isEmpty():
        scores = scores.unionByName(_score_in_steps(join_small(pages, large, ["site"]), tolerance))
    return scores.join(sites, "page_id").select("url", "site", "score")


def _score_each(batches: Iterator[pa.RecordBatch], tolerance: float) -> Iterator[pa.RecordBatch]:
    """Scores of the pages of each row, which is a site."""
    for batch in batches:
        for ids, targets in zip(*batch.columns, strict=True):
            ids, targets = ids.values, targets.values
            out = targets.value_lengths().to_numpy()
            source = np.repeat(np.arange(len(ids)), out)
            places = pc.index_in(targets.flatten(), ids).to_numpy()
            yield pa.record_batch([ids, pa.array(site_scores(source, places, out, tolerance))], names=["page_id", "score"])


def site_scores(source: np.ndarray, target: np.ndarray, out: np.ndarray, tolerance: float) -> np.ndarray:
    """Scores of one site's pages, given its links and the number of them from each page."""
    n = len(out)
    scores = np.full(n, 1 / n)
    while True:
        for _ in range(_STEPS_PER_ROUND):
            last, part = scores, scores / np.maximum(out, 1)
            followed = np.bincount(target, part[source], n) + last[out == 0].sum() / n
            scores = (1 - FOLLOWED) / n + FOLLOWED * followed
        if np.abs(scores - last).sum() * FOLLOWED / (1 - FOLLOWED) <= tolerance * scores.min():
            return scores


def _score_in_steps(pages: DataFrame, tolerance: float) -> DataFrame:
    """page_id and score, for sites of any size: page_id, site_no, n and targets.  Steps
    carry numbers alone."""
    links = materialize(pages.select("page_id", F.explode("targets").alias("to_page_id")))
    out = F.when(F.size("targets") > 0, F.size("targets")).alias("out")
    scores = materialize(pages.select("page_id", "site_no", "n", out, F.lit(None).cast("double").alias("last"), (1 / F.col("n")).alias("score")))

    def step(scores: DataFrame) -> DataFrame:
        handed = links.join(scores.where("out is not null").select("page_id", (F.col("score") / F.col("out")).alias("part")), "page_id")
        got = handed.groupBy(F.col("to_page_id").alias("page_id")).agg(F.sum("part").alias("got"))
        # A site without pages that link nowhere has no row here.
        spare = scores.where("out is null").groupBy("site_no").agg(F.sum("score").alias("spare"))
        new = scores.withColumnRenamed("score", "last").join(got, "page_id", "left").join(spare, "site_no", "left")
        followed = F.coalesce("got", F.lit(0.0)) + F.coalesce("spare", F.lit(0.0)) / F.col("n")
        return new.select("page_id", "site_no", "n", "out", "last", ((1 - FOLLOWED) / F.col("n") + FOLLOWED * followed).alias("score"))

    while True:
        for _ in range(_STEPS_PER_ROUND):
            scores = step(scores.drop("last"))
        scores = materialize(scores)
        moved = scores.groupBy("site_no").agg(F.sum(F.abs(F.col("score") - F.col("last"))).alias("moved"), F.min("score").alias("least"))
        if moved.where(F.col("moved") * FOLLOWED / (1 - FOLLOWED) > tolerance * F.col("least")).isEmpty():
            return scores.select("page_id", "score")
