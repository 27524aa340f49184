"""Image harvest over a store of fetched web pages.

A crawl start page and the same-site pages it links to are read from the page
store instead of a live browser: the current fetch of each URL stands in for
loading it.  For each start page the harvest lists the ``https`` images on
the start page (depth 0) and on up to ``limit`` linked same-site pages
(depth 1), one hop only.

Plan shape: the current fetch of each url is found over the narrow key
columns (url, fetched_at, page_id), so page markup is never shuffled to
pick versions.  Start pages and reached pages are then looked up by page_id
with semi-joins and only they are parsed; each start page is parsed once
for both its images and its links.  Links are de-duplicated and capped per
start page with a top-k that limits before the shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.urls import host_of, site_root_of
from rankflow.operators.elements import IMAGES_AND_LINKS, extract_attributes
from rankflow.operators.joins import BROADCAST_ROWS, join_small
from rankflow.operators.latest import latest_per_key
from rankflow.operators.topk import first_k_per_group
from rankflow.session import materialize

IMAGE_PREFIX = "https"
FOLLOW_LIMIT = 100


def current_pages(stored: DataFrame) -> DataFrame:
    """One row per exact url: the latest fetch, ties to the larger page_id.

    The fetches are picked over their keys alone.  Markup is then filtered where it is
    stored, and only rows that have copies are brought together, so it is never sorted.
    """
    fetches = stored.groupBy("url", "fetched_at", "page_id").agg(F.count(F.lit(1)).alias("copies"))
    latest = materialize(latest_per_key(fetches, "url", ["fetched_at", "page_id"]).select("page_id", "copies"))
    pages = stored.select("page_id", "url", "fetched_at", "html")
    picked = lambda copies: join_small(pages, latest.where(copies).select("page_id"), ["page_id"], "left_semi", otherwise="shuffle_hash")
    return picked("copies = 1").unionByName(picked("copies > 1").dropDuplicates(["page_id"]))


def image_urls(elements: DataFrame, prefix: str = IMAGE_PREFIX) -> DataFrame:
    """(url, pos, src) for img tags whose untrimmed source starts with
    ``prefix`` (case-sensitive); tags without a source give nothing."""
    return elements.filter((F.col("tag") == "img") & F.col("value").startswith(prefix)).select(
        "url", "pos", F.col("value").alias("src")
    )


def current_keys(stored: DataFrame) -> DataFrame:
    """(url, page_id) of each url's current fetch, computed over the narrow
    key columns only, so the html column is never shuffled."""
    keys = stored.select("url", "fetched_at", "page_id")
    return latest_per_key(keys, "url", ["fetched_at", "page_id"]).select("url", "page_id")


def current_elements(stored: DataFrame, wanted: dict[str, str] = IMAGES_AND_LINKS) -> DataFrame:
    """(url, tag, pos, value) of the wanted tags on every current page.  Copies of a
    stored row count once."""
    return parsed_current(stored, wanted).dropDuplicates(["page_id", "tag", "pos"]).select("url", "tag", "pos", "value")


def parsed_current(stored: DataFrame, wanted: dict[str, str]) -> DataFrame:
    """(page_id, url, tag, pos, value) of the wanted tags on every stored row of a current fetch.

    Pages are parsed where they are scanned, so markup is never shuffled.  While their
    ids are few enough to broadcast, only current pages are parsed; beyond that, all are,
    and their elements are matched with the current fetches.
    """
    current = materialize(current_keys(stored).select("page_id"))
    few = current.count() <= BROADCAST_ROWS
    pages = stored.join(F.broadcast(current), "page_id", "left_semi") if few else stored
    parsed = extract_attributes(pages, wanted, keep=["page_id", "url"])
    # An inner join: the optimizer would move a semi-join below the parsing, onto the markup.
    return parsed if few else parsed.join(current, "page_id")


def fetch_pages(stored: DataFrame, page_ids: DataFrame) -> DataFrame:
    """(page_id, url, html) of the wanted fetches, each once.  The id set
    (at most 101 pages per crawl start) is broadcast after a size check, so
    the page store is filtered in place and its markup is not shuffled."""
    wanted = page_ids.select("page_id").distinct()
    return join_small(stored, wanted, ["page_id"], "left_semi").dropDuplicates(["page_id"]).select("page_id", "url", "html")


def start_pages(starts: DataFrame, keys: DataFrame) -> DataFrame:
    """Crawl starts whose start_url is a current page: start_id, start_url,
    the effective prefix (the start_url when prefix is null) and the current
    page_id of the start page."""
    return starts.select(
        "start_id", "start_url", F.coalesce("prefix", "start_url").alias("site_prefix")
    ).join(keys.withColumnRenamed("url", "start_url"), "start_url")


def capped_frontier(links: DataFrame, limit: int = FOLLOW_LIMIT) -> DataFrame:
    """The first ``limit`` links per start page by href (code-point order),
    with their 1-based rank."""
    return first_k_per_group(links, ["start_id"], [F.col("href")], limit).select(
        "start_id", "href", F.col("rank").cast("int")
    )


class HarvestRun:
    """The stages of one harvest, each built on first use.

    The current-fetch keys and the parsed start pages are read by several
    stages, so they are written once as tables in the checkpoint folder.
    """

    def __init__(self, stored: DataFrame, starts: DataFrame, limit: int = FOLLOW_LIMIT, prefix: str = IMAGE_PREFIX):
        self.stored, self.starts, self.limit, self.prefix = stored, starts, limit, prefix

    @cached_property
    def keys(self) -> DataFrame:
        return materialize(current_keys(self.stored))

    @cached_property
    def start_pages(self) -> DataFrame:
        return start_pages(self.starts, self.keys)

    @cached_property
    def start_elements(self) -> DataFrame:
        """img and a elements of every start page, parsed once."""
        pages = fetch_pages(self.stored, self.start_pages)
        return materialize(extract_attributes(pages, IMAGES_AND_LINKS, keep=["page_id"]))

    @cached_property
    def links(self) -> DataFrame:
        """Distinct (start_id, href): start page links starting with its prefix."""
        a = self.start_elements.filter(F.col("tag") == "a").select("page_id", F.col("value").alias("href"))
        return (
            self.start_pages.join(a, "page_id")
            .filter(F.col("href").startswith(F.col("site_prefix")))
            .select("start_id", "href")
            .distinct()
        )

    @cached_property
    def frontier(self) -> DataFrame:
        return capped_frontier(self.links, self.limit)

    @cached_property
    def reached(self) -> DataFrame:
        """Frontier links whose href is exactly a current url, with its page_id."""
        return self.frontier.join(self.keys.withColumnRenamed("url", "href"), "href").select("start_id", "href", "page_id")

    @cached_property
    def dangling(self) -> DataFrame:
        return self.frontier.join(self.keys.select(F.col("url").alias("href")), "href", "left_anti").select(
            "start_id", "href", "rank"
        )

    @cached_property
    def images(self) -> DataFrame:
        """(start_id, start_url, depth, url, pos, src); nothing de-duplicated."""
        sp = self.start_pages
        own = self.start_elements.filter((F.col("tag") == "img") & F.col("value").startswith(self.prefix))
        depth0 = sp.join(own, "page_id").select(
            "start_id", "start_url", F.lit(0).alias("depth"), F.col("start_url").alias("url"), "pos",
            F.col("value").alias("src"),
        )
        hop_pages = fetch_pages(self.stored, self.reached)
        hop_imgs = extract_attributes(hop_pages, {"img": "src"}, keep=["page_id"]).filter(
            (F.col("tag") == "img") & F.col("value").startswith(self.prefix)
        )
        depth1 = (
            self.reached.join(sp.select("start_id", "start_url"), "start_id")
            .join(hop_imgs, "page_id")
            .select("start_id", "start_url", F.lit(1).alias("depth"), F.col("href").alias("url"), "pos", F.col("value").alias("src"))
        )
        return depth0.unionByName(depth1)


def harvest(stored: DataFrame, starts: DataFrame, limit: int = FOLLOW_LIMIT, prefix: str = IMAGE_PREFIX):
    """Returns (images, reached): the harvest rows and the reached pages."""
    run = HarvestRun(stored, starts, limit, prefix)
    return run.images, run.reached


def harvest_images(stored: DataFrame, starts: DataFrame, limit: int = FOLLOW_LIMIT) -> DataFrame:
    return HarvestRun(stored, starts, limit).images


def start_links(stored: DataFrame, starts: DataFrame) -> DataFrame:
    return HarvestRun(stored, starts).links


def reached_pages(stored: DataFrame, starts: DataFrame) -> DataFrame:
    return HarvestRun(stored, starts).reached


def dangling_links(stored: DataFrame, starts: DataFrame) -> DataFrame:
    return HarvestRun(stored, starts).dangling


# ---------------------------------------------------------------- reports

def frontier_overflow(links: DataFrame, limit: int = FOLLOW_LIMIT) -> DataFrame:
    """Start pages with more than ``limit`` links: how many, how many the cap
    drops and the first dropped href."""
    counts = links.groupBy("start_id").agg(F.count(F.lit(1)).alias("links")).filter(F.col("links") > limit)
    first_dropped = (
        first_k_per_group(links, ["start_id"], [F.col("href")], limit + 1)
        .filter(F.col("rank") == limit + 1)
        .select("start_id", F.col("href").alias("first_dropped"))
    )
    return counts.join(first_dropped, "start_id").select(
        "start_id", "links", (F.col("links") - limit).alias("dropped"), "first_dropped"
    )


def start_image_counts(run: "HarvestRun") -> DataFrame:
    images, reached = run.images, run.reached
    sp = run.start_pages.select("start_id")
    img = images.groupBy("start_id").agg(
        F.count(F.lit(1)).alias("images"),
        F.count_distinct("src").alias("distinct_srcs"),
        F.count(F.when(F.col("depth") == 0, 1)).alias("start_images"),
    )
    hops = reached.groupBy("start_id").agg(F.count(F.lit(1)).alias("pages_reached"))
    zero = F.lit(0).cast("bigint")
    return sp.join(img, "start_id", "left").join(hops, "start_id", "left").select(
        "start_id",
        F.coalesce("images", zero).alias("images"),
        F.coalesce("distinct_srcs", zero).alias("distinct_srcs"),
        F.coalesce("start_images", zero).alias("start_images"),
        F.coalesce("pages_reached", zero).alias("pages_reached"),
    )


def image_hosts(images: DataFrame) -> DataFrame:
    return (
        images.withColumn("host", host_of("src"))
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("images"),
            F.count_distinct("src").alias("distinct_srcs"),
            F.count_distinct("url").alias("pages"),
        )
    )


def approx_distinct_images_per_site(images: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct sources per site.  The sketch is exact
    for small sites; with 2^14 registers large ones are about 1% off."""
    return (
        images.withColumn("site", site_root_of("url"))
        .groupBy("site")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("src", F.lit(precision))).cast("double").alias("distinct_srcs_estimate"),
            F.count(F.lit(1)).alias("image_rows"),
        )
    )


def skipped_image_tags(elements: DataFrame, prefix: str = IMAGE_PREFIX) -> DataFrame:
    v = F.col("value")
    return (
        elements.filter(F.col("tag") == "img")
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("img_tags"),
            F.count(F.when(v.isNull(), 1)).alias("no_src"),
            F.count(F.when(v.isNotNull() & ~v.startswith(prefix), 1)).alias("not_https"),
        )
        .withColumn("kept", F.col("img_tags") - F.col("no_src") - F.col("not_https"))
    )


def site_link_graph(elements: DataFrame) -> DataFrame:
    return (
        elements.filter((F.col("tag") == "a") & F.col("value").isNotNull())
        .filter(F.col("value").startswith(site_root_of("url")))
        .select("url", F.col("value").alias("href"))
        .distinct()
    )


def link_in_degree(graph: DataFrame, current: DataFrame) -> DataFrame:
    stored = current.select(F.col("url").alias("href"), F.lit(True).alias("stored"))
    return (
        graph.groupBy("href")
        .agg(F.count_distinct("url").alias("pages"))
        .join(stored, "href", "left")
        .withColumn("stored", F.coalesce("stored", F.lit(False)))
    )


def pages_without_images(stored: DataFrame, elements: DataFrame, prefix: str = IMAGE_PREFIX) -> DataFrame:
    """(url, page_id, reason) of current pages without a kept image; ``elements``
    are those of the current pages."""
    no_html = F.coalesce(F.col("html") == "", F.lit(True)).alias("_no_html")
    current = latest_per_key(stored.select("url", "fetched_at", "page_id", no_html), "url", ["fetched_at", "page_id"])
    per_page = (
        elements.filter(F.col("tag") == "img")
        .groupBy("url")
        .agg(F.count(F.when(F.col("value").startswith(prefix), 1)).alias("_kept"))
    )
    return (
        current.join(per_page, "url", "left")
        .filter(F.coalesce("_kept", F.lit(0)) == 0)
        .select(
            "url",
            "page_id",
            F.when(F.col("_no_html"), F.lit("no_html"))
            .when(F.col("_kept").isNull(), F.lit("no_img"))
            .otherwise(F.lit("no_https"))
            .alias("reason"),
        )
    )


def start_validation(starts: DataFrame, stored: DataFrame) -> DataFrame:
    """(start_id, reason, start_url) for every problem of a crawl start."""
    urls = stored.select(F.col("url").alias("start_url"))
    not_stored = starts.join(urls, "start_url", "left_anti").select(
        "start_id", F.lit("not_stored").alias("reason"), "start_url"
    )
    reps = starts.groupBy("start_url").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") > 1).select("start_url")
    repeated = starts.join(reps, "start_url", "left_semi").select(
        "start_id", F.lit("repeated_url").alias("reason"), "start_url"
    )
    mismatch = starts.filter(F.col("prefix").isNotNull() & ~F.col("start_url").startswith(F.col("prefix"))).select(
        "start_id", F.lit("prefix_mismatch").alias("reason"), "start_url"
    )
    return not_stored.unionByName(repeated).unionByName(mismatch)


def shared_images(images: DataFrame, min_pages: int = 2) -> DataFrame:
    """Images shown on at least ``min_pages`` current pages of one site
    (logos, banners, shared assets), with the number of pages and image
    rows; useful to filter such images out of a harvest."""
    return (
        images.withColumn("site", site_root_of("url"))
        .groupBy("site", "src")
        .agg(F.count_distinct("url").alias("pages"), F.count(F.lit(1)).alias("image_rows"))
        .filter(F.col("pages") >= min_pages)
    )
