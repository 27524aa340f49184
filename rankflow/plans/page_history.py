"""Images over all fetches of a page, and images that a plain harvest passes over.

A fetch is one distinct ``page_id``; copies of a stored row count once.  Pages are
parsed where they are scanned, so only image sources and keys are shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.references import web_address
from rankflow.operators.elements import extract_tags
from rankflow.operators.ordinal import positions_in_groups
from rankflow.plans.harvest import IMAGE_PREFIX, current_keys, fetch_pages
from rankflow.session import materialize


def refetch_image_changes(stored: DataFrame, prefix: str = IMAGE_PREFIX) -> DataFrame:
    """Images that appeared or went from one fetch of a url to the next:
    url, previous_page_id, page_id, src and change (``added`` or ``removed``)."""
    fetches = stored.select("url", "fetched_at", "page_id").distinct()
    again = fetches.groupBy("url").count().where("count > 1").select("url")
    placed = materialize(positions_in_groups(fetches.join(again, "url"), ["url"], ["fetched_at", "page_id"]).select("url", "page_id", "position"))
    images = extract_tags(fetch_pages(stored, placed), "img", ["src"], keep=["page_id"]).where(F.col("src").startswith(prefix))
    shown = images.select("page_id", "src").distinct().join(placed, "page_id")
    # An image counts for its own fetch and against the next one, so that the two
    # meet at the same position.
    here = shown.select("url", "position", "src", F.lit(True).alias("now"))
    before = shown.select("url", F.col("position") + 1, "src", F.lit(False))
    once = here.union(before).groupBy("url", "position", "src").agg(F.count("*").alias("times"), F.first("now").alias("now")).where("times = 1")
    pairs = placed.join(placed.select("url", F.col("position") + 1, F.col("page_id")).toDF("url", "position", "previous_page_id"), ["url", "position"])
    change = F.when(F.col("now"), "added").otherwise("removed").alias("change")
    return once.join(pairs, ["url", "position"]).select("url", "previous_page_id", "page_id", "src", change)


def image_catalogue(stored: DataFrame, prefix: str = IMAGE_PREFIX) -> DataFrame:
    """Every image of any fetch: src, alt_text (its most frequent description, of equals the
    first in code-point order; blank ones don't count), first_seen, last_seen and pages
    (current pages that show it)."""
    tags = extract_tags(stored, "img", ["src", "alt"], keep=["page_id", "fetched_at"]).where(F.col("src").startswith(prefix))
    # Copies of a fetch repeat its tags, so each tag is taken once.
    tags = materialize(tags.dropDuplicates(["page_id", "pos"]))
    shown = tags.groupBy("src", "page_id").agg(F.min("fetched_at").alias("fetched_at"))
    current = current_keys(stored).select("page_id", F.lit(1).alias("current"))
    seen = shown.join(current, "page_id", "left").groupBy("src").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count("current").alias("pages")
    )
    told = tags.where(F.col("alt").rlike(r"[^\p{IsWhite_Space}]")).groupBy("src", "alt").count()
    best = told.groupBy("src").agg(F.min(F.struct(-F.col("count"), F.col("alt"))).getField("alt").alias("alt_text"))
    return seen.join(best, "src", "left").select("src", "alt_text", "first_seen", "last_seen", "pages")


def recover_skipped_images(stored: DataFrame, prefix: str = IMAGE_PREFIX) -> DataFrame:
    """Web addresses of images on current pages whose source a harvest passes over.

    The source is tried first, then ``data-src``, from which browsers load an image on
    scrolling: url, pos, attribute, value (as written) and image_url.
    """

    @F.pandas_udf("string")
    def address(url: pd.Series, value: pd.Series) -> pd.Series:
        return pd.Series([web_address(u, v) for u, v in zip(url, value, strict=True)], dtype=object)

    pages = fetch_pages(stored, current_keys(stored))
    skipped = extract_tags(pages, "img", ["src", "data-src"], keep=["url"]).where(~F.coalesce(F.col("src").startswith(prefix), F.lit(False)))
    tried = skipped.select(
        "url", "pos", "src", F.col("data-src").alias("lazy"), address("url", "src").alias("by_src"), address("url", F.col("data-src")).alias("by_lazy")
    )
    plain = F.col("by_src").isNotNull()
    return tried.where("by_src is not null or by_lazy is not null").select(
        "url",
        "pos",
        F.when(plain, "src").otherwise("data-src").alias("attribute"),
        F.when(plain, F.col("src")).otherwise(F.col("lazy")).alias("value"),
        F.coalesce("by_src", "by_lazy").alias("image_url"),
    )
