"""How far pages lie from the start pages of a crawl, over links between stored pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.plans.harvest import HarvestRun, parsed_current
from rankflow.session import materialize

#: Levels kept as tables of their own before they are written together.
_LOOSE_LEVELS = 8


def page_links(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct links between current pages: page_id, to_page_id and to_url."""
    links = parsed_current(stored, {"a": "href"}).select("page_id", F.col("value").alias("to_url")).distinct()
    return links.join(keys.select(F.col("url").alias("to_url"), F.col("page_id").alias("to_page_id")), "to_url").select("page_id", "to_page_id", "to_url")


def click_depth(stored: DataFrame, starts: DataFrame) -> DataFrame:
    """Fewest clicks from each crawl start to every page it leads to, and whether the
    one-hop harvest covers the page: start_id, url, clicks and harvested.

    All starts are followed at once, level by level, along links that begin with the
    start's prefix.  Starts of the same page and prefix are followed once.
    """
    run = HarvestRun(stored, starts)
    start_pages = materialize(run.start_pages)
    links = materialize(page_links(stored, run.keys))
    trip = ["start_page", "site_prefix"]
    level = materialize(start_pages.select(F.col("page_id").alias("start_page"), "site_prefix", "page_id").distinct().withColumn("clicks", F.lit(0)))
    levels, clicks = [], 0
    while not level.isEmpty():
        levels.append(level)
        if len(levels) > _LOOSE_LEVELS:
            levels = [materialize(reduce(DataFrame.unionByName, levels))]
        clicks += 1
        onward = level.select(*trip, "page_id").join(links, "page_id").where(F.col("to_url").startswith(F.col("site_prefix")))
        onward = onward.select(*trip, F.col("to_page_id").alias("page_id")).distinct()
        known = reduce(DataFrame.unionByName, levels).select(*trip, "page_id")
        level = materialize(onward.join(known, [*trip, "page_id"], "left_anti").withColumn("clicks", F.lit(clicks)))
    found = reduce(DataFrame.unionByName, levels, level)
    found = start_pages.select("start_id", F.col("page_id").alias("start_page"), "site_prefix").join(found, trip)
    reached = run.reached.select("start_id", "page_id", F.lit(True).alias("reached"))
    return (
        found.join(reached, ["start_id", "page_id"], "left")
        .join(run.keys, "page_id")
        .select("start_id", "url", "clicks", (F.col("reached").isNotNull() | (F.col("clicks") == 0)).alias("harvested"))
    )
