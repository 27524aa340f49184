"""URL pieces as built-in column expressions (no parsing library needed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def host_of(src: Column | str) -> Column:
    """Text after the first '://' up to the next '/', '?', '#' or the end,
    lower-cased; null when there is no '://'."""
    s = F.col(src) if isinstance(src, str) else src
    host = F.regexp_extract(s, r"^.*?://([^/?#]*)", 1)
    return F.when(F.instr(s, "://") > 0, F.lower(host))


def site_root_of(url: Column | str) -> Column:
    """The url up to and including the first '/' after '://'; the whole url
    when there is no such '/' (or no '://')."""
    u = F.col(url) if isinstance(url, str) else url
    root = F.regexp_extract(u, r"^(.*?://[^/]*/)", 1)
    return F.when(root != "", root).otherwise(u)
