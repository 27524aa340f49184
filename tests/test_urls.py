"""URL pieces on made-up addresses."""

import brute_harvest as bh
import pytest

from rankflow.functions.urls import host_of, site_root_of

SRCS = [
    "https://CDN.Example.com/a.png",
    "https://a.example/x?u=http://b.example/y",
    "https://a.example?q=1",
    "https://a.example#frag",
    "https://a.example",
    "https:no-scheme-slashes",
    "https://user@a.example:8080/p",
    "https:///empty-host",
]


@pytest.mark.parametrize("src", SRCS)
def test_host_and_site_root(spark, src):
    row = spark.createDataFrame([(src,)], "s string").select(host_of("s").alias("h"), site_root_of("s").alias("r")).first()
    assert row.h == bh.host(src)
    assert row.r == bh.site_root(src)
