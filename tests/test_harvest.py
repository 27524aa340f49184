"""Harvest jobs against the rules written out in Python, on a made-up page
store and on the given tables."""

import datetime as dt
import re

import brute_harvest as bh
import pytest
from helpers import rows_of

from rankflow.plans import harvest as hv
from rankflow.sources.tables import CRAWL_STARTS, STORED_PAGES, read_crawl_starts, read_stored_pages

SITE = "https://shop.example.com/"
T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def _page(pid, images=(), links=(), extra=""):
    body = "".join(f'<img src="{s}">' for s in images) + "".join(f'<a href="{h}">x</a>' for h in links)
    return f"<html><body>{body}{extra}</body></html>"


def _site(spark):
    """A made-up page store: versions, copies, a seed with 130 links, a
    self-link, a page two hops away, a link to a page never stored, null
    html and markup that must be skipped."""
    rows = []
    seed_links = [f"{SITE}p/{k:03d}" for k in range(130)] + [f"{SITE}p/000", f"{SITE}p/001#top", "/rel", "https://other.example.org/", SITE + "a/seed"]
    rows.append((1, SITE + "a/seed", T0, _page(1, ["https://cdn.example.com/logo.png"] * 2 + ["http://cdn.example.com/x.png", "HTTPS://cdn.example.com/y.png"], seed_links,
                 '<img data-src="https://cdn.example.com/lazy.png"><!-- <img src="https://cdn.example.com/hidden.png"> -->'
                 '<IMG SRC="https://cdn.example.com/q?w=1&amp;h=2">')))
    for k in range(0, 120, 3):
        rows.append((100 + k, f"{SITE}p/{k:03d}", T0, _page(100 + k, [f"https://img.example.net/{k}.jpg"], [f"{SITE}p/far"])))
    rows.append((5000, f"{SITE}p/000", T0 + dt.timedelta(days=1), _page(5000, ["https://img.example.net/new0.jpg"])))
    rows.append((5000, f"{SITE}p/000", T0 + dt.timedelta(days=1), _page(5000, ["https://img.example.net/new0.jpg"])))
    rows.append((6000, f"{SITE}p/003", T0 - dt.timedelta(days=1), _page(6000, ["https://img.example.net/old3.jpg"])))
    rows.append((7000, f"{SITE}p/far", T0, _page(7000, ["https://img.example.net/far.jpg"])))
    rows.append((7001, f"{SITE}p/006", T0 + dt.timedelta(hours=1), None))
    rows.append((7002, f"{SITE}p/009", T0 + dt.timedelta(hours=1), ""))
    rows.append((7003, f"{SITE}p/012", T0 + dt.timedelta(hours=1), '<img src="https://img.example.net/cut.jpg'))
    starts = [
        (1, SITE + "a/seed", SITE, T0),
        (2, SITE + "a/seed", None, T0),
        (3, SITE + "missing", SITE, T0),
        (4, f"{SITE}p/000", SITE + "p", T0),
    ]
    return spark.createDataFrame(rows, STORED_PAGES), spark.createDataFrame(starts, CRAWL_STARTS)


def _sources(spark, data_root, which):
    if which == "made-up":
        return _site(spark)
    d = f"{data_root}/{which}"
    return read_stored_pages(spark, d), read_crawl_starts(spark, d)


@pytest.fixture(params=["made-up", "odd", "sf0.01"])
def source(request, spark, data_root):
    stored, starts = _sources(spark, data_root, request.param)
    return stored, starts, [r.asDict() for r in stored.collect()], [r.asDict() for r in starts.collect()]


def test_harvest_rows(spark, source):
    stored, starts, srows, strows = source
    got = rows_of(hv.harvest_images(stored, starts))
    want = sorted(bh.harvest(srows, strows), key=repr)
    assert got == want
    assert len(got) > 0


def test_link_steps(spark, source):
    stored, starts, srows, strows = source
    cur = bh.current(srows)
    run = hv.HarvestRun(stored, starts)
    assert set(map(tuple, run.links.collect())) == bh.start_links(strows, cur)
    want_fr = bh.frontier(bh.start_links(strows, cur))
    assert set(map(tuple, run.frontier.collect())) == want_fr
    assert set(map(tuple, run.reached.collect())) == {
        (s, h, cur[h]["page_id"]) for s, h, _ in want_fr if h in cur
    }
    assert set(map(tuple, run.dangling.collect())) == {(s, h, r) for s, h, r in want_fr if h not in cur}


def test_page_reports(spark, source):
    stored, starts, srows, strows = source
    cur = bh.current(srows)
    current = hv.current_pages(stored)
    els = hv.current_elements(stored)
    assert rows_of(els) == sorted(bh.elements(cur), key=repr)
    imgs = bh.images(cur)
    assert rows_of(hv.image_urls(els)) == sorted(imgs, key=repr)

    hosts = {}
    for u, p, s in imgs:
        h = hosts.setdefault(bh.host(s), [0, set(), set()])
        h[0] += 1
        h[1].add(s)
        h[2].add(u)
    assert rows_of(hv.image_hosts(hv.image_urls(els))) == sorted(
        ((h, v[0], len(v[1]), len(v[2])) for h, v in hosts.items()), key=repr
    )

    graph = {(u, v) for u, t, p, v in bh.elements(cur) if t == "a" and v is not None and v.startswith(bh.site_root(u))}
    assert set(map(tuple, hv.site_link_graph(els).collect())) == graph
    indeg = {}
    for u, h in graph:
        indeg.setdefault(h, set()).add(u)
    assert rows_of(hv.link_in_degree(hv.site_link_graph(els), current)) == sorted(
        ((h, len(us), h in cur) for h, us in indeg.items()), key=repr
    )

    per = {}
    for u, t, p, v in bh.elements(cur):
        if t == "img":
            c = per.setdefault(u, [0, 0, 0])
            c[0] += 1
            c[1] += v is None
            c[2] += v is not None and not v.startswith("https")
    assert rows_of(hv.skipped_image_tags(els)) == sorted(
        ((u, a, b, c, a - b - c) for u, (a, b, c) in per.items()), key=repr
    )

    with_imgs = {u for u, _, _ in imgs}
    want = []
    for u, r in cur.items():
        if u in with_imgs:
            continue
        reason = "no_html" if not r["html"] else ("no_img" if u not in per else "no_https")
        want.append((u, r["page_id"], reason))
    assert rows_of(hv.pages_without_images(stored, els)) == sorted(want, key=repr)


def test_start_counts_and_overflow(spark, source):
    stored, starts, srows, strows = source
    cur = bh.current(srows)
    run = hv.HarvestRun(stored, starts)
    rows = bh.harvest(srows, strows)
    fr = bh.frontier(bh.start_links(strows, cur))
    want = []
    for s in strows:
        if s["start_url"] not in cur:
            continue
        mine = [r for r in rows if r[0] == s["start_id"]]
        want.append((s["start_id"], len(mine), len({r[5] for r in mine}), sum(r[2] == 0 for r in mine),
                     sum(1 for sid, h, _ in fr if sid == s["start_id"] and h in cur)))
    assert rows_of(hv.start_image_counts(run)) == sorted(want, key=repr)

    links = bh.start_links(strows, cur)
    per = {}
    for sid, h in links:
        per.setdefault(sid, []).append(h)
    over = sorted(((sid, len(hs), len(hs) - 100, sorted(hs)[100]) for sid, hs in per.items() if len(hs) > 100), key=repr)
    assert rows_of(hv.frontier_overflow(run.links)) == over


def test_made_up_site_expectations(spark):
    stored, starts = _site(spark)
    rows = hv.harvest_images(stored, starts).collect()
    seed0 = [r for r in rows if r.start_id == 1 and r.depth == 0]
    assert [r.src for r in sorted(seed0, key=lambda r: r.pos)] == [
        "https://cdn.example.com/logo.png", "https://cdn.example.com/logo.png", "https://cdn.example.com/q?w=1&h=2"
    ]
    # the cap keeps the first 100 links by href; the self-link is among them
    fr = hv.HarvestRun(stored, starts).frontier.filter("start_id = 1").collect()
    assert len(fr) == 100
    assert any(r.url == SITE + "a/seed" and r.depth == 1 for r in rows if r.start_id == 1)
    # pages two hops away never appear; newer fetch wins; cut-off tag dropped
    srcs = {r.src for r in rows}
    assert "https://img.example.net/far.jpg" not in srcs
    assert "https://img.example.net/new0.jpg" in srcs and "https://img.example.net/0.jpg" not in srcs
    assert "https://img.example.net/cut.jpg" not in srcs
    assert not any(r.start_id == 3 for r in rows)


def test_approx_distinct_within_five_percent(spark, data_root):
    for folder in ("odd", "sf0.01"):
        stored = read_stored_pages(spark, f"{data_root}/{folder}")
        imgs = hv.image_urls(hv.current_elements(stored))
        exact = {}
        for r in imgs.collect():
            exact.setdefault(bh.site_root(r.url), [set(), 0])
            exact[bh.site_root(r.url)][0].add(r.src)
            exact[bh.site_root(r.url)][1] += 1
        got = {r.site: (r.distinct_srcs_estimate, r.image_rows) for r in hv.approx_distinct_images_per_site(imgs).collect()}
        assert set(got) == set(exact)
        for site, (est, n) in got.items():
            assert n == exact[site][1]
            assert abs(est - len(exact[site][0])) <= 0.05 * len(exact[site][0])


def test_shared_images(spark, source):
    stored, starts, srows, strows = source
    imgs = bh.images(bh.current(srows))
    per = {}
    for u, p, s in imgs:
        e = per.setdefault((bh.site_root(u), s), [set(), 0])
        e[0].add(u)
        e[1] += 1
    want = sorted(((site, s, len(us), n) for (site, s), (us, n) in per.items() if len(us) >= 2), key=repr)
    got = rows_of(hv.shared_images(hv.image_urls(hv.current_elements(stored))))
    assert got == want


def test_site_estimates_of_many_small_sites(spark):
    """Made-up images: 15 on each of 2,000 sites."""
    images = spark.range(30_000).selectExpr(
        "concat('https://site', id % 2000, '.example/p') as url", "concat('https://img.example/', id, '.png') as src"
    )
    got = hv.approx_distinct_images_per_site(images)
    assert got.where("abs(distinct_srcs_estimate - 15) > 0.75").count() == 0 and got.count() == 2_000


def test_markup_is_not_shuffled(spark):
    stored, _ = _site(spark)
    elements = hv.current_elements(stored)
    for job in (hv.image_urls(elements), hv.site_link_graph(elements), hv.skipped_image_tags(elements), hv.pages_without_images(stored, elements)):
        text = job._jdf.queryExecution().explainString(job.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        exchanges = [part for part in text.split("\n\n") if re.match(r"\(\d+\) Exchange", part)]
        assert exchanges and not any("html#" in part for part in exchanges)
