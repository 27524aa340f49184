"""Jobs over page fetches and links against plain versions, on pages made up for the tests
and on the given tables."""

from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta

import brute_harvest
import pytest
from helpers import rows_of

from rankflow.functions.html_tokens import start_tags, start_tags_with_attributes
from rankflow.functions.references import resolve, web_address
from rankflow.plans import jobs
from rankflow.plans.link_depth import click_depth
from rankflow.plans.page_history import image_catalogue, recover_skipped_images, refetch_image_changes
from rankflow.sources.tables import CRAWL_STARTS, STORED_PAGES, read_crawl_starts, read_stored_pages
from rankflow.sources.text_log import read_lines

DAY = datetime(2026, 5, 1)


def made_up_pages(spark):
    """One page fetched very often, copies of a fetch, pages that share a time, and
    links in a chain, a cycle and a crowd."""
    img = lambda *names: "".join(f"<img alt='{n[-1]} ' src='https://x.example/{n}.jpg'>" for n in names)
    rows = [(i, "https://a.example/hot", DAY + timedelta(hours=i // 2), img(*[f"i{j}" for j in range(6) if i >> j & 1], "i9", "i9")) for i in range(60)]
    rows += rows[5:8] * 2 + [(100, "https://a.example/once", DAY, img("i1")), (101, "https://a.example/none", DAY, None), (102, "https://a.example/none", DAY, img("i2"))]
    chain = lambda i: f"<a href='https://b.example/{i + 1}'></a><a href='https://b.example/{i // 2}'></a><a href='https://b.example/{i + 1}'></a>"
    rows += [(200 + i, f"https://b.example/{i}", DAY, chain(i)) for i in range(14)]
    rows += [(300, "https://b.example/", DAY, "".join(f"<a href='https://b.example/{i}'></a><a href='https://a.example/hot'></a>" for i in (3, 9, 99)))]
    return spark.createDataFrame(rows, STORED_PAGES)


def made_up_starts(spark):
    urls = [("https://b.example/", None), ("https://b.example/0", "https://b.example/"), ("https://b.example/0", "https://b.example/"), ("https://b.example/0", "https://b.example/1"), ("https://gone.example/", None), ("https://b.example/", "https://")]
    return spark.createDataFrame([(i, u, p, DAY) for i, (u, p) in enumerate(urls)], CRAWL_STARTS)


@pytest.fixture(params=["made up", "sf0.001", "odd"])
def stored(request, spark, data_root):
    return made_up_pages(spark) if request.param == "made up" else read_stored_pages(spark, f"{data_root}/{request.param}")


def fetches_of(stored):
    return list({r.page_id: r.asDict() for r in stored.collect()}.values())


def https(html, attribute="src"):
    return [v for _, _, v in start_tags(html, {"img": attribute}) if v is not None and v.startswith("https")]


def test_changes_between_fetches(stored):
    by_url = defaultdict(list)
    for f in sorted(fetches_of(stored), key=lambda f: (f["fetched_at"], f["page_id"])):
        by_url[f["url"]].append(f)
    want = []
    for url, fetches in by_url.items():
        for old, new in zip(fetches, fetches[1:]):
            before, now = set(https(old["html"])), set(https(new["html"]))
            want += [(url, old["page_id"], new["page_id"], s, "added" if s in now else "removed") for s in before ^ now]
    assert want and rows_of(refetch_image_changes(stored)) == sorted(want, key=repr)


def test_catalogue(stored):
    fetches = fetches_of(stored)
    current = {r["page_id"] for r in brute_harvest.current(fetches).values()}
    times, pages, alts = defaultdict(list), defaultdict(set), defaultdict(Counter)
    for f in fetches:
        for _, _, attrs in start_tags_with_attributes(f["html"], ["img"]):
            src, alt = attrs.get("src"), attrs.get("alt")
            if src is not None and src.startswith("https"):
                times[src].append(f["fetched_at"])
                pages[src] |= {f["page_id"]} & current
                if alt is not None and alt.strip():
                    alts[src][alt] += 1
    best = lambda src: min(alts[src], key=lambda a: (-alts[src][a], a), default=None)
    want = [(src, best(src), min(t), max(t), len(pages[src])) for src, t in times.items()]
    assert want and rows_of(image_catalogue(stored)) == sorted(want, key=repr)


def test_skipped_images(stored):
    want = []
    for url, page in brute_harvest.current(fetches_of(stored)).items():
        for _, pos, attrs in start_tags_with_attributes(page["html"], ["img"]):
            if not (attrs.get("src") or "").startswith("https"):
                found = [(url, pos, a, attrs[a], web_address(url, attrs[a])) for a in ("src", "data-src") if a in attrs]
                want += [f for f in found if f[-1]][:1]
    assert rows_of(recover_skipped_images(stored)) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["made up", "sf0.001", "odd"])
def test_click_depth(spark, data_root, folder):
    if folder == "made up":
        stored, starts = made_up_pages(spark), made_up_starts(spark)
    else:
        stored, starts = read_stored_pages(spark, f"{data_root}/{folder}"), read_crawl_starts(spark, f"{data_root}/{folder}")
    current = brute_harvest.current(fetches_of(stored))
    links = {u: [v for _, _, v in start_tags(p["html"], {"a": "href"}) if v in current] for u, p in current.items()}
    start_rows = [r.asDict() for r in starts.collect()]
    reached = {(s, h) for s, h, _ in brute_harvest.frontier(brute_harvest.start_links(start_rows, current))}
    want = []
    for s in start_rows:
        prefix = s["prefix"] if s["prefix"] is not None else s["start_url"]
        depth, todo = {s["start_url"]: 0} if s["start_url"] in current else {}, deque([s["start_url"]])
        while todo and depth:
            page = todo.popleft()
            for link in links[page]:
                if link.startswith(prefix) and link not in depth:
                    depth[link] = depth[page] + 1
                    todo.append(link)
        want += [(s["start_id"], u, d, d == 0 or (s["start_id"], u) in reached) for u, d in depth.items()]
    assert max(d for _, _, d, _ in want) > (3 if folder == "made up" else 0)
    assert rows_of(click_depth(stored, starts)) == sorted(want, key=repr)


# Examples of RFC 3986, section 5.4, and some of our own.
BASE = "http://a/b/c/d;p?q"
RESOLVED = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s", ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x", "g#s/../x": "http://a/b/c/g#s/../x", "http:g": "http:g",
    "HTTPS://X/../y": "https://X/y", "a//../b": "http://a/b/c/a/b", "//g?": "http://g?",
}


@pytest.mark.parametrize("reference, want", RESOLVED.items())
def test_resolved_references(reference, want):
    assert resolve(BASE, reference) == want


def test_web_addresses():
    page = "https://a.example"
    assert [web_address(page, r) for r in (" i.jpg\n", "data:image/png;base64,x", "http:x", " \t", None, "//b.example/i.jpg", "\xa0i")] == [
        "https://a.example/i.jpg", None, None, None, None, "https://b.example/i.jpg", "https://a.example/\xa0i",
    ]


def test_harvests_as_of_several_moments(spark, scratch):
    rows = [(1, "https://a.example/", DAY, "<img src=https://x/1>"), (2, "https://a.example/", DAY + timedelta(3), "<img src=https://x/2><img src=https://x/2>")]
    stored = spark.createDataFrame(rows, STORED_PAGES)
    starts = spark.createDataFrame([(1, "https://a.example/", None, DAY), (2, "https://a.example/", None, DAY + timedelta(1))], CRAWL_STARTS)
    moments = [DAY, DAY + timedelta(1), DAY + timedelta(3), None]
    run = lambda name: jobs.recurring_harvest_job(stored, starts, moments, f"{scratch}/rows", f"{scratch}/log", name)
    want = [(2, 1, "https://x/1"), (3, 1, "https://x/1"), (3, 2, "https://x/1"), *[(4, s, "https://x/2") for s in (1, 1, 2, 2)]]
    assert sorted((r.run, r.start_id, r.src) for r in run("monday").collect()) == want
    run("tuesday")
    assert read_lines(spark, f"{scratch}/log").count() == 2 * len(want)
    run("tuesday")  # a retry adds nothing
    assert sorted(r.line for r in read_lines(spark, f"{scratch}/log").collect()) == sorted(2 * [src for _, _, src in want])
