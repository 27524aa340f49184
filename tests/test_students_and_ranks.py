"""Students' assignments and page ranks against plain versions."""

import re
import unicodedata
from collections import Counter, defaultdict

import brute_harvest
import numpy as np
import pytest
from helpers import rows_of

from rankflow import queries as q
from rankflow.functions.html_tokens import start_tags
from rankflow.functions.names import plain_name
from rankflow.plans import page_rank
from rankflow.plans.page_rank import rank_pages
from rankflow.plans.students import student_assignments
from rankflow.session import materialize
from rankflow.sources.tables import STORED_PAGES, read_stored_pages

SPACE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"


def test_plain_names():
    assert plain_name(" Ștefan  Ana\xa0") == plain_name("Ştefan\tana") == "stefan ana"
    assert plain_name("İon \x1c x​") == "ion \x1c x​"  # neither is white space


def plain_rows(teams):
    rows = []
    for t in teams:
        found = {}
        for part in (t["members"] or "").split(","):
            if part.strip(SPACE):
                bare = "".join(c for c in unicodedata.normalize("NFD", part.lower()) if unicodedata.category(c) != "Mn")
                found.setdefault(re.sub(f"[{SPACE}]+", " ", bare.strip(SPACE)), part.strip(SPACE))
        rows += [(student, t["line_no"], name, t["team_id"], t["cohort"], t["award"], t["topic"]) for student, name in found.items()]
    teams_of = Counter(student for student, *_ in rows)
    return sorted(((*r, teams_of[r[0]]) for r in rows), key=repr)


def test_student_assignments(spark, data_root):
    # Made-up names.
    members = ["Ana Pop, ana  pop,Ion", None, "", " , ,", "ION　,Ţuţu Ene", "ion , , Tutu ene"]
    lines = [(i, f"1-E{i}", m, "1", None, "by hand") for i, m in enumerate(members)]
    allocation = spark.createDataFrame(lines, "line_no long, team_id string, members string, cohort string, award string, topic string")
    assert rows_of(student_assignments(allocation)) == plain_rows([r.asDict() for r in allocation.collect()])
    for folder in ("sf0.001", "odd"):
        teams = [r.asDict() for r in q.allocate_topics(spark, f"{data_root}/{folder}").collect()]
        assert rows_of(q.student_assignments(spark, f"{data_root}/{folder}")) == plain_rows(teams)


def exact_ranks(fetches):
    current = brute_harvest.current(fetches)
    sites = defaultdict(list)
    for url in current:
        sites[brute_harvest.site_root(url)].append(url)
    ranks = {}
    for site, urls in sites.items():
        place, n = {u: i for i, u in enumerate(urls)}, len(urls)
        moves = np.zeros((n, n))
        for url, i in place.items():
            to = {place[v] for _, _, v in start_tags(current[url]["html"], {"a": "href"}) if v in place} - {i}
            moves[list(to) or slice(None), i] = 1 / (len(to) or n)
        scores = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
        ranks |= {u: (site, scores[i]) for u, i in place.items()}
    return ranks


@pytest.mark.parametrize("folder", ["made up", "odd"])
def test_page_ranks(spark, data_root, folder):
    if folder == "made up":  # a ring, a star without links back, a lone page, and links to other sites
        to = lambda *urls: "".join(f"<a href='https://{u}'></a>" for u in urls)
        pages = [(i, f"https://ring/{i}", to(f"ring/{(i + 1) % 5}", f"ring/{i}", "star/0", "ring/1")) for i in range(5)]
        pages += [(10 + i, f"https://star/{i}", to("star/0", "star/0", "ring/0") if i else None) for i in range(30)]
        pages += [(50, "https://lone/", to("lone/", "ring/0")), (51, "https://bare", None)]
        stored = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("page_id", "url", "timestamp'2026-05-01' as fetched_at", "html")
        stored = spark.createDataFrame(stored.collect(), STORED_PAGES)
    else:
        stored = read_stored_pages(spark, f"{data_root}/{folder}")
    want = exact_ranks([r.asDict() for r in stored.collect()])
    got = {r.url: r for r in rank_pages(stored).collect()}
    assert got.keys() == want.keys()
    assert all(r.site == want[u][0] and abs(r.score - want[u][1]) <= 1e-3 * want[u][1] for u, r in got.items())


def test_small_sites_are_ranked_in_one_pass_and_large_ones_alike(spark, monkeypatch):
    # Made-up pages: every page of a site links to the next one and to the first.
    pages = [(10 * site + i, f"https://s{site}/{i}", f"<a href='https://s{site}/{i + 1}'></a><a href='https://s{site}/0'></a>") for site in range(3) for i in range(6)]
    stored = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("page_id", "url", "timestamp'2026-05-01' as fetched_at", "html")
    tables = []
    monkeypatch.setattr(page_rank, "materialize", lambda df: tables.append(df) or materialize(df))
    at_once = {r.url: r.score for r in rank_pages(stored).collect()}
    assert len(tables) == 3
    in_steps = {r.url: r.score for r in rank_pages(stored, small_site=0).collect()}
    assert at_once.keys() == in_steps.keys() == {url for _, url, _ in pages}
    assert all(abs(score - at_once[url]) <= 2e-3 * score for url, score in in_steps.items())
