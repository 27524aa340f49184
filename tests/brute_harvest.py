"""The harvest rules written out in Python over lists of rows."""

from __future__ import annotations

import re
from collections import defaultdict

from rankflow.functions.html_tokens import start_tags

W = {"img": "src", "a": "href"}


def current(stored):
    best = {}
    for r in stored:
        k = (r["fetched_at"], r["page_id"])
        if r["url"] not in best or k > (best[r["url"]]["fetched_at"], best[r["url"]]["page_id"]):
            best[r["url"]] = r
    return best


def elements(cur):
    return [(u, t, p, v) for u, r in cur.items() for t, p, v in start_tags(r["html"], W)]


def images(cur, urls=None):
    out = []
    for u, r in cur.items():
        if urls is not None and u not in urls:
            continue
        for t, p, v in start_tags(r["html"], W):
            if t == "img" and v is not None and v.startswith("https"):
                out.append((u, p, v))
    return out


def start_links(starts, cur):
    out = set()
    for s in starts:
        if s["start_url"] not in cur:
            continue
        prefix = s["prefix"] if s["prefix"] is not None else s["start_url"]
        for t, p, v in start_tags(cur[s["start_url"]]["html"], W):
            if t == "a" and v is not None and v.startswith(prefix):
                out.add((s["start_id"], v))
    return out


def frontier(links, limit=100):
    per = defaultdict(list)
    for sid, h in links:
        per[sid].append(h)
    return {(sid, h, i + 1) for sid, hs in per.items() for i, h in enumerate(sorted(hs)[:limit])}


def harvest(stored, starts, limit=100):
    cur = current(stored)
    fr = frontier(start_links(starts, cur), limit)
    imgs = defaultdict(list)
    for u, p, s in images(cur):
        imgs[u].append((p, s))
    out = []
    for s in starts:
        if s["start_url"] not in cur:
            continue
        for p, src in imgs[s["start_url"]]:
            out.append((s["start_id"], s["start_url"], 0, s["start_url"], p, src))
        for sid, h, _ in fr:
            if sid == s["start_id"] and h in cur:
                for p, src in imgs[h]:
                    out.append((sid, s["start_url"], 1, h, p, src))
    return out


def host(src):
    if "://" not in src:
        return None
    return re.match(r"[^/?#]*", src.split("://", 1)[1]).group().lower()


def site_root(url):
    m = re.match(r"(.*?://[^/]*/)", url)
    return m.group(1) if m else url
