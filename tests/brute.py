"""Slow, obviously-correct Python versions of the jobs, used as test oracles.

They follow the stated rules line by line on plain lists and dicts and are
meant for the small tables the tests build or read.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np

MANUAL = "De alocat manual"


def draw_position(n: int, seed: int = 139) -> int:
    """p(n) as the shuffle the rule describes: positions 0..n-1, for i from
    n-1 down to 1 draw raw 32-bit MT19937 outputs until one masked to the
    bits of i is at most i, swap entries i and j; p(n) is the first entry."""
    from numpy.random import RandomState

    rs = RandomState(seed)
    bitgen = rs._bit_generator
    arr = list(range(n))
    for i in range(n - 1, 0, -1):
        mask = (1 << i.bit_length()) - 1
        while True:
            j = int(bitgen.random_raw()) & mask
            if j <= i:
                break
        arr[i], arr[j] = arr[j], arr[i]
    return arr[0]


def cohort(tid):
    return None if tid is None else tid.split("-")[0]


def tokens(options, trim=True):
    if options is None:
        return []
    parts = options.split(",")
    return [p.strip(" ") for p in parts] if trim else parts


def dom(t):
    return t.split("-")[0]


def dedupe(d):
    out = []
    for x in d:
        if x not in out:
            out.append(x)
    return out + [""] * (3 - len(out))


def accept(rows):
    """rows: list of dicts with line_no, team_id, ... -> (accepted, rejected)."""
    counts = Counter(r["team_id"] for r in rows if r["team_id"] is not None)
    acc, rej = [], []
    for r in rows:
        t = r["team_id"]
        if t is None:
            rej.append((r["line_no"], t, "null_team_id"))
        elif t.strip(" ") == "":
            rej.append((r["line_no"], t, "blank_team_id"))
        elif counts[t] > 1:
            rej.append((r["line_no"], t, "repeated_team_id"))
        else:
            acc.append(r)
    return acc, rej


def allocate(rows, seed=139, draw="positional", compat=False):
    acc, _ = accept(rows)
    teams = []
    for r in sorted(acc, key=lambda r: r["line_no"]):
        ch = tokens(r["options"], trim=not compat)
        d = dedupe([dom(ch[k]) if len(ch) > k else "" for k in range(3)])
        teams.append(dict(r, cohort=cohort(r["team_id"]), choices=ch, d1=d[0], d2=d[1], d3=d[2],
                          p1=d[0], p2=d[1], p3=d[2], award=None, award_round=None))

    contests = []

    def run_round(col, k):
        groups = defaultdict(list)
        for t in teams:
            if t["award"] is None and t[col] != "":
                groups[(t["cohort"], t[col])].append(t)
        for (c, d), ts in groups.items():
            if draw == "positional":
                w = ts[draw_position(len(ts), seed)]
            else:
                w = min(ts, key=lambda t: (hashlib.md5(f"{seed}|{k}|{t['team_id']}".encode()).hexdigest(), t["team_id"]))
            contests.append((k, c, d, len(ts), w["line_no"], w["team_id"]))
            w["award"], w["award_round"] = d, k

    def taken():
        out = defaultdict(set)
        for t in teams:
            out[t["cohort"]].add(t["award"] if t["award"] is not None else "")
        return out

    run_round("d1", 1)
    tk = taken()
    for t in teams:
        s = tk[t["cohort"]]
        if t["award"] is None:
            if t["d2"] == "" and t["d3"] == "":
                t["fallback"] = "no_choices"
            elif t["d2"] not in s:
                t["fallback"] = "kept"
            elif t["d3"] not in s:
                t["fallback"] = "promoted"
            else:
                t["fallback"] = "cleared"
        if t["d2"] in s:
            t["d2"], t["d3"] = (t["d3"], "") if t["d3"] not in s else ("", "")
    run_round("d2", 2)
    tk = taken()
    for t in teams:
        if t["d3"] in tk[t["cohort"]]:
            t["d3"] = ""
    if not compat:
        run_round("d3", 3)
    for t in teams:
        a = t["award"]
        hit = None
        if a is not None:
            for tok in t["choices"]:
                if (tok.startswith(a) if compat else dom(tok) == a):
                    hit = tok
                    break
        t["topic"] = hit if hit is not None else MANUAL
    return teams, contests
