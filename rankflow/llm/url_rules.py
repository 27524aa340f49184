"""URL filters: pattern rules looked up by their rarest literal token.

A rule is ``host/path``.  It fits a URL whose host is the rule's host or a
subdomain of it and whose path starts with the rule's path; ``*`` stands for
any run of characters.  Every rule is filed under the rarest word that a URL
must hold for the rule to fit.  A URL's own words fetch the few rules filed
under them, and only those are tried as regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs that ``pattern`` fits; of several rules the longest
    decides, and one that is not ``named`` only where no named rule fits."""

    pattern: str
    verdict: str
    named: bool = True

    def regex(self) -> re.Pattern:
        host, _, path = self.pattern.partition("/")
        host, path = (".*".join(map(re.escape, part.split("*"))) for part in (host, path))
        return re.compile(rf"(?:[^/]*\.)?{host}/{path}", re.DOTALL)

    def words(self) -> list[str]:
        """Words that stand whole in every URL the rule fits: not next to a
        wildcard, nor at the end, where the URL's word may go on."""
        return re.findall(rf"(?<![A-Za-z0-9*]){WORD}(?![A-Za-z0-9*]|$)", self.pattern)


def parse_rules(text: str) -> list[UrlRule]:
    """Rules from lines ``<verdict> <host>/<path>`` and ``<verdict> word <word>``.

    A word stands for unnamed rules that fit hosts holding it as a whole word, next to
    dots and hyphens.  Empty lines and those that begin with ``#`` say nothing.
    """
    rules = []
    for line in filter(None, map(str.strip, text.splitlines())):
        match line.split():
            case [mark, *_] if mark.startswith("#"):
                continue
            case [verdict, "word", word]:
                rules += [UrlRule(pattern, verdict, named=False) for pattern in (f"{word}.*/", f"{word}-*/", f"*-{word}.*/", f"*-{word}-*/")]
            case [verdict, pattern] if "/" in pattern:
                rules.append(UrlRule(pattern, verdict))
            case _:
                raise ValueError(f"not a rule: {line!r}")
    return rules


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    rest = re.split(r"[?#]", rest, maxsplit=1)[0] if found else ""
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def word_counts(urls: DataFrame, url: Column, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How many URLs hold each of the rules' words."""
    words = sorted({w.lower() for rule in rules for w in rule.words()})
    found = F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(f"({WORD})")))
    wanted = F.array_intersect(found, F.array(*map(F.lit, words)).cast("array<string>"))
    return {r.word: r["count"] for r in urls.select(F.explode(wanted).alias("word")).groupBy("word").count().collect()}


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``, which needs
    ``page_id`` and ``url``.

    ``rule`` is null where no named rule fits; ``verdict`` is then that of the
    longest other rule, or ``otherwise``.  Null URLs and those without ``://``
    have an empty host and path and fit no rule.  Repeated rows stay, other columns
    are ignored, and an empty table gives an empty one.  Rules are part of a task's
    code, so there should be at most some hundred thousand.
    """
    counts = word_counts(pages, F.col("url"), rules)
    filed = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (not r.named, -len(r.pattern), r.pattern)):
        rarest = min(rule.words(), key=lambda w: (counts.get(w.lower(), 0), w), default=None)
        filed[rarest].append((not rule.named, -len(rule.pattern), rule.pattern, rule.verdict, rule.regex()))
    filed = dict(filed)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                address = host + path
                tried = [rule for word in {None, *re.findall(WORD, address)} for rule in filed.get(word, ())]
                best = next((r for r in sorted(tried, key=lambda r: r[:3]) if r[4].match(address)), None)
                rows.append((host, path, None if best is None or best[0] else best[2], best[3] if best else otherwise))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.record_batch([batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)], names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
