"""Column expressions that turn a raw options line into ranked choices.

All of them are built-in Spark expressions (string functions and array
lambdas), so they run inside the JVM and stay in whole-stage code generation
where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label given to a team that won nothing ("assign by hand").
MANUAL_TOPIC = "De alocat manual"


def cohort_of(team_id: Column | str) -> Column:
    """Team id up to, not including, its first '-'; the whole id without one.

    ``substring_index`` returns the whole string when the delimiter is absent
    and null for a null id, which is exactly the cohort rule.
    """
    return F.substring_index(_col(team_id), "-", 1)


def split_tokens(options: Column | str, trim: bool = True) -> Column:
    """Split an options line at every ',' into whole tokens, best first.

    Null options give an empty array.  Empty tokens are kept.  With
    ``trim=True`` only leading and trailing U+0020 spaces are removed from
    each token; with ``trim=False`` tokens keep their text exactly.
    """
    parts = F.split(_col(options), ",", -1)
    if trim:
        parts = F.transform(parts, lambda t: F.btrim(t, F.lit(" ")))
    return F.coalesce(parts, F.array().cast("array<string>"))


def domain_of(token: Column) -> Column:
    """A token's domain: its text before the first '-', or the whole token."""
    return F.substring_index(token, "-", 1)


def ranked_domain(choices: Column | str, k: int) -> Column:
    """Domain of the k-th token (1-based), or '' when there are fewer tokens."""
    return F.coalesce(domain_of(F.get(_col(choices), k - 1)), F.lit(""))


def dedupe_three(d1: Column | str, d2: Column | str, d3: Column | str) -> list[Column]:
    """Keep first occurrences among three domains, close gaps, pad with ''.

    ``array_distinct`` keeps the first occurrence of each value in order, and
    treats '' like any other value, so ('', a, '') stays ('', a, '').
    """
    distinct = F.array_distinct(F.array(_col(d1), _col(d2), _col(d3)))
    return [F.coalesce(F.get(distinct, i), F.lit("")) for i in range(3)]


def topic_for(choices: Column | str, award: Column | str, by_prefix: bool = False) -> Column:
    """The first token that matches the award, else the manual label.

    By default a token matches when its domain equals the award exactly.
    ``by_prefix=True`` matches any token that starts with the award text, so
    award 'D1' can resolve to an earlier 'D10-T1' token.
    """
    aw = _col(award)
    if by_prefix:
        hits = F.filter(_col(choices), lambda t: t.startswith(aw))
    else:
        hits = F.filter(_col(choices), lambda t: domain_of(t) == aw)
    return F.when(aw.isNull(), F.lit(MANUAL_TOPIC)).otherwise(
        F.coalesce(F.get(hits, 0), F.lit(MANUAL_TOPIC))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
