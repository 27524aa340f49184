"""DuckDB SQL stating what some queries return, over the input tables
registered as views under their names.  Tests compare the Spark jobs with it.

Only queries whose result plain SQL states exactly are here; the allocation
rounds and HTML parsing are tested against brute-force Python instead.
"""

# Tokens of an options line: split at ',', U+0020 trimmed, [] for null.
_CHOICES = "CASE WHEN options IS NULL THEN []::VARCHAR[] ELSE list_transform(string_split(options, ','), lambda t: trim(t, ' ')) END"

# Domains of the first three tokens, '' when absent.
_RANKED = f"""
SELECT line_no, team_id, choices,
       coalesce(split_part(choices[1], '-', 1), '') AS r1,
       coalesce(split_part(choices[2], '-', 1), '') AS r2,
       coalesce(split_part(choices[3], '-', 1), '') AS r3
FROM (SELECT line_no, team_id, {_CHOICES} AS choices FROM team_options)
"""

# First occurrences of (r1, r2, r3), gaps closed, padded with ''.
_DEDUPED = f"""
SELECT line_no, team_id, choices, r1 AS d1,
       CASE WHEN r2 <> r1 THEN r2 WHEN r3 <> r1 THEN r3 ELSE '' END AS d2,
       CASE WHEN r2 <> r1 AND r3 <> r1 AND r3 <> r2 THEN r3 ELSE '' END AS d3
FROM ({_RANKED})
"""

REJECTED_LINES = """
SELECT line_no, team_id,
       CASE WHEN team_id IS NULL THEN 'null_team_id'
            WHEN trim(team_id, ' ') = '' THEN 'blank_team_id'
            ELSE 'repeated_team_id' END AS reason
FROM team_options
WHERE team_id IS NULL OR trim(team_id, ' ') = ''
   OR team_id IN (SELECT team_id FROM team_options WHERE team_id IS NOT NULL
                  GROUP BY team_id HAVING count(*) > 1)
"""

ACCEPTED = f"""
SELECT * FROM ({_DEDUPED})
WHERE line_no NOT IN (SELECT line_no FROM ({REJECTED_LINES}))
"""

ORACLE_SQL: dict[str, str] = {
    "validate_team_options": REJECTED_LINES,
    "number_lines": "SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS row_id FROM team_options",
    "derive_cohort": "SELECT line_no, team_id, split_part(team_id, '-', 1) AS cohort FROM team_options",
    "split_choices": f"SELECT line_no, {_CHOICES} AS choices FROM team_options",
    "rank_domains": f"SELECT line_no, r1 AS d1, r2 AS d2, r3 AS d3 FROM ({_RANKED})",
    "dedupe_domains": f"SELECT line_no, d1, d2, d3 FROM ({_DEDUPED})",
    "prepare_preferences": f"""
        SELECT line_no, team_id, split_part(team_id, '-', 1) AS cohort, choices, d1, d2, d3
        FROM ({ACCEPTED})""",
    "round_one_bidders": f"""
        SELECT line_no, team_id, split_part(team_id, '-', 1) AS cohort, d1 AS bid
        FROM ({ACCEPTED}) WHERE d1 <> ''""",
    "topic_demand": f"""
        WITH t AS (
            SELECT line_no, k AS place, choices[k] AS token
            FROM ({ACCEPTED}), range(1, 4) r(k)
            WHERE choices[k] IS NOT NULL AND choices[k] <> '')
        SELECT token,
               count(*) FILTER (WHERE place = 1) AS rank1,
               count(*) FILTER (WHERE place = 2) AS rank2,
               count(*) FILTER (WHERE place = 3) AS rank3,
               count(DISTINCT line_no) AS lines
        FROM t GROUP BY token""",
    "current_pages": """
        SELECT page_id, url, timezone('UTC', fetched_at) AS fetched_at, html FROM stored_pages
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1""",
    "start_validation": """
        WITH cur AS (SELECT DISTINCT url FROM stored_pages)
        SELECT start_id, 'not_stored' AS reason, start_url FROM crawl_starts
        WHERE start_url NOT IN (SELECT url FROM cur)
        UNION ALL
        SELECT start_id, 'repeated_url', start_url FROM crawl_starts
        WHERE start_url IN (SELECT start_url FROM crawl_starts GROUP BY start_url HAVING count(*) > 1)
        UNION ALL
        SELECT start_id, 'prefix_mismatch', start_url FROM crawl_starts
        WHERE prefix IS NOT NULL AND NOT starts_with(start_url, prefix)""",
}


def _largest_n_within_38_digits() -> int:
    """Largest n whose sum of squares below it has at most 38 digits."""
    lo, hi = 1, 1 << 62
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if (mid - 1) * mid * (2 * mid - 1) // 6 <= 10**38 - 1:
            lo = mid
        else:
            hi = mid - 1
    return lo


# (n-1)n(2n-1)/6 with the divisions by 2 and 3 done on the factors first, so
# every step is exact and the product never exceeds the total.
_SQUARE_SUMS_OF = """
WITH h AS (
  SELECT {key},
         CASE WHEN (n - 1) % 2 = 0 THEN (n - 1) // 2 ELSE n - 1 END AS a,
         CASE WHEN (n - 1) % 2 = 0 THEN n ELSE n // 2 END AS b,
         2 * n - 1 AS c
  FROM {source} WHERE n BETWEEN 1 AND {limit}),
s AS (
  SELECT {key},
         (CASE WHEN a % 3 = 0 THEN a // 3 ELSE a END)::HUGEINT
       * (CASE WHEN a % 3 <> 0 AND b % 3 = 0 THEN b // 3 ELSE b END)::HUGEINT
       * (CASE WHEN a % 3 <> 0 AND b % 3 <> 0 THEN c // 3 ELSE c END)::HUGEINT AS product
  FROM h)
SELECT {columns},
       CASE WHEN n IS NULL THEN NULL WHEN n <= 0 THEN 0::HUGEINT ELSE s.product END AS total
FROM {source} t LEFT JOIN s USING ({key})
"""

_LIMIT = _largest_n_within_38_digits()

ORACLE_SQL["square_sums"] = _SQUARE_SUMS_OF.format(
    key="n", source="(SELECT DISTINCT n FROM square_inputs WHERE n IS NOT NULL)", limit=_LIMIT, columns="t.n"
)
ORACLE_SQL["square_sums_per_input"] = _SQUARE_SUMS_OF.format(
    key="input_id", source="square_inputs", limit=_LIMIT, columns="t.input_id, t.batch_id, t.n"
)


def _with_allocation() -> None:
    from rankflow.allocation_sql import ALLOCATION_SQL

    ORACLE_SQL.update(ALLOCATION_SQL)


_with_allocation()

_BATCH_PAIRS = _SQUARE_SUMS_OF.format(
    key="batch_id, n",
    source="(SELECT DISTINCT batch_id, n FROM square_inputs WHERE n IS NOT NULL)",
    limit=_LIMIT,
    columns="t.batch_id, t.n",
)

ORACLE_SQL["square_sums_by_batch"] = f"""
SELECT b.batch_id, coalesce(m.totals, MAP {{}}::MAP(BIGINT, HUGEINT)) AS totals, b.inputs
FROM (SELECT batch_id, count(*) AS inputs FROM square_inputs GROUP BY batch_id) b
LEFT JOIN (SELECT batch_id, map_from_entries(list({{'k': n, 'v': total}})) AS totals
           FROM ({_BATCH_PAIRS}) GROUP BY batch_id) m USING (batch_id)"""
