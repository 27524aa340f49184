"""The allocation written as DuckDB SQL over ``team_options``, stating what
the allocation queries return.  Tests compare the Spark jobs with it.

The positional draw's winning positions p(n) enter as a VALUES table built
from the draw rule for contests of up to ``DRAW_TABLE_SIZE`` bidders.
"""

from __future__ import annotations

from functools import lru_cache

from rankflow.operators.draws import draw_position

DRAW_TABLE_SIZE = 4096
SEED = 139
MANUAL = "De alocat manual"


@lru_cache(maxsize=4)
def _draw_table(size: int = DRAW_TABLE_SIZE, seed: int = SEED) -> str:
    return ", ".join(f"({n}, {draw_position(n, seed)})" for n in range(1, size + 1))


def _contests(k: int, draw: str) -> str:
    """Winners of round k's contests from the bidders CTE b{k}."""
    if draw == "positional":
        return f"""
c{k} AS (
  SELECT {k} AS round_no, cohort, domain, n AS bidders, line_no AS winner_line_no, team_id AS winner_team_id,
         p AS winner_position
  FROM (SELECT *, row_number() OVER (PARTITION BY cohort, domain ORDER BY line_no) - 1 AS pos,
               count(*) OVER (PARTITION BY cohort, domain) AS n
        FROM b{k}) x
  JOIN draw_table USING (n)
  WHERE pos = p)"""
    return f"""
c{k} AS (
  SELECT {k} AS round_no, cohort, domain, n AS bidders, line_no AS winner_line_no, team_id AS winner_team_id,
         NULL AS winner_position
  FROM (SELECT *, row_number() OVER (PARTITION BY cohort, domain
                                     ORDER BY md5('{SEED}|{k}|' || team_id), team_id) AS r,
               count(*) OVER (PARTITION BY cohort, domain) AS n
        FROM b{k}) x
  WHERE r = 1)"""


def _taken(k: int) -> str:
    return f"""
t{k} AS (
  SELECT DISTINCT cohort, award AS domain FROM s{k} WHERE award IS NOT NULL
  UNION
  SELECT DISTINCT cohort, '' AS domain FROM s{k} WHERE award IS NULL)"""


def allocation_ctes(draw: str = "positional", compat: bool = False, blanks_as_null: bool = False) -> str:
    """WITH-clause body defining prep, s1, t1, pr, s2, t2, dr, s3, fin and
    the contest tables c1, c2 (and c3 unless compat).  With
    ``blanks_as_null`` the input's empty strings count as missing, as after
    a trip through a CSV file."""
    choices = "string_split(options, ',')" if compat else "list_transform(string_split(options, ','), lambda t: trim(t, ' '))"
    match = "starts_with(t, award)" if compat else "split_part(t, '-', 1) = award"
    if blanks_as_null:
        source = """
src AS (SELECT line_no, nullif(team_id, '') AS team_id, nullif(members, '') AS members, team_size,
               nullif(options, '') AS options FROM team_options)"""
    else:
        source = """
src AS (SELECT line_no, team_id, members, team_size, options FROM team_options)"""
    parts = [
        f"draw_table(n, p) AS (VALUES {_draw_table()})",
        source,
        """
rep AS (SELECT team_id FROM src WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1)""",
        f"""
acc AS (
  SELECT line_no, team_id, members, team_size, options, split_part(team_id, '-', 1) AS cohort,
         CASE WHEN options IS NULL THEN []::VARCHAR[] ELSE {choices} END AS choices
  FROM src
  WHERE team_id IS NOT NULL AND trim(team_id, ' ') <> '' AND team_id NOT IN (SELECT team_id FROM rep))""",
        """
rk AS (
  SELECT *, coalesce(split_part(choices[1], '-', 1), '') AS r1, coalesce(split_part(choices[2], '-', 1), '') AS r2,
         coalesce(split_part(choices[3], '-', 1), '') AS r3
  FROM acc)""",
        """
prep AS (
  SELECT line_no, team_id, members, team_size, options, cohort, choices, r1 AS d1,
         CASE WHEN r2 <> r1 THEN r2 WHEN r3 <> r1 THEN r3 ELSE '' END AS d2,
         CASE WHEN r2 <> r1 AND r3 <> r1 AND r3 <> r2 THEN r3 ELSE '' END AS d3
  FROM rk)""",
        """
b1 AS (SELECT line_no, team_id, cohort, d1 AS domain FROM prep WHERE d1 <> '')""",
        _contests(1, draw),
        """
s1 AS (
  SELECT prep.*, c1.domain AS award, CASE WHEN c1.domain IS NOT NULL THEN 1 END AS award_round
  FROM prep LEFT JOIN c1 ON c1.winner_line_no = prep.line_no)""",
        _taken(1),
        """
pr AS (
  SELECT s1.* REPLACE (
           CASE WHEN x2.domain IS NOT NULL THEN (CASE WHEN x3.domain IS NOT NULL THEN '' ELSE s1.d3 END)
                ELSE s1.d2 END AS d2,
           CASE WHEN x2.domain IS NOT NULL THEN '' ELSE s1.d3 END AS d3)
  FROM s1
  LEFT JOIN t1 x2 ON x2.cohort = s1.cohort AND x2.domain = s1.d2
  LEFT JOIN t1 x3 ON x3.cohort = s1.cohort AND x3.domain = s1.d3)""",
        """
b2 AS (SELECT line_no, team_id, cohort, d2 AS domain FROM pr WHERE award IS NULL AND d2 <> '')""",
        _contests(2, draw),
        """
s2 AS (
  SELECT pr.* REPLACE (coalesce(pr.award, c2.domain) AS award,
                       coalesce(pr.award_round, CASE WHEN c2.domain IS NOT NULL THEN 2 END) AS award_round)
  FROM pr LEFT JOIN c2 ON c2.winner_line_no = pr.line_no)""",
        _taken(2),
        """
dr AS (
  SELECT s2.* REPLACE (CASE WHEN x3.domain IS NOT NULL THEN '' ELSE s2.d3 END AS d3)
  FROM s2 LEFT JOIN t2 x3 ON x3.cohort = s2.cohort AND x3.domain = s2.d3)""",
    ]
    if compat:
        parts.append("""
s3 AS (SELECT * FROM dr)""")
        parts.append("""
contests AS (SELECT * FROM c1 UNION ALL SELECT * FROM c2)""")
    else:
        parts.append("""
b3 AS (SELECT line_no, team_id, cohort, d3 AS domain FROM dr WHERE award IS NULL AND d3 <> '')""")
        parts.append(_contests(3, draw))
        parts.append("""
s3 AS (
  SELECT dr.* REPLACE (coalesce(dr.award, c3.domain) AS award,
                       coalesce(dr.award_round, CASE WHEN c3.domain IS NOT NULL THEN 3 END) AS award_round)
  FROM dr LEFT JOIN c3 ON c3.winner_line_no = dr.line_no)""")
        parts.append("""
contests AS (SELECT * FROM c1 UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c3)""")
    parts.append(f"""
fin AS (
  SELECT s3.*, CASE WHEN award IS NULL THEN '{MANUAL}'
                    ELSE coalesce(list_filter(choices, lambda t: {match})[1], '{MANUAL}') END AS topic
  FROM s3)""")
    return "WITH " + ",".join(parts)


def allocation_query(select: str, draw: str = "positional", compat: bool = False, blanks_as_null: bool = False) -> str:
    return allocation_ctes(draw, compat, blanks_as_null) + "\n" + select


_ALLOCATION = "SELECT line_no, team_id, members, team_size, options, cohort, award, award_round, topic FROM fin"

ALLOCATION_SQL: dict[str, str] = {
    "allocate_topics": allocation_query(_ALLOCATION),
    "allocate_topics_compat": allocation_query(_ALLOCATION, compat=True),
    "allocate_topics_hash_draw": allocation_query(_ALLOCATION, draw="hash"),
    "first_choice_teams": allocation_query(
        "SELECT line_no, team_id, cohort, award, topic FROM fin WHERE award_round = 1"
    ),
    "allocation_summary": allocation_query(
        """SELECT cohort, count(*) AS teams,
                  count(*) FILTER (WHERE award_round = 1) AS round1,
                  count(*) FILTER (WHERE award_round = 2) AS round2,
                  count(*) FILTER (WHERE award_round = 3) AS round3,
                  count(*) FILTER (WHERE award IS NULL) AS manual
           FROM fin GROUP BY cohort"""
    ),
    "round_one_state": allocation_query("SELECT line_no, team_id, cohort, award, award_round FROM s1"),
    "round_two_state": allocation_query("SELECT line_no, team_id, cohort, award, award_round FROM s2"),
    "promote_fallback": allocation_query("SELECT line_no, team_id, d2, d3 FROM pr"),
    "drop_taken_choice": allocation_query("SELECT line_no, team_id, d3 FROM dr"),
    "taken_after_round_one": allocation_query(
        "SELECT cohort, list_sort(list(domain)) AS taken FROM t1 GROUP BY cohort"
    ),
    "round_one_draws": allocation_query(
        "SELECT cohort, domain, bidders, winner_position, winner_line_no, winner_team_id FROM c1"
    ),
    "contest_sizes": allocation_query(
        "SELECT round_no, cohort, domain, bidders, winner_line_no, winner_team_id FROM contests"
    ),
    "topic_awards": allocation_query(
        f"""SELECT topic, count(*) AS teams, count(DISTINCT cohort) AS cohorts
            FROM fin WHERE topic <> '{MANUAL}' GROUP BY topic"""
    ),
    "unallocated_teams": allocation_query(
        """SELECT f.line_no, f.team_id, f.cohort, f.options, p.d1, p.d2, p.d3,
                  CASE WHEN p.d1 = '' AND p.d2 = '' AND p.d3 = '' THEN 'no_domains' ELSE 'outbid' END AS reason
           FROM fin f JOIN prep p USING (line_no) WHERE f.award IS NULL"""
    ),
}


def _changes(a_name: str, b_name: str, b_draw: str, b_compat: bool) -> str:
    cols = "line_no, team_id, award, award_round, topic"
    a = allocation_query(f"SELECT {cols} FROM fin")
    b = allocation_query(f"SELECT {cols} FROM fin", draw=b_draw, compat=b_compat)
    return f"""
SELECT a.line_no, a.team_id,
       a.award AS {a_name}_award, a.award_round AS {a_name}_round, a.topic AS {a_name}_topic,
       b.award AS {b_name}_award, b.award_round AS {b_name}_round, b.topic AS {b_name}_topic
FROM ({a}) a JOIN ({b}) b USING (line_no)
WHERE a.award IS DISTINCT FROM b.award OR a.award_round IS DISTINCT FROM b.award_round
   OR a.topic IS DISTINCT FROM b.topic"""


ALLOCATION_SQL.update({
    "cohort_load": allocation_query(
        """SELECT l.cohort, l.lines, coalesce(a.accepted, 0) AS accepted, coalesce(m.largest, 0) AS largest_contest
           FROM (SELECT split_part(team_id, '-', 1) AS cohort, count(*) AS lines
                 FROM team_options WHERE team_id IS NOT NULL GROUP BY 1) l
           LEFT JOIN (SELECT cohort, count(*) AS accepted FROM prep GROUP BY cohort) a USING (cohort)
           LEFT JOIN (SELECT cohort, max(bidders) AS largest FROM c1 GROUP BY cohort) m USING (cohort)"""
    ),
    "rank_achieved": allocation_query(
        """SELECT f.award_round,
                  CASE WHEN f.award IS NULL THEN NULL WHEN f.award = p.d1 THEN 1
                       WHEN f.award = p.d2 THEN 2 WHEN f.award = p.d3 THEN 3 END AS rank,
                  count(*) AS teams
           FROM fin f JOIN prep p USING (line_no) GROUP BY 1, 2"""
    ),
    "domain_demand": allocation_query(
        """SELECT d.cohort, d.domain,
                  count(*) FILTER (WHERE place = 1) AS first,
                  count(*) FILTER (WHERE place = 2) AS second,
                  count(*) FILTER (WHERE place = 3) AS third,
                  EXISTS (SELECT 1 FROM fin f WHERE f.cohort = d.cohort AND f.award = d.domain) AS awarded
           FROM (SELECT cohort, d1 AS domain, 1 AS place FROM prep WHERE d1 <> ''
                 UNION ALL SELECT cohort, d2, 2 FROM prep WHERE d2 <> ''
                 UNION ALL SELECT cohort, d3, 3 FROM prep WHERE d3 <> '') d
           GROUP BY d.cohort, d.domain"""
    ),
    "draw_position_bias": allocation_query(
        """SELECT bidders, count(*) AS contests, p AS winner_position,
                  CASE WHEN bidders > 1 THEN p / (bidders - 1) END AS later_share
           FROM contests JOIN draw_table ON n = bidders GROUP BY bidders, p"""
    ),
    "fallback_outcomes": allocation_query(
        """SELECT s1.cohort,
                  CASE WHEN s1.d2 = '' AND s1.d3 = '' THEN 'no_choices'
                       WHEN pr.d2 = s1.d2 THEN 'kept'
                       WHEN pr.d2 = s1.d3 AND pr.d2 <> '' THEN 'promoted'
                       ELSE 'cleared' END AS outcome,
                  count(*) AS teams,
                  count(*) FILTER (WHERE s2.award_round = 2) AS won_round2
           FROM s1 JOIN pr USING (line_no) JOIN s2 USING (line_no)
           WHERE s1.award IS NULL GROUP BY 1, 2"""
    ),
    "gain_from_reordering": allocation_query(
        f"""SELECT w.line_no, w.team_id, w.cohort,
                  any_value(CASE WHEN f.award = w.domain THEN w.place END) AS actual_place,
                  min(w.place) FILTER (c1.domain IS NULL OR (md5('{SEED}|1|' || w.team_id), w.team_id)
                                       <= (md5('{SEED}|1|' || c1.winner_team_id), c1.winner_team_id)) AS best_place
           FROM (SELECT line_no, team_id, cohort, unnest([1, 2, 3]) AS place, unnest([d1, d2, d3]) AS domain FROM prep) w
           JOIN fin f USING (line_no)
           LEFT JOIN c1 ON c1.cohort = w.cohort AND c1.domain = w.domain
           WHERE w.domain <> '' GROUP BY ALL HAVING count(*) > 1""",
        draw="hash",
    ),
    "allocation_changes_compat": _changes("default", "compat", "positional", True),
    "allocation_changes_draw": _changes("positional", "hash", "hash", False),
})


# The allocation file read back as text: '' and null both come back null.
FILE_ROWS_SELECT = """
SELECT (row_number() OVER (ORDER BY line_no) - 1)::VARCHAR AS row_index,
       nullif(team_id, '') AS team_id, nullif(members, '') AS members,
       CASE WHEN team_size IS NULL THEN NULL ELSE printf('%.1f', team_size::DOUBLE) END AS team_size_text,
       nullif(options, '') AS options, nullif(cohort, '') AS cohort,
       '[' || array_to_string(list_transform(choices, lambda t: chr(39) || t || chr(39)), ', ') || ']' AS choices_text,
       nullif(d1, '') AS d1, nullif(d2, '') AS d2, nullif(d3, '') AS d3,
       award, award_round::VARCHAR AS award_round, topic
FROM fin"""

ALLOCATION_SQL["export_allocations_csv"] = allocation_query(FILE_ROWS_SELECT)
