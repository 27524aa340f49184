"""What the allocation means for the students named in the teams."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.names import plain_name, trimmed_name
from rankflow.operators.joins import join_small
from rankflow.session import materialize


def student_assignments(allocation: DataFrame) -> DataFrame:
    """One row per student and line that names them: student (their name in lower case,
    without diacritics), line_no, name (as first written there), team_id, cohort, award,
    topic and teams, the number of lines that name the student.
    """

    @F.pandas_udf("array<struct<student:string,name:string>>")
    def named(members: pd.Series) -> pd.Series:
        def students(text: str | None) -> list[dict[str, str]]:
            found: dict[str, str] = {}
            for part in (text or "").split(","):
                if trimmed_name(part):
                    found.setdefault(plain_name(part), trimmed_name(part))
            return [{"student": student, "name": name} for student, name in found.items()]

        return members.map(students)

    rows = allocation.select("line_no", "team_id", "cohort", "award", "topic", F.inline(named("members")))
    rows = materialize(rows)
    # Most students are in one team, so only the others are looked up.
    several = rows.groupBy("student").agg(F.count("*").alias("teams")).where("teams > 1")
    return join_small(rows, several, ["student"], "left").select(
        "student", "line_no", "name", "team_id", "cohort", "award", "topic", F.coalesce("teams", F.lit(1)).cast("long").alias("teams")
    )
