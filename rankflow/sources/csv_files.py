"""CSV sign-up exports and allocation files.

Reading keeps the file's line order without a single-partition step: each
row carries the file it came from and the byte offset of its split, and a
per-split running number orders rows inside a split.  Sorting by (file,
split offset, number in split) is file order, and a dense numbering over
that order gives 1-based line numbers however the file was split.

Writing uses settings that keep text exactly: no trimming, '' written as an
empty field, quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.operators.ordinal import dense_row_numbers, positions_in_groups

#: Header names of the sign-up export, in column order
#: (team id, member names, team size, ranked options).
EXPORT_HEADER = ["Echipa", "Lista nume", "No stud", "Optiuni"]

#: Header names of the allocation file after its unnamed index column:
#: team id, member names, team size, options, cohort, tokens, the three
#: ranked domains, award, round and topic.
ALLOCATION_HEADER = [
    "", "Echipa", "Lista nume", "No stud", "Optiuni", "grupa", "domenii",
    "d1", "d2", "d3", "alocare", "runda", "tema_proiect",
]

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.StringType()),
        T.StructField("members", T.StringType()),
        T.StructField("team_size", T.IntegerType()),
        T.StructField("options", T.StringType()),
    ]
)

_EXACT_TEXT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_team_options_csv(lines: DataFrame, path: str) -> None:
    """Writes sign-up lines as an export: header, line_no order, no line_no
    column.  Uses one range-partitioned, sorted pass so part files follow
    line order."""
    ordered = lines.repartitionByRange("line_no").sortWithinPartitions("line_no")
    (
        ordered.select(*[F.col(c).alias(h) for c, h in zip(["team_id", "members", "team_size", "options"], EXPORT_HEADER)])
        .write.mode("overwrite")
        .options(**_EXACT_TEXT, emptyValue="", nullValue="")
        .csv(path)
    )


def read_team_options_csv(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """Reads an export with the declared schema; adds 1-based ``line_no`` in
    file order (part files in name order, then position in file).

    Fields may hold line breaks, so each file is read by one task.  For exports known
    to have none, ``splittable`` lets several tasks read parts of one file.
    """
    raw = (
        spark.read.options(**_EXACT_TEXT, multiLine=str(not splittable).lower(), mode="FAILFAST", enforceSchema="true")
        .schema(EXPORT_SCHEMA)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    # The running number grows within a split, so this is file order.
    numbered = positions_in_groups(raw, [], ["_file", "_split", "_seq"])
    return numbered.select((F.col("position") + 1).alias("line_no"), "team_id", "members", "team_size", "options")


def _list_text(tokens: F.Column) -> F.Column:
    """Tokens as a list literal: ['a', 'b'], or [] when empty."""
    quoted = F.transform(tokens, lambda t: F.concat(F.lit("'"), t, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def allocation_csv_frame(final: DataFrame) -> DataFrame:
    """The allocation in the file layout with text columns named as
    ``ALLOCATION_TEXT_COLUMNS`` plus ``line_no``.  ``final`` is an allocation
    stage frame with choices and the rewritten d1, d2, d3."""
    numbered = dense_row_numbers(final, "line_no", out_col="_idx")
    return numbered.select(
        "line_no",
        F.col("_idx").cast("string").alias("row_index"),
        "team_id",
        "members",
        F.when(F.col("team_size").isNotNull(), F.format_string("%.1f", F.col("team_size").cast("double"))).alias("team_size_text"),
        "options",
        "cohort",
        _list_text(F.col("choices")).alias("choices_text"),
        "d1",
        "d2",
        "d3",
        "award",
        F.col("award_round").cast("string").alias("award_round"),
        "topic",
    )


def write_allocations_csv(final: DataFrame, path: str) -> None:
    """Writes the allocation file: header row, rows in line_no order across
    part files, replacing earlier output."""
    frame = allocation_csv_frame(final)
    (
        frame.repartitionByRange("line_no")
        .sortWithinPartitions("line_no")
        .select(*ALLOCATION_TEXT_COLUMNS)
        .toDF(*ALLOCATION_HEADER)
        .write.mode("overwrite")
        .options(**_EXACT_TEXT, emptyValue="", nullValue="")
        .csv(path)
    )


ALLOCATION_TEXT_COLUMNS = [
    "row_index", "team_id", "members", "team_size_text", "options", "cohort", "choices_text",
    "d1", "d2", "d3", "award", "award_round", "topic",
]


def read_allocations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an allocation file back as text, one column per header field."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ALLOCATION_TEXT_COLUMNS])
    # Fields may hold line breaks, so files are read whole, not split at lines.
    return spark.read.options(**_EXACT_TEXT, enforceSchema="true", multiLine="true").schema(schema).csv(path)
