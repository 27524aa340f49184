"""The Python steps must run on executors that cannot import this package:
their code travels inside the UDF.  A subprocess started in a scratch folder
puts the package on the Spark driver's path only."""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import functions as F
    from rankflow.session import build_session
    from rankflow.operators.draws import draw_positions
    from rankflow.operators.elements import extract_attributes
    spark = build_session("local[2]", conf={{"spark.sql.shuffle.partitions": "2"}})
    sizes = spark.range(1, 9).select(F.col("id").alias("n"))
    got = [r._p for r in draw_positions(sizes, "n", 139).orderBy("n").collect()]
    assert got == [0, 1, 1, 1, 1, 2, 3, 6], got
    pages = spark.createDataFrame([("u", '<img src="https://x/a.png"><a href=b>')], "url string, html string")
    rows = sorted(tuple(r) for r in extract_attributes(pages).collect())
    assert rows == [("u", "a", 0, "b"), ("u", "img", 0, "https://x/a.png")], rows
    print("shipped")
    """
)


def test_udfs_run_without_the_package_on_workers(scratch):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO)],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert "shipped" in out.stdout, out.stderr[-3000:]
