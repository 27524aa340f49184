"""Jobs whose result plain SQL can state, checked against DuckDB."""

import pytest
from helpers import duck_rows, rows_of

from rankflow import queries as q
from rankflow.oracle_sql import ORACLE_SQL

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    got = rows_of(getattr(q, name)(spark, tables))
    want = duck_rows(ORACLE_SQL[name], tables)
    assert got == want
