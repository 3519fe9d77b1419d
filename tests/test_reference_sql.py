"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_dir, duck
from ledgerlake import jobs
from ledgerlake.oracle import oracle_queries

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, name, root):
    path = data_dir(root)
    if not os.path.isdir(path):
        pytest.skip(f"no {root} tables")
    result = getattr(jobs, name)(spark, path)
    con = duck(path)
    assert_same_rows(result, con.execute(oracle_queries()[name]))
