"""Every job against its DuckDB statement, on sf0.001 and on the small table with odd rows."""

import pytest

from oracles import ORACLES
from support import data_dir, diff, duck_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_statement(spark, name, folder):
    job, sql = ORACLES[name]
    d = data_dir(folder)
    got = job(spark, d).collect()
    expected = duck_rows(sql, d)
    problem = diff(got, expected)
    assert not problem, problem
