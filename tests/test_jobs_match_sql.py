"""Check that each deterministic job returns the same rows as its reference SQL query."""

from importlib import resources

import pytest

from lendwright import cli
from lendwright.plans import sql
from tests.comparison import assert_same_rows, run_sql

JOBS = cli.discover_jobs()
JOBS_WITH_SQL = [
    name for name in JOBS if resources.files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("portfolio", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, portfolio):
    data_dir = request.getfixturevalue(portfolio)
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(sql.build_statement(name), data_dir)
    )
