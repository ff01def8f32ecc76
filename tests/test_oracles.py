"""Every job that has expected-result SQL matches it in DuckDB, on the small and the odd tables."""

import pytest

from tests.compare import assert_same, data_dir, duck
from tests.oracle_cases import CASES

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections():
    return {f: duck(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, connections, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir(folder)), connections[folder], sql)
