"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from pricelens.plans.expected import EXPECTED_SQL
from tests.compare import diff, duck, duck_rows, normalise, same_rows, spark_rows
from tests.conftest import data_dir
from tests.registry import JOBS


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_expected_sql(spark, folder, name):
    d = data_dir(folder)
    got = normalise(spark_rows(JOBS[name](spark, d)))
    want = normalise(duck_rows(duck(d), EXPECTED_SQL[name]))
    assert same_rows(got, want), diff(got, want)


def test_every_job_runs_on_the_smallest_tables(spark):
    d = data_dir("sf0.001")
    for name, job in JOBS.items():
        df = job(spark, d)
        assert df.columns, name
        df.count()
