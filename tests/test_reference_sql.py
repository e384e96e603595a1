"""Every job that has reference SQL returns the same rows as the SQL run by DuckDB."""

import os

import pytest

from mirrorline import jobs
from mirrorline.plans.oracle import available, sql_for
from tests.compare import diff

NAMES = available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    failures = {}
    for name in NAMES:
        d = diff(getattr(jobs, name)(spark, path), path, sql_for(name))
        if d is not None:
            failures[name] = d
    assert not failures, failures
