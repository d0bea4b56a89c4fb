"""Test that every job with a SQL definition returns the same rows as that reference query."""

import pytest

from closebook.definitions import list_definition_names
from closebook.jobs import discover_jobs
from tests.support import assert_same_rows, run_reference_query, collect_rows

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name in list_definition_names()
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_query(spark, sample, name):
    assert_same_rows(
        collect_rows(JOBS[name](spark, sample.source)),
        run_reference_query(name, sample.source),
    )
