"""Check that every job with a SQL definition matches the output of that reference query."""

from functools import partial

import pytest

from shiplens.concurrency import run_concurrently
from shiplens.definitions import DEFINITION_NAMES
from shiplens.jobs import JOBS
from tests.support.compare import assert_matches_reference_sql


@pytest.mark.parametrize("name", [name for name in JOBS if name in DEFINITION_NAMES])
def test_job_matches_reference_sql(spark, name, sample, untidy, empty):
    def check_job(source):
        assert_matches_reference_sql(JOBS[name](spark, source), name, source)

    run_concurrently(
        spark, [partial(check_job, source) for source in (sample, untidy, empty)]
    )
