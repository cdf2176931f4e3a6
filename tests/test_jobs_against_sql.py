"""Check that every job with a reference SQL query matches the result of that query in DuckDB.

Streaming jobs are checked against their reference SQL in `test_streaming`.
"""

from __future__ import annotations

import pytest

from playmart.catalog import all_jobs, plain_sql
from tests.support import assert_matches_sql

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if plain_sql(job) and not name.startswith("stream_")
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_matches_reference_sql(spark, job, any_tables):
    assert_matches_sql(job(spark, any_tables), any_tables, plain_sql(job))
