"""Test that every job with an exact result matches its independent cross-check SQL."""

import pytest

from sluicebox.catalog import discover_jobs
from sluicebox.crosscheck import load_crosscheck_sql
from sluicebox.operators.combine import MAX_BROADCAST_BYTES_CONF
from tests.compare import assert_same_rows, run_sql

EXACT_JOBS = {
    name: job for name, job in discover_jobs().items() if load_crosscheck_sql(job)
}
NO_BROADCAST_CONF = {
    MAX_BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def assert_matches_crosscheck_sql(spark, name, data_dir):
    statement = load_crosscheck_sql(EXACT_JOBS[name])
    is_ordered = "\nORDER BY" in statement
    assert_same_rows(
        EXACT_JOBS[name](spark, data_dir), run_sql(data_dir, statement), is_ordered
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_crosscheck_sql(spark, any_dir, name):
    assert_matches_crosscheck_sql(spark, name, any_dir)
