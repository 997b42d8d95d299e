"""Run every job in every input scenario and compare its output with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerflow.plans.catalog import JOBS, get_expected_sql
from tests.support import LARGE_TABLE_CONF, assert_matches_sql, settings

NON_DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", NON_DEFAULT_CONF),
    "awkward_as_if_large": ("awkward_dir", LARGE_TABLE_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def checks(request, spark):
    """Run a scenario's selected jobs concurrently, since each job uses only a few cores."""
    fixture_name, session_conf = SCENARIOS[request.param]
    input_dir = request.getfixturevalue(fixture_name)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["checks"] == request.param
    ]

    def run_and_verify(job):
        result_df = job(spark, input_dir)
        if sql := get_expected_sql(job):
            assert_matches_sql(result_df, input_dir, sql)
        else:
            assert result_df.toArrow().num_rows > 0 or request.param == "empty"

    with settings(spark, session_conf), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_and_verify, JOBS[name]) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()
