"""Test that every job with a SQL statement returns the same columns, types and rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelftalk.registry import discover_jobs
from shelftalk.statements import render_statement, statement_files
from tests.builders import create_data_dir
from tests.comparison import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if name in statement_files()
}
END_TO_END_JOBS = [
    name for name, job in JOBS_WITH_SQL.items() if job.__module__.endswith(".jobs")
]

CASES = [
    *(("odd", name) for name in JOBS_WITH_SQL),
    *((dataset, name) for dataset in ("sample", "empty") for name in END_TO_END_JOBS),
]

# Required job parameters, using values that exist in the test tables.
PARAMETERS = {
    "filter_by_sku": {"sku": "1000003"},
    "product_review_preview": {"sku": "1000003"},
    "filter_category_eq": {"category_id": "grp100"},
}

# Results must not depend on the session's time zone, ANSI mode, join strategy or partitioning.
SPARK_CONF_BY_DATASET = {
    "odd": {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    },
    "sample": {"spark.sql.ansi.enabled": "false"},
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_dir, tmp_path_factory):
    """Yield a future per selected comparison. They run concurrently since each mostly waits for Spark."""
    data_dirs = {
        "odd": odd_dir,
        "sample": sample_dir,
        "empty": create_data_dir(tmp_path_factory.mktemp("empty")),
    }

    def compare_to_sql(dataset: str, name: str) -> None:
        session = spark.newSession()
        for conf_key, value in SPARK_CONF_BY_DATASET[dataset].items():
            session.conf.set(conf_key, value)
        params = PARAMETERS.get(name, {})
        data_dir = data_dirs[dataset]
        assert_matches_sql(
            JOBS_WITH_SQL[name](session, data_dir, **params),
            render_statement(name, **params),
            data_dir,
        )

    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        cases = (tuple(test.callspec.params.values()) for test in tests)
        yield {case: pool.submit(compare_to_sql, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job_matches_sql_statement(comparisons, data, name):
    comparisons[data, name].result()
