"""Tests that jobs match their reference SQL and handle empty input."""

import pytest

from shelftalk.llm import jobs
from shelftalk.registry import get_module_jobs
from shelftalk.statements import render_statement, statement_files
from tests.comparison import assert_matches_sql

JOBS = get_module_jobs(jobs)


@pytest.mark.parametrize("data", ["odd_corpus", "sample_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in statement_files()])
def test_job_matches_reference_sql(request, spark, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(JOBS[name](spark, data_dir), render_statement(name), data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus, name):
    assert JOBS[name](spark, empty_corpus).collect() == []
