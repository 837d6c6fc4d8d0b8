"""Tests that every job with an exactly specified result matches its SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fleetwear.catalog import JOBS
from fleetwear.definitions import sql_definition
from tests.support import (
    LARGE_INPUT_CONFIG,
    assert_matches_definition,
    get_data_dir,
    physical_plan,
    write_table,
)

JOBS_WITH_SQL_DEFINITION = [name for name, job in JOBS.items() if sql_definition(job)]


@pytest.fixture(scope="module")
def comparisons(spark, awkward_dir, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons four at a time, since a small job leaves most cores idle.

    The edge-case tables are read with group slicing forced, in a time zone with a DST gap and a half-hour offset.
    """
    edge_case_session = spark.newSession()
    for key, value in (
        LARGE_INPUT_CONFIG | {"spark.sql.session.timeZone": "America/St_Johns"}
    ).items():
        edge_case_session.conf.set(key, value)
    inputs = {
        "usual": (spark, get_data_dir("sf0.01")),
        "awkward": (edge_case_session, awkward_dir),
    }

    def run_comparison(name: str, tables: str) -> None:
        session, data_dir = inputs[tables]
        result_df = JOBS[name](session, data_dir)
        plan = physical_plan(result_df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert_matches_definition(JOBS[name], result_df, data_dir)

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("tables", ["usual", "awkward"])
def test_job_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()


def test_cohort_profile_of_empty_table_includes_overall_row(spark, tmp_path):
    write_table(tmp_path, "computers", [])
    assert_matches_definition(
        JOBS["cohort_profile"], JOBS["cohort_profile"](spark, str(tmp_path)), tmp_path
    )
