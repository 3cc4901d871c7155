"""Every job with a SQL definition returns the same rows as that SQL run in DuckDB."""

import pytest

from eventweir.jobs import get_all_jobs, load_sql_definition
from tests.helpers import (
    LARGE_DATA_CONF,
    DataFolder,
    assert_matches_sql,
    get_executed_plan,
)
from tests.odd_tables import write_sparse_tables

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_sql_definition(job)]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small, run_ahead, name):
    run_ahead(
        lambda name: assert_matches_sql(
            JOBS[name](spark.newSession(), small), JOBS[name], small
        )
    )


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_tables_with_large_data_conf_and_non_utc_time_zone(
    spark, odd, run_ahead, name
):
    def check(name):
        session = spark.newSession()
        for setting in {
            **LARGE_DATA_CONF,
            "spark.sql.session.timeZone": "America/St_Johns",
        }.items():
            session.conf.set(*setting)
        result = JOBS[name](session, odd)
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in get_executed_plan(result)
        ]
        if name in JOBS_WITH_SQL:
            assert_matches_sql(result, JOBS[name], odd)
        else:
            assert result.toArrow().num_rows > 0

    run_ahead(check)


@pytest.fixture(scope="module")
def sparse(tiny, tmp_path_factory):
    return write_sparse_tables(
        tmp_path_factory.mktemp("sparse") / "data", tiny, seed=0, size=80
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sparse_tables_with_boundary_values(
    spark, sparse, run_ahead, name
):
    run_ahead(
        lambda name: assert_matches_sql(
            JOBS[name](spark.newSession(), sparse), JOBS[name], sparse
        )
    )


@pytest.fixture(scope="module")
def empty(tiny, tmp_path_factory):
    return DataFolder(tmp_path_factory.mktemp("empty") / "data", tiny).path


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {"stream_health_metrics", "warehouse_catalog"})
)
def test_empty_tables_return_no_rows(spark, empty, run_ahead, name):
    assert run_ahead(lambda name: JOBS[name](spark.newSession(), empty).collect()) == []
