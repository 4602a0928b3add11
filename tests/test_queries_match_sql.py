"""Check that every query with an equivalent SQL statement returns the same rows as DuckDB."""

import pytest

from shoptrail.queries.catalog import all_queries, equivalent_sql
from tests.helpers import assert_same_rows, run_sql

WITH_SQL = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


def assert_query_matches_sql(spark, name, data_dir):
    query = WITH_SQL[name]
    actual = query(spark, data_dir)
    expected = run_sql(data_dir, equivalent_sql(query))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(spark, name, any_dir):
    assert assert_query_matches_sql(spark, name, any_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "adult_count",
        "average_salary_custom",
        "average_salary_sql",
        "consolidate_order_logs",
        "customer_retention_cohorts",
        "daily_order_backlog",
        "daily_stage_counts_refresh",
        "department_payroll_sql",
        "order_log_reports",
        "order_state_upsert",
        "people_age_profile",
        "products_viewed_together",
        "record_fit_report",
        "roc_curve",
        "stream_overdue_shipments",
        "stream_purchase_visits",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, name, empty_dir):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize(
    "wrong", [[(1, 0.5)], [(1, 0.5), (1, 0.5001)], [(1, 0.5), (None, 0.5)]]
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], wrong)
