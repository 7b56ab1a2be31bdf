"""Compare every snapshot query that has a SQL equivalent with that SQL's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from askledger.queries.catalog import all_queries
from askledger.queries.snapshot import AS_OF_CONFIG_KEY
from askledger.queries.sql import build_query_sql
from tests.builders import at
from tests.comparison import assert_matches_sql, collect_rows

QUERIES = all_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, small_snapshot):
    """Return a future for each selected comparison. The jobs are small, so they run concurrently."""

    def compare(name):
        result_df = QUERIES[name](spark.newSession(), small_snapshot)
        assert_matches_sql(result_df, build_query_sql(name), small_snapshot)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


def test_pending_prompts_are_built_from_pending_questions(spark, snapshot):
    prompts_df = QUERIES["pending_question_prompts"](spark, snapshot)
    assert_matches_sql(
        prompts_df.drop("prompt"), build_query_sql("pending_questions"), snapshot
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("heatmap_matrix", "weekday_order", False),
        ("live_top_users", "total_queries", True),
        ("question_search", "timestamp", True),
        ("recent_label_counts", "day", True),
        ("threat_totals", "n", True),
    ],
)
def test_reports_have_expected_sort_order(spark, snapshot, name, column, descending):
    values = collect_rows(QUERIES[name](spark, snapshot).select(column))
    assert len(values) > 1 and values == sorted(values, reverse=descending)


def test_lookback_window_is_relative_to_snapshot_as_of_time(spark, snapshot):
    spark.conf.set(AS_OF_CONFIG_KEY, "2024-06-30T09:00:00+09:00")
    try:
        days_df = QUERIES["daily_failure_rate"](spark, snapshot).select("day")
    finally:
        spark.conf.unset(AS_OF_CONFIG_KEY)
    assert min(collect_rows(days_df)) == (at("2024-04-01"),)
