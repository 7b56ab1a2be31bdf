"""Test SQL-expressible reports against their equivalent queries in DuckDB."""

import pytest

from askledger.llm import queries, statements
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_its_sql(spark, small_snapshot, report, statement):
    assert_matches_sql(report(spark, small_snapshot), statement, small_snapshot)
