"""Tests that parsed log entries are reused rather than re-parsed. All test data is synthetic."""

from datetime import timedelta

import pytest

from askledger.operators.typed_logs import TypedLogs
from askledger.plans import typed_tables
from askledger.plans.controls import build_shared_scan_views
from askledger.plans.views import (
    LOG_VIEWS,
    build_all_views,
    parsed_once,
    publish_views,
    view_row_counts,
)
from askledger.queries import dashboard, streams
from askledger.schemas import LABEL_SCHEMA
from askledger.sources.merge import insert_entries
from askledger.sources.scratch import held
from askledger.sources.tables import ARCHIVE_TABLE, Table
from tests.builders import (
    at,
    make_entry,
    make_inspection,
    label,
    create_labels_df,
    create_logs_df,
    make_page_view,
    make_redelivery,
    reply,
    make_request,
    make_response,
    search,
    make_turn,
    write_parquet_file,
)
from tests.comparison import assert_rows_equal, collect_rows

DAY = at("2024-03-12")
DUPLICATED_ENTRIES = [
    make_turn(
        DAY,
        "why?",
        agents=["a", None],
        replies=[reply("so", citations=[{}])],
        trace="t",
    ),
    make_inspection(DAY, threats=["csam", "prompt_injection"], stopped=True),
    make_request(DAY, "t"),
]
EDGE_CASE_ENTRIES = [
    *DUPLICATED_ENTRIES * 2,
    make_response(DAY, "t", agent=None),
    make_response(DAY, None),
    search(DAY, None, user=None, engine=None, insert_id=None, severity="ERROR"),
    make_page_view(DAY, "a"),
    make_inspection(DAY, client=None),
    make_inspection(DAY, json_payload=None),
    make_entry("user_activity", DAY),
    # Intentionally malformed JSON.
    make_entry("user_activity", DAY, '{"logMetadata": {"methodName": "Search"'),
]


@pytest.fixture
def tables(tmp_path):
    write_parquet_file(tmp_path / "log_archive.parquet", EDGE_CASE_ENTRIES)
    write_parquet_file(
        tmp_path / "content_topics.parquet",
        [label(DAY, "leave"), label(DAY)],
        LABEL_SCHEMA,
    )
    return str(tmp_path)


def count_source_scans(df, column):
    """Count the uncached scans in the optimized plan whose source contains the given column."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    sources = [leaf for leaf in leaves if leaf.nodeName() != "InMemoryRelation"]
    return sum(column in list(source.schema().fieldNames()) for source in sources)


def is_cache_empty(spark):
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_reading_all_views_shares_scans(spark, tables, monkeypatch):
    scan_counts = []

    def spy_view_row_counts(*args):
        counts_df = view_row_counts(*args)
        scan_counts.append(count_source_scans(counts_df, "json_payload"))
        return counts_df

    monkeypatch.setattr(dashboard, "view_row_counts", spy_view_row_counts)
    counts_df = dashboard.shared_views_moving_window(
        spark, tables, [DAY, at("2024-03-13")]
    )
    # One scan each for the two source views, the failure rate, two text views and two threat views.
    assert scan_counts == [7, 7]
    assert counts_df.count() == 54 and is_cache_empty(spark)
    detail_df = counts_df.where("view_name = 'user_activity_detail'")
    assert_rows_equal(
        detail_df.select("read_time", "row_count"), [(DAY, 0), (at("2024-03-13"), 3)]
    )


def test_shared_parsing_preserves_edge_case_rows_and_reflects_later_appends(
    spark, archive
):
    logs_df = create_logs_df(spark, EDGE_CASE_ENTRIES)
    table = Table(spark, archive, ARCHIVE_TABLE)
    table.append(logs_df)
    publish_views(spark, archive, window_days=0)
    with parsed_once(spark):
        for name, build_view in LOG_VIEWS.items():
            assert_rows_equal(
                spark.table(name), collect_rows(build_view(TypedLogs(logs_df)))
            )
    table.append(create_logs_df(spark, [search(DAY)]))
    assert_rows_equal(
        view_row_counts(spark, ["user_activity_detail"]), [("user_activity_detail", 4)]
    )


def test_only_owning_context_unpersists_even_on_failure(spark):
    with pytest.raises(InterruptedError), held(spark.range(3)) as persisted_df:
        with held(spark.range(3)):
            pass
        assert (
            persisted_df.storageLevel.useDisk
            and not persisted_df.storageLevel.useMemory
        )
        raise InterruptedError
    assert is_cache_empty(spark)


def test_batch_is_parsed_once_per_typed_table(spark, tables, tmp_path, monkeypatch):
    scan_counts = []

    def spy_insert_entries(table, df):
        scan_counts.append(count_source_scans(df.select("*"), "json_payload"))
        return insert_entries(table, df)

    monkeypatch.setattr(typed_tables, "insert_entries", spy_insert_entries)
    redeliveries = [
        make_redelivery(entry, timedelta(hours=1), json_payload="{}")
        for entry in EDGE_CASE_ENTRIES
    ]
    write_parquet_file(
        tmp_path / "log_archive.parquet", EDGE_CASE_ENTRIES + redeliveries
    )
    stored_df = streams.typed_tables_stream(spark, tables)
    assert scan_counts == [0] * 4 and is_cache_empty(spark)
    assert_rows_equal(
        stored_df.select(
            "table_name", "method", "question_text", "user_traffic", "csam"
        ),
        [
            ("activity", "StreamAssist", "why?", None, None),
            ("activity", "Search", None, None, None),
            ("activity", "WriteUserEvent", None, None, None),
            *[("activity", None, None, None, None)] * 2,
            ("inspections", None, None, True, True),
            ("inspections", None, None, True, False),
            ("inspections", None, None, False, False),
        ],
    )


def test_cross_filtering_all_views_shares_scans(spark, tables):
    totals_df = dashboard.dashboard_cross_filter(
        spark, tables, {"unknown": {"operation": [None]}}
    )
    # One scan each for the two text views and the two latency views.
    assert count_source_scans(totals_df, "json_payload") == 4
    blocks_df = totals_df.where("view_name = 'guardrail_block_daily'")
    assert_rows_equal(blocks_df.select("row_count", "total"), [(1, 1)])


@pytest.mark.parametrize("entries", [EDGE_CASE_ENTRIES, []], ids=["odd", "empty"])
def test_shared_scan_views_match_standard_views(spark, entries):
    logs = TypedLogs(create_logs_df(spark, entries))
    labels_df = create_labels_df(spark, [label(DAY)])
    shared_views = build_shared_scan_views(logs, labels_df)
    standard_views = build_all_views(logs, labels_df)
    assert shared_views.keys() == standard_views.keys()
    for name, view_df in shared_views.items():
        assert_rows_equal(view_df, collect_rows(standard_views[name]))
