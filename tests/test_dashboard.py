"""Tests for published views, dashboard filters, dashboard refresh and exports."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from askledger.operators.privacy import mask_activity
from askledger.operators.typed_logs import TypedLogs
from askledger.periods import Period
from askledger.plans.archiving import archive_logs
from askledger.plans.controls import (
    DashboardFilters,
    build_filtered_views,
    apply_cross_filter,
    compute_selection_totals,
)
from askledger.plans.dashboard import DashboardSettings, refresh_dashboard
from askledger.plans.exports import export_conversations, export_masked_activity
from askledger.plans.labelling import Labeller
from askledger.plans.views import build_all_views, publish_views, set_read_time
from askledger.queries.snapshot import Snapshot
from askledger.schemas import APP_SETTINGS_SCHEMA
from askledger.sources.tables import LABELS_TABLE, Table
from tests.builders import (
    EchoModel,
    at,
    create_df,
    label,
    create_labels_df,
    create_logs_df,
    make_page_view,
    reply,
    search,
    make_turn,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.two_days import LIVE_ENTRIES, MON, NOON, TUE


def test_views_start_empty_and_reflect_later_appends(spark, archive, labels):
    Table(spark, labels, LABELS_TABLE).create()
    assert (
        len(
            publish_views(spark, archive, labels, at("2024-01-02 09:45"), window_days=1)
        )
        == 27
    )
    assert spark.sql("SELECT * FROM daily_queries").isEmpty()

    archive_logs(create_logs_df(spark, LIVE_ENTRIES), archive)
    Table(spark, labels, LABELS_TABLE).append(
        create_labels_df(spark, [label("2020-01-01", "old")])
    )
    in_window = [(MON, "e1", 1), (MON, "e2", 1), (TUE, None, 1)]
    assert_rows_equal(spark.sql("SELECT * FROM daily_queries"), in_window)
    assert_rows_equal(spark.sql("SELECT count(*) FROM log_source_all"), [(20,)])
    assert_rows_equal(
        spark.sql("SELECT topic, n FROM topic_distribution"), [("old", 1)]
    )

    assert len(publish_views(spark, archive, f"{labels}-missing", window_days=0)) == 24
    assert_rows_equal(spark.sql("SELECT sum(queries) FROM daily_queries"), [(5,)])
    assert not spark.catalog.tableExists("topic_distribution")


def test_window_is_evaluated_at_read_time_in_another_session(spark, archive):
    publish_views(spark, archive, window_days=1)
    now = datetime.now(UTC)
    reader_session = spark.newSession()
    # The older entry was inside the window when the views were published, but is now outside it.
    archive_logs(
        create_logs_df(spark, [search(now - timedelta(days=1)), search(now)]), archive
    )
    assert reader_session.table("log_source").count() == 1
    set_read_time(spark, now)
    assert reader_session.table("log_source").count() == 2
    set_read_time(spark, None)
    assert reader_session.table("log_source").count() == 1


def test_published_views_match_dataframe_views_in_another_session(
    spark, small_snapshot
):
    tables = Snapshot(spark, small_snapshot)
    reader_session = spark.newSession()
    publish_views(
        spark, tables.path("log_archive"), tables.path("content_topics"), tables.as_of
    )

    def assert_view_matches(name, view):
        assert reader_session.table(name).dtypes == view.dtypes, name
        assert_rows_equal(reader_session.table(name), collect_rows(view))

    views = build_all_views(tables.window(), tables.labels()) | {
        "log_source": tables.window().entries
    }
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_view_matches, views, views.values()))


def test_cross_filter_applies_to_views_with_matching_columns(spark):
    entries = [
        make_turn(MON, agents=["a", "b"], state="SUCCEEDED"),
        make_turn(TUE, agents=["A"], user=None),
        search(TUE),
        make_page_view(MON, "a"),
    ]
    views = build_all_views(
        TypedLogs(create_logs_df(spark, entries)), create_labels_df(spark, [])
    )
    by_agent = apply_cross_filter(views, {"agent_id": ["a", "c"]})
    assert len(by_agent) == 25
    assert_rows_equal(by_agent["agent_usage_daily"], [(MON, "e1", "a", 1, 1)])
    assert_rows_equal(by_agent["daily_queries"], [(MON, "e1", 1), (TUE, "e1", 2)])
    by_method = apply_cross_filter(
        views, {"method": ["StreamAssist"], "day": [date(2024, 1, 2)]}
    )
    assert_rows_equal(by_method["daily_queries_by_method"], [(TUE, "StreamAssist", 1)])
    selections = {"all": {}, "nobody": {"user_id": []}, "unknown": {"user_id": [None]}}
    totals = compute_selection_totals(
        {"users": views["queries_per_user"]}, selections
    ).drop("view_name")
    assert_rows_equal(totals, [("all", 2, 6), ("nobody", 0, 0), ("unknown", 1, 2)])


def test_dashboard_filters_affect_only_applicable_views(spark, archive, labels):
    archive_logs(create_logs_df(spark, LIVE_ENTRIES), archive)
    monday = Period.of_days(date(2024, 1, 1), date(2024, 1, 1))
    views = build_filtered_views(
        spark, archive, labels, DashboardFilters(monday, "e2", "u1")
    )
    assert_rows_equal(views["daily_queries"], [(MON, "e2", 1)])
    assert_rows_equal(views["daily_failure_rate"], [(MON, 1, 5, 20.0)])
    assert_rows_equal(views["queries_per_user"], [("u1", 2, 0, 2)])
    assert_rows_equal(
        views["hourly_heatmap"].select("weekday").distinct(), [("Monday",)]
    )
    assert views["user_questions"].isEmpty()
    assert all(
        "2024-01-01" in path for path in views["guardrail_block_daily"].inputFiles()
    )
    assert (
        build_filtered_views(spark, archive, labels, DashboardFilters())[
            "daily_queries"
        ].count()
        == 3
    )


def test_refresh_interrupted_between_stages_completes_on_rerun(
    spark, archive, labels, tmp_path, stop_next_write
):
    labeller = Labeller(EchoModel(tmp_path / "calls.jsonl"))
    settings = DashboardSettings(
        archive, labels, TUE, labelling=True, labeller=labeller
    )
    with stop_next_write(labels):
        refresh_dashboard(create_logs_df(spark, LIVE_ENTRIES), settings)
    assert_rows_equal(
        refresh_dashboard(create_logs_df(spark, LIVE_ENTRIES), settings),
        [(MON, 4, 3, 1, 5, 2, 3, 1, 1, 0), (TUE, 1, 0, 1, 2, 0, 0, 0, 1, 0)],
    )
    assert_rows_equal(spark.sql("SELECT sum(n) FROM topic_distribution"), [(3,)])


def test_refresh_with_distrust_future_tolerates_clock_skew(spark, archive):
    archive_logs(create_logs_df(spark, [search("2999-01-01")]), archive)
    settings = DashboardSettings(archive, as_of=TUE, distrust_future=True)
    metrics_df = refresh_dashboard(create_logs_df(spark, [search(MON)]), settings)
    assert_rows_equal(
        metrics_df.select("day", "queries"), [(MON, 1), (at("2999-01-01"), 1)]
    )


def test_refresh_ignores_live_logs_when_archiving_and_labelling_are_disabled(
    spark, archive
):
    settings = DashboardSettings(archive, as_of=TUE, archiving=False)
    metrics_df = refresh_dashboard(create_logs_df(spark, LIVE_ENTRIES), settings)
    assert metrics_df.isEmpty() and "negative" in metrics_df.columns


@pytest.mark.parametrize(
    "mistake",
    [
        {"window_days": -1},
        {"lookback": timedelta(hours=-1)},
        {"labelling": True},
        {"labels_path": "archive"},
    ],
)
def test_invalid_settings_are_rejected(mistake):
    with pytest.raises(ValueError):
        DashboardSettings("archive", **mistake)


def test_export_preserves_text_and_overwrites_on_rerun(spark, archive, tmp_path):
    # Synthetic conversation containing characters that text formats tend to corrupt.
    special_text = 'line one\r\n"quoted", \\ 한글 😀 '
    entries = [
        make_turn(MON, special_text, replies=[reply("")]),
        search(NOON, ""),
        make_turn(TUE),
    ]
    archive_logs(create_logs_df(spark, entries), archive)

    def export_and_verify(period):
        exported_df = export_conversations(
            spark, archive, period, str(tmp_path / "export")
        )
        reloaded_df = spark.read.parquet(str(tmp_path / "export")).select(
            exported_df.columns
        )
        assert_rows_equal(reloaded_df, collect_rows(exported_df))
        return exported_df.select("question_text", "answer_text")

    assert_rows_equal(
        export_and_verify(Period(MON, TUE)), [(special_text, ""), ("", None)]
    )
    assert_rows_equal(export_and_verify(Period(start=TUE)), [(None, None)])
    assert_rows_equal(export_and_verify(Period(end=MON)), [])
    with pytest.raises(FileExistsError, match="other than an export"):
        export_conversations(spark, archive, Period(), archive)


def test_masked_export_keeps_text_only_for_approved_apps(spark, archive, tmp_path):
    flags_by_app = {"clear": (True, True), "off": (False, True), "unset": (True, None)}
    rows = [
        dict(zip(APP_SETTINGS_SCHEMA.names, (app, None, *flags)))
        for app, flags in flags_by_app.items()
    ]
    settings = create_df(spark, rows, APP_SETTINGS_SCHEMA)
    entries = [
        search(NOON, "", engine=app) for app in (*flags_by_app, "unlisted", None)
    ]
    archive_logs(create_logs_df(spark, entries), archive)
    masked_df = export_masked_activity(spark, archive, settings, str(tmp_path / "copy"))
    unapproved_apps = ("off", "unset", "unlisted", None)
    masked_rows = [(app, True, "<elided>", "<elided>", None) for app in unapproved_apps]
    assert_rows_equal(
        masked_df.select("engine_id", "masked", "user_id", "query_text", "answer_text"),
        [("clear", False, "ann", "", None), *masked_rows],
    )
    assert "json_payload" not in spark.read.parquet(str(tmp_path / "copy")).columns
    assert_rows_equal(mask_activity(masked_df, settings), collect_rows(masked_df))

    export_masked_activity(spark, archive, settings.limit(0), str(tmp_path / "copy"))
    remaining_tables = [
        pq.ParquetFile(file).read() for file in (tmp_path / "copy").rglob("*.parquet")
    ]
    assert [
        user for table in remaining_tables for user in table["user_id"].to_pylist()
    ] == ["<elided>"] * 5
    with pytest.raises(FileExistsError):
        export_conversations(spark, archive, Period(), str(tmp_path / "copy"))
