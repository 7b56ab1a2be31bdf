"""Dashboard queries: view publishing, filters, scorecards and rankings."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.operators import content, grounding, safety, scorecards
from askledger.operators.families import get_guardrail_entries
from askledger.operators.reshaping import union_by_name
from askledger.periods import Period, as_utc
from askledger.plans.controls import (
    DashboardFilters,
    Selection,
    build_filtered_views,
    compute_page_totals,
    compute_selection_totals,
    build_shared_scan_views,
)
from askledger.plans.dashboard import DashboardSettings, refresh_dashboard
from askledger.plans.typed_tables import store_typed_rows
from askledger.plans.views import (
    parsed_once,
    publish_views,
    set_read_time,
    view_row_counts,
    create_view_session,
)
from askledger.queries.snapshot import Snapshot
from askledger.sources.scratch import scratch_database
from askledger.sources.tables import ARCHIVE_TABLE, LABELS_TABLE, Table

DEFAULT_FILTERS = DashboardFilters(
    Period.of_days(date(2024, 3, 4), date(2024, 3, 31)),
    "helpdesk_1001",
    "svc-batch@corp.example",
)
DEFAULT_SELECTIONS = {
    "agent": {"agent_id": ["long_report", "preview_assistant"]},
    "method": {"method": ["StreamAssist"], "state": ["SUCCEEDED"]},
    "client": {
        "client_name": ["ASSISTANT_NON_BUSINESS"],
        "operation": ["SANITIZE_USER_PROMPT", None],
    },
    "topic": {"topic": ["급여", "보안"], "day": [date(2024, 3, 12), date(2024, 3, 13)]},
}
DEFAULT_READ_TIMES = (
    datetime(2024, 3, 18, tzinfo=UTC),
    datetime(2024, 5, 1, 6, tzinfo=UTC),
    datetime(2024, 5, 30, tzinfo=UTC),
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and label the live logs, publish the views, and return the daily metrics."""
    snapshot = Snapshot(spark, data_dir)
    with scratch_database(spark) as database:
        settings = DashboardSettings(
            archive_path=snapshot.copy_archive(),
            labels_path=snapshot.copy_labels(),
            as_of=snapshot.as_of,
            labelling=True,
            labeller=snapshot.stand_in_labeller(),
            database=database,
        )
        return refresh_dashboard(snapshot.read("live_logs"), settings)


def dashboard_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all views in the current database and query their row counts through SQL."""
    snapshot = Snapshot(spark, data_dir)
    archive_path = snapshot.path("log_archive")
    labels_path = snapshot.path("content_topics")
    return view_row_counts(
        spark, publish_views(spark, archive_path, labels_path, snapshot.as_of)
    )


def typed_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive once into typed tables, publish all views on them and return row counts."""
    snapshot = Snapshot(spark, data_dir)
    paths = snapshot.path("log_archive"), snapshot.path("content_topics")
    typed_path = snapshot.new_path("typed_tables")
    store_typed_rows(snapshot.history(), typed_path)
    with scratch_database(spark) as database:
        view_names = publish_views(
            spark, *paths, snapshot.as_of, typed_path=typed_path, database=database
        )
        return view_row_counts(spark, view_names, database)


def shared_views_moving_window(
    spark: SparkSession,
    data_dir: str,
    read_times: Sequence[datetime] = DEFAULT_READ_TIMES,
) -> DataFrame:
    """Publish the views once and return the row counts another session sees at each read time.

    The tables are seeded with the rows before the first read time. The remaining rows are
    appended after the first read.
    """
    snapshot = Snapshot(spark, data_dir)
    reader = create_view_session(spark)
    count_dfs = []
    specs = {"log_archive": ARCHIVE_TABLE, "content_topics": LABELS_TABLE}
    paths = {name: snapshot.new_path(name) for name in specs}

    def append_period(period: Period) -> None:
        for name, spec in specs.items():
            Table(spark, paths[name], spec).append(period.restrict(snapshot.read(name)))

    append_period(Period(end=read_times[0]))
    with scratch_database(spark) as database:
        view_names = publish_views(spark, *paths.values(), database=database)
        for read_time in map(as_utc, read_times):
            if len(count_dfs) == 1:
                append_period(Period(start=read_times[0]))
            set_read_time(reader, read_time, database)
            with parsed_once(reader, database):
                counts = spark.createDataFrame(
                    view_row_counts(reader, view_names, database).toArrow()
                )
            count_dfs.append(counts.select(F.lit(read_time).alias("read_time"), "*"))
    return union_by_name(count_dfs)


def dashboard_cross_filter(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Return row counts and totals of all 25 views for each cross-filter selection."""
    snapshot = Snapshot(spark, data_dir)
    return compute_selection_totals(
        build_shared_scan_views(snapshot.window(), snapshot.labels()), selections
    )


def dashboard_controls(
    spark: SparkSession, data_dir: str, controls: DashboardFilters = DEFAULT_FILTERS
) -> DataFrame:
    """Return row counts and totals of a page's views, filtered by period, app and user."""
    snapshot = Snapshot(spark, data_dir)
    archive_path = snapshot.path("log_archive")
    labels_path = snapshot.path("content_topics")
    return compute_page_totals(
        build_filtered_views(spark, archive_path, labels_path, controls)
    )


def operations_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window's volumes, users, failure rate and guardrail matches in one row."""
    logs = Snapshot(spark, data_dir).window()
    return scorecards.operations_scorecard(logs.activity, logs.user_findings)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grounding, prompt-injection and negative-sentiment rates in one row."""
    snapshot = Snapshot(spark, data_dir)
    logs = snapshot.window()
    return scorecards.quality_scorecard(
        grounding.coverage_daily(logs.activity),
        safety.verdict_daily(logs.user_inspections),
        content.sentiment_daily(snapshot.labels()),
    )


def app_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's usage and quality metrics, joined with its logging settings."""
    snapshot = Snapshot(spark, data_dir)
    return scorecards.app_scorecard(
        snapshot.window().activity, snapshot.read("engine_settings")
    )


def top_sources_and_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most cited sources and the 20 most active users."""
    return scorecards.top_sources_and_users(Snapshot(spark, data_dir).window().activity)


def period_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by topic, by intent and by guardrail operation."""
    snapshot = Snapshot(spark, data_dir)
    labels = snapshot.labels()
    return scorecards.period_breakdowns(
        content.label_distribution(labels, "topic"),
        content.label_distribution(labels, "intent"),
        safety.block_daily(snapshot.window().user_inspections),
    )


def traffic_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily traffic breakdown by method, by answer state and by client."""
    logs = Snapshot(spark, data_dir).window()
    return scorecards.traffic_mix_daily(
        logs.activity, get_guardrail_entries(logs.entries)
    )
