"""Reports and exports of questions, answers and cited sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.operators import conversations, grounding
from askledger.operators.activity import FLAT_ACTIVITY_COLUMNS
from askledger.operators.reshaping import repartition_and_sort
from askledger.periods import ALL_TIME, Period
from askledger.plans.exports import export_conversations, export_masked_activity
from askledger.queries.snapshot import Snapshot

DEFAULT_EXPORT_PERIOD = Period.of_days(date(2024, 1, 1), date(2024, 2, 29))


def activity_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every archived API call into typed columns."""
    return (
        Snapshot(spark, data_dir)
        .history()
        .activity_with_texts.select(*FLAT_ACTIVITY_COLUMNS)
    )


def user_activity_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query in the dashboard window with its user, answer state and citation count."""
    return conversations.activity_detail(Snapshot(spark, data_dir).window().activity)


def user_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query counts and mean citations per user, method and day in the dashboard window."""
    return conversations.user_drilldown(user_activity_detail(spark, data_dir))


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword search in the dashboard window with its query text."""
    return conversations.search_queries(
        Snapshot(spark, data_dir).window().activity_with_texts
    )


def user_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assistant turn in the dashboard window with its full question and answer."""
    return conversations.user_questions(
        Snapshot(spark, data_dir).window().activity_with_texts
    )


def question_search(
    spark: SparkSession,
    data_dir: str,
    text: str = "invoice",
    user_id: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Return the turns in the dashboard window that contain `text`, newest first."""
    matches = conversations.filter_matching_turns(
        user_questions(spark, data_dir), text, user_id, period
    )
    return repartition_and_sort(matches, F.desc("timestamp"))


def grounding_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations per source over the dashboard window."""
    return grounding.cited_sources(Snapshot(spark, data_dir).window().activity)


def grounding_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of answers that cite a source for each day in the dashboard window."""
    return grounding.coverage_daily(Snapshot(spark, data_dir).window().activity)


def compliance_export(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_EXPORT_PERIOD
) -> DataFrame:
    """Export all questions and answers in a period and return the exported rows."""
    snapshot = Snapshot(spark, data_dir)
    archive_path = snapshot.path("log_archive")
    return export_conversations(
        spark, archive_path, period, snapshot.new_path("export")
    )


def activity_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a shareable copy of all activity with user identities and text masked."""
    snapshot = Snapshot(spark, data_dir)
    archive_path = snapshot.path("log_archive")
    settings = snapshot.read("engine_settings")
    return export_masked_activity(
        spark, archive_path, settings, snapshot.new_path("masked_activity")
    )
