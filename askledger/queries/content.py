"""Topic, intent and sentiment metrics over all stored labels."""

from pyspark.sql import DataFrame, SparkSession

from askledger.operators import content
from askledger.queries.snapshot import Snapshot


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions per day and topic."""
    return content.label_distribution(Snapshot(spark, data_dir).labels(), "topic")


def intent_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions per day and intent."""
    return content.label_distribution(Snapshot(spark, data_dir).labels(), "intent")


def sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral and negative questions per day."""
    return content.sentiment_daily(Snapshot(spark, data_dir).labels())


def recent_label_counts(
    spark: SparkSession, data_dir: str, days: int = 10
) -> DataFrame:
    """Count stored labels per day for the most recent days that have labels."""
    return content.recent_label_counts(Snapshot(spark, data_dir).labels(), days)


def topic_answer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed and grounded turns per topic over the dashboard window."""
    snapshot = Snapshot(spark, data_dir)
    return content.topic_answer_quality(snapshot.window().activity, snapshot.labels())
