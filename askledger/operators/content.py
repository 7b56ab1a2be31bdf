"""Topic, intent and sentiment metrics. `labels` is the label table; duplicate rows are counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.functions.ratios import percentage
from askledger.operators.activity import filter_assistant_turns, is_grounded
from askledger.vocabulary import NEGATIVE, NEUTRAL, POSITIVE


def label_distribution(labels: DataFrame, field: str) -> DataFrame:
    """Count questions per day and raw `topic` or `intent` value, excluding nulls."""
    return (
        labels.where(F.col(field).isNotNull())
        .groupBy("day", field)
        .agg(F.count("*").alias("n"))
    )


def sentiment_daily(labels: DataFrame) -> DataFrame:
    """Count sentiments per day. The `negative_pct` denominator includes null and unexpected labels."""
    negative_count = F.count_if(F.col("sentiment") == NEGATIVE)
    return labels.groupBy("day").agg(
        F.count_if(F.col("sentiment") == POSITIVE).alias("positive"),
        F.count_if(F.col("sentiment") == NEUTRAL).alias("neutral"),
        negative_count.alias("negative"),
        percentage(negative_count, F.count("*")).alias("negative_pct"),
    )


def recent_label_counts(labels: DataFrame, days: int = 10) -> DataFrame:
    """Count labels for each of the latest labelled days, to monitor label freshness."""
    daily_counts = labels.groupBy("day").agg(F.count("*").alias("classified_rows"))
    return daily_counts.orderBy(F.desc("day")).limit(days)


def topic_answer_quality(activity: DataFrame, labels: DataFrame) -> DataFrame:
    """Count failed and grounded turns per topic, to identify gaps in the knowledge base.

    A turn with multiple topics uses the lexicographic minimum; unlabelled turns have a null topic.
    """
    count_exprs = {
        "turns": F.count("*"),
        "failures": F.count_if("failed"),
        "grounded": F.count_if(is_grounded()),
    }
    topics = labels.groupBy("timestamp").agg(F.min("topic").alias("topic"))
    # Aggregate both sides to one row per timestamp so that duplicate join keys cannot fan out.
    return (
        filter_assistant_turns(activity)
        .groupBy("timestamp")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(topics, "timestamp", "left")
        .groupBy("topic")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("grounded_rate", F.try_divide("grounded", "turns"))
    )
