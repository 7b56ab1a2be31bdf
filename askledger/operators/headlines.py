"""Anonymous daily KPI counts for the dashboard, kept beyond the log retention period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.functions.ratios import total
from askledger.operators.activity import is_grounded, is_query, is_turn
from askledger.operators.reshaping import union_by_name
from askledger.operators.typed_logs import TypedLogs
from askledger.schemas import DAILY_METRICS_SCHEMA
from askledger.vocabulary import NEGATIVE

LOG_METRIC_COLUMNS = tuple(DAILY_METRICS_SCHEMA.names[1:])
KPI_COLUMNS = (
    *LOG_METRIC_COLUMNS[:4],
    "blocked",
    "answers",
    "grounded_answers",
    "responses",
    "negative",
)


def compute_daily_metrics(logs: TypedLogs) -> DataFrame:
    """Compute `LOG_METRIC_COLUMNS` independently for each day with calls or inspections."""
    return sum_by_day(_aggregate_log_metrics(logs), LOG_METRIC_COLUMNS)


def compute_daily_kpis(logs: TypedLogs, labels: DataFrame) -> DataFrame:
    """Compute `KPI_COLUMNS` per day, including counts of timed responses and negative questions."""
    response_counts = logs.timed_turns.groupBy("day").agg(
        F.count("*").alias("responses")
    )
    negative_counts = labels.groupBy("day").agg(
        F.count_if(labels.sentiment == NEGATIVE).alias("negative")
    )
    return sum_by_day(
        [*_aggregate_log_metrics(logs), response_counts, negative_counts], KPI_COLUMNS
    )


def sum_by_day(dfs: Sequence[DataFrame], metrics: Sequence[str]) -> DataFrame:
    """Union the DataFrames and sum each metric per day, defaulting missing metrics to 0."""
    return (
        union_by_name(dfs)
        .groupBy("day")
        .agg(*[total(metric).alias(metric) for metric in metrics])
    )


def _aggregate_log_metrics(logs: TypedLogs) -> list[DataFrame]:
    """Aggregate each log family once, so that no payload is parsed twice."""
    call_counts = logs.activity.groupBy("day").agg(
        F.count_if(is_query()).alias("queries"),
        F.count_distinct(F.when(is_query(), F.col("user_id"))).alias("active_users"),
        F.count_if("failed").alias("failures"),
        F.count("*").alias("total"),
        F.count_if(is_turn()).alias("answers"),
        F.count_if(is_turn() & is_grounded()).alias("grounded_answers"),
    )
    finding_counts = logs.user_findings.groupBy("day").agg(
        F.count_if("match_found").alias("blocked")
    )
    return [call_counts, finding_counts]
