"""Alerts on daily metrics, and drill-downs for investigating them."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askledger.functions.ratios import percentage
from askledger.functions.times import utc_day
from askledger.operators.content import sentiment_daily
from askledger.operators.reshaping import (
    join_on_timestamp,
    aggregate_trailing_days,
    union_by_name,
    with_share,
)
from askledger.vocabulary import NEGATIVE


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds by daily metric name. An alert fires when a metric strictly exceeds its threshold."""

    failure_pct: float = 5
    p95_sec: float = 20
    negative_pct: float = 25


DEFAULT_THRESHOLDS = AlertThresholds()


def find_metric_breaches(view: DataFrame, metric: str, threshold: float) -> DataFrame:
    """Return the rows of a daily view where the `metric` column exceeds `threshold`."""
    agent_id = (
        F.col("agent_id") if "agent_id" in view.columns else F.lit(None).cast("string")
    )
    return view.where(F.col(metric) > threshold).select(
        "day",
        F.lit(metric).alias("metric"),
        agent_id.alias("agent_id"),
        F.col(metric).alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
    )


def find_threshold_breaches(
    failure_rate: DataFrame,
    latency: DataFrame,
    sentiment: DataFrame,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return all threshold breaches in the daily failure, latency and sentiment views."""
    views = {"failure_pct": failure_rate, "p95_sec": latency, "negative_pct": sentiment}
    return union_by_name(
        find_metric_breaches(view, name, getattr(thresholds, name))
        for name, view in views.items()
    )


def flag_negative_spikes(
    labels: DataFrame, baseline_days: int = 7, factor: float = 1.5
) -> DataFrame:
    """Compute the daily negative share and flag days above `factor` times the trailing baseline."""
    if baseline_days < 1:
        raise ValueError("the baseline needs at least one day")
    daily_counts = labels.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("sentiment") == NEGATIVE).alias("negative"),
    )
    is_current_day = F.col("age") == 0
    rolling_counts = aggregate_trailing_days(
        daily_counts,
        baseline_days,
        F.sum(F.when(is_current_day, F.col("rows"))).alias("labelled"),
        F.sum(F.when(is_current_day, F.col("negative"))).alias("negative_today"),
        F.sum(F.when(~is_current_day, F.col("rows"))).alias("labelled_before"),
        F.sum(F.when(~is_current_day, F.col("negative"))).alias("negative_before"),
    )
    # Cross-multiply so that rounding errors cannot flag a share exactly at the threshold.
    exact_factor = Fraction(str(factor))
    scaled_share = _multiply_as_decimal(
        "negative_today", "labelled_before", exact_factor.denominator
    )
    scaled_threshold = _multiply_as_decimal(
        "negative_before", "labelled", exact_factor.numerator
    )
    return rolling_counts.select(
        "day",
        "labelled",
        F.try_divide("negative_today", "labelled").alias("negative_share"),
        F.try_divide("negative_before", "labelled_before").alias("baseline_share"),
        F.coalesce(scaled_share > scaled_threshold, F.lit(False)).alias("spike"),
    )


def _multiply_as_decimal(
    left_column: str, right_column: str, multiplier: int
) -> Column:
    return F.col(left_column).cast("decimal(38,0)") * F.col(right_column) * multiplier


def negative_day_questions(
    questions: DataFrame,
    labels: DataFrame,
    threshold: float = DEFAULT_THRESHOLDS.negative_pct,
) -> DataFrame:
    """Return the `user_questions` rows labelled negative on days that exceed the threshold.

    Breach days are collected first to avoid parsing or shuffling payloads from other days. The
    collect is bounded at one row per calendar day.
    """
    day_micros = F.unix_micros("day")
    breach_days = sentiment_daily(labels).where(F.col("negative_pct") > threshold)
    pct_by_day = dict(breach_days.select(day_micros, "negative_pct").collect())
    negative_timestamps = (
        labels.where(F.col("sentiment") == NEGATIVE)
        .where(F.unix_micros(utc_day("timestamp")).isin(list(pct_by_day)))
        .select("timestamp")
        .distinct()
    )
    pct_lookup = F.map_from_arrays(
        F.lit(list(pct_by_day)).cast("array<long>"),
        F.lit(list(pct_by_day.values())).cast("array<double>"),
    )
    turns = questions.where(day_micros.isin(list(pct_by_day)))
    return join_on_timestamp(turns, negative_timestamps, "left_semi").select(
        "timestamp",
        "day",
        pct_lookup[day_micros].alias("negative_pct"),
        "engine_id",
        "user_id",
        "question_text",
        "answer_text",
    )


def failure_day_causes(
    activity: DataFrame,
    api_errors: DataFrame,
    threshold: float = DEFAULT_THRESHOLDS.failure_pct,
) -> DataFrame:
    """Return failures per app and method on days above the threshold, with daily indexing error counts."""
    call_counts = activity.groupBy("day", "engine_id", "method").agg(
        F.count_if("failed").alias("failures"), F.count("*").alias("total")
    )
    day_window = Window.partitionBy("day")
    causes = (
        with_share(call_counts, "failures", ["day"], "failure_share")
        .withColumn(
            "day_pct",
            percentage(
                F.sum("failures").over(day_window), F.sum("total").over(day_window)
            ),
        )
        .where((F.col("day_pct") > threshold) & (F.col("failures") > 0))
        .drop("day_pct")
    )
    error_counts = api_errors.groupBy("day").agg(F.count("*").alias("day_api_errors"))
    return causes.join(error_counts, "day", "left").fillna({"day_api_errors": 0})
