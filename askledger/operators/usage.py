"""Assistant usage, user and reliability metrics, computed from parsed activity.

Days without rows are omitted rather than zero-filled, and null keys form their own group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.ratios import percentage, rounded_ratio, total
from askledger.functions.times import utc_hour, weekday_name, weekday_order
from askledger.operators.activity import (
    filter_assistant_turns,
    is_query,
    is_search,
    is_turn,
)

UNKNOWN_STATE = "UNKNOWN"


def answer_state() -> Column:
    """Return a turn's answer state for charts, replacing null with `UNKNOWN_STATE`."""
    return F.coalesce("state", F.lit(UNKNOWN_STATE))


def daily_queries(activity: DataFrame, per_app: bool = True) -> DataFrame:
    """Count queries (searches and turns) per day, and optionally per app."""
    group_cols = ("day", "engine_id") if per_app else ("day",)
    return (
        activity.where(is_query())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("queries"))
    )


def daily_queries_by_method(activity: DataFrame) -> DataFrame:
    """Count queries per day and method (keyword search or assistant turn)."""
    return (
        activity.where(is_query())
        .groupBy("day", "method")
        .agg(F.count("*").alias("calls"))
    )


def daily_agent_calls(activity: DataFrame) -> DataFrame:
    """Count assistant turns per day, whether or not they specify an agent."""
    return (
        filter_assistant_turns(activity)
        .groupBy("day")
        .agg(F.count("*").alias("agent_calls"))
    )


def queries_per_user(activity: DataFrame) -> DataFrame:
    """Count turns and searches per user. All masked users are grouped as a single user."""
    return (
        activity.where(is_query())
        .groupBy("user_id")
        .agg(
            F.count_if(is_turn()).alias("agent_calls"),
            F.count_if(is_search()).alias("searches"),
            F.count("*").alias("total_queries"),
        )
    )


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Count exact distinct users per day. Queries with a null user ID count only as queries."""
    return (
        activity.where(is_query())
        .groupBy("day")
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count("*").alias("queries"),
        )
        .withColumn("queries_per_user", rounded_ratio("queries", "active_users"))
    )


def daily_failure_rate(calls: DataFrame) -> DataFrame:
    """Compute the daily percentage of API calls logged as errors, across all methods.

    `calls` may be parsed activity, but `api_calls` is sufficient and avoids reading the payloads.
    """
    return (
        calls.groupBy("day")
        .agg(F.count_if("failed").alias("failures"), F.count("*").alias("total"))
        .withColumn("failure_pct", percentage("failures", "total"))
    )


def answer_state_daily(activity: DataFrame) -> DataFrame:
    """Count assistant turns per day and answer state."""
    turns = filter_assistant_turns(activity)
    return turns.groupBy("day", answer_state().alias("state")).agg(
        F.count("*").alias("n")
    )


def hourly_heatmap(activity: DataFrame) -> DataFrame:
    """Count queries per UTC weekday and hour to identify peak usage."""
    weekday = weekday_name("timestamp").alias("weekday")
    hour = utc_hour("timestamp").alias("hour_of_day")
    return (
        activity.where(is_query())
        .groupBy(weekday, hour)
        .agg(F.count("*").alias("queries"))
    )


def heatmap_matrix(heatmap: DataFrame) -> DataFrame:
    """Pivot `hourly_heatmap` to one row per weekday, Monday first, with columns `h0` to `h23`."""
    hour_cols = [
        total(F.when(F.col("hour_of_day") == hour, F.col("queries"))).alias(f"h{hour}")
        for hour in range(24)
    ]
    return (
        heatmap.groupBy(weekday_order("weekday").alias("weekday_order"), "weekday")
        .agg(*hour_cols)
        .orderBy("weekday_order")
    )
