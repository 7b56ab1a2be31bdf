"""Response latency metrics per assistant, user and selected agent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askledger.functions.ratios import rounded_ratio, rounded_seconds
from askledger.functions.times import utc_day
from askledger.operators.agents import explode_agent_calls
from askledger.operators.reshaping import union_by_name
from askledger.operators.traces import aggregate_by_trace, turn_aggregates, with_latency

# Limits the relative rank error of approximate percentiles to 1/10,000.
_PERCENTILE_ACCURACY = 10_000


def response_latency_daily(timed_turns: DataFrame) -> DataFrame:
    """Estimate p50 and p95 latency in seconds per day and serving assistant, using mergeable sketches."""
    percentiles = F.percentile_approx("latency_ms", [0.5, 0.95], _PERCENTILE_ACCURACY)
    return timed_turns.groupBy("day", "agent_id").agg(
        F.count("*").alias("responses"),
        rounded_seconds(percentiles[0]).alias("p50_sec"),
        rounded_seconds(percentiles[1]).alias("p95_sec"),
    )


def exact_p95_daily(timed_turns: DataFrame) -> DataFrame:
    """Compute the exact nearest-rank p95 latency per day and serving assistant, for alerting.

    Rounding preserves the order of latencies, so turns are first counted in 10 ms buckets.
    The cumulative sum then runs over that histogram, whose size depends on the latency range
    rather than the number of turns.
    """
    histogram = timed_turns.groupBy(
        "day", "agent_id", F.round("latency_ms", -1).alias("latency_ms")
    ).agg(F.count("*").alias("turns"))
    window = Window.partitionBy("day", "agent_id")
    cumulative_turns = F.sum("turns").over(window.orderBy("latency_ms"))
    return (
        histogram.withColumn(
            "reached", cumulative_turns * 100 >= F.sum("turns").over(window) * 95
        )
        .where("reached")
        .groupBy("day", "agent_id")
        .agg(rounded_seconds(F.min("latency_ms")).alias("p95_sec"))
    )


def latency_slo_summary(daily_latency: DataFrame) -> DataFrame:
    """Summarize `response_latency_daily` in one row: the worst p95 and the latest day's mean p95."""
    daily_p95 = daily_latency.groupBy("day").agg(
        F.max("p95_sec").alias("worst"),
        # Floating-point error can push the mean of equal values slightly above their maximum.
        F.least(F.avg("p95_sec"), F.max("p95_sec")).alias("mean"),
    )
    return daily_p95.agg(
        F.max("worst").alias("worst_p95_sec"),
        F.max("day").alias("latest_day"),
        F.max_by("mean", "day").alias("latest_p95_sec"),
    )


def user_latency_daily(activity: DataFrame, events: DataFrame) -> DataFrame:
    """Compute turn counts and mean latency in seconds per request day, user and serving assistant.

    Events have no user ID, so a trace is included only if it also has an activity row. Incomplete
    traces count as turns but are excluded from the mean; negative-latency traces count in both.
    The inputs are unioned and aggregated once by trace to avoid a join.
    """
    trace_users = activity.where(F.col("trace").isNotNull()).select(
        "trace", "user_id", F.lit(True).alias("is_call")
    )
    turns = aggregate_by_trace(
        union_by_name([events.withColumn("is_call", F.lit(False)), trace_users]),
        *turn_aggregates(),
        F.max("user_id").alias("user_id"),
        (F.bool_or("is_call") & ~F.bool_and("is_call")).alias("in_both"),
    ).where("in_both")
    day = utc_day(F.coalesce("request_ts", "response_ts")).alias("day")
    mean_seconds = rounded_ratio(F.sum("latency_ms"), F.count("latency_ms") * 1000)
    return (
        with_latency(turns)
        .groupBy(day, "user_id", "agent_id")
        .agg(F.count("*").alias("turns"), mean_seconds.alias("avg_latency_sec"))
    )


def chosen_agent_latency(activity: DataFrame, timed_turns: DataFrame) -> DataFrame:
    """Compute latency per user-selected agent. A trace counts once for each agent it references."""
    trace_agents = (
        explode_agent_calls(activity)
        .select("trace", "agent_id")
        .where(F.col("trace").isNotNull() & F.col("agent_id").isNotNull())
        .distinct()
    )
    return (
        trace_agents.join(timed_turns.select("trace", "latency_ms"), "trace", "left")
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("turns"),
            F.count("latency_ms").alias("timed_turns"),
            (F.avg("latency_ms") / 1000).alias("avg_latency_sec"),
            (F.max("latency_ms") / 1000).alias("max_latency_sec"),
        )
    )
