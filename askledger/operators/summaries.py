"""Daily sketches for estimating metrics over any date range without rescanning the logs.

Daily percentiles cannot be averaged and daily distinct user counts cannot be summed, but their
sketches can be merged. A daily sketch takes at most tens of kilobytes, regardless of volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.ratios import total
from askledger.functions.times import utc_date
from askledger.operators.activity import is_query
from askledger.operators.reshaping import aggregate_trailing_days
from askledger.periods import Period

# KLL sketch size: percentiles have a rank error of about 0.15%.
_LATENCY_SKETCH_K = 2048

# HyperLogLog size as a power of two: user counts have a standard error of about 0.6%.
_USER_SKETCH_LG_K = 15

WHOLE_PERIOD_LABEL = "all"


def build_latency_sketches(timed_turns: DataFrame) -> DataFrame:
    """Return `(day, responses, latencies)`, where `latencies` is a KLL sketch of `latency_ms`."""
    return timed_turns.groupBy("day").agg(
        F.count("*").alias("responses"),
        F.kll_sketch_agg_bigint("latency_ms", _LATENCY_SKETCH_K).alias("latencies"),
    )


def estimate_period_latency(summaries: DataFrame, period: Period) -> DataFrame:
    """Return one row of response count and latency percentiles for the days overlapping `period`."""
    return (
        period.whole_days().restrict(summaries, "day").agg(*_merge_latency_sketches())
    )


def estimate_weekly_latency(summaries: DataFrame) -> DataFrame:
    """Return response counts and latency percentiles per UTC week (keyed by Monday) and overall."""
    date = utc_date("day")
    week_start = F.date_sub(date, F.weekday(date)).cast("string")
    periods = F.explode(F.array(week_start, F.lit(WHOLE_PERIOD_LABEL)))
    return (
        summaries.withColumn("period", periods)
        .groupBy("period")
        .agg(*_merge_latency_sketches())
    )


def _merge_latency_sketches() -> list[Column]:
    response_count = total("responses")
    merged_sketch = F.kll_merge_agg_bigint("latencies", _LATENCY_SKETCH_K)

    def get_quantile_seconds(rank: float) -> Column:
        return F.when(
            response_count > 0,
            F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(rank)) / 1000,
        )

    return [
        response_count.alias("responses"),
        get_quantile_seconds(0.5).alias("p50_sec"),
        get_quantile_seconds(0.95).alias("p95_sec"),
    ]


def build_user_sketches(activity: DataFrame) -> DataFrame:
    """Return `(day, queries, users)`, where `users` is an HLL sketch of the querying user IDs."""
    # The sketch ignores empty strings as well as nulls, so add a prefix to count empty user IDs.
    user_sketch = F.hll_sketch_agg(
        F.concat(F.lit("user "), "user_id"), _USER_SKETCH_LG_K
    )
    queries = activity.where(is_query())
    return queries.groupBy("day").agg(
        F.count("*").alias("queries"), user_sketch.alias("users")
    )


def estimate_period_users(summaries: DataFrame, period: Period) -> DataFrame:
    """Return one row of queries, unique users and user-days for the days overlapping `period`."""
    return period.whole_days().restrict(summaries, "day").agg(*_merge_user_sketches())


def estimate_rolling_users(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Compute the `estimate_period_users` metrics for the `days` calendar days ending on each day."""
    if days < 1:
        raise ValueError("a rolling period needs at least one day")
    return aggregate_trailing_days(summaries, days - 1, *_merge_user_sketches())


def _merge_user_sketches() -> list[Column]:
    return [
        total("queries").alias("queries"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_users"),
        total(F.hll_sketch_estimate("users")).alias("user_days"),
    ]
