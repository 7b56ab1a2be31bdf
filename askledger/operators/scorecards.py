"""Headline tiles, rankings and mixes for a whole period.

Rates are fractions from 0 to 1 and quotients of totals; a mean of daily percentages would weigh
a quiet Sunday like a busy Monday. Each function reads a log family only once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askledger.functions.ratios import pooled_rate, total
from askledger.operators.activity import is_grounded, is_query, is_turn
from askledger.operators.reshaping import (
    sum_by_item,
    combine_single_rows,
    union_by_name,
    with_share,
)
from askledger.operators.usage import answer_state
from askledger.vocabulary import REDACTION_MARKER


def operations_scorecard(activity: DataFrame, user_inspections: DataFrame) -> DataFrame:
    """One row of volumes, users, failure rate and guardrail matches.

    `user_days` is what summing daily active users gives; `unique_users` counts each person once.
    """
    per_user_day = activity.groupBy("user_id", "day").agg(
        F.count("*").alias("calls"),
        F.count_if("failed").alias("failures"),
        F.count_if(is_query()).alias("asked"),
        F.count_if(is_turn()).alias("turns"),
    )
    asker = F.when(F.col("asked") > 0, F.col("user_id"))
    usage = per_user_day.agg(
        total("asked").alias("queries"),
        total("turns").alias("agent_calls"),
        F.count(asker).alias("user_days"),
        F.count_distinct(asker).alias("unique_users"),
        F.try_divide(F.sum("asked"), F.count(asker)).alias("queries_per_user_day"),
        pooled_rate("failures", "calls").alias("failure_rate"),
    )
    return combine_single_rows(
        usage, user_inspections.agg(F.count_if("match_found").alias("blocked"))
    )


def quality_scorecard(
    coverage: DataFrame, verdicts: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """One row of grounding, injection and negative rates, from the three daily views.

    Unlike the daily share, the negative rate leaves null and unexpected sentiments out.
    """
    judged = F.col("positive") + F.col("neutral") + F.col("negative")
    return combine_single_rows(
        coverage.agg(
            pooled_rate("grounded_answers", "answers").alias("grounded_rate"),
            F.avg("avg_sources_per_answer").alias("avg_sources_per_answer"),
        ),
        verdicts.agg(
            pooled_rate("injection_attempts", "checks").alias("injection_rate")
        ),
        sentiment.agg(pooled_rate("negative", judged).alias("negative_rate")),
    )


def app_scorecard(activity: DataFrame, app_settings: DataFrame) -> DataFrame:
    """Use, failures, grounding and masking per app beside its settings; silent apps show zeros."""
    per_app = activity.groupBy("engine_id").agg(
        F.count("*").alias("activity_rows"),
        F.count_if(F.col("user_id") == REDACTION_MARKER).alias("masked_rows"),
        F.count_if(is_query()).alias("queries"),
        F.count_distinct(F.when(is_query(), F.col("user_id"))).alias("users"),
        F.try_divide(F.count_if("failed"), F.count("*")).alias("failure_rate"),
        F.try_divide(
            F.count_if(is_turn() & is_grounded()), F.count_if(is_turn())
        ).alias("grounded_rate"),
    )
    return (
        app_settings.select("engine_id", "display_name", "observability_enabled")
        .join(per_app, "engine_id", "full")
        .fillna(0, ["activity_rows", "masked_rows", "queries", "users"])
    )


def period_breakdowns(
    topics: DataFrame, intents: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Totals for the pie and bar charts, from the daily topic, intent and block views."""
    return union_by_name(
        [
            sum_by_item(topics, "topic", "topic", "n"),
            sum_by_item(intents, "intent", "intent", "n"),
            sum_by_item(blocks, "blocked_by_operation", "operation", "blocked"),
        ]
    )


def traffic_mix_daily(activity: DataFrame, guardrail_entries: DataFrame) -> DataFrame:
    """Daily shares of query methods, answer states and users' clients, for stacked charts."""
    of_queries = (
        activity.where(is_query())
        .select(
            "day", "method", F.when(is_turn(), answer_state()).alias("answer_state")
        )
        .unpivot("day", ["method", "answer_state"], "mix", "item")
        .where(F.col("item").isNotNull())
    )
    of_clients = guardrail_entries.where("user_traffic").select(
        "day", F.lit("client").alias("mix"), F.col("client_name").alias("item")
    )
    counts = (
        of_queries.unionByName(of_clients)
        .groupBy("mix", "day", "item")
        .agg(F.count("*").alias("n"))
    )
    return with_share(counts, "n", ("mix", "day"), "share")


def top_sources_and_users(
    activity: DataFrame, sources: int = 15, users: int = 20
) -> DataFrame:
    """The most cited sources and the heaviest users; ties go to the smaller name, null last."""
    entrants = F.create_map(
        F.lit("sources"),
        "sources",
        F.lit("users"),
        F.when(is_query(), F.array("user_id")),
    )
    counts = (
        activity.select(F.explode(entrants).alias("ranking", "items"))
        .select("ranking", F.explode("items").alias("item"))
        .groupBy("ranking", "item")
        .agg(F.count("*").alias("n"))
    )
    by_count = Window.partitionBy("ranking").orderBy(
        F.desc("n"), F.asc_nulls_last("item")
    )
    place = F.col("place")
    return (
        counts.withColumn("place", F.row_number().over(by_count))
        # A constant limit is applied within each task, before a ranking is brought together.
        .where(place <= max(sources, users))
        .where(place <= F.when(F.col("ranking") == "sources", sources).otherwise(users))
        .select("ranking", place.cast("long"), "item", "n")
    )
