"""Agent usage and page view metrics, computed from parsed activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.operators.activity import prefilter_by_keyword
from askledger.operators.reshaping import explode_computed_array
from askledger.vocabulary import PAGE_EVENT_METHOD

# The page type of an agent's detail page, as opposed to the gallery or the home page.
_AGENT_PAGE_TYPE = "agent"


def _is_page_view() -> Column:
    return (F.col("method") == PAGE_EVENT_METHOD) & F.col("page_agent_id").isNotNull()


def explode_agent_calls(activity: DataFrame) -> DataFrame:
    """Explode `agent_ids` into one row per call and `agent_id`."""
    return explode_computed_array(
        prefilter_by_keyword(activity, "agentSpecs"), "agent_ids", "agent_id"
    )


def usage_daily(activity: DataFrame) -> DataFrame:
    """Count calls and distinct users per day, app and selected agent. A turn can call several agents."""
    return (
        explode_agent_calls(activity)
        .groupBy("day", "engine_id", "agent_id")
        .agg(F.count("*").alias("calls"), F.count_distinct("user_id").alias("users"))
    )


def page_views(activity: DataFrame) -> DataFrame:
    """Count page views and distinct users per day, app, agent and page type."""
    return (
        prefilter_by_keyword(activity, PAGE_EVENT_METHOD)
        .where(_is_page_view())
        .groupBy(
            "day",
            F.col("page_engine_id").alias("engine_id"),
            F.col("page_agent_id").alias("agent_id"),
            "page_type",
        )
        .agg(F.count("*").alias("views"), F.count_distinct("user_id").alias("users"))
    )


def leaderboard(daily_usage: DataFrame, inventory: DataFrame) -> DataFrame:
    """Aggregate `usage_daily` per agent and join inventory names; `listed` is false for deleted agents."""
    totals = daily_usage.groupBy("agent_id").agg(
        F.sum("calls").alias("calls"),
        F.max("users").alias("peak_users"),
        F.max("day").alias("last_day"),
    )
    agent_names = inventory.select(
        "agent_id", "display_name", F.lit(True).alias("listed")
    )
    return (
        totals.join(agent_names, "agent_id", "left")
        .fillna({"listed": False})
        .select("agent_id", "display_name", "listed", "calls", "peak_users", "last_day")
    )


def interest_gap(activity: DataFrame) -> DataFrame:
    """Compare page views with calls per agent, to find agents that are viewed but unused."""
    # Prepend the viewed agent to the called agents to count both in a single scan.
    viewed_agent_id = F.when(
        _is_page_view() & (F.col("page_type") == _AGENT_PAGE_TYPE),
        F.col("page_agent_id"),
    )
    exploded_agents = F.posexplode(
        F.concat(F.array(viewed_agent_id), "agent_ids")
    ).alias("position", "agent_id")
    return (
        activity.select(exploded_agents)
        .where(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(
            F.count_if(F.col("position") == 0).alias("views"),
            F.count_if(F.col("position") > 0).alias("calls"),
        )
        .withColumn("calls_per_view", F.try_divide("calls", "views"))
        .withColumn("unused", F.col("calls") == 0)
    )
