"""Adoption metrics for user-selectable agents over the dashboard window."""

from pyspark.sql import DataFrame, SparkSession

from askledger.operators import agents
from askledger.queries.snapshot import Snapshot


def agent_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and distinct users per day, app and agent."""
    return agents.usage_daily(Snapshot(spark, data_dir).window().activity)


def agent_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and distinct viewers per day, app and agent."""
    return agents.page_views(Snapshot(spark, data_dir).window().activity)


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total calls per agent, with agent names from the inventory."""
    inventory = Snapshot(spark, data_dir).read("agent_inventory")
    return agents.leaderboard(agent_usage_daily(spark, data_dir), inventory)


def agent_interest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare page views with calls for each agent."""
    return agents.interest_gap(Snapshot(spark, data_dir).window().activity)
