"""Row-level views of user queries, built from parsed activity including its text columns.

Most of these views expose user identities and verbatim input; restrict access accordingly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.operators.activity import (
    filter_assistant_turns,
    filter_by_method,
    is_query,
    is_turn,
)
from askledger.periods import ALL_TIME, Period
from askledger.schemas import ENTRY_KEY_COLUMNS
from askledger.vocabulary import SEARCH_METHOD


def activity_detail(activity: DataFrame) -> DataFrame:
    """Return each query with its user, answer state (empty if missing) and citation count."""
    state = F.coalesce("state", F.lit("")).alias("state")
    return activity.where(is_query()).select(
        "timestamp", "day", "user_id", "method", state, "source_count", "severity"
    )


def user_drilldown(detail: DataFrame) -> DataFrame:
    """Aggregate `activity_detail` per user, method and day."""
    return detail.groupBy("user_id", "method", "day").agg(
        F.count("*").alias("records"), F.avg("source_count").alias("avg_source_count")
    )


def search_queries(activity: DataFrame) -> DataFrame:
    """Return each keyword search with its text. Searches return hits, so there is no answer column."""
    return filter_by_method(activity, SEARCH_METHOD).select(
        "timestamp", "day", "engine_id", "user_id", "query_text", "trace"
    )


def user_questions(activity: DataFrame) -> DataFrame:
    """Return each assistant turn with its full question and answer text (null if not logged)."""
    return filter_assistant_turns(activity).select(
        "timestamp",
        "day",
        "engine_id",
        "user_id",
        "question_text",
        "answer_text",
        "trace",
    )


def filter_matching_turns(
    questions: DataFrame,
    text: str,
    user_id: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Return the `user_questions` rows whose question or answer contains the literal `text`."""

    def contains_text(column: str) -> Column:
        return F.coalesce(F.col(column).contains(text), F.lit(False))

    if user_id is not None:
        questions = questions.where(F.col("user_id") == user_id)
    return (
        period.restrict(period.whole_days().restrict(questions, "day"))
        .select("timestamp", "engine_id", "user_id", "question_text", "answer_text")
        .withColumn("in_question", contains_text("question_text"))
        .withColumn("in_answer", contains_text("answer_text"))
        .where(F.col("in_question") | F.col("in_answer"))
    )


def compliance_records(activity: DataFrame) -> DataFrame:
    """Return all searches and turns in a common schema, with the source log entry's key for auditing."""
    question = F.when(is_turn(), F.col("question_text")).otherwise(F.col("query_text"))
    return activity.where(is_query()).select(
        *ENTRY_KEY_COLUMNS,
        "method",
        "engine_id",
        "user_id",
        question.alias("question_text"),
        F.when(is_turn(), F.col("answer_text")).alias("answer_text"),
        "trace",
    )
