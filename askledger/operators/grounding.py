"""Grounding coverage and citation metrics, computed from parsed activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.functions.ratios import percentage, rounded_ratio
from askledger.operators.activity import (
    filter_assistant_turns,
    is_grounded,
    prefilter_by_keyword,
)
from askledger.operators.reshaping import explode_computed_array


def cited_sources(activity: DataFrame) -> DataFrame:
    """Count citations per source, to show which parts of the knowledge base answers rely on."""
    citations = explode_computed_array(
        prefilter_by_keyword(activity, "references"), "sources", "source"
    )
    return citations.groupBy("source").agg(F.count("*").alias("citations"))


def coverage_daily(activity: DataFrame) -> DataFrame:
    """Compute the daily share of turns that cite a source. Failed and redacted turns are included."""
    answer_count = F.count("*")
    grounded_count = F.count_if(is_grounded())
    return (
        filter_assistant_turns(activity)
        .groupBy("day")
        .agg(
            answer_count.alias("answers"),
            grounded_count.alias("grounded_answers"),
            percentage(grounded_count, answer_count).alias("grounded_pct"),
            rounded_ratio(F.sum("source_count"), answer_count).alias(
                "avg_sources_per_answer"
            ),
        )
    )
