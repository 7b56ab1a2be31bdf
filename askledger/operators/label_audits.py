"""Reconcile the label table with the logged questions, matching on timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.functions.times import utc_day
from askledger.schemas import LABEL_FIELDS


def label_coverage(questions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labelled and unlabelled question timestamps, orphaned labels and duplicates per day."""
    timestamps = questions.select(
        "timestamp", F.lit(True).alias("is_question")
    ).unionByName(labels.select("timestamp", F.lit(False).alias("is_question")))
    has_question = F.col("asked")
    has_label = F.col("label_rows") > 0
    return (
        timestamps.groupBy("timestamp")
        .agg(
            F.bool_or("is_question").alias("asked"),
            F.count_if(~F.col("is_question")).alias("label_rows"),
        )
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(
            F.count_if(has_question).alias("eligible"),
            F.count_if(has_question & has_label).alias("labelled"),
            F.count_if(has_question & ~has_label).alias("missing"),
            F.count_if(~has_question).alias("orphans"),
            (F.sum("label_rows") - F.count_if(has_label)).alias("surplus_rows"),
        )
    )


def deduplicate_and_audit_labels(labels: DataFrame, questions: DataFrame) -> DataFrame:
    """Deduplicate labels by timestamp, adding a `copies` count and an `orphan` flag.

    Keeps the first row when ordered by topic, intent, sentiment and day, with null labels last.
    """
    sort_key = F.struct(
        *(part for name in LABEL_FIELDS for part in (F.isnull(name), name)), "day"
    )
    deduplicated = labels.groupBy("timestamp").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("copies")
    )
    label_columns = [f"best.{name}" for name in ("day", *LABEL_FIELDS)]
    question_timestamps = (
        questions.select("timestamp").distinct().withColumn("orphan", F.lit(False))
    )
    return (
        deduplicated.join(question_timestamps, "timestamp", "left")
        .fillna({"orphan": True})
        .select("timestamp", *label_columns, "copies", "orphan")
    )
