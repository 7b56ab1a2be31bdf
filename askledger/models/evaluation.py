"""Build classifier examples and evaluate predictions against held-out labels.

For each label field, examples have a `stored_<field>` column (the ground truth) and predictions
add `predicted_<field>`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.operators.reshaping import join_on_timestamp
from askledger.schemas import ENTRY_KEY_COLUMNS
from askledger.vocabulary import INTENTS, SENTIMENTS

_VOCABULARIES = {"intent": INTENTS, "sentiment": SENTIMENTS}


def labelled_examples(
    questions: DataFrame, labels: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Join each question to its minimum valid stored label per field, or null if there is none."""
    stored_labels = labels.groupBy("timestamp").agg(
        *(
            F.min(_valid_label_or_null(field)).alias(f"stored_{field}")
            for field in fields
        )
    )
    return join_on_timestamp(
        questions.select(*ENTRY_KEY_COLUMNS, "question"), stored_labels, "left"
    )


def _valid_label_or_null(field: str) -> Column:
    value = F.col(field)
    return (
        F.when(value.isin(*_VOCABULARIES[field]), value)
        if field in _VOCABULARIES
        else value
    )


def accuracy(
    predictions: DataFrame, field: str, majority_class: str | None
) -> DataFrame:
    """Return one row with the prediction accuracy and the majority-class baseline accuracy."""
    stored = F.col(f"stored_{field}")

    def compute_accuracy(predicted: Column) -> Column:
        return F.try_divide(F.count_if(stored == predicted), F.count(stored))

    return predictions.agg(
        F.lit(field).alias("field"),
        F.count(stored).alias("examples"),
        compute_accuracy(F.col(f"predicted_{field}")).alias("accuracy"),
        compute_accuracy(F.lit(majority_class)).alias("baseline_accuracy"),
    )


def precision_and_recall(predictions: DataFrame, field: str) -> DataFrame:
    """Compute precision and recall per stored or predicted label, ignoring unlabelled examples."""
    stored = F.col(f"stored_{field}")
    predicted = F.col(f"predicted_{field}")
    is_stored = F.col("role") == "stored"
    return (
        predictions.where(stored.isNotNull())
        .select(stored.alias("stored"), predicted.alias("predicted"))
        .withColumn("hit", F.col("stored") == F.col("predicted"))
        .unpivot("hit", ["stored", "predicted"], "role", "label")
        .where(F.col("label").isNotNull())
        .groupBy(F.lit(field).alias("field"), "label")
        .agg(
            F.count_if(is_stored).alias("stored"),
            F.count_if(~is_stored).alias("predicted"),
            F.count_if(is_stored & F.col("hit")).alias("correct"),
        )
        .withColumn("precision", F.try_divide("correct", "predicted"))
        .withColumn("recall", F.try_divide("correct", "stored"))
    )
