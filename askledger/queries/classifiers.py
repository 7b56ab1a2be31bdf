"""Classifiers trained on the labelled questions in the archive."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from askledger.models.evaluation import labelled_examples
from askledger.operators.reshaping import first_per_key
from askledger.plans.training import (
    Evaluation,
    fit_classifiers,
    predict_labels,
    train_classifiers,
)
from askledger.queries.snapshot import Snapshot
from askledger.schemas import ENTRY_KEY_COLUMNS, LABEL_FIELDS
from askledger.sources.scratch import materialize

DEFAULT_HOLD_OUT_START = datetime(2024, 3, 18, tzinfo=UTC)

_log = logging.getLogger(__name__)


def _train_on_snapshot(
    snapshot: Snapshot, fields: Sequence[str], hold_out_from: datetime
) -> Evaluation:
    questions = snapshot.history().questions
    models_path = snapshot.new_path("classifiers")
    return train_classifiers(
        questions, snapshot.labels(), fields, hold_out_from, models_path
    )


def topic_classifier(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = DEFAULT_HOLD_OUT_START
) -> DataFrame:
    """Return the stored and predicted topic of each held-out question, and log the accuracy."""
    evaluation = _train_on_snapshot(Snapshot(spark, data_dir), ["topic"], hold_out_from)
    _log.info("held-out quality: %s", evaluation.accuracy().first().asDict())
    return evaluation.predictions


def intent_sentiment_classifier(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = DEFAULT_HOLD_OUT_START
) -> DataFrame:
    """Return the stored and predicted intent and sentiment of each held-out question.

    Logs precision and recall for each of the eight labels.
    """
    evaluation = _train_on_snapshot(
        Snapshot(spark, data_dir), ["intent", "sentiment"], hold_out_from
    )
    for label_metrics in evaluation.precision_and_recall().collect():
        _log.info("held-out quality: %s", label_metrics.asDict())
    return evaluation.predictions


def classifier_quality(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = DEFAULT_HOLD_OUT_START
) -> DataFrame:
    """Return held-out precision and recall for every topic, intent and sentiment."""
    return _train_on_snapshot(
        Snapshot(spark, data_dir), LABEL_FIELDS, hold_out_from
    ).precision_and_recall()


def provisional_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for live questions that the language model has not processed yet.

    Trains on both archived and live logs, because the latest labels belong to unarchived questions.
    """
    snapshot = Snapshot(spark, data_dir)
    questions = first_per_key(
        snapshot.all_logs().questions, ENTRY_KEY_COLUMNS, ["receive_timestamp"]
    )
    examples = materialize(
        labelled_examples(questions, snapshot.labels(), LABEL_FIELDS)
    )
    classifiers = fit_classifiers(
        examples, LABEL_FIELDS, snapshot.new_path("classifiers")
    )
    return predict_labels(materialize(snapshot.pending_questions()), classifiers).drop(
        "question"
    )
