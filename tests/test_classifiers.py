"""Tests for the trained classifiers on held-out questions. Hand-written questions are synthetic."""

from datetime import timedelta

import pytest

from askledger.models.evaluation import accuracy, precision_and_recall
from askledger.operators.questions import extract_unmasked_questions
from askledger.plans.training import train_classifiers
from askledger.queries import classifiers
from askledger.queries.snapshot import Snapshot
from askledger.queries.sql import build_query_sql
from askledger.schemas import LABEL_FIELDS
from askledger.vocabulary import NEGATIVE, POSITIVE
from tests.builders import (
    create_df_from_columns,
    label,
    create_labels_df,
    create_logs_df,
    search,
)
from tests.comparison import assert_rows_equal, collect_rows, run_sql
from tests.two_days import MON, TUE


def train_and_evaluate(spark, path, train_rows, test_rows, fields=("topic",)):
    """Train and evaluate on `(question, *labels)` rows, dated Monday (train) and Tuesday (test)."""
    timestamped_rows = [
        (day + timedelta(seconds=i), row)
        for day, rows in ((MON, train_rows), (TUE, test_rows))
        for i, row in enumerate(rows)
    ]
    questions = extract_unmasked_questions(
        create_logs_df(spark, [search(ts, row[0]) for ts, row in timestamped_rows])
    )
    labels = create_labels_df(
        spark, [label(ts, *row[1:]) for ts, row in timestamped_rows]
    )
    return train_classifiers(questions, labels, fields, TUE, str(path))


def test_predicts_from_tokens_without_label_leakage(spark, tmp_path):
    train_rows = [
        ("my payslip", "pay"),
        ("급여 명세서", "pay"),
        ("book a flight", "travel"),
    ] * 2
    test_rows = [
        ("FLIGHT?", "new"),
        ("FLIGHT?", "pay"),
        ("x " * 5000 + "급여", None),
        ("", "pay"),
    ]
    evaluation = train_and_evaluate(spark, tmp_path, train_rows, test_rows)
    assert_rows_equal(
        evaluation.predictions.select("stored_topic", "predicted_topic"),
        [("new", "travel"), ("pay", "travel"), (None, "pay"), ("pay", "pay")],
    )


def test_predicts_rarest_of_400_topics_and_stores_no_weights_for_common_words(
    spark, tmp_path
):
    examples = [(f"what about {chr(0xAC00 + n)} ?", f"topic {n}") for n in range(400)]
    evaluation = train_and_evaluate(
        spark, tmp_path, examples + examples[:-1] * 4, examples
    )
    assert evaluation.accuracy().first()["accuracy"] == 1
    assert evaluation.classifiers["topic"].weights.count() == 400


def test_predicts_constant_for_single_class_and_null_for_no_classes(spark, tmp_path):
    train_rows = [
        ("thanks", None, "not an intent", POSITIVE),
        ("hm", None, None, "mixed"),
    ]
    evaluation = train_and_evaluate(
        spark, tmp_path, train_rows, [("no", "a", "질문", NEGATIVE)], LABEL_FIELDS
    )
    predicted = evaluation.predictions.select(
        *(f"predicted_{field}" for field in LABEL_FIELDS)
    )
    assert_rows_equal(predicted, [(None, None, POSITIVE)])


def test_quality_reports_exclude_unlabelled_questions(spark):
    predictions = create_df_from_columns(
        spark,
        stored_topic=["a", "a", "a", "b", None],
        predicted_topic=["a", "a", "c", "a", "b"],
    )
    assert_rows_equal(accuracy(predictions, "topic", "a"), [("topic", 4, 0.5, 0.75)])
    assert_rows_equal(
        precision_and_recall(predictions, "topic"),
        [
            ("topic", "a", 3, 3, 2, 2 / 3, 2 / 3),
            ("topic", "b", 1, 0, 0, None, 0.0),
            ("topic", "c", 0, 1, 0, 0.0, None),
        ],
    )


@pytest.mark.parametrize(
    ("query", "gains"),
    [
        (classifiers.topic_classifier, {"topic": 0.3}),
        (classifiers.intent_sentiment_classifier, {"intent": 0.1, "sentiment": 0.1}),
    ],
)
def test_classifiers_outperform_majority_class_baseline(spark, snapshot, query, gains):
    predictions = query(spark, snapshot).toPandas()
    for field, min_gain in gains.items():
        labelled = predictions.dropna(subset=f"stored_{field}")
        field_accuracy = (
            labelled[f"stored_{field}"] == labelled[f"predicted_{field}"]
        ).mean()
        assert (
            field_accuracy
            >= labelled[f"stored_{field}"].value_counts(normalize=True).max() + min_gain
        )


def test_every_pending_question_gets_provisional_labels(spark, small_snapshot):
    provisional = classifiers.provisional_labels(spark, small_snapshot).dropna()
    pending = run_sql(build_query_sql("pending_questions"), small_snapshot).select(
        ["timestamp"]
    )
    assert_rows_equal(provisional.select("timestamp"), collect_rows(pending))


def test_quality_report_counts_every_held_out_label(spark, small_snapshot):
    report = classifiers.classifier_quality(spark, small_snapshot)
    totals = collect_rows(report.groupBy("field").sum("stored", "predicted"))
    assert {field for field, *_ in totals} == set(LABEL_FIELDS)
    label_count = Snapshot(spark, small_snapshot).labels().count()
    assert all(0 < stored == predicted < label_count for _, stored, predicted in totals)
