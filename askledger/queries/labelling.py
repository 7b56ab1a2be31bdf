"""Labelling jobs, run on scratch copies with the snapshot's offline stub model."""

import logging

from pyspark.sql import DataFrame, SparkSession

from askledger.operators import questions
from askledger.operators.reshaping import join_on_timestamp
from askledger.plans.labelling import commit_runs, label_questions, repair_labels
from askledger.queries.snapshot import Snapshot
from askledger.sources.logs import read_labels
from askledger.streaming.labelling import start_labelling
from askledger.streaming.replay import replay_logs

_log = logging.getLogger(__name__)


def pending_question_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompts for the next labelling run without sending them."""
    return questions.build_prompts(Snapshot(spark, data_dir).pending_questions())


def model_replies_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic, intent and sentiment from each raw model reply."""
    return questions.parse_replies(
        Snapshot(spark, data_dir).read("model_replies").drop("status")
    )


def question_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run labelling once on the live questions and return the new labels."""
    snapshot = Snapshot(spark, data_dir)
    live_logs = snapshot.read("live_logs")
    return label_questions(
        live_logs, snapshot.copy_labels(), snapshot.stand_in_labeller()
    )


def question_labelling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live logs through labelling in arrival order and return the new labels."""
    snapshot = Snapshot(spark, data_dir)
    labels_path = snapshot.copy_labels()
    labeller = snapshot.stand_in_labeller()
    replay_logs(
        snapshot.read("live_logs"),
        lambda stream, checkpoint: start_labelling(
            stream, labels_path, checkpoint, labeller
        ),
    )
    existing_timestamps = snapshot.labels().select("timestamp").distinct().hint("merge")
    return join_on_timestamp(
        read_labels(spark, labels_path), existing_timestamps, "left_anti"
    )


def label_merge_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the raw replies of overlapping runs and return the resulting label table."""
    snapshot = Snapshot(spark, data_dir)
    labels_path = snapshot.copy_labels()
    commit_runs(snapshot.read("model_replies"), labels_path)
    return read_labels(spark, labels_path)


def label_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove orphaned and duplicate labels, log their counts and return the repaired table."""
    snapshot = Snapshot(spark, data_dir)
    labels_path = snapshot.copy_labels()
    report = repair_labels(snapshot.all_logs().entries, labels_path)
    _log.info(
        "removed %d orphaned and %d doubled label rows", report.orphaned, report.doubled
    )
    return read_labels(spark, labels_path)
