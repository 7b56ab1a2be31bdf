"""Tests for data broadcast through the driver during labelling. All questions and replies are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from askledger.models.cue_model import CueModel
from askledger.plans.dashboard import DashboardSettings, refresh_dashboard
from askledger.plans.labelling import Labeller, label_questions
from askledger.queries.labelling import question_labelling_stream
from askledger.queries.snapshot import Snapshot
from askledger.schemas import LABEL_SCHEMA, MODEL_RULE_SCHEMA
from tests.builders import label, search, write_parquet_file
from tests.two_days import MON

RULE = {"rule_id": 1, "cue": "holiday", "reply": '{"topic": "leave"}'}
CHUNKED_LABELLER = Labeller(
    CueModel(((RULE["cue"], RULE["reply"]),)), tasks=1, questions_per_task=4
)


@pytest.fixture
def tables(spark, tmp_path):
    """Create a snapshot with 20 questions, the first eight of which are labelled."""
    timestamps = [MON + timedelta(hours=hour) for hour in range(20)]
    write_parquet_file(
        tmp_path / "live_logs.parquet", [search(ts) for ts in timestamps]
    )
    write_parquet_file(
        tmp_path / "content_topics.parquet",
        [label(ts) for ts in timestamps[:8]],
        LABEL_SCHEMA,
    )
    write_parquet_file(tmp_path / "model_rules.parquet", [RULE], MODEL_RULE_SCHEMA)
    return Snapshot(spark, str(tmp_path))


@pytest.fixture
def broadcasts(capsys, monkeypatch):
    """Return a function that counts broadcasts in query plans written or explained since its last call."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain()
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out.count("BroadcastExchange")


def test_chunked_labelling_broadcasts_only_pending_timestamps(tables, broadcasts):
    new_labels_df = label_questions(
        tables.read("live_logs"), tables.copy_labels(), CHUNKED_LABELLER
    )
    assert new_labels_df.count() == 12 and len(new_labels_df.inputFiles()) > 1
    assert broadcasts() == 1


def test_streaming_identifies_new_labels_without_broadcast(spark, tables, capsys):
    new_labels_df = question_labelling_stream(spark, tables.data_dir)
    new_labels_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert new_labels_df.count() == 12


def test_refresh_does_not_broadcast_stored_labels(tables, archive, broadcasts):
    settings = DashboardSettings(
        archive, tables.copy_labels(), MON, labelling=True, labeller=CHUNKED_LABELLER
    )
    assert (
        refresh_dashboard(tables.read("live_logs"), settings).first()["queries"] == 20
    )
    assert broadcasts() == 1
