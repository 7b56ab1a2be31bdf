"""Test labelling and label maintenance. All questions and model replies are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark import TaskContext

from askledger.models.cue_model import CueModel
from askledger.models.generation import DEFAULT_OPTIONS, register_module_by_value
from askledger.operators.label_audits import label_coverage
from askledger.operators.questions import (
    LABELLING_INSTRUCTION,
    build_prompts,
    parse_replies,
    extract_unmasked_questions,
)
from askledger.plans import labelling
from askledger.plans.labelling import (
    Labeller,
    RepairReport,
    commit_runs,
    label_questions,
    repair_labels,
)
from askledger.schemas import LABEL_SCHEMA, MODEL_REPLY_SCHEMA, MODEL_RULE_SCHEMA
from askledger.sources.logs import read_labels
from askledger.sources.tables import LABELS_TABLE, Table
from askledger.vocabulary import INTENTS, SENTIMENTS
from tests.builders import (
    EchoModel,
    at,
    create_df_from_columns,
    create_df,
    label,
    create_labels_df,
    create_logs_df,
    search,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.two_days import LIVE_ENTRIES, MON, NOON, TUE

register_module_by_value(__name__)


@pytest.fixture
def model(tmp_path):
    return EchoModel(tmp_path / "calls.jsonl")


def append_labels(spark, path, rows):
    Table(spark, path, LABELS_TABLE).append(create_labels_df(spark, rows))


def assert_stored_labels(spark, path, expected_rows):
    for stored_df in (
        read_labels(spark, path),
        spark.read.parquet(path).select(LABEL_SCHEMA.names),
    ):
        assert_rows_equal(stored_df, [tuple(row.values()) for row in expected_rows])


def test_model_is_called_once_per_unmasked_question_across_runs(spark, labels, model):
    inserted_df = label_questions(
        create_logs_df(spark, LIVE_ENTRIES), labels, Labeller(model, tasks=2)
    )
    assert_rows_equal(
        inserted_df.select("topic"), [("hi\nthere",), ("q2",), ("{policy}",)]
    )
    assert label_questions(
        create_logs_df(spark, LIVE_ENTRIES), labels, Labeller(model)
    ).isEmpty()
    assert model.questions() == ["hi\nthere", "q2", "{policy}"]
    assert model.calls()[0][1] == {"temperature": 0.0, "max_output_tokens": 100}
    assert read_labels(spark, labels).columns == LABEL_SCHEMA.names


def test_backfills_old_questions_without_retrying_null_labels(spark, labels, model):
    append_labels(spark, labels, [label(NOON), label("2024-03-01", "newest")])
    entries = [
        search(NOON, "tried before"),
        search("2023-12-31", "old"),
        search(TUE, ""),
    ]
    label_questions(create_logs_df(spark, entries), labels, Labeller(model))
    assert model.questions() == ["", "old"]


def test_question_deduplication_breaks_ties_by_receive_time_then_text(
    spark, labels, model
):
    entries = [
        search(NOON, "a", delay=timedelta(hours=1)),
        search(NOON, "c"),
        search(NOON, "b"),
    ]
    label_questions(create_logs_df(spark, entries), labels, Labeller(model))
    assert model.questions() == ["b"]


def test_concurrently_inserted_label_is_not_overwritten(
    spark, labels, model, monkeypatch
):
    original_insert = labelling.insert_missing

    def insert_after_concurrent_write(*args):
        append_labels(spark, labels, [label(NOON, "faster run")])
        return original_insert(*args)

    monkeypatch.setattr(labelling, "insert_missing", insert_after_concurrent_write)
    entries = [search(NOON, "contested"), search(TUE, "free")]
    label_questions(create_logs_df(spark, entries), labels, Labeller(model))
    assert_stored_labels(spark, labels, [label(NOON, "faster run"), label(TUE, "free")])
    assert model.questions() == ["contested", "free"]


class PartitionIdModel:
    def complete(self, prompts, options):
        return [json.dumps({"topic": TaskContext.get().partitionId()})] * len(prompts)


class QuotaLimitedModel(EchoModel):
    def complete(self, prompts, options):
        if len(self.calls()) >= 20:
            raise ConnectionError("out of quota")
        return super().complete(prompts, options)


def create_question_logs_df(spark):
    return create_logs_df(
        spark, [search(MON + timedelta(hours=20 * n), f"q{n:02}") for n in range(60)]
    )


def test_model_calls_span_multiple_partitions_by_default(spark, labels):
    inserted_df = label_questions(
        create_question_logs_df(spark), labels, Labeller(PartitionIdModel())
    )
    assert inserted_df.select("topic").distinct().count() >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_rerun_after_failure_skips_already_labelled_questions(spark, labels, model):
    batch_options = {"tasks": 1, "questions_per_task": 15}
    failing_labeller = Labeller(QuotaLimitedModel(model.journal), **batch_options)
    with pytest.raises(Exception, match="out of quota"):
        label_questions(create_question_logs_df(spark), labels, failing_labeller)
    stored_count = read_labels(spark, labels).count()
    inserted_df = label_questions(
        create_question_logs_df(spark), labels, Labeller(model, **batch_options)
    )
    assert 20 <= stored_count < 60 and inserted_df.count() == 60 - stored_count
    assert model.questions() == [f"q{n:02}" for n in range(60)]


def test_prompts_truncate_questions_by_code_point_and_list_allowed_labels(spark):
    pending_df = create_df_from_columns(
        spark, timestamp=[MON], question=[" " + "😀" * 3000]
    )
    assert collect_rows(build_prompts(pending_df).select("prompt")) == [
        (LABELLING_INSTRUCTION + " " + "😀" * 1999,)
    ]
    assert collect_rows(build_prompts(pending_df, None).select("question_text")) == [
        (" " + "😀" * 3000,)
    ]
    assert all(word in LABELLING_INSTRUCTION for word in (*INTENTS, *SENTIMENTS))


def test_parse_replies_strips_code_fences_and_requires_single_json_object(spark):
    raw_json = '{"topic": "a```b", "intent": 404, "sentiment": " x"}'
    valid_replies = [
        raw_json,
        f"```{raw_json}```",
        f" \n```JSON\n{raw_json}\n```\n",
        f"```{raw_json}",
        f"{raw_json}```\f",
    ]
    invalid_replies = [
        None,
        "",
        raw_json[:-1],
        f"Sure: {raw_json}",
        f"{raw_json} Done.",
        f"[{raw_json}]",
        raw_json + raw_json,
    ]
    cases = dict.fromkeys(valid_replies, ("a```b", "404", " x")) | dict.fromkeys(
        invalid_replies, (None,) * 3
    )
    cases['{"topic": ["a"], "Intent": "b", "sentiment": false}'] = (None, None, "false")
    parsed_df = parse_replies(
        create_df_from_columns(spark, text=list(cases), reply=list(cases))
    )
    assert_rows_equal(parsed_df, [(text, *fields) for text, fields in cases.items()])


def test_keyword_model_uses_lowest_numbered_matching_rule_and_ignores_instruction(
    spark,
):
    rules = [(3, "pay", "third"), (1, "JSON", "first"), (2, "payslip", None)]
    rules_df = create_df(
        spark,
        [dict(zip(MODEL_RULE_SCHEMA.names, rule)) for rule in rules],
        MODEL_RULE_SCHEMA,
    )
    prompts = [
        LABELLING_INSTRUCTION + question
        for question in ("my pay", "my payslip", "Pay", "pay JSON")
    ]
    replies = CueModel.from_rules(rules_df).complete(prompts, DEFAULT_OPTIONS)
    assert replies == ["third", None, None, "first"]


def test_overlapping_runs_insert_one_row_per_new_timestamp(
    spark, labels, stop_next_write
):
    existing_labels = [label(MON), label(MON)]
    append_labels(spark, labels, existing_labels)
    replies = [
        (2, NOON, '{"topic": "later run"}'),
        (1, NOON, "unreadable"),
        (1, MON, '{"topic": "already stored"}'),
        (2, TUE, None),
        (2, TUE, '{"topic": "b"}'),
        (2, TUE, '{"topic": "a"}'),
    ]
    rows = [
        {"run_id": run_id, "timestamp": at(timestamp), "reply": text}
        for run_id, timestamp, text in replies
    ]
    runs_df = create_df(spark, rows, MODEL_REPLY_SCHEMA)
    with stop_next_write():
        commit_runs(runs_df, labels)
    for _ in range(2):
        commit_runs(runs_df, labels)
        assert_stored_labels(
            spark, labels, [*existing_labels, label(NOON), label(TUE, "a")]
        )


def test_repair_keeps_one_intact_label_row_per_question(spark, labels, stop_next_write):
    logs_df = create_logs_df(
        spark, [search(MON), search(NOON), search(TUE, "<elided>"), search(NOON)]
    )
    retained_rows = [label(MON), label(NOON, "a", "z", None)]
    rows = [
        *retained_rows,
        label(NOON, None, "a"),
        label(NOON, "a", None, "a"),
        label(TUE),
        label(TUE),
    ]
    append_labels(spark, labels, rows)
    coverage_df = label_coverage(
        extract_unmasked_questions(logs_df), read_labels(spark, labels)
    )
    assert_rows_equal(coverage_df, [(MON, 2, 2, 0, 0, 2), (TUE, 0, 0, 0, 1, 1)])
    with stop_next_write():
        repair_labels(logs_df, labels)
    assert_stored_labels(spark, labels, rows)
    assert repair_labels(logs_df, labels) == RepairReport(kept=2, orphaned=2, doubled=2)
    assert repair_labels(logs_df, labels) == RepairReport(kept=2, orphaned=0, doubled=0)
    assert_stored_labels(spark, labels, retained_rows)
