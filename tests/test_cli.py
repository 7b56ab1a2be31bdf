"""End-to-end CLI tests, from raw logs to query results."""

import pytest

from askledger.cli import main
from askledger.schemas import APP_SETTINGS_SCHEMA, MODEL_RULE_SCHEMA
from tests.builders import write_parquet_file
from tests.comparison import assert_rows_equal
from tests.two_days import LIVE_ENTRIES


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@name` to a path under `tmp_path` and returns stdout."""
    write_parquet_file(tmp_path / "logs/part.parquet", LIVE_ENTRIES)
    catch_all_rule = {"rule_id": 1, "cue": "", "reply": '{"topic": "any"}'}
    write_parquet_file(tmp_path / "rules", [catch_all_rule], MODEL_RULE_SCHEMA)
    write_parquet_file(tmp_path / "apps", [], APP_SETTINGS_SCHEMA)

    def run_command(command, *extra_args):
        main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command.split()),
                *extra_args,
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_list_does_not_require_spark_session(capsys):
    main(["list"])
    assert "daily_queries " in capsys.readouterr().out


def test_batch_commands_build_and_maintain_deployment(spark, run, tmp_path):
    assert (
        run("archive @logs @archive --as-of 2024-01-01T12:30")
        == "archived 13 entries\n"
    )
    limits = "--question-chars 0 --reply-tokens 500"
    run("refresh @logs @archive --labels @labels --model-rules @rules --window-days 0")
    assert (
        run(f"label @logs @labels --model-rules @rules {limits}")
        == "labelled 0 questions\n"
    )
    assert run("adopt @archive") == "adopted 2 days\n"
    assert (
        run("compact @archive 2024-01-01 2024-01-01")
        == "2024-01-01: 2 files became 1\n"
    )
    assert "|       20|           0|" in run("purge @archive")
    assert "kept=3, orphaned=0" in run("repair @logs @archive @labels")
    assert (
        run("export @archive 2024-01-02 2024-01-02 @export") == "exported 1 queries\n"
    )
    assert run("mask @archive @apps @masked") == "wrote 7 calls\n"
    assert "|       all|        2|" in run(
        "summarise @archive 2024-01-01 2024-01-02 @sketches"
    )
    assert "baseline_accuracy" in run("train @archive @labels 2024-01-01T09:45 @models")
    statement = "SELECT sum(queries), (SELECT sum(n) FROM topic_distribution) FROM daily_queries"
    run("sql --labels @labels --as-of 2024-01-03 --output @result @archive", statement)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), [(5, 3)])
    assert run("publish @archive --labels @labels") == "published 27 views\n"
    assert "content_topics" in run("erase @archive @labels u1 u2")
    assert run("expire @archive @figures 1 --as-of 2024-01-03") == "expired 1 days\n"
    assert_rows_equal(
        spark.sql("SELECT count(DISTINCT log_date) FROM log_source_all"), [(1,)]
    )


def test_watch_commands_stop_when_caught_up(spark, run, tmp_path):
    run("watch-archive @logs @archive @progress/archive")
    run(
        "watch-labels @logs @labels @progress/labels --model-rules @rules --files-per-batch 1"
    )
    run("watch-usage @archive @usage @progress/usage")
    run("watch-guardrail @logs @guardrail @progress/guardrail")
    run("watch-latency @logs @turns @progress/turns")
    assert run("compact-latency @turns") == "kept 4 traces\n"
    expected = {"archive": 20, "labels": 3, "usage": 3, "guardrail": 1, "turns": 4}
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in expected
    } == expected


def test_ingested_files_can_be_archived(run, tmp_path):
    # The exported log line is synthetic.
    timestamp_fields = '"timestamp": "2024-01-01T09:00:00Z", "receive_timestamp": "2024-01-01T09:00:01Z"'
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.jsonl").write_text(
        f'{{{timestamp_fields}, "log_name": "api_errors"}}\n' * 2
    )
    run("ingest @files @entries @quarantine @progress")
    assert run("archive @entries @archive") == "archived 1 entries\n"
    assert run("archive @entries @archive") == "archived 0 entries\n"


def test_query_command_prints_results(run, small_snapshot):
    assert "prompt_injection" in run("query threat_totals", small_snapshot)


def test_label_command_requires_model(run):
    with pytest.raises(SystemExit, match="needs --model-url"):
        run("label @logs @labels")
