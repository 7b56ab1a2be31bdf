"""Test snapshot reports against hand-computed results on synthetic data: null keys, ties and thresholds."""

from datetime import timedelta

import pytest

from askledger.queries.catalog import all_queries
from askledger.queries.snapshot import TABLE_SCHEMAS
from askledger.vocabulary import REDACTION_MARKER, NEGATIVE, POSITIVE
from tests.builders import (
    BUSINESS_CLIENT,
    NON_BUSINESS_CLIENT,
    PROMPT_OPERATION,
    RESPONSE_OPERATION,
    at,
    make_entry,
    make_event,
    make_inspection,
    label,
    make_page_view,
    reply,
    make_request,
    make_response,
    search,
    make_turn,
    write_parquet_file,
)
from tests.comparison import assert_rows_equal

FRI, SAT = at("2024-03-01"), at("2024-03-02")
WINDOW_START = at("2024-02-01 06:00")
BEFORE_WINDOW = WINDOW_START - timedelta(microseconds=1)
CITED_REPLIES = [reply("yes", citations=[{"domain": "wiki"}, {"domain": "wiki"}])]
FAILED = {"severity": "ERROR"}


def seconds_after_friday(seconds):
    return FRI + timedelta(seconds=seconds)


@pytest.fixture
def report(spark, tmp_path):
    """Run a report on a snapshot containing only the given tables. Rows may be dicts or tuples."""

    def run_report(query_name, **tables):
        for table, rows in tables.items():
            columns = TABLE_SCHEMAS[table].names
            rows = [
                row if isinstance(row, dict) else dict(zip(columns, row))
                for row in rows
            ]
            write_parquet_file(
                tmp_path / f"{table}.parquet", rows, TABLE_SCHEMAS[table]
            )
        return all_queries()[query_name](spark, str(tmp_path))

    return run_report


def test_app_scorecard_includes_apps_with_logs_or_settings(report):
    entries = [
        make_turn(WINDOW_START, replies=CITED_REPLIES),
        make_turn(FRI, user=REDACTION_MARKER, **FAILED),
        search(FRI, user=None),
        make_page_view(FRI, "a", user="only looks"),
        search(FRI, engine=None),
        search(BEFORE_WINDOW, engine="silent"),
    ]
    settings = [("e1", "Help", True, None), ("silent", None, False, None)]
    assert_rows_equal(
        report("app_scorecard", log_archive=entries, engine_settings=settings),
        [
            ("e1", "Help", True, 4, 1, 3, 2, 0.25, 0.5),
            (None, None, None, 1, 0, 1, 1, 0.0, None),
            ("silent", None, False, 0, 0, 0, 0, None, None),
        ],
    )


def test_agent_leaderboard_computes_peak_per_day_and_app(report):
    entries = [
        make_turn(FRI, agents=["a", "a", None]),
        make_turn(FRI, agents=["a", "b"], user="bo"),
        make_turn(FRI, agents=["a"], user="cy", engine=None),
        make_turn(SAT, agents=["a", "gone"], user=None),
    ]
    inventory = [(agent, "Twin", FRI) for agent in ("a", "b", "unused")]
    assert_rows_equal(
        report("agent_leaderboard", log_archive=entries, agent_inventory=inventory),
        [
            ("a", "Twin", True, 5, 2, SAT),
            ("b", "Twin", True, 1, 1, FRI),
            ("gone", None, False, 1, 0, SAT),
            (None, None, False, 1, 1, FRI),
        ],
    )


def test_failure_day_causes_excludes_days_at_exactly_five_percent(report):
    at_threshold = [search(FRI, **FAILED), *(search(FRI) for _ in range(19))]
    above_threshold = [
        search(SAT, **FAILED),
        search(SAT, severity="ALERT"),
        search(SAT),
        make_turn(SAT),
    ]
    above_threshold.append(make_entry("user_activity", SAT, "{cut off", **FAILED))
    api_errors = [make_entry("api_errors", day) for day in (FRI, SAT, SAT)]
    assert_rows_equal(
        report(
            "failure_day_causes",
            log_archive=[*at_threshold, *above_threshold, *api_errors],
        ),
        [(SAT, "e1", "Search", 2, 3, 2 / 3, 2), (SAT, None, None, 1, 1, 1 / 3, 2)],
    )


def test_negative_day_questions_includes_only_days_above_25_percent(report):
    sentiments = [NEGATIVE, POSITIVE, None, f" {NEGATIVE}"]
    labels = [
        label(day, sentiment=sentiment)
        for day in (FRI, SAT)
        for sentiment in sentiments
    ]
    labels.append(label(SAT, sentiment=NEGATIVE))
    entries = [
        make_turn(FRI, "calm day"),
        make_turn(SAT, "a", "b", replies=CITED_REPLIES),
        make_turn(SAT, user=None),
    ]
    entries += [search(SAT), make_turn(SAT + timedelta(microseconds=1), "unlabelled")]
    assert_rows_equal(
        report("negative_day_questions", log_archive=entries, content_topics=labels),
        [
            (SAT, SAT, 40.0, "e1", "ann", "a\nb", "yes"),
            (SAT, SAT, 40.0, "e1", None, None, None),
        ],
    )


def test_topic_answer_quality_assigns_min_topic_or_null_to_each_turn(report):
    labels = [label(FRI, topic) for topic in ("a", "Z", "Z", None)] + [label(SAT)]
    entries = [
        make_turn(FRI, replies=CITED_REPLIES),
        make_turn(FRI, **FAILED),
        search(FRI),
    ]
    entries += [make_turn(SAT), make_turn(seconds_after_friday(1))]
    assert_rows_equal(
        report("topic_answer_quality", log_archive=entries, content_topics=labels),
        [("Z", 2, 1, 1, 0.5), (None, 2, 0, 0, 0.0)],
    )


def test_agent_latency_counts_each_trace_once_per_selected_agent(report):
    seconds_by_trace = {"slow": 3.0009, "instant": 0, "backward": -1}
    entries = [
        make_turn(FRI, agents=["a", "a"], trace=trace)
        for trace in (*seconds_by_trace, "slow", None)
    ]
    entries += [make_request(FRI, trace) for trace in seconds_by_trace]
    entries += [
        make_response(seconds_after_friday(seconds), trace)
        for trace, seconds in seconds_by_trace.items()
    ]
    entries.append(make_turn(FRI, agents=["b", None], trace="no events"))
    assert_rows_equal(
        report("chosen_agent_latency", log_archive=entries),
        [("a", 3, 2, 1.5, 3.0), ("b", 1, 0, None, None)],
    )


def test_traffic_mix_computes_shares_per_dimension_and_day(report):
    entries = [
        search(FRI),
        make_turn(FRI),
        make_turn(FRI, state=""),
        make_turn(FRI),
        make_page_view(FRI, "a"),
    ]
    entries += [
        make_inspection(SAT, client)
        for client in (BUSINESS_CLIENT, NON_BUSINESS_CLIENT, "MODEL_API", None)
    ]
    assert_rows_equal(
        report("traffic_mix_daily", log_archive=entries),
        [
            ("method", FRI, "Search", 1, 0.25),
            ("method", FRI, "StreamAssist", 3, 0.75),
            ("answer_state", FRI, "UNKNOWN", 2, 2 / 3),
            ("answer_state", FRI, "", 1, 1 / 3),
            ("client", SAT, BUSINESS_CLIENT, 1, 0.5),
            ("client", SAT, NON_BUSINESS_CLIENT, 1, 0.5),
        ],
    )


def test_period_breakdowns_apply_time_window_to_logs_but_not_labels(report):
    labels = [
        label(BEFORE_WINDOW, "pay", "x"),
        label(FRI, "pay"),
        label(FRI, "pay "),
        label(FRI),
    ]
    threat_kwargs = {"threats": ["csam"]}
    entries = [
        make_inspection(timestamp, **threat_kwargs)
        for timestamp in (BEFORE_WINDOW, WINDOW_START, SAT)
    ]
    entries += [
        make_inspection(FRI, operation=RESPONSE_OPERATION),
        make_inspection(FRI, operation=None, **threat_kwargs),
    ]
    entries.append(make_inspection(FRI, "MODEL_API", **threat_kwargs))
    expected_blocked = [
        ("blocked_by_operation", *pair)
        for pair in ((PROMPT_OPERATION, 2), (RESPONSE_OPERATION, 0), (None, 1))
    ]
    assert_rows_equal(
        report("period_breakdowns", log_archive=entries, content_topics=labels),
        [
            ("topic", "pay", 2),
            ("topic", "pay ", 1),
            ("intent", "x", 1),
            *expected_blocked,
        ],
    )


def test_extraction_coverage_prioritises_masked_over_answered(report):
    entries = [
        make_turn(FRI, user=REDACTION_MARKER, replies=CITED_REPLIES),
        make_turn(FRI, replies=[reply("")]),
        make_turn(FRI, engine=None),
        *(
            make_entry("user_activity", "2020-01-01", payload)
            for payload in (None, "{} and more", "7")
        ),
    ]
    assert_rows_equal(
        report("extraction_coverage", log_archive=entries),
        [(FRI, 3, 0, 2, 3, 1, 1, 1), (at("2020-01-01"), 3, 2, 0, 0, 0, 0, 0)],
    )


def test_volume_by_family_counts_bytes_and_includes_duplicates(report):
    entries = [make_entry("user_activity", FRI, "한", text_payload="é")] * 2
    entries += [
        make_inspection(FRI, client, json_payload="{}")
        for client in (BUSINESS_CLIENT, "x", None)
    ]
    entries += [
        make_request(FRI, "t"),
        make_entry("api_errors", FRI),
        make_entry("userXactivity", FRI, "abc"),
    ]
    assert_rows_equal(
        report("volume_by_family", live_logs=entries),
        [
            ("activity", 2, 10, True),
            ("guardrail_user", 1, 2, True),
            ("guardrail_other", 2, 4, False),
            ("turn_event", 1, 0, True),
            ("api_error", 1, 0, True),
            ("unrelated", 1, 3, False),
        ],
    )


def test_user_drilldown_groups_null_and_masked_users_separately(report):
    entries = [
        make_turn(FRI, replies=CITED_REPLIES),
        make_turn(FRI),
        make_turn(seconds_after_friday(86_399)),
        make_turn(SAT),
    ]
    entries += [
        search(FRI, user=None),
        search(FRI, user=REDACTION_MARKER),
        make_page_view(FRI, "a"),
    ]
    assert_rows_equal(
        report("user_drilldown", log_archive=entries),
        [
            ("ann", "StreamAssist", FRI, 3, 2 / 3),
            ("ann", "StreamAssist", SAT, 1, 0.0),
            (None, "Search", FRI, 1, 0.0),
            (REDACTION_MARKER, "Search", FRI, 1, 0.0),
        ],
    )


def test_trace_turns_use_latest_events_and_truncate_latency_toward_zero(report):
    entries = [
        *(
            make_request(seconds_after_friday(second), "retried", agent="a")
            for second in (0, 1)
        ),
        make_response(seconds_after_friday(2), "retried", agent="Z"),
        make_request(FRI, "backward", agent=None),
        make_response(seconds_after_friday(-0.0019), "backward", agent=None),
        make_request(BEFORE_WINDOW, "open"),
        make_response(FRI, "unmarked") | {"labels": None},
        make_request(FRI, None),
        make_event("gen_ai.tool.message", FRI, "other log"),
    ]
    assert_rows_equal(
        report("trace_turns", log_archive=entries),
        [
            (
                "retried",
                "a",
                2,
                1,
                seconds_after_friday(1),
                seconds_after_friday(2),
                1000,
            ),
            ("backward", None, 1, 1, FRI, seconds_after_friday(-0.0019), -1),
            ("open", "core", 1, 0, BEFORE_WINDOW, None, None),
            ("unmarked", "core", 0, 0, None, None, None),
        ],
    )
