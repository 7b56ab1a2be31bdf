"""Test every dashboard view against hand-computed results."""

import re

import pytest

from askledger.operators.typed_logs import TypedLogs
from askledger.plans.live_reports import build_live_reports
from askledger.plans.views import LABEL_VIEWS, LOG_VIEWS
from askledger.vocabulary import NEGATIVE, POSITIVE, LogNaming
from tests.builders import (
    PROMPT_OPERATION,
    RESPONSE_OPERATION,
    make_entry,
    label,
    create_labels_df,
    create_logs_df,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.two_days import (
    ARCHIVED_ENTRIES,
    EXPECTED_VIEWS,
    LIVE_ENTRIES,
    MON,
    NOON,
    MODEL_API_INSPECTION,
    TUE,
)


@pytest.mark.parametrize("name", LOG_VIEWS)
def test_view_matches_expected_rows(two_days, name):
    assert_rows_equal(LOG_VIEWS[name](two_days), EXPECTED_VIEWS[name])


def test_views_handle_unicode_escapes_in_json_payloads(spark):
    def add_unicode_escapes(payload):
        return payload and re.sub(
            r'"([A-Za-z])', lambda match: f'"\\u{ord(match[1]):04x}', payload
        )

    entries = [
        entry | {"json_payload": add_unicode_escapes(entry["json_payload"])}
        for entry in ARCHIVED_ENTRIES
    ]
    logs = TypedLogs(create_logs_df(spark, entries))
    prefiltered_views = (
        "agent_page_views",
        "agent_usage_daily",
        "grounding_sources",
        "user_questions",
    )
    for name in (*prefiltered_views, "guardrail_threats_long"):
        assert_rows_equal(LOG_VIEWS[name](logs), EXPECTED_VIEWS[name])


def test_label_views_do_not_normalise_values(spark):
    rows = [
        label(NOON, "pay", "질문", POSITIVE),
        label(NOON, "pay", None, NEGATIVE),
        label(NOON, "pay ", "", "mixed"),
        label(NOON),
    ]
    labels_df = create_labels_df(spark, rows)
    assert_rows_equal(
        LABEL_VIEWS["topic_distribution"](labels_df),
        [(MON, "pay", 2), (MON, "pay ", 1)],
    )
    assert_rows_equal(
        LABEL_VIEWS["intent_distribution"](labels_df), [(MON, "질문", 1), (MON, "", 1)]
    )
    assert_rows_equal(LABEL_VIEWS["sentiment_daily"](labels_df), [(MON, 1, 0, 1, 25.0)])


def test_guardrail_views_exclude_self_traffic(spark):
    logs = TypedLogs(create_logs_df(spark, [*ARCHIVED_ENTRIES, MODEL_API_INSPECTION]))
    for name in ("guardrail_block_daily", "guardrail_threats_daily"):
        assert_rows_equal(LOG_VIEWS[name](logs), EXPECTED_VIEWS[name])


def test_live_reports_are_sorted_and_include_duplicates_and_all_clients(spark):
    reports = build_live_reports(TypedLogs(create_logs_df(spark, LIVE_ENTRIES)))
    assert len(reports) == 10
    assert collect_rows(reports["daily_queries"]) == [(MON, 5), (TUE, 1)]
    assert collect_rows(reports["live_block_rate_all_clients"]) == [
        (MON, RESPONSE_OPERATION, 0, 1, 0.0),
        (MON, PROMPT_OPERATION, 3, 4, 75.0),
    ]
    top_users = [user for user, *_ in collect_rows(reports["live_top_users"])]
    assert top_users == ["u1", "<elided>", "u2", None]
    assert [hour for _, hour, _ in collect_rows(reports["hourly_heatmap"])] == [
        8,
        9,
        10,
        23,
    ]


def test_views_support_custom_log_naming(spark):
    naming = LogNaming(
        guardrail_log="screening",
        client_label="screen.test/caller",
        user_client_prefix="CHAT",
        block_verdict="STOP",
    )
    payload = {"sanitizationResult": {"sanitizationVerdict": "STOP"}}
    inspection = make_entry(
        "screening", NOON, payload, labels='{"screen.test/caller": "CHAT_WEB"}'
    )
    logs = TypedLogs(create_logs_df(spark, [*ARCHIVED_ENTRIES, inspection]), naming)
    assert_rows_equal(
        LOG_VIEWS["guardrail_verdict_daily"](logs), [(MON, None, 1, 1, 0)]
    )
