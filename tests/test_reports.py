"""Test edge cases in scorecards, alerts and audits. All log content is synthetic."""

import math
import random
from datetime import timedelta

from askledger.operators import (
    agents,
    alerts,
    content,
    conversations,
    latency,
    log_audits,
)
from askledger.operators.scorecards import (
    operations_scorecard,
    quality_scorecard,
    top_sources_and_users,
)
from askledger.operators.typed_logs import TypedLogs
from askledger.periods import Period
from askledger.plans.views import LOG_VIEWS
from askledger.vocabulary import NEGATIVE, NEUTRAL, POSITIVE
from tests.builders import (
    at,
    make_inspection,
    label,
    create_labels_df,
    create_logs_df,
    make_redelivery,
    reply,
    make_request,
    make_response,
    search,
    make_turn,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.two_days import MON, NOON, TUE


def test_operations_scorecard_aggregates_counts_across_days(two_days):
    scorecard_df = operations_scorecard(two_days.activity, two_days.user_inspections)
    assert_rows_equal(scorecard_df, [(5, 3, 3, 3, 5 / 3, 2 / 7, 2)])


def test_scorecards_return_one_row_of_zeros_and_nulls_for_empty_input(spark):
    logs = TypedLogs(create_logs_df(spark, []))
    scorecard_df = operations_scorecard(logs.activity, logs.user_inspections)
    assert_rows_equal(scorecard_df, [(0, 0, 0, 0, None, None, 0)])
    slo_df = latency.latency_slo_summary(LOG_VIEWS["response_latency_daily"](logs))
    assert_rows_equal(slo_df, [(None, None, None)])


def test_negative_rate_excludes_unexpected_sentiments(spark, two_days):
    label_rows = [
        label(NOON, sentiment=sentiment)
        for sentiment in (POSITIVE, NEGATIVE, "mixed", None)
    ]
    scorecard_df = quality_scorecard(
        LOG_VIEWS["grounding_coverage_daily"](two_days),
        LOG_VIEWS["guardrail_verdict_daily"](two_days),
        content.sentiment_daily(create_labels_df(spark, label_rows)),
    )
    assert_rows_equal(scorecard_df, [(1 / 3, 1.0, 0.25, 0.5)])


def test_rankings_break_ties_by_name(two_days):
    assert_rows_equal(
        top_sources_and_users(two_days.activity, sources=1, users=3),
        [
            ("sources", 1, "(unknown)", 1),
            ("users", 1, "u1", 2),
            ("users", 2, "<elided>", 1),
            ("users", 3, "u2", 1),
        ],
    )


def test_interest_gap_includes_agents_with_only_page_views(two_days):
    assert_rows_equal(
        agents.interest_gap(two_days.activity),
        [
            ("ag1", 0, 2, None, False),
            ("ag2", 0, 1, None, False),
            ("ag3", 1, 0, 0.0, True),
        ],
    )


def test_exact_p95_uses_nearest_rank(spark):
    rng = random.Random(7)
    latencies_by_agent = {
        f"n{n}": [rng.randrange(30_000) for _ in range(n)] for n in (1, 19, 20, 21, 300)
    }
    events = [
        event
        for agent, latencies in latencies_by_agent.items()
        for i, latency_ms in enumerate(latencies)
        for event in (
            make_request(MON, f"{agent}-{i}", agent=agent),
            make_response(
                MON + timedelta(milliseconds=latency_ms), f"{agent}-{i}", agent=agent
            ),
        )
    ]
    expected = [
        (
            MON,
            agent,
            (sorted(latencies)[math.ceil(95 * len(latencies) / 100) - 1] + 5)
            // 10
            / 100,
        )
        for agent, latencies in latencies_by_agent.items()
    ]
    assert_rows_equal(
        latency.exact_p95_daily(TypedLogs(create_logs_df(spark, events)).timed_turns),
        expected,
    )


def test_value_equal_to_threshold_is_not_a_breach(two_days):
    daily_df = LOG_VIEWS["daily_failure_rate"](two_days)
    assert_rows_equal(
        alerts.find_metric_breaches(daily_df, "failure_pct", 20),
        [(TUE, "failure_pct", None, 50.0, 20.0)],
    )


def test_spike_detection_compares_exact_ratios_over_calendar_day_window(spark):
    negative_counts_by_day = {
        "2024-01-01": 6,
        "2024-01-08": 9,
        "2024-01-16": 2,
        "2024-01-17": 4,
    }
    rows = [
        label(day, sentiment=NEGATIVE if i < negative_count else NEUTRAL)
        for day, negative_count in negative_counts_by_day.items()
        for i in range(10)
    ]
    assert_rows_equal(
        alerts.flag_negative_spikes(create_labels_df(spark, rows)),
        [
            (at("2024-01-01"), 10, 0.6, None, False),
            (at("2024-01-08"), 10, 0.9, 0.6, False),
            (at("2024-01-16"), 10, 0.2, None, False),
            (at("2024-01-17"), 10, 0.4, 0.2, True),
        ],
    )


def test_search_is_literal_and_spans_answer_segments(spark):
    entries = [
        make_turn("2024-01-01 09:00", "is it 5%_off?"),
        make_turn(
            "2024-01-01 10:00",
            user="bo",
            replies=[reply(segments=[(9, "_off"), (0, "5%")])],
        ),
        make_turn("2024-01-01 11:00", "is it 50 off or 5%_OFF?"),
    ]
    questions_df = LOG_VIEWS["user_questions"](
        TypedLogs(create_logs_df(spark, entries))
    )

    def find_matches(**filters):
        matches_df = conversations.filter_matching_turns(
            questions_df, "5%_off", **filters
        )
        return sorted(
            collect_rows(matches_df.select("user_id", "in_question", "in_answer"))
        )

    assert find_matches() == [("ann", True, False), ("bo", False, True)]
    assert find_matches(user_id="ann") == [("ann", True, False)]
    assert find_matches(period=Period(start=at("2024-01-01 09:30"))) == [
        ("bo", False, True)
    ]


def test_entry_key_audit_distinguishes_duplicates_from_conflicts(spark):
    duplicated, redelivered, conflicting = (
        search(NOON, insert_id=insert_id) for insert_id in ("a", "b", None)
    )
    entries = [
        *(duplicated, duplicated),
        *(redelivered, make_redelivery(redelivered)),
        *(conflicting, make_redelivery(conflicting, severity=None, trace="INFO")),
        search(TUE, insert_id="a"),
        make_request(NOON, "t", insert_id="b"),
    ]
    audit_df = log_audits.audit_entry_keys(create_logs_df(spark, entries))
    assert_rows_equal(audit_df, [(8, 2, 2, 6, 1, 1, 3, 6, 1, 1)])


def test_self_traffic_growth_requires_previous_calendar_day(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-02", "2024-01-02", "2024-01-04"]
    entries = [
        make_inspection(MON),
        make_inspection(MON, None),
        *(make_inspection(d, "MODEL_API") for d in days),
    ]
    assert_rows_equal(
        log_audits.self_traffic_daily(create_logs_df(spark, entries)),
        [(MON, 1, 1, 1, None), (TUE, 3, 0, 0, 3.0), (at("2024-01-04"), 1, 0, 0, None)],
    )


def test_lookback_losses_use_watermark_from_earlier_runs(spark):
    entries = [
        search("2024-01-01 12:00", delay=timedelta(0)),
        search("2024-01-01 01:00", delay=timedelta(hours=11)),
        search("2024-01-01 09:00", delay=timedelta(hours=4)),
        search("2024-01-01 08:59", delay=timedelta(hours=4)),
    ]
    losses_df = log_audits.estimate_lookback_losses(
        create_logs_df(spark, entries * 2), [0, 3, 4]
    )
    assert_rows_equal(losses_df, [(0, MON, 4, 2), (3, MON, 4, 1), (4, MON, 4, 0)])
