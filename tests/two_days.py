"""Two days of synthetic logs, small enough to compute every view's expected rows by hand."""

from tests.builders import (
    BUSINESS_CLIENT,
    NON_BUSINESS_CLIENT,
    PROMPT_OPERATION,
    RESPONSE_OPERATION,
    at,
    make_api_call,
    make_entry,
    make_inspection,
    make_page_view,
    make_redelivery,
    reply,
    make_request,
    make_response,
    search,
    make_turn,
)

MON = at("2024-01-01")
TUE = at("2024-01-02")
NOON = "2024-01-01 12:00"

GROUNDED_TURN = make_turn(
    "2024-01-01 09:00",
    "hi",
    None,
    "there",
    user="u1",
    state="SUCCEEDED",
    agents=["ag1", "ag2"],
    replies=[
        reply(
            segments=[("10", "C"), (None, "A")],
            citations=[
                {"domain": "a.example"},
                {"domain": "", "uri": "https://b.example:8080/x"},
            ],
        ),
        reply(),
        reply(segments=[(2, "B")], citations=[{}]),
    ],
    trace="t1",
    insert_id="reused",
)

ARCHIVED_ENTRIES = [
    GROUNDED_TURN,
    make_turn(
        "2024-01-01 09:30",
        "q2",
        user="u1",
        state="SKIPPED",
        agents=["ag1"],
        replies=[reply("apple"), reply("zebra"), reply("mango")],
        trace="t2",
    ),
    search(
        "2024-01-01 10:00", "{policy}", user="u2", severity="ERROR", insert_id="reused"
    ),
    make_page_view("2024-01-01 10:30", "ag3", user="u2", engine="e2"),
    make_turn("2024-01-01 23:59:58", user="<elided>", engine="e2", trace="t3"),
    search("2024-01-02 08:00", "<elided>", user=None, engine=None, severity="WARNING"),
    make_api_call(
        "2024-01-02 08:30",
        "UploadSessionFile",
        "u3",
        "e1",
        severity="CRITICAL",
        trace="t4",
    ),
    make_request("2024-01-01 09:00:00", "t1"),
    make_request("2024-01-01 09:00:01", "t1"),
    make_response("2024-01-01 09:00:03", "t1"),
    make_request("2024-01-01 09:30:00", "t2"),
    make_request("2024-01-01 23:59:58", "t3"),
    make_response("2024-01-02 00:00:02", "t3"),
    make_request("2024-01-02 08:30:05", "t4"),
    make_response("2024-01-02 08:30:04", "t4"),
    make_inspection(NOON, threats=["dangerous", "prompt_injection"], stopped=True),
    make_inspection(NOON, threats=["harassment"]),
    make_inspection(NOON, NON_BUSINESS_CLIENT),
    make_inspection(NOON, operation=RESPONSE_OPERATION),
    make_entry("api_errors", NOON),
]

MODEL_API_INSPECTION = make_inspection(
    NOON, "MODEL_API", threats=["dangerous"], stopped=True
)

LIVE_ENTRIES = [
    make_redelivery(GROUNDED_TURN),
    *ARCHIVED_ENTRIES,
    MODEL_API_INSPECTION,
    make_entry("stdout", NOON),
]

EXPECTED_VIEWS = {
    "daily_queries": [(MON, "e1", 3), (MON, "e2", 1), (TUE, None, 1)],
    "daily_queries_by_method": [
        (MON, "StreamAssist", 3),
        (MON, "Search", 1),
        (TUE, "Search", 1),
    ],
    "daily_agent_calls": [(MON, 3)],
    "queries_per_user": [
        ("u1", 2, 0, 2),
        ("u2", 0, 1, 1),
        ("<elided>", 1, 0, 1),
        (None, 0, 1, 1),
    ],
    "daily_active_users": [(MON, 3, 4, 1.33), (TUE, 0, 1, None)],
    "daily_failure_rate": [(MON, 1, 5, 20.0), (TUE, 1, 2, 50.0)],
    "answer_state_daily": [
        (MON, "SUCCEEDED", 1),
        (MON, "SKIPPED", 1),
        (MON, "UNKNOWN", 1),
    ],
    "hourly_heatmap": [
        ("Monday", 9, 2),
        ("Monday", 10, 1),
        ("Monday", 23, 1),
        ("Tuesday", 8, 1),
    ],
    "user_activity_detail": [
        (at("2024-01-01 09:00"), MON, "u1", "StreamAssist", "SUCCEEDED", 3, "INFO"),
        (at("2024-01-01 09:30"), MON, "u1", "StreamAssist", "SKIPPED", 0, "INFO"),
        (at("2024-01-01 10:00"), MON, "u2", "Search", "", 0, "ERROR"),
        (at("2024-01-01 23:59:58"), MON, "<elided>", "StreamAssist", "", 0, "INFO"),
        (at("2024-01-02 08:00"), TUE, None, "Search", "", 0, "WARNING"),
    ],
    "search_queries": [
        (at("2024-01-01 10:00"), MON, "e1", "u2", "{policy}", None),
        (at("2024-01-02 08:00"), TUE, None, None, "<elided>", None),
    ],
    "user_questions": [
        (at("2024-01-01 09:00"), MON, "e1", "u1", "hi\nthere", "ABC", "t1"),
        (at("2024-01-01 09:30"), MON, "e1", "u1", "q2", "zebra", "t2"),
        (at("2024-01-01 23:59:58"), MON, "e2", "<elided>", None, None, "t3"),
    ],
    "guardrail_block_daily": [
        (MON, PROMPT_OPERATION, 2, 3, 66.67),
        (MON, RESPONSE_OPERATION, 0, 1, 0.0),
    ],
    "guardrail_threats_daily": [(MON, 1, 1, 0, 0, 0)],
    "guardrail_threats_long": [
        (MON, "dangerous", 1),
        (MON, "harassment", 1),
        (MON, "hate_speech", 0),
        (MON, "sexually_explicit", 0),
        (MON, "csam", 0),
        (MON, "prompt_injection", 1),
    ],
    "guardrail_by_client": [
        (MON, BUSINESS_CLIENT, PROMPT_OPERATION, "tpl", 2, 2, 100.0),
        (MON, NON_BUSINESS_CLIENT, PROMPT_OPERATION, "tpl", 0, 1, 0.0),
        (MON, BUSINESS_CLIENT, RESPONSE_OPERATION, "tpl", 0, 1, 0.0),
    ],
    "guardrail_verdict_daily": [
        (MON, PROMPT_OPERATION, 3, 1, 1),
        (MON, RESPONSE_OPERATION, 1, 0, 0),
    ],
    "agent_usage_daily": [(MON, "e1", "ag1", 2, 1), (MON, "e1", "ag2", 1, 1)],
    "agent_page_views": [(MON, "e2", "ag3", "agent", 1, 1)],
    "response_latency_daily": [(MON, "core", 1, 2.0, 2.0), (TUE, "core", 1, 4.0, 4.0)],
    "user_agent_trace": [
        (MON, "u1", "core", 2, 2.0),
        (MON, "<elided>", "core", 1, 4.0),
        (TUE, "u3", "core", 1, -1.0),
    ],
    "grounding_sources": [("a.example", 1), ("b.example", 1), ("(unknown)", 1)],
    "grounding_coverage_daily": [(MON, 3, 1, 33.33, 1.0)],
}
