"""Tests for activity parsing against a Python reference, using synthetic payloads of any shape."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from askledger.operators.activity import parse_activity
from tests.builders import make_entry, create_logs_df, reply, make_turn
from tests.comparison import assert_rows_equal, collect_rows

SCALARS = st.sampled_from(
    ["", "a", "Z", "한", "😀", "￿", "{}", " 7", 0, 12, True, None]
)
MALFORMED_VALUES = SCALARS | st.sampled_from([{}, [], [1], {"text": "nested"}])
START_INDEXES = st.sampled_from([0, 2, 10, -1, "2", "10", "n/a", "1.5", None, True, {}])


def mostly_valid(valid_strategy):
    return st.integers(0, 7).flatmap(
        lambda n: MALFORMED_VALUES if n == 7 else valid_strategy
    )


def object_strategy(**fields):
    return mostly_valid(st.fixed_dictionaries(fields))


def array_strategy(element):
    return mostly_valid(st.lists(element, max_size=3))


REPLIES = array_strategy(
    object_strategy(
        groundedContent=object_strategy(
            content=object_strategy(text=MALFORMED_VALUES),
            textGroundingMetadata=object_strategy(
                segments=array_strategy(
                    object_strategy(startIndex=START_INDEXES, text=MALFORMED_VALUES)
                ),
                references=array_strategy(
                    object_strategy(
                        documentMetadata=object_strategy(domain=MALFORMED_VALUES)
                    )
                ),
            ),
        )
    )
)
PAYLOADS = object_strategy(
    request=object_strategy(
        query=object_strategy(
            parts=array_strategy(object_strategy(text=MALFORMED_VALUES))
        ),
        agentsSpec=object_strategy(
            agentSpecs=array_strategy(object_strategy(agentId=MALFORMED_VALUES))
        ),
    ),
    response=object_strategy(answer=object_strategy(replies=REPLIES)),
)


def find(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def text(value, path):
    field_value = find(value, path)
    if field_value is None or isinstance(field_value, (dict, list)):
        return None
    return field_value if isinstance(field_value, str) else json.dumps(field_value)


def items(values, path):
    arrays = (find(value, path) for value in values)
    return [item for array in arrays if isinstance(array, list) for item in array]


def texts(values, path):
    return [
        field_text for value in values if (field_text := text(value, path)) is not None
    ]


def start_of(segment):
    start = text(segment, "startIndex") or ""
    return int(start) if re.fullmatch(r"-?\d+", start) else float("-inf")


def parse_payload_in_python(payload):
    replies = items([payload], "response.answer.replies")
    segments = items(replies, "groundedContent.textGroundingMetadata.segments")
    citations = items(replies, "groundedContent.textGroundingMetadata.references")
    query_parts = texts(items([payload], "request.query.parts"), "text")
    segment_texts = texts(sorted(segments, key=start_of), "text")
    reply_texts = texts(replies, "groundedContent.content.text")
    return (
        text(payload, "request.query"),
        "\n".join(query_parts) if query_parts else None,
        "".join(segment_texts) if segment_texts else max(reply_texts, default=None),
        [
            text(agent, "agentId")
            for agent in items([payload], "request.agentsSpec.agentSpecs")
        ],
        [
            text(citation, "documentMetadata.domain") or "(unknown)"
            for citation in citations
        ],
        len(citations),
    )


@settings(max_examples=8)
@given(st.lists(PAYLOADS, min_size=25, max_size=25))
def test_nested_fields_match_python_reference(spark, payloads):
    entries = [
        make_entry("user_activity", "2024-01-01", json.dumps(payload))
        for payload in payloads
    ]
    columns = [
        "query_text",
        "question_text",
        "answer_text",
        "agent_ids",
        "sources",
        "source_count",
    ]
    activity = parse_activity(create_logs_df(spark, entries), columns=columns)
    assert_rows_equal(
        activity.select(columns),
        [parse_payload_in_python(payload) for payload in payloads],
    )


def test_truncated_payload_is_not_partially_parsed(spark):
    valid_entry = make_turn("2024-01-01", "a made-up question", agents=["ag1"])
    entries = [
        valid_entry | {"json_payload": payload}
        for payload in (valid_entry["json_payload"][:-1], None)
    ]
    activity = parse_activity(create_logs_df(spark, entries))
    result = activity.select(
        "readable", "user_id", "method", "agent_ids", "source_count"
    )
    assert collect_rows(result) == [(False, None, None, (), 0)] * 2


def test_long_texts_are_not_truncated(spark):
    question = "질문 😀 " * 20_000
    segment_text = "answer " * 10_000
    long_turn = make_turn(
        "2024-01-01",
        question,
        replies=[reply(segments=[(1, segment_text), (0, "so ")])],
    )
    activity = parse_activity(create_logs_df(spark, [long_turn]))
    assert collect_rows(activity.select("question_text", "answer_text")) == [
        (question, "so " + segment_text)
    ]


def test_similarly_named_logs_are_excluded(spark):
    log_names = ["user_activity_probe", "userXactivity", "USER_ACTIVITY"]
    entries = [make_entry(name, "2024-01-01") for name in log_names]
    assert parse_activity(create_logs_df(spark, entries)).isEmpty()
