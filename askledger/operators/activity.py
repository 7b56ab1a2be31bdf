"""Parse the assistant's API calls into typed rows. This module encapsulates their payload schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.json_values import (
    JsonPath,
    document,
    may_mention,
    with_json_fields,
)
from askledger.functions.reuse import reused
from askledger.functions.text import engine_of, host_of, join_non_null, null_if_empty
from askledger.operators.families import in_log, with_day
from askledger.schemas import ENTRY_KEY_COLUMNS
from askledger.vocabulary import (
    ASSISTANT_TURN_METHOD,
    DEFAULT_NAMING,
    FAILURE_SEVERITIES,
    SEARCH_METHOD,
    LogNaming,
)

UNKNOWN_SOURCE = "(unknown)"

# Parsed columns that contain user input and assistant responses.
TEXT_COLUMNS = ("query_text", "question_text", "answer_text")

# Parsed columns exposed to users.
FLAT_ACTIVITY_COLUMNS = (
    *ENTRY_KEY_COLUMNS,
    *("severity", "trace", "user_id", "method", "engine_id", "state"),
    *TEXT_COLUMNS,
    *("agent_ids", "sources", "page_agent_id", "page_type"),
)

_ENVELOPE_COLUMNS = (
    "log_name",
    "timestamp",
    "insert_id",
    "receive_timestamp",
    "severity",
    "trace",
    "day",
)

_REPLIES_PATH = "response.answer.replies[]"
_SEGMENTS_PATH = f"{_REPLIES_PATH}.groundedContent.textGroundingMetadata.segments[]"
_CITATIONS_PATH = f"{_REPLIES_PATH}.groundedContent.textGroundingMetadata.references[]"
_PAGE_INFO_PATH = "request.userEvent.agentspaceInfo"


def _extract_page_engine_id(call: JsonPath) -> Column:
    return engine_of(call.at("request.userEvent.engine").text())


def _extract_engine_id(call: JsonPath) -> Column:
    """Extract the app ID. Page events are logged at project level, so fall back to the request."""
    return F.coalesce(
        engine_of(call.at("logMetadata.name").text()), _extract_page_engine_id(call)
    )


def _extract_answer_text(call: JsonPath) -> Column:
    """Concatenate grounded segments in order, falling back to the lexicographically largest reply."""
    # Structs sort field by field, nulls first; the array position is the tiebreaker.
    segments = F.transform(
        call.elements(_SEGMENTS_PATH, "startIndex: string, text: variant"),
        lambda segment, position: F.struct(
            segment.startIndex.try_cast("long").alias("start"),
            position.alias("position"),
            JsonPath(segment.text).text().alias("text"),
        ),
    )
    reply_texts = F.transform(
        call.elements(
            _REPLIES_PATH, "groundedContent: struct<content: struct<text: variant>>"
        ),
        lambda reply: JsonPath(reply.groundedContent.content.text).text(),
    )
    return F.coalesce(
        join_non_null(F.sort_array(segments).text, ""), F.array_max(reply_texts)
    )


def _extract_cited_sources(call: JsonPath) -> Column:
    citations = call.elements(
        _CITATIONS_PATH, "documentMetadata: struct<domain: variant, uri: variant>"
    )
    return F.transform(
        citations.documentMetadata,
        lambda metadata: F.coalesce(
            null_if_empty(JsonPath(metadata.domain).text()),
            host_of(JsonPath(metadata.uri).text()),
            F.lit(UNKNOWN_SOURCE),
        ),
    )


_PAYLOAD_EXTRACTORS: dict[str, Callable[[JsonPath], Column]] = {
    "readable": lambda call: call.in_valid_document(),
    "user_id": lambda call: call.at("userIamPrincipal").text(),
    "method": lambda call: call.at("logMetadata.methodName").text(),
    "engine_id": _extract_engine_id,
    "state": lambda call: call.at("response.answer.state").text(),
    "query_text": lambda call: call.at("request.query").text(),
    "question_text": lambda call: join_non_null(
        call.texts("request.query.parts[]", "text"), "\n"
    ),
    "answer_text": _extract_answer_text,
    "agent_ids": lambda call: call.texts("request.agentsSpec.agentSpecs[]", "agentId"),
    "sources": _extract_cited_sources,
    "source_count": lambda call: F.size(call.elements(_CITATIONS_PATH)).cast("long"),
    "page_engine_id": _extract_page_engine_id,
    "page_agent_id": lambda call: call.at(_PAGE_INFO_PATH)
    .at("agentInfo.agentId")
    .text(),
    "page_type": lambda call: call.at(_PAGE_INFO_PATH).at("agentspacePageType").text(),
}

PAYLOAD_COLUMNS = tuple(_PAYLOAD_EXTRACTORS)


@reused
def is_query() -> Column:
    """Check whether a parsed call is a keyword search or an assistant turn."""
    return F.col("method").isin(SEARCH_METHOD, ASSISTANT_TURN_METHOD)


@reused
def is_search() -> Column:
    """Check whether a parsed call is a keyword search."""
    return F.col("method") == SEARCH_METHOD


@reused
def is_turn() -> Column:
    """Check whether a parsed call is an assistant turn."""
    return F.col("method") == ASSISTANT_TURN_METHOD


@reused
def is_grounded() -> Column:
    """Check whether a parsed call's answer cites at least one source."""
    return F.col("source_count") > 0


def prefilter_by_keyword(activity: DataFrame, keyword: str) -> DataFrame:
    """Drop calls whose raw payload cannot contain `keyword` as a key or value, to avoid parsing them.

    False positives may remain, so always follow this with an exact filter. Rows stored without
    their payload are already parsed and are returned unchanged.
    """
    if "json_payload" not in activity.columns:
        return activity
    return activity.where(may_mention("json_payload", keyword))


def filter_by_method(activity: DataFrame, method: str) -> DataFrame:
    """Return the parsed calls for the given API method."""
    return prefilter_by_keyword(activity, method).where(F.col("method") == method)


def filter_assistant_turns(activity: DataFrame) -> DataFrame:
    """Return the parsed calls that requested an answer from the assistant."""
    return filter_by_method(activity, ASSISTANT_TURN_METHOD)


def api_calls(logs: DataFrame, naming: LogNaming = DEFAULT_NAMING) -> DataFrame:
    """Return activity entries with `day` and `failed`, for metrics that need no payload fields."""
    failed_expr = f"(severity IN {FAILURE_SEVERITIES}) IS TRUE AS failed"
    calls = with_day(logs.where(in_log(naming.activity_log)))
    return calls.selectExpr(*_ENVELOPE_COLUMNS, failed_expr, "json_payload")


def parse_activity(
    logs: DataFrame,
    naming: LogNaming = DEFAULT_NAMING,
    columns: Sequence[str] = PAYLOAD_COLUMNS,
) -> DataFrame:
    """Return one row per API call with its payload parsed into columns; malformed JSON yields nulls.

    Adds these columns to those of `api_calls`:

    - `readable`: whether the payload is valid JSON.
    - `user_id`, `method`, `engine_id` (the app) and `state` (the answer state).
    - `query_text` for searches; `question_text` and `answer_text` for turns.
    - `agent_ids`: the agents the user selected, in order.
    - `sources` and `source_count`: one element per citation, including duplicates.
    - `page_engine_id`, `page_agent_id` and `page_type` for page views.

    No shuffle is needed and unused columns are pruned, so requesting fewer `columns` only reduces
    query planning time.
    """
    fields = {name: payload_column(name) for name in columns}
    return with_json_fields(api_calls(logs, naming), "json_payload", fields)


@reused
def payload_column(name: str) -> Column:
    """Return the `with_json_fields` expression for one of `PAYLOAD_COLUMNS`."""
    return _PAYLOAD_EXTRACTORS[name](document())
