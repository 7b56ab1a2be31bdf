"""Spark SQL definitions of the dashboard views.

Only views defined in SQL can be shared through a catalog and refresh their file listing on every
read. These statements return the same rows as the DataFrame operators in `LOG_VIEWS` and
`LABEL_VIEWS`, which the tests verify. They assume the session time zone is UTC.
"""

import re
from collections.abc import Container, Mapping
from dataclasses import dataclass

from askledger.functions.json_values import (
    PLAIN_OBJECT,
    document_sql,
    with_document_sql,
)
from askledger.functions.text import ENGINE_PATTERN, HOST_PATTERN
from askledger.operators.activity import TEXT_COLUMNS, UNKNOWN_SOURCE
from askledger.operators.families import MODEL_EVENT_MARKER
from askledger.operators.inspections import (
    HARMFUL_CONTENT_THREATS,
    MATCH_FOUND,
    THREAT_PATHS,
    THREATS,
)
from askledger.operators.usage import UNKNOWN_STATE
from askledger.vocabulary import (
    ASSISTANT_TURN_METHOD,
    FAILURE_SEVERITIES,
    NEGATIVE,
    NEUTRAL,
    PAGE_EVENT_METHOD,
    POSITIVE,
    REQUEST_EVENT,
    RESPONSE_EVENT,
    SEARCH_METHOD,
    LogNaming,
)

# Prefiltered subsets of `log_activity`. Each includes every call whose payload contains one of its
# keywords, and may include false positives.
ACTIVITY_SUBSETS = {
    "log_queries": (SEARCH_METHOD, ASSISTANT_TURN_METHOD),
    "log_turns": (ASSISTANT_TURN_METHOD,),
    "log_page_events": (PAGE_EVENT_METHOD,),
    "log_agent_choices": ("agentSpecs",),
    "log_citations": ("references",),
}

# Prefiltered subsets that also have the text columns, which are too large for `SHARED_VIEWS`.
TEXT_SUBSETS = {
    "log_searches": (SEARCH_METHOD,),
    "log_questions": (ASSISTANT_TURN_METHOD,),
}

# Families published as standalone views, so a reader can parse each once for all dependent views.
SHARED_VIEWS = ("parsed_calls", "parsed_inspections", "parsed_events")

_ENVELOPE_COLUMNS = ("log_name", "timestamp", "severity", "trace")
_IS_TURN_EVENT = (
    f"endswith(log_name, '{REQUEST_EVENT}') OR endswith(log_name, '{RESPONSE_EVENT}')"
)
_IS_MODEL_EVENT = f"contains(log_name, '{MODEL_EVENT_MARKER}')"
_DUPLICATE_KEY_PATTERN = r'(?s)[{,]("[^"]*+":).*\1'


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Family:
    """A typed source for the views, defined by a FROM clause and a SQL expression per column."""

    rows: str
    columns: Mapping[str, str]

    def select(self, include: Container[str] | None = None) -> str:
        """Build a SELECT statement for the columns in `include`, or all columns if None."""
        names = [name for name in self.columns if include is None or name in include]
        columns = ", ".join(f"{self.columns[name]} AS {name}" for name in names)
        return f"SELECT {columns} FROM {self.rows}"

    def read_from(self, from_clause: str) -> "Family":
        """Return a family that reads the same columns, already computed, from `from_clause`."""
        return Family(from_clause, {name: name for name in self.columns})


def with_family_ctes(statement: str, families: Mapping[str, Family]) -> str:
    """Prepend a CTE for each family that the statement references.

    Only referenced columns are projected, because a view is re-analysed on every read.
    """
    tokens = set(re.findall(r"\w+", statement))
    ctes = [
        f"{name} AS ({family.select(tokens)})"
        for name, family in families.items()
        if name in tokens
    ]
    return f"WITH {', '.join(ctes)} {statement}"


def build_parsed_families(naming: LogNaming, day_expr: str) -> dict[str, Family]:
    """Build the families parsed from `log_source`, using `day_expr` for the `day` column.

    Parsing dominates the cost of a view, so payloads are prefiltered by required keywords. In
    `parsed_calls` each prefilter is exposed as a column, and Spark pushes filters on those columns
    down below the parsing step.
    """
    envelope = {name: name for name in _ENVELOPE_COLUMNS} | {"day": day_expr}
    is_call = f"endswith(log_name, {quote_literal(naming.activity_log)})"
    client = _label_sql("labels", naming.client_label)
    is_user_inspection = f"""endswith(log_name, {quote_literal(naming.guardrail_log)})
        AND startswith({client}, {quote_literal(naming.user_client_prefix)})"""
    inspection_columns = (
        envelope | {"client_name": client} | _inspection_columns(naming)
    )
    event_columns = envelope | {
        "event": _label_sql("labels", "event.name"),
        "agent_id": _label_sql("resource.labels", "agent_id"),
    }
    activity_columns = envelope | _activity_columns()
    matched_payload = f"if({_keyword_prefilter_sql(MATCH_FOUND)}, json_payload, NULL)"
    subset_flags = {
        f"in_{name}": _keyword_prefilter_sql(*keywords)
        for name, keywords in ACTIVITY_SUBSETS.items()
    }
    calls = Family(
        _parsed_source_sql(is_call),
        _drop_columns(activity_columns, "log_name", *TEXT_COLUMNS) | subset_flags,
    )
    outcome_columns = _drop_columns(
        inspection_columns, *_ENVELOPE_COLUMNS, *HARMFUL_CONTENT_THREATS
    )
    inspections = Family(_parsed_source_sql(is_user_inspection), outcome_columns)
    is_event = f"trace IS NOT NULL AND ({_IS_TURN_EVENT} OR {_IS_MODEL_EVENT})"
    events = Family(
        f"log_source WHERE {is_event}", _drop_columns(event_columns, "severity", "day")
    )
    return {
        "parsed_calls": calls,
        "parsed_inspections": inspections,
        "parsed_events": events,
        "log_calls": Family(f"log_source WHERE {is_call}", envelope),
        "log_activity": calls.read_from("parsed_calls"),
        **{
            name: calls.read_from(f"parsed_calls WHERE in_{name}")
            for name in ACTIVITY_SUBSETS
        },
        **{
            name: Family(
                _parsed_source_sql(
                    f"{is_call} AND {_keyword_prefilter_sql(*keywords)}"
                ),
                activity_columns,
            )
            for name, keywords in TEXT_SUBSETS.items()
        },
        "log_inspections": inspections.read_from("parsed_inspections"),
        "log_findings": Family(
            _parsed_source_sql(is_user_inspection, matched_payload), inspection_columns
        ),
        "log_events": events.read_from("parsed_events"),
    }


def _drop_columns(columns: Mapping[str, str], *names: str) -> dict[str, str]:
    return {name: sql for name, sql in columns.items() if name not in names}


def _parsed_source_sql(condition: str, json_expr: str = "json_payload") -> str:
    return with_document_sql(f"log_source WHERE {condition}", json_expr, "payload")


def _keyword_prefilter_sql(*keywords: str) -> str:
    """Build a predicate for payloads that may contain any of the keywords, like `may_mention`."""
    substrings = [*(f'"{keyword}"' for keyword in keywords), "\\u00"]
    return (
        "("
        + " OR ".join(
            f"contains(json_payload, {quote_literal(substring)})"
            for substring in substrings
        )
        + ")"
    )


def _activity_columns() -> dict[str, str]:
    page_path = "request.userEvent.agentspaceInfo"
    page_engine = _engine_id_sql(_payload_field_sql("request.userEvent.engine"))
    parts = f"transform({_payload_array_sql('request.query.parts', 'text: variant')}.text, t -> {_variant_text_sql('t')})"
    agents = _payload_array_sql("request.agentsSpec.agentSpecs", "agentId: variant")
    replies = _payload_array_sql(
        "response.answer.replies", "groundedContent: struct<content: variant>"
    )
    plain_texts = f"transform({replies}.groundedContent.content, c -> {_variant_text_sql('c', '$.text')})"
    segments = f"""sort_array(transform(
        {_grounding_array_sql("segments", "startIndex: string, text: variant")},
        (s, i) -> struct(try_cast(s.startIndex AS long), i, {_variant_text_sql("s.text")} AS text))).text"""
    citations = _grounding_array_sql(
        "references", "documentMetadata: struct<domain: variant, uri: variant>"
    )
    host = f"nullif(regexp_extract({_variant_text_sql('d.uri')}, {quote_literal(HOST_PATTERN)}, 1), '')"
    source = f"coalesce(nullif({_variant_text_sql('d.domain')}, ''), {host}, {quote_literal(UNKNOWN_SOURCE)})"
    return {
        "user_id": _payload_field_sql("userIamPrincipal"),
        "method": _payload_field_sql("logMetadata.methodName"),
        "engine_id": f"coalesce({_engine_id_sql(_payload_field_sql('logMetadata.name'))}, {page_engine})",
        "state": _payload_field_sql("response.answer.state"),
        "query_text": _payload_field_sql("request.query"),
        "question_text": _concat_texts_sql(parts, "\n"),
        "answer_text": f"coalesce({_concat_texts_sql(segments, '')}, array_max({plain_texts}))",
        "agent_ids": f"transform({agents}.agentId, a -> {_variant_text_sql('a')})",
        "sources": f"transform({citations}.documentMetadata, d -> {source})",
        "source_count": f"bigint(size({_grounding_array_sql('references', '')}))",
        "page_engine_id": page_engine,
        "page_agent_id": _payload_field_sql(f"{page_path}.agentInfo.agentId"),
        "page_type": _payload_field_sql(f"{page_path}.agentspacePageType"),
    }


def _inspection_columns(naming: LogNaming) -> dict[str, str]:
    def field_equals_sql(path: str, expected: str) -> str:
        return f"{_payload_field_sql(f'sanitizationResult.{path}')} <=> {quote_literal(expected)}"

    threat_flags = {
        name: field_equals_sql(f"filterResults.{path}.matchState", MATCH_FOUND)
        for name, path in THREAT_PATHS.items()
    }
    return threat_flags | {
        "template_id": _label_sql("resource.labels", "template_id"),
        "operation": _payload_field_sql("operationType"),
        "block_verdict": field_equals_sql("sanitizationVerdict", naming.block_verdict),
        "match_found": field_equals_sql("filterMatchState", MATCH_FOUND),
    }


def _variant_text_sql(variant: str, path: str = "$") -> str:
    """Build SQL that extracts a variant scalar as a string, consistent with `Json.text`."""
    as_binary, as_double, as_string = (
        f"try_variant_get({variant}, {quote_literal(path)}, '{data_type}')"
        for data_type in ("binary", "double", "string")
    )
    return f"coalesce(string({as_binary}), if({as_double} IS NULL, NULL, {as_string}))"


def _payload_field_sql(path: str) -> str:
    return _variant_text_sql("payload", f"$[0].{path}")


def _label_sql(column: str, key: str) -> str:
    """Build SQL that extracts a label: by substring for plain JSON objects, else by parsing."""
    value = _variant_text_sql("parsed", f'$[0]["{key}"]')
    key_prefix = quote_literal(f'"{key}":"')
    parsed_value = f"transform(array({document_sql(column)}), parsed -> {value})[0]"
    substring = (
        f"""substring_index(substring_index({column}, {key_prefix}, -1), '"', 1)"""
    )
    fast_path_value = f"if(contains({column}, {key_prefix}), {substring}, NULL)"
    is_plain_object = f"{column} RLIKE {quote_literal(PLAIN_OBJECT)} AND {column} NOT RLIKE {quote_literal(_DUPLICATE_KEY_PATTERN)}"
    return f"if({is_plain_object}, {fast_path_value}, {parsed_value})"


def _payload_array_sql(path: str, struct_fields: str) -> str:
    return f"nvl(try_variant_get(payload, '$[0].{path}', 'array<struct<{struct_fields}>>'), array())"


def _grounding_array_sql(array_name: str, struct_fields: str) -> str:
    """Build SQL that flattens a grounding metadata array across all replies."""
    metadata_schema = (
        f"textGroundingMetadata: struct<{array_name}: array<struct<{struct_fields}>>>"
    )
    replies = _payload_array_sql(
        "response.answer.replies", f"groundedContent: struct<{metadata_schema}>"
    )
    return f"flatten(array_compact({replies}.groundedContent.textGroundingMetadata.{array_name}))"


def _engine_id_sql(resource_name: str) -> str:
    return f"nullif(regexp_extract({resource_name}, {quote_literal(ENGINE_PATTERN)}, 1), '')"


def _concat_texts_sql(texts: str, separator: str) -> str:
    concatenated = (
        f"if(size(present) > 0, array_join(present, {quote_literal(separator)}), NULL)"
    )
    return f"transform(array(array_compact({texts})), present -> {concatenated})[0]"


def _ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded to two decimal places, consistent with `rounded_ratio`."""
    numerator, denominator = (
        f"cast({operand} AS decimal(19))" for operand in (numerator, denominator)
    )
    return f"double(round(try_divide({numerator}, {denominator}), 2))"


def _percentage_sql(condition: str) -> str:
    return _ratio_sql(f"100 * count_if({condition})", "count(*)")


def _threat_counts_sql(threats: tuple[str, ...]) -> str:
    count_exprs = ", ".join(f"count_if({threat}) AS {threat}" for threat in threats)
    return f"SELECT day, {count_exprs} FROM log_findings GROUP BY day"


_QUERIES_SOURCE_SQL = (
    f"log_queries WHERE method IN ('{SEARCH_METHOD}', '{ASSISTANT_TURN_METHOD}')"
)
_TURNS_SOURCE_SQL = f"log_turns WHERE method = '{ASSISTANT_TURN_METHOD}'"
_IS_FAILED = f"severity IN {FAILURE_SEVERITIES}"
_MATCH_AGGREGATES_SQL = f"""count_if(match_found) AS blocked, count(*) AS inspected,
    {_percentage_sql("match_found")} AS block_pct"""
_TURN_AGGREGATES_SQL = f"""max(agent_id) AS agent_id,
    max(timestamp) FILTER (WHERE event = '{REQUEST_EVENT}') AS request_ts,
    max(timestamp) FILTER (WHERE event = '{RESPONSE_EVENT}') AS response_ts"""
_LATENCY_MS_SQL = "(unix_micros(response_ts) - unix_micros(request_ts)) div 1000"

LOG_VIEW_SQL = {
    "daily_queries": f"SELECT day, engine_id, count(*) AS queries FROM {_QUERIES_SOURCE_SQL} GROUP BY ALL",
    "daily_queries_by_method": f"""
        SELECT day, method, count(*) AS calls FROM {_QUERIES_SOURCE_SQL} GROUP BY ALL""",
    "daily_agent_calls": f"SELECT day, count(*) AS agent_calls FROM {_TURNS_SOURCE_SQL} GROUP BY day",
    "queries_per_user": f"""
        SELECT user_id, count_if(method = '{ASSISTANT_TURN_METHOD}') AS agent_calls,
          count_if(method = '{SEARCH_METHOD}') AS searches, count(*) AS total_queries
        FROM {_QUERIES_SOURCE_SQL} GROUP BY user_id""",
    "daily_active_users": f"""
        SELECT day, count(DISTINCT user_id) AS active_users, count(*) AS queries,
          {_ratio_sql("count(*)", "count(DISTINCT user_id)")} AS queries_per_user
        FROM {_QUERIES_SOURCE_SQL} GROUP BY day""",
    "daily_failure_rate": f"""
        SELECT day, count_if({_IS_FAILED}) AS failures, count(*) AS total,
          {_percentage_sql(_IS_FAILED)} AS failure_pct
        FROM log_calls GROUP BY day""",
    "answer_state_daily": f"""
        SELECT day, nvl(state, '{UNKNOWN_STATE}') AS state, count(*) AS n
        FROM {_TURNS_SOURCE_SQL} GROUP BY ALL""",
    "hourly_heatmap": f"""
        SELECT date_format(timestamp, 'EEEE') AS weekday, bigint(hour(timestamp)) AS hour_of_day,
          count(*) AS queries
        FROM {_QUERIES_SOURCE_SQL} GROUP BY ALL""",
    "user_activity_detail": f"""
        SELECT timestamp, day, user_id, method, nvl(state, '') AS state, source_count, severity
        FROM {_QUERIES_SOURCE_SQL}""",
    "search_queries": f"""
        SELECT timestamp, day, engine_id, user_id, query_text, trace
        FROM log_searches WHERE method = '{SEARCH_METHOD}'""",
    "user_questions": f"""
        SELECT timestamp, day, engine_id, user_id, question_text, answer_text, trace
        FROM log_questions WHERE method = '{ASSISTANT_TURN_METHOD}'""",
    "guardrail_block_daily": f"SELECT day, operation, {_MATCH_AGGREGATES_SQL} FROM log_inspections GROUP BY ALL",
    "guardrail_threats_daily": _threat_counts_sql(HARMFUL_CONTENT_THREATS),
    "guardrail_threats_long": f"""
        SELECT * FROM ({_threat_counts_sql(THREATS)})
        UNPIVOT (threat_count FOR threat_type IN ({", ".join(THREATS)}))""",
    "guardrail_by_client": f"""
        SELECT day, client_name, operation, template_id, {_MATCH_AGGREGATES_SQL}
        FROM log_inspections GROUP BY ALL""",
    "guardrail_verdict_daily": """
        SELECT day, operation, count(*) AS checks, count_if(block_verdict) AS blocked,
          count_if(prompt_injection) AS injection_attempts
        FROM log_inspections GROUP BY ALL""",
    "agent_usage_daily": """
        SELECT day, engine_id, agent_id, count(*) AS calls, count(DISTINCT user_id) AS users
        FROM log_agent_choices LATERAL VIEW explode(agent_ids) AS agent_id GROUP BY ALL""",
    "agent_page_views": f"""
        SELECT day, page_engine_id AS engine_id, page_agent_id AS agent_id, page_type,
          count(*) AS views, count(DISTINCT user_id) AS users
        FROM log_page_events WHERE method = '{PAGE_EVENT_METHOD}' AND page_agent_id IS NOT NULL
        GROUP BY ALL""",
    "response_latency_daily": f"""
        SELECT date_trunc('day', response_ts) AS day, agent_id, count(*) AS responses,
          {_ratio_sql(f"percentile_approx({_LATENCY_MS_SQL}, 0.5)", "1000")} AS p50_sec,
          {_ratio_sql(f"percentile_approx({_LATENCY_MS_SQL}, 0.95)", "1000")} AS p95_sec
        FROM (SELECT {_TURN_AGGREGATES_SQL} FROM log_events WHERE {_IS_TURN_EVENT} GROUP BY trace)
        WHERE response_ts >= request_ts GROUP BY ALL""",
    "user_agent_trace": f"""
        SELECT date_trunc('day', nvl(request_ts, response_ts)) AS day, user_id, agent_id,
          count(*) AS turns,
          {_ratio_sql(f"sum({_LATENCY_MS_SQL})", f"1000 * count({_LATENCY_MS_SQL})")} AS avg_latency_sec
        FROM (SELECT trace, {_TURN_AGGREGATES_SQL} FROM log_events WHERE {_IS_MODEL_EVENT} GROUP BY trace)
        JOIN (SELECT trace, max(user_id) AS user_id FROM log_activity GROUP BY trace) USING (trace)
        GROUP BY ALL""",
    "grounding_sources": """
        SELECT source, count(*) AS citations
        FROM log_citations LATERAL VIEW explode(sources) AS source GROUP BY source""",
    "grounding_coverage_daily": f"""
        SELECT day, count(*) AS answers, count_if(source_count > 0) AS grounded_answers,
          {_percentage_sql("source_count > 0")} AS grounded_pct,
          {_ratio_sql("sum(source_count)", "count(*)")} AS avg_sources_per_answer
        FROM {_TURNS_SOURCE_SQL} GROUP BY day""",
}

LABEL_VIEW_SQL = {
    "topic_distribution": """
        SELECT day, topic, count(*) AS n FROM label_source WHERE topic IS NOT NULL GROUP BY ALL""",
    "intent_distribution": """
        SELECT day, intent, count(*) AS n FROM label_source WHERE intent IS NOT NULL
        GROUP BY ALL""",
    "sentiment_daily": f"""
        SELECT day, count_if(sentiment = '{POSITIVE}') AS positive,
          count_if(sentiment = '{NEUTRAL}') AS neutral,
          count_if(sentiment = '{NEGATIVE}') AS negative,
          {_percentage_sql(f"sentiment = '{NEGATIVE}'")} AS negative_pct
        FROM label_source GROUP BY day""",
}
