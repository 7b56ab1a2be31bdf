"""Test data builders for log entries and labels. All users, questions and answers are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askledger.models.generation import register_module_by_value
from askledger.operators.questions import LABELLING_INSTRUCTION
from askledger.schemas import LABEL_SCHEMA, LOG_ENTRY_SCHEMA

register_module_by_value(__name__)

PROMPT_OPERATION = "SANITIZE_USER_PROMPT"
RESPONSE_OPERATION = "SANITIZE_MODEL_RESPONSE"
BUSINESS_CLIENT = "ASSISTANT_BUSINESS"
NON_BUSINESS_CLIENT = "ASSISTANT_NON_BUSINESS"

_ids = count()


def at(moment: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(moment).replace(tzinfo=UTC)
        if isinstance(moment, str)
        else moment
    )


def unflatten(**values_by_path) -> dict:
    """Build a nested dict from dotted paths, omitting None values."""
    root: dict = {}
    for path, value in values_by_path.items():
        if value is not None:
            *parents, leaf = path.split(".")
            node = root
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = value
    return root


def make_entry(
    log_id: str, event_time, payload=None, delay=timedelta(seconds=1), **columns
) -> dict:
    return {
        "timestamp": at(event_time),
        "receive_timestamp": at(event_time) + delay,
        "log_name": f"projects/p/logs/svc%2F{log_id}",
        "insert_id": f"id{next(_ids)}",
        "severity": "INFO",
        "json_payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **columns,
    }


def make_api_call(
    event_time, method, user=None, engine=None, fields=None, **columns
) -> dict:
    name = engine and f"projects/p/engines/{engine}/assistants/a"
    header = {
        "userIamPrincipal": user,
        "logMetadata.methodName": method,
        "logMetadata.name": name,
    }
    return make_entry(
        "user_activity", event_time, unflatten(**header, **(fields or {})), **columns
    )


def search(
    event_time, text="holiday rules", user="ann", engine="e1", **columns
) -> dict:
    return make_api_call(
        event_time, "Search", user, engine, {"request.query": text}, **columns
    )


def make_turn(
    event_time,
    *parts,
    user="ann",
    engine="e1",
    state=None,
    agents=None,
    replies=None,
    **columns,
) -> dict:
    fields = {
        "request.query": (
            {"parts": [unflatten(text=part) for part in parts]} if parts else {}
        ),
        "request.agentsSpec.agentSpecs": agents
        and [unflatten(agentId=agent) for agent in agents],
        "response.answer.state": state,
        "response.answer.replies": replies,
    }
    return make_api_call(event_time, "StreamAssist", user, engine, fields, **columns)


def reply(text=None, segments=None, citations=None) -> dict:
    content = {
        "content.text": text,
        "textGroundingMetadata.segments": segments
        and [
            unflatten(startIndex=start, text=segment_text)
            for start, segment_text in segments
        ],
        "textGroundingMetadata.references": citations
        and [unflatten(documentMetadata=citation or None) for citation in citations],
    }
    return {"groundedContent": unflatten(**content)}


def make_page_view(
    event_time, agent, user="ann", engine="e1", page_type="agent"
) -> dict:
    fields = {
        "request.userEvent.engine": f"projects/p/engines/{engine}",
        "request.userEvent.agentspaceInfo.agentInfo.agentId": agent,
        "request.userEvent.agentspaceInfo.agentspacePageType": page_type,
    }
    return make_api_call(event_time, "WriteUserEvent", user, fields=fields)


def make_event(name: str, event_time, trace, agent="core", **columns) -> dict:
    resource = {"type": "assistant", "labels": json.dumps(unflatten(agent_id=agent))}
    labels = json.dumps({"event.name": name})
    return make_entry(
        name, event_time, trace=trace, labels=labels, resource=resource, **columns
    )


def make_request(event_time, trace, **columns) -> dict:
    return make_event("gen_ai.user.message", event_time, trace, **columns)


def make_response(event_time, trace, **columns) -> dict:
    return make_event("gen_ai.choice", event_time, trace, **columns)


def make_inspection(
    event_time,
    client=BUSINESS_CLIENT,
    operation=PROMPT_OPERATION,
    threats=(),
    stopped=False,
    **columns,
):
    path_overrides = {
        "csam": "csam.csamFilterFilterResult",
        "prompt_injection": "pi_and_jailbreak.piAndJailbreakFilterResult",
    }
    rai_prefix = "rai.raiFilterResult.raiFilterTypeResults"
    filter_paths = [
        path_overrides.get(threat, f"{rai_prefix}.{threat}") for threat in threats
    ]
    result = unflatten(
        filterMatchState="MATCH_FOUND" if threats else "NO_MATCH_FOUND",
        sanitizationVerdict="SANITIZATION_VERDICT_BLOCK" if stopped else None,
        **{f"filterResults.{path}.matchState": "MATCH_FOUND" for path in filter_paths},
    )
    envelope = {
        "labels": client and json.dumps({"guardrail.example/client_name": client}),
        "resource": {"type": "guardrail", "labels": '{"template_id": "tpl"}'},
    }
    payload = unflatten(operationType=operation, sanitizationResult=result)
    return make_entry(
        "sanitize_operations", event_time, payload, **(envelope | columns)
    )


def make_redelivery(
    original: dict, extra_delay=timedelta(minutes=1), **overrides
) -> dict:
    return {
        **original,
        "receive_timestamp": original["receive_timestamp"] + extra_delay,
        **overrides,
    }


def label(event_time, topic=None, intent=None, sentiment=None) -> dict:
    day = at(event_time).replace(hour=0, minute=0, second=0, microsecond=0)
    return dict(
        zip(LABEL_SCHEMA.names, (at(event_time), day, topic, intent, sentiment))
    )


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_logs_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    return create_df(spark, entries, LOG_ENTRY_SCHEMA)


def create_labels_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, LABEL_SCHEMA)


def create_df_from_columns(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def write_parquet_file(
    path: Path, rows: list[dict], schema: StructType = LOG_ENTRY_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


class EchoModel:
    """Fake model that returns each question as its topic and records every call in a file."""

    def __init__(self, journal: Path) -> None:
        self.journal = journal
        journal.touch()

    def complete(self, prompts, options):
        questions = [prompt.removeprefix(LABELLING_INSTRUCTION) for prompt in prompts]
        with self.journal.open("a") as journal:
            for question in questions:
                journal.write(json.dumps([question, vars(options)]) + "\n")
        return [json.dumps({"topic": question}) for question in questions]

    def calls(self) -> list[list]:
        return [json.loads(line) for line in self.journal.read_text().splitlines()]

    def questions(self) -> list[str]:
        return sorted(question for question, _ in self.calls())
