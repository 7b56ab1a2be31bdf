"""Parse guardrail inspections into typed rows. This module encapsulates their payload schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.json_values import (
    document,
    label_of,
    may_mention,
    text_of,
    with_json_fields,
)
from askledger.functions.reuse import reused
from askledger.operators.families import get_guardrail_entries
from askledger.schemas import ENTRY_KEY_COLUMNS
from askledger.vocabulary import DEFAULT_NAMING, LogNaming

# Each threat's result path under `sanitizationResult.filterResults`, and the state that marks a match.
THREAT_PATHS = {
    "dangerous": "rai.raiFilterResult.raiFilterTypeResults.dangerous",
    "harassment": "rai.raiFilterResult.raiFilterTypeResults.harassment",
    "hate_speech": "rai.raiFilterResult.raiFilterTypeResults.hate_speech",
    "sexually_explicit": "rai.raiFilterResult.raiFilterTypeResults.sexually_explicit",
    "csam": "csam.csamFilterFilterResult",
    "prompt_injection": "pi_and_jailbreak.piAndJailbreakFilterResult",
}
MATCH_FOUND = "MATCH_FOUND"

THREATS = tuple(THREAT_PATHS)
HARMFUL_CONTENT_THREATS = tuple(
    threat for threat in THREATS if threat != "prompt_injection"
)

# Parsed columns exposed to users.
FLAT_INSPECTION_COLUMNS = (
    *ENTRY_KEY_COLUMNS,
    *(
        "client_name",
        "user_traffic",
        "template_id",
        "operation",
        "verdict",
        "match_found",
    ),
    *THREATS,
)


def parse_inspections(logs: DataFrame, naming: LogNaming = DEFAULT_NAMING) -> DataFrame:
    """Return one row per inspection of a prompt or answer fragment, across all clients.

    In addition to the entry key, `receive_timestamp` and `day`, the columns are:

    - `client_name`, and `user_traffic` (true if that client is user-facing).
    - `template_id` (the applied policy) and `operation` (prompt or response inspection).
    - `match_found` (true if any filter matched), and one flag for each of `THREATS`.
    - `verdict`, and `block_verdict` (true if the text was blocked). A match does not imply a block.

    Flags are never null. A filter on `user_traffic` is applied before payloads are parsed.
    """
    return _parse_inspection_fields(
        logs, naming, _outcome_fields(naming.block_verdict) | _match_flags()
    )


def findings(logs: DataFrame, naming: LogNaming = DEFAULT_NAMING) -> DataFrame:
    """Return `parse_inspections` rows without the policy, operation and verdict, at much lower cost.

    Most inspections have no match, which is detectable in the raw JSON, so few payloads are parsed.
    """
    candidate_payload = F.when(
        may_mention("json_payload", MATCH_FOUND), F.col("json_payload")
    )
    return _parse_inspection_fields(
        logs.withColumn("json_payload", candidate_payload), naming, _match_flags()
    )


def _parse_inspection_fields(
    logs: DataFrame, naming: LogNaming, fields: dict[str, Column]
) -> DataFrame:
    return with_json_fields(
        get_guardrail_entries(logs, naming), "json_payload", fields
    ).selectExpr(
        *ENTRY_KEY_COLUMNS,
        "receive_timestamp",
        "day",
        "client_name",
        "user_traffic",
        *fields,
    )


@reused
def _outcome_fields(block_verdict: str) -> dict[str, Column]:
    verdict = document().at("sanitizationResult.sanitizationVerdict")
    return {
        "template_id": label_of("resource.labels", "template_id"),
        "operation": text_of("operationType"),
        "verdict": verdict.text(),
        "block_verdict": verdict.equals(block_verdict),
    }


@reused
def _match_flags() -> dict[str, Column]:
    result = document().at("sanitizationResult")
    threat_flags = {
        threat: result.at(f"filterResults.{path}.matchState").equals(MATCH_FOUND)
        for threat, path in THREAT_PATHS.items()
    }
    return {
        "match_found": result.at("filterMatchState").equals(MATCH_FOUND),
        **threat_flags,
    }
