"""Constants for the literal values used in the logs and the label table."""

from dataclasses import dataclass

# Assistant API methods. Searches and assistant turns both count as queries.
SEARCH_METHOD = "Search"
ASSISTANT_TURN_METHOD = "StreamAssist"
PAGE_EVENT_METHOD = "WriteUserEvent"

# Severities that mark a call as failed.
FAILURE_SEVERITIES = ("ERROR", "CRITICAL", "ALERT", "EMERGENCY")

# Placeholder for a user, question or answer that an app is not allowed to log.
REDACTION_MARKER = "<elided>"

# Events that start and end a turn. Each is both a log name suffix and an event label.
REQUEST_EVENT = "gen_ai.user.message"
RESPONSE_EVENT = "gen_ai.choice"

# Stored intent labels: question, request, small talk, complaint, other.
INTENTS = ("질문", "요청", "잡담", "불만", "기타")

# Stored sentiment labels.
POSITIVE = "긍정"
NEUTRAL = "중립"
NEGATIVE = "부정"
SENTIMENTS = (POSITIVE, NEUTRAL, NEGATIVE)


@dataclass(frozen=True)
class LogNaming:
    """Deployment-specific names. All are matched literally."""

    activity_log: str = "user_activity"
    guardrail_log: str = "sanitize_operations"
    api_error_log: str = "api_errors"
    client_label: str = "guardrail.example/client_name"
    user_client_prefix: str = "ASSISTANT"
    own_client: str = "MODEL_API"
    block_verdict: str = "SANITIZATION_VERDICT_BLOCK"


DEFAULT_NAMING = LogNaming()
