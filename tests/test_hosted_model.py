"""Test the hosted model against a mock endpoint, without network calls."""

import json
from urllib.error import HTTPError, URLError

import pytest

from askledger.models.generation import DEFAULT_OPTIONS
from askledger.models.hosted_model import HostedModel
from askledger.plans.labelling import Labeller, label_questions
from tests.builders import create_logs_df, search
from tests.comparison import assert_rows_equal
from tests.two_days import MON

URL = "https://model.example/v1/chat/completions"


class ScriptedEndpoint:
    """Mock transport that replays the given completions, HTTP error codes or exceptions in order."""

    def __init__(self, *outcomes):
        self.outcomes = list(outcomes)
        self.requests = []

    def __call__(self, request, timeout):
        self.requests.append(request)
        outcome = self.outcomes.pop(0)
        if isinstance(outcome, str):
            return json.dumps({"choices": [{"message": {"content": outcome}}]}).encode()
        raise (
            HTTPError(URL, outcome, "scripted", {}, None)
            if isinstance(outcome, int)
            else outcome
        )


def request_completion(endpoint, **model_kwargs):
    model = HostedModel(
        URL, "small", first_pause_sec=0, transport=endpoint, **model_kwargs
    )
    return model.complete(["a prompt"], DEFAULT_OPTIONS)


def test_request_includes_prompt_options_and_api_key(monkeypatch):
    # Dummy API key, not a real credential.
    monkeypatch.setenv("MODEL_KEY", "not-a-key")
    endpoint = ScriptedEndpoint("a reply")
    assert request_completion(endpoint, key_variable="MODEL_KEY") == ["a reply"]
    [request] = endpoint.requests
    assert request.get_header("Authorization") == "Bearer not-a-key"
    assert json.loads(request.data) == {
        "model": "small",
        "messages": [{"role": "user", "content": "a prompt"}],
        "temperature": 0.0,
        "max_tokens": 100,
    }


def test_transient_errors_are_retried():
    assert request_completion(
        ScriptedEndpoint(429, 503, URLError("no route"), "at last")
    ) == ["at last"]


@pytest.mark.parametrize("outcomes", [(401,), (400,), (503, 503, 503)])
def test_raises_on_non_retryable_error_or_exhausted_retries(outcomes):
    endpoint = ScriptedEndpoint(*outcomes)
    with pytest.raises(HTTPError):
        request_completion(endpoint, attempts=3)
    assert len(endpoint.requests) == len(outcomes)


def test_refused_prompt_returns_none():
    assert request_completion(ScriptedEndpoint(400), refusal_statuses=(400,)) == [None]


def test_labelling_job_calls_hosted_model_from_spark_tasks(spark, labels):
    def echo_last_word_as_topic(request, timeout):
        topic = json.loads(request.data)["messages"][0]["content"].split()[-1]
        return json.dumps(
            {"choices": [{"message": {"content": json.dumps({"topic": topic})}}]}
        )

    labeller = Labeller(HostedModel(URL, "small", transport=echo_last_word_as_topic))
    inserted_df = label_questions(
        create_logs_df(spark, [search(MON, "about 급여")]), labels, labeller
    )
    assert_rows_equal(inserted_df, [(MON, MON, "급여", None, None)])
