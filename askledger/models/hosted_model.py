"""Language model client for an HTTP chat-completions endpoint."""

import json
import os
import random
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from askledger.models.generation import GenerationOptions, register_module_by_value

register_module_by_value(__name__)

_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


def post(request: Request, timeout: float) -> bytes:
    """Send the request and return the response body."""
    with urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class HostedModel:
    """Client that sends one request per prompt, up to `concurrency` at a time per Spark task.

    The API key is read on the executors from the environment variable named by `key_variable`,
    so it never appears in query plans or logs. Transient errors are retried with exponential
    backoff and jitter. Persistent errors fail the job, because storing empty labels would prevent
    those questions from being reprocessed. Set `refusal_statuses` to the HTTP statuses the endpoint
    uses to reject an individual prompt for its content; those prompts return None.
    """

    url: str
    model: str
    key_variable: str | None = None
    concurrency: int = 8
    attempts: int = 6
    first_pause_sec: float = 1.0
    timeout_sec: float = 60.0
    refusal_statuses: tuple[int, ...] = ()
    transport: Callable[[Request, float], bytes] = post

    def complete(
        self, prompts: Sequence[str], options: GenerationOptions
    ) -> list[str | None]:
        with ThreadPoolExecutor(self.concurrency) as pool:
            return list(
                pool.map(
                    lambda prompt: self._ask(self._request(prompt, options)), prompts
                )
            )

    def _request(self, prompt: str, options: GenerationOptions) -> Request:
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "temperature": options.temperature,
            "max_tokens": options.max_output_tokens,
        }
        request = Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            api_key = os.environ[self.key_variable]
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        return request

    def _ask(self, request: Request) -> str | None:
        for attempt in range(self.attempts - 1):
            try:
                return self._ask_once(request)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(self.first_pause_sec * 2**attempt * random.uniform(0.5, 1.5))
        return self._ask_once(request)

    def _ask_once(self, request: Request) -> str | None:
        try:
            choices = json.loads(self.transport(request, self.timeout_sec))["choices"]
        except HTTPError as error:
            if error.code in self.refusal_statuses:
                return None
            raise
        return choices[0]["message"].get("content") if choices else None


def _is_retryable(error: OSError) -> bool:
    if isinstance(error, HTTPError):
        return (
            error.code in _RETRYABLE_STATUSES
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    return True
