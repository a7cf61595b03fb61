"""Rate-limited HTTP client that sends classification requests from executors.

This module has no dependencies on the rest of the package and is pickled by value.
"""

import itertools
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple

# Retry policy, also used to resolve the outcomes of recorded responses.
OK = 200
RATE_LIMITED = 429
FIRST_SERVER_ERROR = 500
MAX_ATTEMPTS = 5
MAX_RATE_LIMIT_WAIT_SECONDS = 30.0

# Synthetic status logged when no HTTP response is received, so it is retried like a server error.
NETWORK_ERROR = 599


class Response(NamedTuple):
    http_status: int
    retry_after: float | None = None
    reply_text: str | None = None


Transport = Callable[[str], Response]


@dataclass(frozen=True)
class ChatEndpoint:
    """Transport that posts requests to a chat-completions URL.

    The API key is read from the named environment variable on the executor, so it never appears in
    a query plan or an event log.
    """

    url: str
    key_variable: str | None = None
    timeout_seconds: float = 30

    def __call__(self, body: str) -> Response:
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as resp:
                return Response(
                    resp.status, reply_text=_extract_message_content(resp.read())
                )
        except urllib.error.HTTPError as error:
            return Response(
                error.code, _parse_retry_after(error.headers.get("Retry-After"))
            )
        except (OSError, HTTPException):
            return Response(NETWORK_ERROR)


class ReplayTransport:
    """Transport that replays one request's recorded responses in attempt order.

    An attempt that was not recorded, or has no status, is treated as a network error.
    """

    def __init__(self, responses: list[dict] | None):
        self._responses = {
            response["attempt"]: response for response in responses or []
        }
        self._attempts = itertools.count()

    def __call__(self, body: str) -> Response:
        recorded = self._responses.get(next(self._attempts))
        if not recorded or recorded["http_status"] is None:
            return Response(NETWORK_ERROR)
        content = _extract_message_content(recorded["response_body"] or "")
        return Response(recorded["http_status"], recorded["retry_after"], content)


@dataclass(frozen=True)
class RateLimitedClient:
    """Client that throttles a single connection to at most one request per ``interval`` seconds."""

    transport: Transport
    interval: float
    sleep: Callable[[float], None] = time.sleep

    def exchange(self, body: str) -> Iterator[Response]:
        """Send a request, yielding each response until one is non-retryable or retries run out."""
        for attempt in range(MAX_ATTEMPTS):
            next_request_time = time.monotonic() + self.interval
            response = self.transport(body)
            retry_delay = _get_retry_delay(response, attempt)
            sleep_seconds = max(retry_delay or 0, next_request_time - time.monotonic())
            if sleep_seconds > 0:
                self.sleep(sleep_seconds)
            yield response
            if retry_delay is None:
                return


def _get_retry_delay(response: Response, attempt: int) -> float | None:
    if response.http_status == RATE_LIMITED and response.retry_after is not None:
        return min(response.retry_after, MAX_RATE_LIMIT_WAIT_SECONDS)
    retryable = (
        response.http_status == RATE_LIMITED
        or response.http_status >= FIRST_SERVER_ERROR
    )
    return 2.0**attempt if retryable else None


def _parse_retry_after(header: str | None) -> float | None:
    try:
        return max(0.0, float(header))
    except (TypeError, ValueError):
        return None


def _extract_message_content(body: bytes | str) -> str | None:
    try:
        content = json.loads(body)["choices"][0]["message"]["content"]
    except (ValueError, LookupError, TypeError):
        return None
    return content if isinstance(content, str) else None
