"""Call a remote service from Spark tasks with rate limiting, retries and a circuit breaker.

This module is pickled by value, so executors do not need this package installed.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any, NamedTuple

from pyspark import cloudpickle

# Auth and throttling statuses, which are unrelated to the request payload.
CALLER_ERROR_STATUSES = UNAUTHENTICATED, FORBIDDEN, TOO_MANY_REQUESTS = 401, 403, 429

CALL_COLUMNS = """
    http_status int, error string, attempts int, started_at timestamp, ended_at timestamp, is_outage boolean
"""


class ServiceUnavailableError(RuntimeError):
    """Raised when a job stops calling a service. Responses received so far are kept, and the job can be resumed."""


@dataclass(frozen=True)
class Limits:
    """Job-wide rate limits and retry settings for a service, and the seconds of work that an interruption may lose.

    Retries and probes use exponential backoff, so ten probes span about eight minutes by default.
    Actual throughput may be far below the rate limit, so each wave (a batch of calls) is also capped at about
    ``keys_per_task`` keys per connection. The remaining keys are processed in later waves.
    """

    keys_per_request: int = 100
    requests_per_second: float = 20.0
    n_connections: int = 8
    max_attempts: int = 3
    first_backoff_seconds: float = 1.0
    failures_before_probe: int = 12
    max_probes: int = 4
    seconds_per_wave: float = 120.0
    keys_per_task: int = 50_000

    @property
    def requests_per_wave(self) -> int:
        return self._within_tasks(
            round(self.requests_per_second * self.seconds_per_wave)
        )

    @property
    def keys_per_wave(self) -> int:
        return self._within_tasks(self.requests_per_wave * self.keys_per_request)

    def _within_tasks(self, n_keys: int) -> int:
        return max(1, min(n_keys, self.n_connections * self.keys_per_task))


class Request(NamedTuple):
    """``send`` returns the HTTP status and body, or raises. ``read`` parses the body, returning None if unusable."""

    send: Callable[[], tuple[int, str]]
    read: Callable[[str], Any] = lambda body: body


class CallResult(NamedTuple):
    """The result of a request. ``is_outage`` is true if it failed or was skipped because the service is down."""

    body: str | None
    content: Any
    http_status: int | None
    error: str | None
    attempts: int
    started_at: datetime
    ended_at: datetime
    is_outage: bool


class Connection:
    """A per-task client that enforces its share of the rate limit and acts as a circuit breaker.

    A failure can be caused by the request or by the service, so after several consecutive failures the connection
    sends a known-good ``probe`` as a health check. While the service is unresponsive or the probe fails with the same
    status, the connection backs off and probes again. If the service recovers, requests resume. Otherwise the breaker
    opens and no more requests are sent.
    """

    def __init__(self, limits: Limits) -> None:
        self._limits = limits
        self._next_turn = 0.0
        self._n_failures = 0
        self.outage: str | None = None

    def call(
        self,
        request: Request,
        probe: Request,
        retry_on_error: bool = True,
        is_last: bool = False,
    ) -> CallResult:
        """Send a request, retrying on HTTP 429 and, if ``retry_on_error`` is set, on transport errors and HTTP 5xx.

        If ``is_last`` is set, no later failure could reveal an outage, so an unresponsive service is probed
        immediately.
        """
        if self.outage:
            now = datetime.now(timezone.utc)
            return CallResult(None, None, None, self.outage, 0, now, now, True)
        result = self._persist(request, retry_on_error)
        self._n_failures = self._n_failures + result.attempts if result.error else 0
        force_probe = result.http_status == UNAUTHENTICATED or (
            is_last and not _is_service_responsive(result.http_status)
        )
        if self._n_failures < self._limits.failures_before_probe and not force_probe:
            return result
        self._n_failures = 0
        for probe_result in self._attempts(probe, self._limits.max_probes):
            if not probe_result.error or (
                _is_service_responsive(probe_result.http_status)
                and probe_result.http_status != result.http_status
            ):
                return (
                    result
                    if probe_result.attempts == 1
                    else self._persist(request, retry_on_error)
                )
        self.outage = f"the service is down (status {probe_result.http_status}, {probe_result.error})"
        return result._replace(error=self.outage, is_outage=True)

    def _persist(self, request: Request, retry_on_error: bool) -> CallResult:
        for result in self._attempts(request, self._limits.max_attempts):
            is_transient_error = result.http_status is None or result.http_status >= 500
            if not (
                result.http_status == TOO_MANY_REQUESTS
                or (retry_on_error and is_transient_error)
            ):
                break
        return result

    def _attempts(self, request: Request, max_attempts: int) -> Iterator[CallResult]:
        """Lazily send the request and yield one result per attempt, with rate limiting and exponential backoff."""
        limits, started_at = self._limits, None
        for attempt in range(max(1, max_attempts)):
            backoff = attempt and limits.first_backoff_seconds * 2 ** (attempt - 1)
            time.sleep(max(backoff, self._next_turn - time.monotonic()))
            self._next_turn = (
                time.monotonic() + limits.n_connections / limits.requests_per_second
            )
            started_at = started_at or datetime.now(timezone.utc)
            try:
                status, body = request.send()
                error = "refused" if status >= 400 else None
            except Exception as exc:
                status, body, error = None, None, f"{type(exc).__name__}: {exc}"
            ended_at = datetime.now(timezone.utc)
            content = None if error else request.read(body)
            error = error or ("unusable answer" if content is None else None)
            yield CallResult(
                body, content, status, error, attempt + 1, started_at, ended_at, False
            )


def _is_service_responsive(status: int | None) -> bool:
    return status is not None and status < 500 and status not in CALLER_ERROR_STATUSES


cloudpickle.register_pickle_by_value(sys.modules[__name__])
