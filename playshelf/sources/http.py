"""The polite HTTP client that runs inside tasks.

The module is shipped inside the tasks that use it, so executors do not need this package installed.
"""

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Statuses after which a request is tried again (as it is after a timeout), and how often.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
MAX_REQUEST_RETRIES = 5

# A status and a body. Both are None if the service did not answer.
HttpResponse = tuple[int | None, str | None]


def http_get(url: str, timeout_seconds: float) -> HttpResponse:
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status or 200, response.read().decode(errors="replace")
    except HTTPError as refusal:
        refusal.close()
        return refusal.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class RateLimitedClient:
    """One lane of requests. It pauses before each, and doubles its wait after every failure."""

    pause_seconds: float = 2.0
    backoff_seconds: float = 2.0
    timeout_seconds: float = 20.0
    get: Callable[[str, float], HttpResponse] = http_get

    def attempts(self, url: str) -> Iterator[dict]:
        """Ask for `url` until the answer is final or the retries are used up; report every try."""
        wait = self.pause_seconds
        for attempt in range(MAX_REQUEST_RETRIES + 1):
            if wait:
                time.sleep(wait)
            status, body = self.get(url, self.timeout_seconds)
            now = datetime.now(UTC)
            yield {
                "attempt": attempt,
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }
            if status is not None and status not in RETRYABLE_STATUSES:
                return
            wait = max(self.pause_seconds, self.backoff_seconds * 2**attempt)
