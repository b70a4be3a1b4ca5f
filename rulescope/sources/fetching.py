"""HTTP access to the publisher through a caller-supplied fetcher."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.parse import urlsplit


class Response(NamedTuple):
    """An HTTP response. The status is None after a timeout or connection error."""

    status: int | None
    body: bytes | None = None


# Takes a URL and yields one response per attempt. Callers stop iterating at the first successful
# response, so the fetcher owns the retry and backoff policy. It must be picklable because it is
# sent to the executors.
Fetcher = Callable[[str], Iterable[Response]]


class FetchError(RuntimeError):
    """Raised when no attempt returns a usable response."""


def fetch_body(fetcher: Fetcher, url: str) -> bytes:
    """Return the body of the first non-empty response with status 200."""
    statuses = []
    for response in fetcher(url):
        if response.status == HTTPStatus.OK and response.body:
            return response.body
        statuses.append(response.status)
    raise FetchError(f"No usable response from {url}; statuses were {statuses}")


@dataclass(frozen=True)
class HttpFetcher:
    """HTTP fetcher with exponential backoff. 4xx responses other than 429 are not retried."""

    attempts: int = 4
    timeout_seconds: float = 60
    first_pause_seconds: float = 1

    def __call__(self, url: str) -> Iterator[Response]:
        """Request an HTTP(S) URL. Other schemes are rejected because URLs come from ingested data."""
        if urlsplit(url).scheme not in ("http", "https"):
            raise FetchError(f"Not an HTTP address: {url}")
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            status, _ = response = self._request(url)
            yield response
            if status in range(400, 500) and status != HTTPStatus.TOO_MANY_REQUESTS:
                return

    def _request(self, url: str) -> Response:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return Response(response.status, response.read())
        except urllib.error.HTTPError as error:
            return Response(error.code)
        except (OSError, HTTPException):
            return Response(None)
