"""Client for fetching the pages of a listing from a paginated API."""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from hashlib import blake2b
from http.client import HTTPException
from itertools import count, islice
from operator import getitem
from typing import NamedTuple
from urllib.error import HTTPError

from lakeloom.context import TIME_FORMAT, utc_now
from lakeloom.settings import ApiSource, RequestStyle
from lakeloom.sources.api import MAX_ATTEMPTS


class PageRequest(NamedTuple):
    """One attempt to fetch a page. ``parameters`` come from the listing, and ``page_num`` uses the API's numbering."""

    url: str
    parameters: Mapping[str, object]
    page_num: int
    attempt: int
    style: RequestStyle

    def build(self) -> urllib.request.Request:
        """Build the HTTP request."""
        style = self.style
        parameters = {**self.parameters, style.page_key: self.page_num}
        if style.kind == "query":
            url = (
                self.url
                + ("&" if "?" in self.url else "?")
                + urllib.parse.urlencode(parameters, doseq=True)
            )
            return urllib.request.Request(url, headers=dict(style.headers))
        content_type = {"json": "application/json", "text": "text/plain"}[style.kind]
        body = (style.body_prefix + json.dumps(parameters)).encode()
        return urllib.request.Request(
            self.url, body, {"Content-Type": content_type, **style.headers}
        )


# Returns the response status and body.
Transport = Callable[[PageRequest], tuple[int | None, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests over HTTP. ``sign`` may modify each just before it is sent, so retries get a fresh signature."""

    sign: Callable[[urllib.request.Request], None] | None = None
    timeout_seconds: float = 60

    def __call__(self, page: PageRequest) -> tuple[int, str]:
        request = page.build()
        if self.sign:
            self.sign(request)
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")


class Listing(NamedTuple):
    """A paginated query for an entity: one endpoint, optionally scoped to a key and a half-open time window."""

    entity: str
    api: ApiSource
    endpoint: str
    listing_key: str | None = None
    window_start: datetime | None = None
    window_end: datetime | None = None

    @property
    def url(self) -> str:
        return self.api.url.rstrip("/") + self.endpoint

    @property
    def parameters(self) -> dict[str, object]:
        api = self.api
        parameters = dict(self.api.parameters)
        if api.page_size_key:
            parameters[api.page_size_key] = api.page_size
        if api.per_key:
            parameters[api.per_key.parameter] = self.listing_key
        if api.window:
            parameters[api.window.start_key] = f"{self.window_start:{TIME_FORMAT}}"
            parameters[api.window.end_key] = f"{self.window_end:{TIME_FORMAT}}"
        return parameters

    @property
    def listing_id(self) -> int:
        hash_input = json.dumps([self.entity, self.url, self.parameters]).encode()
        return int.from_bytes(blake2b(hash_input, digest_size=8).digest(), signed=True)


class PageRange(NamedTuple):
    """A range of a listing's pages, with offset ``skipped`` and limit ``pages`` (``None`` for no limit)."""

    listing: Listing
    skipped: int = 0
    pages: int | None = None


class Attempt(NamedTuple):
    """The result of one request. Only valid responses have a ``records`` count and, if reported, a ``total``."""

    page_num: int
    attempt: int
    fetched_at: datetime
    http_status: int | None
    body: str | None
    records: int | None
    total: int | None


def _parse_record_counts(
    body: str | None, api: ApiSource
) -> tuple[int | None, int | None]:
    record_count = total = None
    with suppress(TypeError, ValueError, LookupError, OverflowError, RecursionError):
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        envelope = json.loads(body, parse_constant=int)
        if isinstance(envelope[api.records_key], list):
            record_count = len(envelope[api.records_key])
            total = min(
                int(reduce(getitem, api.total_path.split("."), envelope)), 2**63 - 1
            )
    # Some APIs report -1 when the total is unknown.
    return record_count, None if total and total < 0 else total


@dataclass(frozen=True)
class ApiClient:
    """API client with a configurable transport, task concurrency and retry policy."""

    transport: Transport = HttpTransport()
    concurrency: int = 8
    retry_seconds: float = 5
    max_attempts: int = MAX_ATTEMPTS

    def walk(self, page_range: PageRange) -> Iterator[Attempt]:
        """Fetch pages in order until one is empty or exhausts its retries, or the reported total is reached."""
        records_fetched = 0
        for page_num in islice(
            count(page_range.listing.api.request.first_page + page_range.skipped),
            page_range.pages,
        ):
            for attempt in self._attempts(page_range.listing, page_num):
                yield attempt
            records_fetched += attempt.records or 0
            if not attempt.records or (
                attempt.total is not None and records_fetched >= attempt.total
            ):
                return

    def _attempts(self, listing: Listing, page_num: int) -> Iterator[Attempt]:
        for attempt_num in range(1, self.max_attempts + 1):
            if attempt_num > 1:
                time.sleep(self.retry_seconds)
            request = PageRequest(
                listing.url,
                listing.parameters,
                page_num,
                attempt_num,
                listing.api.request,
            )
            try:
                status, body = self.transport(request)
            except (OSError, HTTPException):
                status, body = None, None
            record_count, total = _parse_record_counts(
                body if status == 200 else None, listing.api
            )
            yield Attempt(
                page_num, attempt_num, utc_now(), status, body, record_count, total
            )
            if record_count is not None:
                return
