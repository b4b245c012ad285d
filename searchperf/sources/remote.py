"""Call the remote API from Spark tasks.

Sites are fetched in parallel. Calls within a site must be sequential, since each response determines
whether there is another page and how much of the limit remains; the daily quota bounds that work.
"""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchperf.functions.ids import deterministic_id
from searchperf.schemas import API_CALL

# API quotas, and the retry count and delay for failed calls.
CALLS_PER_DAY = 2_000
CALLS_PER_MINUTE = 600
RETRIES = 3
RETRY_DELAY_SECONDS = 5

# Client errors: the API rejected the request, as opposed to throttling it or failing on the server.
NON_RETRYABLE_STATUSES = tuple(status for status in range(400, 500) if status != 429)

# Request body template for one page: start date, end date, page size and offset.
REQUEST_FORMAT = '{"startDate": "%s", "endDate": "%s", "dimensions": ["query", "page"], "rowLimit": %d, "startRow": %d}'

# Takes a site URL and a JSON request; returns the HTTP status and the body, both None after a timeout.
Transport = Callable[[str, str], tuple[int | None, str | None]]

_BATCH_CHARACTERS = 8 << 20


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, rate limit and retry settings for API calls.

    `calls_per_minute` is shared by all `tasks`. `calls_per_day` applies per site and Tokyo calendar day, across all
    fetches. Retrying client errors (`retry_refusals`) only helps if tokens or permissions are renewed between attempts.
    """

    tasks: int = 8
    calls_per_minute: float = CALLS_PER_MINUTE
    calls_per_day: int = CALLS_PER_DAY
    retries: int = RETRIES
    retry_delay_seconds: float = RETRY_DELAY_SECONDS
    retry_refusals: bool = False

    def gives_up_at(self, status: Column) -> Column:
        """Return whether this HTTP status is non-retryable under the policy."""
        return status.isin(*NON_RETRYABLE_STATUSES) & F.lit(not self.retry_refusals)


@dataclass(frozen=True)
class HttpTransport:
    """Transport that POSTs each request to `endpoint`, replacing `{site}` with the percent-encoded site URL.

    `headers` is called on the executor before every request, so it can supply short-lived tokens.
    """

    endpoint: str
    headers: Callable[[], dict[str, str]] = dict
    timeout_seconds: float = 120

    def __call__(self, site_url: str, request: str) -> tuple[int | None, str | None]:
        url = self.endpoint.format(site=urllib.parse.quote(site_url, safe=""))
        http_request = urllib.request.Request(
            url, request.encode(), {"Content-Type": "application/json"}
        )
        for name, value in self.headers().items():
            # Credentials must not be forwarded on a redirect to another host.
            http_request.add_unredirected_header(name, value)
        try:
            try:
                response = urllib.request.urlopen(
                    http_request, timeout=self.timeout_seconds
                )
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


def fetch_calls(
    pending: DataFrame, transport: Transport, policy: FetchPolicy
) -> DataFrame:
    """Paginate through the pending site-days and return every call made, in the `api_calls` schema.

    Each site-day starts at its `first_row`, and each site makes at most `calls_left` calls.

    Every evaluation calls the API again, so materialize the result before using it. A retried task repeats
    its calls, which are read-only, and only the output of the successful task attempt is stored.
    """
    call_schema = StructType([field for field in API_CALL if field.name != "call_id"])
    arrow_schema = to_arrow_schema(call_schema)

    def fetch_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _RateLimitedClient(transport, policy)
        buffer = []
        buffered_chars = 0
        for call in (
            call
            for batch in batches
            for site in batch.to_pylist()
            for call in client.site(site)
        ):
            buffer.append(call)
            buffered_chars += len(call["request"]) + len(call["body"] or "")
            if buffered_chars >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    sites = pending.groupBy(
        "site_id", "site_url", "batch_size", "daily_api_limit", "calls_left"
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("data_date", "first_row")), asc=False
        ).alias("days")
    )
    return to_call_log(
        sites.repartition(policy.tasks, "site_id").mapInArrow(fetch_sites, call_schema)
    )


def to_call_log(calls: DataFrame) -> DataFrame:
    """Add a deterministic `call_id` and select the columns of the `api_calls` schema."""
    call_id = deterministic_id("site_id", "request", "called_at", "http_status")
    return calls.withColumn("call_id", call_id).select(API_CALL.names)


class _RateLimitedClient:
    """API client that throttles one task's calls to its share of the rate limit."""

    def __init__(self, transport: Transport, policy: FetchPolicy):
        self._transport = transport
        self._policy = policy
        self._spacing = 60 * policy.tasks / policy.calls_per_minute
        self._next_slot = 0.0
        self._calls_left = 0

    def site(self, site: dict) -> Iterator[dict]:
        """Fetch a site's dates. Only non-empty pages count toward its limit, and a failure aborts only that date."""
        self._calls_left = site["calls_left"]
        pages_left = site["daily_api_limit"]
        page_size = site["batch_size"]
        for day in site["days"]:
            data_date = day["data_date"]
            start_row = day["first_row"]
            while pages_left:
                row_count = yield from self._page(
                    site, REQUEST_FORMAT % (data_date, data_date, page_size, start_row)
                )
                pages_left -= bool(row_count)
                if row_count is None or row_count < page_size:
                    break
                start_row += row_count

    def _page(self, site: dict, request: str) -> Generator[dict, None, int | None]:
        """Fetch one page with retries, yielding each attempt. Return its row count, or None if none succeeded."""
        for attempt in range(min(1 + self._policy.retries, self._calls_left)):
            self._wait(self._policy.retry_delay_seconds if attempt else 0)
            self._calls_left -= 1
            called_at = datetime.now(timezone.utc)
            status, body = self._transport(site["site_url"], request)
            yield dict(
                site_id=site["site_id"],
                called_at=called_at,
                request=request,
                http_status=status,
                body=body,
            )
            if status == 200 and (row_count := _count_records(body)) is not None:
                return row_count
            if status in NON_RETRYABLE_STATUSES and not self._policy.retry_refusals:
                break
        return None

    def _wait(self, min_delay: float) -> None:
        delay = max(min_delay, self._next_slot - time.monotonic())
        if delay > 0:
            time.sleep(delay)
        self._next_slot = time.monotonic() + self._spacing


def _count_records(body: str | None) -> int | None:
    """Count the records in a response body. Return None if landing would reject it, so the call can be retried."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def is_valid_record(row: object) -> bool:
        types = {
            "keys": [list],
            "clicks": [int],
            "impressions": [int],
            "position": [int, float],
        }
        return isinstance(row, dict) and all(
            row.get(name) is None or type(row[name]) in types[name] for name in types
        )

    try:
        rows = json.loads(body, parse_constant=reject_constant).get("rows")
    except (TypeError, ValueError, AttributeError):
        return None
    if rows is None:
        return 0
    return (
        len(rows)
        if isinstance(rows, list)
        and all(row is None or is_valid_record(row) for row in rows)
        else None
    )
