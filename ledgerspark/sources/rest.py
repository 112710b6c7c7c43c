"""Fetch paginated JSON APIs on the executors, respecting each API's rate limit."""

from __future__ import annotations

import math
import sys
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerspark.errors import IngestError
from ledgerspark.runtime import (
    materialize_with_metrics,
    new_scratch_path,
    get_shuffle_partitions,
)
from ledgerspark.sources.envelopes import parse_responses
from ledgerspark.sources.pages import EXTRACT_KEY, PAGE_KEY, PageSource

# Endpoint URLs: one row per source and endpoint.
ADDRESS_SCHEMA = "source_name string, endpoint string, url string"

# Takes a URL and a timeout in seconds; returns the HTTP status and the body.
Transport = Callable[[str, float], tuple[int, str | None]]

# Interleave sources within a task, so it can call the others while one is being throttled.
REQUEST_ORDER = ("endpoint", "request_year", "page_number", "source_name")

_FETCHED_SCHEMA = pa.schema(
    {
        "source_name": pa.string(),
        "endpoint": pa.string(),
        "request_year": pa.int32(),
        "url": pa.string(),
        "page_number": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "response_body": pa.string(),
        "failure": pa.string(),
    }
)
_PAGES_PER_BATCH = 64
_MAX_PAGE_NUMBER = 2**31 - 1


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """Send one HTTP GET and return the status and body. This is the default transport."""
    try:
        with urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode(
                resp.headers.get_content_charset("utf-8")
            )
    except HTTPError as error:
        return error.code, None


@dataclass(frozen=True)
class PagedService:
    """A rate-limited client for a paginated API.

    Attributes:
        page_size: Records per page.
        timeout: Seconds to wait for a response.
        pause: Seconds between consecutive requests to the same source.
        connections: Parallel connections per source. Each waits ``pause * connections`` between
            requests, so adding more hides latency without raising the rate above ``1 / pause``.
        tasks: Number of Spark tasks sharing the connections. Defaults to one per shuffle partition.
        pages_per_wave: Pages per extract to fetch and persist in each round of requests (wave).
            Limits how many requests a task repeats after an executor is lost.
        year_filter: Template for the filter value, with a ``{year}`` placeholder.
        sort_field: The field the API is asked to sort records by.
        parameters: The names of the filter, page size, page number and sort query parameters.
        transport: Sends the request. Override it to add authentication or a proxy.
    """

    page_size: int = 500
    timeout: float = 30.0
    pause: float = 0.5
    connections: int = 1
    tasks: int | None = None
    pages_per_wave: int = 1024
    year_filter: str = "record_fiscal_year:eq:{year}"
    sort_field: str = "record_date"
    parameters: tuple[str, str, str, str] = (
        "filters",
        "page[size]",
        "page_number",
        "sort",
    )
    transport: Transport = http_get

    def page_url(self, url: str, year: int, page: int) -> str:
        """Build the URL for one page of an endpoint, preserving other query parameters."""
        values = (
            self.year_filter.format(year=year),
            self.page_size,
            page,
            self.sort_field,
        )
        parts = urlsplit(url)
        query_params = parse_qsl(parts.query, keep_blank_values=True)
        extras = [
            (name, value) for name, value in query_params if name not in self.parameters
        ]
        return parts._replace(
            query=urlencode([*extras, *zip(self.parameters, values)])
        ).geturl()

    def connection(self) -> Column:
        """Return a page's connection index within its source, by hashing the page key."""
        return pmod(xxhash64(*PAGE_KEY), lit(self.connections))

    def get(self, url: str) -> tuple[int | None, str | None, str | None]:
        """Fetch a page and return its status, body and error message (None for HTTP 200)."""
        try:
            status, body = self.transport(url, self.timeout)
        except (OSError, HTTPException, ValueError, LookupError) as error:
            return None, None, f"No response from {url}: {error!r}"
        return status, body, None if status == 200 else f"HTTP {status} from {url}"

    def fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send a task's requests and yield them with their responses, stopping after any failure.

        A failure is returned as a row rather than raised, because Spark would retry a failed task.
        """
        requests = (request for batch in batches for request in batch.to_pylist())
        for responses in batched(self._responses(requests), _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(responses), _FETCHED_SCHEMA)
        # Drain the iterator: a worker with unread input cannot be reused for another task.
        deque(batches, maxlen=0)

    def _responses(self, requests: Iterator[dict]) -> Iterator[dict]:
        interval = self.pause * self.connections
        started_at = time.monotonic()
        last_response_at = {}
        for request in requests:
            source = request["source_name"]
            page = request["page_number"]
            # The previous wave may have finished just before this task started.
            previous_time = last_response_at.get(
                source, started_at if page > 1 else -math.inf
            )
            if (delay := previous_time + interval - time.monotonic()) > 0:
                time.sleep(delay)
            request["fetched_at"] = datetime.now(timezone.utc)
            response = self.get(
                self.page_url(request["url"], request["request_year"], page)
            )
            last_response_at[source] = time.monotonic()
            request.update(zip(("http_status", "response_body", "failure"), response))
            yield request
            if request["failure"]:
                return


def live_source(urls_df: DataFrame, service: PagedService) -> PageSource:
    """Create a page source that calls the APIs listed in ``urls_df`` (see ``ADDRESS_SCHEMA``)."""

    def fetch(endpoints: Sequence[str], years: Sequence[int]) -> DataFrame:
        selected_df = urls_df.where(col("endpoint").isin(list(endpoints)))
        year_col = explode(lit(sorted(set(years))).cast("array<int>"))
        return fetch_responses(
            selected_df.withColumn("request_year", year_col), service
        )

    return fetch


def fetch_responses(extracts_df: DataFrame, service: PagedService) -> DataFrame:
    """Fetch every page of each extract from its ``url`` and return the persisted response log.

    First pages are fetched to get the page counts, then the remaining pages follow in waves. Each
    wave is persisted immediately, so downstream stages and their retries never call the API again.

    Raises:
        IngestError: A request timed out or returned an HTTP error. Requests are not retried.
    """
    log = _ResponseLog(extracts_df.sparkSession, service)
    first_pages_df = log.fetch(extracts_df.withColumn("page_number", lit(1)))
    totals_df, metrics = materialize_with_metrics(
        parse_responses(first_pages_df, skim=True).select(
            *EXTRACT_KEY, "url", "total_pages"
        ),
        "extracts",
        last_page="coalesce(max(total_pages), 1)",
    )
    if metrics["last_page"] > _MAX_PAGE_NUMBER:
        raise IngestError(
            f"A service announces {metrics['last_page']:,} pages, too many to number"
        )
    for start in range(2, metrics["last_page"] + 1, service.pages_per_wave):
        end_expr = f"int(least(total_pages, {start + service.pages_per_wave - 1}))"
        page_col = expr(f"explode(sequence({start}, {end_expr}))")
        log.fetch(
            totals_df.where(f"total_pages >= {start}").withColumn(
                "page_number", page_col
            )
        )
    return log.read().select(
        "page_id", *PAGE_KEY, "fetched_at", "http_status", "response_body"
    )


class _ResponseLog:
    """Fetches each wave of requests and appends the responses to a scratch directory."""

    def __init__(self, spark: SparkSession, service: PagedService) -> None:
        self._spark, self._service = spark, service
        self._folder = new_scratch_path(spark, "responses")
        self._pages = 0

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        # Pickle this module by value, so executors do not need the package installed.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        num_tasks = self._service.tasks or get_shuffle_partitions(self._spark)
        path = f"{self._folder}/after-{self._pages}"
        (
            requests_df.select(*EXTRACT_KEY, "url", "page_number")
            .repartition(num_tasks, "source_name", self._service.connection())
            .sortWithinPartitions(*REQUEST_ORDER)
            .mapInArrow(self._service.fetch_batches, from_arrow_schema(_FETCHED_SCHEMA))
            .withColumn("page_id", monotonically_increasing_id() + self._pages)
            .write.parquet(path)
        )
        responses_df = self._spark.read.parquet(path)
        page_count, failure = responses_df.selectExpr(
            "count(*)", "min(failure)"
        ).first()
        if failure:
            raise IngestError(failure)
        self._pages += page_count
        return responses_df

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self._folder, recursiveFileLookup=True)
