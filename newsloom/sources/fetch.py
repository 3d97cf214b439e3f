"""Fetch a table of URLs into a table of responses."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, struct, when
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from newsloom import storage

# Called with a row of the URL table and the 1-based attempt number. Returns (status, body), or raises
# TimeoutError, FetchFailure or any other exception if there is no response.
Transport = Callable[[Mapping, int], tuple[int, bytes | None]]

MAX_ATTEMPTS = 3
MAX_CONCURRENCY = 10

_RESPONSES_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("attempts", pa.int32()),
        ("status", pa.int32()),
        ("error", pa.string()),
        ("body", pa.binary()),
    ]
)
_MAX_BUFFERED_BODIES_PER_THREAD = 32


class FetchFailure(Exception):
    """Raised when an attempt yields no response. The message is recorded in the ``error`` column."""


@dataclass(frozen=True)
class HttpTransport:
    """Send GET requests over HTTP or HTTPS. Links come from untrusted pages, so other schemes are rejected.

    A response larger than ``max_bytes`` fails as ``too_large``, so an unbounded one cannot exhaust worker memory.
    """

    timeout_seconds: float = 30.0
    user_agent: str = "newsloom"
    max_bytes: int = 16 * 2**20

    def _whole_body(self, response: BinaryIO) -> bytes:
        body = response.read(self.max_bytes + 1)
        if len(body) > self.max_bytes:
            raise FetchFailure("too_large")
        # Only read() without a size argument detects a prematurely closed connection.
        return body + response.read()

    def __call__(self, request: Mapping, attempt: int) -> tuple[int, bytes | None]:
        if not request["url"].lower().startswith(("http://", "https://")):
            raise FetchFailure("bad_url")
        http_request = urllib.request.Request(
            quote(request["url"], safe=punctuation),
            headers={"User-Agent": self.user_agent},
        )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status, self._whole_body(response)
        except urllib.error.HTTPError as http_error:
            return http_error.code, self._whole_body(http_error)
        except urllib.error.URLError as error:
            raise FetchFailure(
                "timeout" if isinstance(error.reason, TimeoutError) else "connection"
            ) from error


def is_absolute_url(url_col: str) -> Column:
    """Return a predicate that is true when ``url_col`` contains an absolute HTTP or HTTPS URL."""
    return col(url_col).rlike(r"\Ahttps?://")


def build_replay_requests(
    replies: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Build a URL table for :func:`replay_transport`, with up to ``max_attempts`` recorded ``replies`` per URL."""
    reply = when(
        col("attempt").between(1, max_attempts),
        struct("attempt", "status", "error", "body"),
    )
    return replies.groupBy("url").agg(collect_list(reply).alias("replies"))


def replay_transport(request: Mapping, attempt: int) -> tuple[int, bytes | None]:
    """Return the recorded response from the request's ``replies``. An unrecorded attempt fails as a timeout."""
    reply = next(
        (reply for reply in request["replies"] if reply["attempt"] == attempt), {}
    )
    if reply.get("status") is None:
        raise FetchFailure(reply.get("error") or "timeout")
    return reply["status"], reply["body"]


def _classify_error(error: Exception) -> str:
    if isinstance(error, FetchFailure):
        return str(error)
    if isinstance(error, TimeoutError):
        return "timeout"
    return (
        "connection"
        if isinstance(error, OSError | http.client.HTTPException)
        else type(error).__name__
    )


def _fetch_with_retries(
    transport: Transport, request: Mapping, max_attempts: int
) -> dict:
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = transport(request, attempt)
        except Exception as error:
            result = {"status": None, "body": None, "error": _classify_error(error)}
        else:
            result = {"status": status, "body": body, "error": None}
            break
    return {**request, "fetched_at": datetime.now(UTC), "attempts": attempt, **result}


def fetch_urls(
    requests: DataFrame,
    transport: Transport,
    path: str,
    max_concurrency: int = MAX_CONCURRENCY,
    max_attempts: int = MAX_ATTEMPTS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Fetch each distinct ``url`` and write ``(url, fetched_at, attempts, status, error, body, *carried)`` to ``path``.

    Any response stops the retries, even an HTTP error, and failures are recorded rather than raised.
    The total thread count across tasks never exceeds ``max_concurrency``. The materialized table is returned, so
    downstream actions do not refetch; only a retried task repeats its requests.
    """
    if max_concurrency < 1 or max_attempts < 1:
        raise ValueError("max_concurrency and max_attempts must be at least 1")
    cores = min(max_concurrency, requests.sparkSession.sparkContext.defaultParallelism)
    n_threads = -(-max_concurrency // cores)
    chunk_size = n_threads * _MAX_BUFFERED_BODIES_PER_THREAD
    schema = pa.schema(
        [*_RESPONSES_SCHEMA, *to_arrow_schema(requests.select(*carried).schema)]
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(n_threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    rows = batch.slice(start, chunk_size).to_pylist()
                    responses = pool.map(
                        lambda row: _fetch_with_retries(transport, row, max_attempts),
                        rows,
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), schema)

    deduplicated_df = requests.where(col("url").isNotNull()).dropDuplicates(["url"])
    repartitioned_df = deduplicated_df.repartition(max_concurrency // n_threads, "url")
    return storage.save(
        repartitioned_df.mapInArrow(fetch_partition, from_arrow_schema(schema)), path
    )
