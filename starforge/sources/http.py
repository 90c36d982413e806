"""Fetching HTTP responses on the executors."""

import codecs
import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from starforge.specs import to_ddl
from starforge.workspace import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Reply = tuple[int | None, str | bytes | None]
Transport = Callable[[Mapping[str, object], Mapping[str, str], float], Reply]

RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp",
    "status_code": "int",
    "body": "string",
}
_ARROW_TYPES = (
    pa.int64(),
    pa.string(),
    pa.timestamp("us", "UTC"),
    pa.int32(),
    pa.binary(),
)
_RESPONSE_BATCH = pa.schema(zip(RESPONSE_COLUMNS, _ARROW_TYPES))


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, retry and timeout settings. The backoff doubles after each failed attempt."""

    connections: int = 8
    attempts: int = 3
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 300.0


def http_get(
    request: Mapping[str, object], headers: Mapping[str, str], timeout: float
) -> Reply:
    """GET the request's ``url``. Return (status, body), or (None, None) on a transport error."""
    url = str(request["url"])
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(
            f"request {request['request_id']} has no http or https address"
        )
    http_request = urllib.request.Request(url)
    for name, value in {"Accept": "application/json", **headers}.items():
        # Credentials must not follow a redirect to another host.
        http_request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(http_request, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status, response.read().removeprefix(codecs.BOM_UTF8)
    except (OSError, http.client.HTTPException):
        return None, None


def fetch_responses(
    requests: DataFrame,
    headers: Mapping[str, str],
    policy: FetchPolicy = FetchPolicy(),
    transport: Transport = http_get,
) -> DataFrame:
    """Send each request (``request_id``, ``url``) and return the response log.

    ``headers`` hold the caller's credentials and never appear in query plans or output. Timeouts,
    status 429 and server errors are retried, and the final response is logged regardless of status.

    The log is materialized before it is returned. Otherwise every action would resend the
    requests and could get different responses.
    """

    def fetch_with_retries(request: Mapping[str, object]) -> Reply:
        for attempt in range(policy.attempts):
            if attempt:
                time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
            status, body = transport(request, headers, policy.timeout_seconds)
            if status is not None and status != 429 and status < 500:
                break
        return status, body

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                response = fetch_with_retries(request)
                log_row = (
                    request["request_id"],
                    request["url"],
                    datetime.now(timezone.utc),
                    *response,
                )
                # A response can be hundreds of megabytes, so emit each in its own batch.
                yield pa.record_batch(
                    [[value] for value in log_row], schema=_RESPONSE_BATCH
                )

    partitioned = requests.repartition(policy.connections, "request_id")
    # The cast preserves invalid UTF-8 bytes so the landing step can detect and reject the body.
    log = partitioned.mapInArrow(
        fetch_partition, to_ddl(RESPONSE_COLUMNS | {"body": "binary"})
    )
    return materialize(log.withColumn("body", log["body"].cast("string")))
