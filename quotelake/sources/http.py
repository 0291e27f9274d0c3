"""Executor-side HTTP client. This module depends on nothing else in the package."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle

# Takes a URL, headers and a timeout in seconds; returns the status and body, or raises OSError.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]

ANSWER_COLUMNS = "status int, body string, error string, fetched_at timestamp"
_ANSWER_TYPES = {
    "status": pa.int32(),
    "body": pa.string(),
    "error": pa.string(),
    "fetched_at": pa.timestamp("us", "UTC"),
}
_ANSWERS_PER_BATCH = 256

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send a GET request (the default transport). Redirects omit headers to protect the API key."""
    request = Request(url)
    if request.type not in ("http", "https"):
        raise OSError(f"unsupported scheme {request.type}")
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def answer_batches(
    batches: Iterator[pa.RecordBatch],
    transport: Transport,
    api_key: str | None,
    timeout: float,
    connections: int,
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's `url` and append `ANSWER_COLUMNS`. Failed requests also produce a row."""
    headers = {"Authorization": f"Bearer {api_key}"} if api_key else {}

    def fetch_url(url: str) -> tuple:
        try:
            return *transport(url, headers, timeout), None, datetime.now(UTC)
        except (OSError, HTTPException, ValueError) as exc:
            error = f"{type(exc).__name__}: {exc}"
            return None, None, error.replace(api_key or "***", "***"), datetime.now(UTC)

    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _ANSWERS_PER_BATCH):
                chunk = batch.slice(offset, _ANSWERS_PER_BATCH)
                response_cols = zip(
                    *pool.map(fetch_url, chunk["url"].to_pylist()), strict=True
                )
                for (name, dtype), values in zip(
                    _ANSWER_TYPES.items(), response_cols, strict=True
                ):
                    chunk = chunk.append_column(name, pa.array(values, dtype))
                yield chunk
