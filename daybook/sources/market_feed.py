"""Fetch one response per symbol from a market data API, sending the requests from the executors."""

import os
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.operators.workers import map_batches

RESPONSES_PER_BATCH = 100


@dataclass(frozen=True)
class ServiceConfig:
    """Endpoint, rate limit and retry settings for a market data API.

    `url` is a template containing `{symbol}`, and `{key}` if an API key is required. The key is read from the
    executor environment variable named by `key_variable`, so it never appears in query plans, logs or tables.
    """

    url: str
    key_variable: str | None = None
    requests_per_second: float = 5.0
    connections: int = 4
    attempts: int = 3
    retry_seconds: float = 1.0
    timeout_seconds: float = 30.0


def fetch_responses(symbols: DataFrame, service: ServiceConfig) -> DataFrame:
    """Return each `symbol` with its response body as `payload`, or an `error` if the request failed.

    Every action on the result resends the requests, so write it once and read it back.
    """
    partitioned_df = symbols.select("symbol").repartition(service.connections, "symbol")
    return map_batches(
        partitioned_df,
        partial(_fetch_all, service),
        "symbol string, payload string, error string",
    )


def _fetch_all(
    service: ServiceConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    limiter = _rate_limiter(service.connections / service.requests_per_second)
    schema = pa.schema(dict.fromkeys(("symbol", "payload", "error"), pa.string()))
    for batch in batches:
        for start in range(0, batch.num_rows, RESPONSES_PER_BATCH):
            symbols = batch["symbol"].slice(start, RESPONSES_PER_BATCH).to_pylist()
            responses = [
                {"symbol": symbol, **_fetch(service, symbol, limiter)}
                for symbol in symbols
            ]
            yield pa.RecordBatch.from_pylist(responses, schema)


def _fetch(
    service: ServiceConfig, symbol: str, limiter: Iterator[None]
) -> dict[str, str]:
    api_key = os.environ[service.key_variable] if service.key_variable else ""
    url = service.url.format(symbol=quote(symbol, safe=""), key=quote(api_key, safe=""))
    error = "not attempted"
    for attempt in range(service.attempts):
        if attempt:
            time.sleep(service.retry_seconds * 2 ** (attempt - 1))
        next(limiter)
        try:
            with urlopen(url, timeout=service.timeout_seconds) as response:
                return {"payload": response.read().decode(errors="replace")}
        except HTTPError as exc:
            error = f"HTTP {exc.code}"
            if (
                exc.code < HTTPStatus.INTERNAL_SERVER_ERROR
                and exc.code != HTTPStatus.TOO_MANY_REQUESTS
            ):
                break
        except (OSError, HTTPException) as exc:
            # Record only the exception type, because the message may contain the URL and API key.
            error = type(exc).__name__
    return {"error": error}


def _rate_limiter(interval_seconds: float) -> Iterator[None]:
    """Yield at most once per interval."""
    while True:
        next_allowed_time = time.monotonic() + interval_seconds
        yield
        time.sleep(max(0.0, next_allowed_time - time.monotonic()))
