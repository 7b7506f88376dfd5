"""Test feed fetching with `file:` URLs or a stubbed `urlopen`. The responses, URL and API key are fake."""

import io
import json
from datetime import datetime, timedelta
from unittest.mock import Mock
from urllib.error import HTTPError, URLError

import pyarrow as pa
import pytest

from daybook.plans.feed_fetch import LANDED_PAYLOADS, fetch_series
from daybook.plans.outcome import SKIPPED
from daybook.plans.price_loads import refresh_daily_prices
from daybook.sources import market_feed
from daybook.sources.market_feed import ServiceConfig
from daybook.tables import DAILY_PRICES
from tests.support import collect_sorted_rows

MORNING = datetime(2025, 10, 1, 6)


def series(close):
    return json.dumps({"Time Series (Daily)": {"2025-09-30": {"4. close": str(close)}}})


def test_same_day_rerun_refetches_only_failed_symbols(warehouse, tmp_path):
    config = ServiceConfig(
        f"{tmp_path.as_uri()}/{{symbol}}.json", requests_per_second=1000, attempts=1
    )

    def fetch(offset_hours):
        return fetch_series(
            warehouse, "aaa,^B,CCC", config, MORNING + timedelta(hours=offset_hours)
        )

    (tmp_path / "AAA.json").write_text(series(1))
    (tmp_path / "^B.json").write_text('{"Note": "ask again later"}')
    assert fetch(0).counts == {"asked": 3, "failed": 2}
    errors_df = warehouse.read(LANDED_PAYLOADS).select("symbol", "problem")
    assert collect_sorted_rows(errors_df) == [
        ("AAA", None),
        ("CCC", "URLError"),
        ("^B", "no_series"),
    ]

    for symbol in ("AAA", "^B", "CCC"):
        (tmp_path / f"{symbol}.json").write_text(series(2))
    assert fetch(1).counts == {"asked": 2, "failed": 0}
    assert fetch(2).status == SKIPPED
    refresh_daily_prices(warehouse, warehouse.read(LANDED_PAYLOADS))
    assert collect_sorted_rows(
        warehouse.read(DAILY_PRICES).select("symbol", "close")
    ) == [("AAA", 1), ("CCC", 2), ("^B", 2)]
    assert fetch(24).counts["asked"] == 3


def make_http_error(status_code):
    return HTTPError("", status_code, "", {}, None)


@pytest.mark.parametrize(
    ("answers", "expected"),
    [
        ([make_http_error(429), make_http_error(503), io.BytesIO(b"{}")], ("{}", None)),
        ([make_http_error(404)], (None, "HTTP 404")),
        ([TimeoutError(), TimeoutError(), URLError("made-up-key")], (None, "URLError")),
    ],
)
def test_retries_transient_failures_with_backoff_and_rate_limit(
    monkeypatch, answers, expected
):
    mock_urlopen = Mock(side_effect=answers)
    mock_sleep = Mock()
    monkeypatch.setattr(market_feed, "urlopen", mock_urlopen)
    monkeypatch.setattr(
        market_feed, "time", Mock(sleep=mock_sleep, monotonic=lambda: 0)
    )
    monkeypatch.setenv("FEED_KEY", "made-up-key")
    config = ServiceConfig(
        "https://feed.invalid/?s={symbol}&k={key}",
        "FEED_KEY",
        requests_per_second=8,
        connections=4,
    )

    [batch] = market_feed._fetch_all(
        config, iter([pa.record_batch({"symbol": ["A&B"]})])
    )
    assert collect_sorted_rows(pa.table(batch)) == [("A&B", *expected)]
    requested_urls = [call.args[0] for call in mock_urlopen.mock_calls]
    assert requested_urls == ["https://feed.invalid/?s=A%26B&k=made-up-key"] * len(
        answers
    )
    assert [call.args[0] for call in mock_sleep.mock_calls] == [1, 0.5, 2, 0.5][
        : 2 * len(answers) - 2
    ]
