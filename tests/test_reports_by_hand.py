"""Test reports against hand-calculated results on small synthetic inputs with ties, nulls and boundary values."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from daybook.queries.catalog import get_all_queries
from tests.awkward_data import NAN
from tests.support import collect_sorted_rows, write_inputs

QUERIES = get_all_queries()
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def day(day_number):
    """Convert a day number to a date: 1 is Monday, 1 January 2024, 32 is 1 February and 61 is 1 March."""
    return date(2023, 12, 31) + timedelta(day_number)


def make_timestamp(day_number, seconds=0):
    return datetime(2023, 12, 31) + timedelta(day_number, seconds)


def make_bar(symbol, day_number, price, volume=1, **overrides):
    prices = (
        dict.fromkeys(("open", "high", "low", "close", "adj_close"), price) | overrides
    )
    return day(day_number), symbol, *prices.values(), volume, None


def bars(**series):
    """Build consecutive daily bars from each symbol's prices, starting on day 1."""
    return [
        make_bar(symbol, day_number, price)
        for symbol, prices in series.items()
        for day_number, price in enumerate(prices, 1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **datasets: collect_sorted_rows(
        QUERIES[name](spark, write_inputs(tmp_path, **datasets))
    )


def test_bar_checks(report):
    prices = [
        make_bar("A", 1, 5, volume=0),
        make_bar("A", 2, 5, volume=None),
        make_bar("A", 3, 5, volume=-1, high=4, adj_close=0),
        make_bar("A", 4, 5, open=6, close=NAN),
    ]
    assert [
        (row[1].day, row[2]) for row in report("price_bar_checks", stock_prices=prices)
    ] == [
        (2, "missing_value"),
        (3, "high_below_low"),
        (3, "negative_volume"),
        (3, "not_positive"),
        (4, "missing_value"),
        (4, "outside_range"),
    ]


def test_feed_reconciliation(report):
    closes = [(2, 1001), (3, 1000), (3, 1002), (4, 7), (5, NAN), (6, 1000), (7, 9)]
    recent_prices = [
        ("A", make_timestamp(day_number), None, None, None, close, None, None)
        for day_number, close in closes
    ]
    stock_prices = bars(A=[1000, 1000, 1000, None, 1000, 1000], B=[1])
    assert report(
        "price_feed_reconciliation",
        stock_prices=stock_prices,
        recent_prices=recent_prices,
    ) == [
        ("A", day(3), "differs", 1000, 1002),
        ("A", day(4), "only_recent", None, 7),
        ("A", day(5), "only_stock", 1000, None),
    ]


def test_calendar_gaps_and_forward_fill(report):
    prices = [
        make_bar("A", 1, 0),
        make_bar("A", 2, NAN),
        make_bar("B", 4, None),
        make_bar("A", 5, 3),
        make_bar("B", 5, 3),
        make_bar("A", 6, None),
    ]
    assert report("price_calendar_gaps", stock_prices=prices) == [
        ("A", day(2), day(4), 2)
    ]
    assert report("price_forward_fill", stock_prices=prices) == [
        *[
            ("A", day(day_number), 0, day(1), day_number > 1)
            for day_number in (1, 2, 3, 4)
        ],
        *[(symbol, day(5), 3, day(5), False) for symbol in "AB"],
    ]


def test_adjustment_events(report):
    prices = [
        make_bar("A", day_number, 16, adj_close=adj_close)
        for day_number, adj_close in enumerate([4, 4, None, 8, 10, 8], 1)
    ]
    assert report("price_adjustment_events", stock_prices=prices) == [
        ("A", day(4), day(2), 0.5, "split"),
        ("A", day(5), day(4), 0.8, "dividend"),
        ("A", day(6), day(5), 1.25, "dividend"),
    ]


def test_moving_averages(report):
    prices = [
        *bars(A=[10] * 50 + [None, 30]),
        make_bar("A", 52 + 364, 5),
        make_bar("A", 52 + 365, 6),
    ]
    rows_by_date = {
        row[1]: row[2:] for row in report("price_moving_averages", stock_prices=prices)
    }
    assert [rows_by_date[day(day_number)] for day_number in (19, 20, 50, 52)] == [
        (None, None, 10, 10, None),
        (10, None, 10, 10, None),
        (10, 10, 10, 10, None),
        (11, approx(10.4), 30, 10, "up"),
    ]
    assert (
        len(rows_by_date),
        rows_by_date[day(416)][2:4],
        rows_by_date[day(417)][2:4],
    ) == (53, (30, 5), (6, 5))


def test_returns_and_volatility(report):
    rows = report(
        "price_returns_volatility", stock_prices=bars(A=[10] * 20 + [None, 20])
    )
    assert [row[2:] for row in (rows[0], *rows[19:])] == [
        (None,) * 3,
        (1, 0, None),
        (2, 1, approx((252 / 20) ** 0.5)),
    ]


def test_period_bars_handle_intermediate_volume_overflow(report):
    prices = [
        make_bar("A", 6, NAN, 2**63 - 1),
        make_bar("A", 7, 4, 9),
        make_bar("A", 8, 4, -10, high=7, close=None),
    ]
    assert report("price_period_bars", stock_prices=prices) == [
        ("A", "month", day(1), 3, 4, 7, 4, 4, 2**63 - 2),
        ("A", "week", day(1), 2, 4, 4, 4, 4, None),
        ("A", "week", day(8), 1, 4, 7, 4, None, -10),
    ]


def test_max_drawdown(report):
    assert report(
        "price_max_drawdown",
        stock_prices=bars(A=[8, 8, 2, None, 2, 8], B=[1, 1, 2], C=[4, 0, 3]),
    ) == [
        ("A", 0.75, day(1), day(3), day(6)),
        ("B", 0, None, None, None),
        ("C", 0.25, day(1), day(3), None),
    ]


def test_top_movers(report):
    prices = bars(
        **dict.fromkeys("KJIHGFEDCBA", [1, None, 2]), FLAT=[1, 1, 1], LOSS=[4, 4, 1]
    )
    assert report("daily_top_movers", stock_prices=prices) == [
        *[
            (day(3), "gainer", rank, symbol, 1)
            for rank, symbol in enumerate("ABCDEFGHIJ", 1)
        ],
        (day(3), "loser", 1, "LOSS", -0.75),
    ]


def test_ema_and_macd(report):
    first, second = report("price_ema_macd", stock_prices=bars(A=[1, None, 352]))
    assert first[2:] == (1, 1, 0, 0) and second[2:] == approx((55, 27, 28, 5.6))


def test_relative_strength_index(report):
    prices = bars(A=[20, 34, *[20] * 13, None, 33], FLAT=[1] * 15, SHORT=range(1, 15))
    assert report("price_rsi", stock_prices=prices) == [
        ("A", day(15), 50),
        ("A", day(17), approx(200 / 3)),
        ("FLAT", day(15), None),
    ]


def test_backtest(report):
    closes = {32 - 366: 99, 30: 1, 31: 2, 32: 5, 33: None, 45: 16, 46: 99}
    prices = [
        *(make_bar("A", day_number, close) for day_number, close in closes.items()),
        make_bar("B", 31, 1),
        make_bar("B", 32, 1),
    ]
    assert report("forecast_backtest", stock_prices=prices) == [
        ("A", FEBRUARY, 2, 2, approx(1), 8.5)
    ]


def test_forecast_accuracy(report):
    predictions = [
        ("m", 1, 13),
        ("m", 2, 7),
        ("m", 3, 5),
        ("m", 4, 5),
        ("idle", 1, NAN),
    ]
    forecasts = [
        ("A", day(day_number), value, model, make_timestamp(0), 14, None)
        for model, day_number, value in predictions
    ]
    assert report(
        "forecast_accuracy",
        stock_prices=bars(A=[10, 10, 0, None]),
        model_forecasts=forecasts,
    ) == [
        ("A", "idle", 1, 0, None, None, None, None),
        ("A", "m", 4, 2, 0, 3, 3, approx(0.3)),
    ]


# User 1 has sessions in the last second of January and on 1 February; user 2 on 31 January and 1 March.
AUDIENCE_INPUTS = {
    "user_session_channel": [
        (user_id, session_id, channel, day(99))
        for user_id, session_id, channel in [
            *[(1, "a", "web")] * 2,
            (1, "b", "web"),
            (2, "c", "web"),
            (2, "d", None),
            (None, "e", "web"),
            (3, "untimed", "web"),
            (4, None, "web"),
        ]
    ],
    "session_timestamp": [
        (session_id, timestamp, day(99))
        for session_id, timestamp in {
            "a": make_timestamp(32, -1),
            "b": make_timestamp(32),
            "c": make_timestamp(32, -1),
            "d": make_timestamp(61),
            "e": make_timestamp(36),
            "untimed": None,
            None: make_timestamp(32),
        }.items()
    ],
}


def test_monthly_active_users_and_cohort_retention(report):
    assert report("monthly_active_users", **AUDIENCE_INPUTS) == [
        (JANUARY, 2, 2, 2, 0, 0),
        (FEBRUARY, 1, 1, 0, 1, 0),
        (MARCH, 1, 1, 0, 0, 1),
    ]
    assert report("cohort_retention", **AUDIENCE_INPUTS) == [
        (JANUARY, 0, 2, 2, 1),
        (JANUARY, 1, 2, 1, 0.5),
        (JANUARY, 2, 2, 1, 0.5),
    ]


def test_weekly_and_rolling_active_users(report):
    assert report("weekly_active_users", **AUDIENCE_INPUTS) == [
        (day(29), "web", 2, 3, 2),
        (day(36), "web", 0, 1, -2),
        (day(57), None, 1, 1, 1),
    ]
    rows_by_date = {
        row[0]: row[1:] for row in report("rolling_active_users", **AUDIENCE_INPUTS)
    }
    assert len(rows_by_date) == 31 and [
        rows_by_date[day(day_number)] for day_number in (31, 32, 37, 38, 39, 61)
    ] == [
        (2, 2, 2, 1),
        (1, 2, 2, 0.5),
        (0, 2, 2, 0),
        (0, 1, 2, 0),
        (0, 0, 2, 0),
        (1, 1, 2, 0.5),
    ]


def test_channel_cube(report):
    assert report("channel_month_cube", **AUDIENCE_INPUTS) == [
        ("channel", None, None, 1, 1, 0),
        ("channel", None, "web", 4, 2, 1),
        ("month", JANUARY, None, 2, 2, 0),
        ("month", FEBRUARY, None, 2, 1, 1),
        ("month", MARCH, None, 1, 1, 0),
        ("month_channel", JANUARY, "web", 2, 2, 0),
        ("month_channel", FEBRUARY, "web", 2, 1, 1),
        ("month_channel", MARCH, None, 1, 1, 0),
        ("total", None, None, 5, 2, 1),
    ]


INVALID_INPUTS = {
    "user_session_channel": [
        (1, session_id, "web", day(2))
        for session_id in (None, None, "a", "a", "b", "b", " X")
    ],
    "session_timestamp": [
        ("a", None, day(1)),
        ("a", make_timestamp(1), day(1)),
        ("b", None, day(1)),
        ("x", None, day(3)),
    ],
}


def test_key_checks(report):
    assert report("session_key_checks", **INVALID_INPUTS) == [
        ("session_summary", "duplicate_rows", 3, 6, "a", 2, False),
        ("session_summary", "not_null", 0, 0, None, 0, True),
        ("session_summary", "primary_key", 2, 6, "a", 4, False),
        ("session_summary", "unique", 2, 6, "a", 4, False),
        ("session_timestamp", "duplicate_rows", 0, 0, None, 0, True),
        ("session_timestamp", "not_null", 0, 0, None, 0, True),
        ("session_timestamp", "primary_key", 1, 2, "a", 2, False),
        ("session_timestamp", "unique", 1, 2, "a", 2, False),
        ("user_session_channel", "duplicate_rows", 3, 6, None, 2, False),
        ("user_session_channel", "not_null", 1, 2, None, 2, False),
        ("user_session_channel", "primary_key", 3, 6, None, 2, False),
        ("user_session_channel", "unique", 2, 4, "a", 2, False),
    ]


def test_duplicate_keys_and_orphans(report):
    assert report("session_duplicate_keys", **INVALID_INPUTS) == [
        ("a", 2, 1, 2, 2, 4, True),
        ("b", 2, 1, 1, 1, 2, False),
    ]
    assert report("session_orphans", **INVALID_INPUTS) == [
        (" X", "user_session_channel", 1, day(2), True),
        ("x", "session_timestamp", 1, day(3), True),
    ]


def test_arrival_lag(report):
    event_and_load_days = [(10, 11)] * 97 + [
        (10, 9),
        (10, 12),
        (10, 19),
        (20, 20),
        (20, 25),
    ]
    timestamps = [
        (None, make_timestamp(event_day, 86_399), day(load_day))
        for event_day, load_day in event_and_load_days
    ] + [("a", None, day(1))]
    assert report("session_arrival_lag", session_timestamp=timestamps) == [
        (day(10), 100, 2, 1, 2, 9),
        (day(20), 2, 1, 0, 5, 5),
    ]
