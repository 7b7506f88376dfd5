"""Small edge-case inputs that stay within the datasets' guarantees.

All data here, including the corrupted JSON and CSV, is synthetic. Values have low cardinality, so ties,
duplicates and boundary values are common, and the data is skewed towards one symbol, user and session id.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

NAN, INF = float("nan"), float("inf")

WATCHED_SYMBOLS = [
    "HOT",
    "AAA",
    "B.B",
    "^C",
    "D_W",
    "E-A",
    "FLAT",
    "LINE",
    "TWO",
    "ONE",
    "TWIN",
    "K",
    "L",
    "ß",
    "😀",
    "￠",
]
UNWATCHED_SYMBOLS = ["aaa", "", " F ", 'G,"x"', "H\nI", "#J", "M\r\nN", "null", "\\"]
SYMBOL_LISTS = [
    json.dumps(WATCHED_SYMBOLS),
    '[" hot ", "HOT", "aaa", null, 7, "", ["K"], {"L": 1}, true]',
    " b.b,\t^c\r\n, ,NOWHERE,ß,flat",
    '["HOT", "D_W"',
    '["AAA"] and more',
    '["AAA"]]',
    "['E-A']",
    '"LINE"',
    '{"HOT": "AAA"}',
    '\n["\\u0048OT", "D", "D_W", "TWIN"] ',
    "[]",
    " ",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    *(
        "2025-02-30",
        "2025-13-01",
        "0000-01-01",
        "2025-9-1",
        "20250901",
        "2025-09",
        "+2025-09-01",
        "2025-09-01Z",
    ),
    *(
        "2025-09-01 24:00:00",
        "2025-09-01 10:60:00",
        "2025-09-01 23:59:60",
        "2025-09-01 10:00",
        "2025-09-01T",
    ),
    *(
        "2025-09-01 10:00:00.",
        "2025-09-01 10:00:00.1234567",
        "2025-09-01 10:00:00+0100",
        "2025-09-01t10:00:00",
    ),
    *(" 2025-09-01", "2025-09-01 ", "２０２５-09-01", "today", "NaT", ""),
]
EDGE_CASE_TIMESTAMPS = [
    "0001-01-01",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59.999999",
    "2024-02-29",
    "2025-03-09 02:30:00",
]
TIME_SUFFIXES = [
    "",
    "",
    " 00:00:00",
    "T00:00:00Z",
    " 00:00:00-04:00",
    "T00:00:00.000+09:00",
    " 23:30:00.5-05:00",
]
EDGE_CASE_NUMBERS = [
    *(
        " 7 ",
        "\t8\r\n",
        "+3",
        "-0.5",
        ".5",
        "5.",
        "3.1e+06",
        "1E-2",
        "-0",
        "007",
        "1e19",
        "9007199254740993",
    ),
    *(
        "NaN",
        "nan",
        "inf",
        "1e999",
        "n/a",
        "1,204.50",
        "7d",
        "1f",
        "0x10",
        "1_0",
        "1e",
        ".",
        "-",
        "٣",
        "",
        None,
    ),
]
EDGE_CASE_DOUBLES = [None, NAN, INF, -INF, 0.0, -3.0, 500.0]
CHANNELS = [
    "search",
    "search",
    "social",
    "Search",
    " search",
    "",
    None,
    "vidéo",
    "vidéo",
    "😀",
    "￠",
]
FETCH_TIMES = [datetime(2025, 9, day, hour) for day in (25, 27, 30) for hour in (0, 23)]
LOAD_TIMES = [
    datetime(2025, 9, 24, 0, 5),
    datetime(2025, 3, 9, 2, 30, 0, 500),
    datetime(2025, 9, 27),
    None,
]
LOAD_DAYS = [
    date(2025, *day)
    for day in ((1, 2), (6, 30), (7, 1), (8, 31), (9, 1), (9, 30), (10, 1))
]


def generate_edge_case_datasets(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    downloads, wide_rows = _generate_wide_downloads(rng)
    return {
        "symbol_bars": _generate_symbol_bars(rng),
        "series_payloads": _generate_payloads(rng),
        "wide_downloads": downloads,
        "wide_rows": wide_rows,
        "watchlists": list(enumerate(SYMBOL_LISTS)),
        "stock_prices": _generate_stock_prices(rng),
        "recent_prices": _generate_recent_prices(rng),
        "model_forecasts": _generate_forecasts(rng),
        "user_session_channel": _with_duplicates(
            rng, [_random_channel_row(rng) for _ in range(450)]
        ),
        "session_timestamp": _with_duplicates(
            rng, [_random_timestamp_row(rng) for _ in range(450)]
        ),
        "session_snapshot": _with_duplicates(
            rng, [_random_snapshot_row(rng) for _ in range(600)]
        ),
        "session_files": _generate_session_files(rng),
    }


def _maybe_edge_case(rng: Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_timestamp_string(rng: Random, day: date) -> str | None:
    return _maybe_edge_case(
        rng,
        0.08,
        [*INVALID_TIMESTAMPS, *EDGE_CASE_TIMESTAMPS, f"{day}\n", None],
        f"{day}{rng.choice(TIME_SUFFIXES)}",
    )


def _random_numeric_string(rng: Random) -> str | None:
    return _maybe_edge_case(rng, 0.3, EDGE_CASE_NUMBERS, f"{rng.uniform(1, 99):.2f}")


def _random_ohlc_values(rng: Random) -> list[float | None]:
    return [
        _maybe_edge_case(
            rng, 0.04, EDGE_CASE_DOUBLES, _maybe_edge_case(rng, 0.1, [11.0, 12.0], 10.0)
        )
        for _ in range(4)
    ]


def _generate_symbol_bars(rng: Random) -> list[tuple]:
    bars = []
    for symbol in ["HOT"] * 6 + ["AAA", "AAA", "aaa", "", "😀"]:
        fetched_at = rng.choice(FETCH_TIMES)
        for age_days in [*range(-1, rng.choice([20, 200])), 0, 1, 1, 419, 420, 421]:
            volume = _maybe_edge_case(
                rng,
                0.1,
                [*EDGE_CASE_DOUBLES, 100.9, -0.9, 2.0**63, -(2.0**63), 1e30],
                100.0,
            )
            bar_time = _random_timestamp_string(
                rng, fetched_at.date() - timedelta(age_days)
            )
            bars.append(
                (symbol, fetched_at, bar_time, *_random_ohlc_values(rng), volume)
            )
    rng.shuffle(bars)
    return _with_duplicates(rng, [(bar_id, *bar) for bar_id, bar in enumerate(bars)])


def _generate_recent_prices(rng: Random) -> list[tuple]:
    def random_row() -> tuple:
        timestamp = datetime(2025, 9, 26) - timedelta(
            days=rng.randrange(60), hours=_maybe_edge_case(rng, 0.1, [5], 0)
        )
        symbol = rng.choice(["HOT", "AAA", "B.B", "GONE"])
        volume = _maybe_edge_case(rng, 0.1, [None, 7], 100)
        return (
            symbol,
            timestamp,
            *_random_ohlc_values(rng),
            volume,
            rng.choice(LOAD_TIMES),
        )

    return _with_duplicates(rng, [random_row() for _ in range(200)])


def _generate_payloads(rng: Random) -> list[tuple]:
    def random_entry() -> dict | None:
        keys = [
            "1. open",
            "2. high",
            "9. low more",
            "4. close",
            "5. adjusted close",
            "6. volume",
            "open",
            "7.  high",
        ]
        return _maybe_edge_case(
            rng,
            0.05,
            [{}, None],
            {key: _random_numeric_string(rng) for key in rng.sample(keys, 6)},
        )

    def random_valid_payload() -> str:
        days = [f"2025-09-{day:02}" for day in rng.sample(range(1, 12), 5)]
        days += rng.sample(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS, 3)
        members = [
            ("Time Series (Daily)", {day: random_entry() for day in days}),
            ("Meta", {"n": 1}),
            ("😀", 1),
            ("￠", []),
        ]
        return json.dumps(dict(rng.sample(members, 4)), indent=rng.choice([None, 2]))

    invalid_payloads = [
        None,
        "",
        "null",
        "7",
        "{}",
        "<html></html>",
        '{"Note": "later"}',
        random_valid_payload()[:-1],
        random_valid_payload() + " x",
    ]
    invalid_payloads += [
        f"[{random_valid_payload()}]",
        f"{random_valid_payload()},{random_valid_payload()}",
        random_valid_payload() + "]",
        random_valid_payload().replace('"', "'"),
    ]
    invalid_payloads += [
        json.dumps({"Time Series (Daily)": series})
        for series in ({}, [], "{}", None, 3, {"no date": {}})
    ]
    payloads = [random_valid_payload() for _ in range(25)] + invalid_payloads
    rng.shuffle(payloads)
    symbols = ["HOT"] * 6 + WATCHED_SYMBOLS[1:6] + UNWATCHED_SYMBOLS[:4]
    return [
        (payload_id, rng.choice(symbols), rng.choice(FETCH_TIMES), payload)
        for payload_id, payload in enumerate(payloads)
    ]


def _generate_wide_downloads(rng: Random) -> tuple[list[tuple], list[tuple]]:
    def random_header() -> list[str | None] | None:
        symbol = rng.choice(["HOT", "HOT", "AAA", "B.B", "D_W", "D", "ß", "aaa"])
        label = rng.choice(
            [
                "Open",
                "High",
                "Low",
                "Close",
                "Close",
                "Volume",
                "Adj Close",
                "Adj_Close",
                "close",
            ]
        )
        edge_cases = [
            [label, symbol],
            [label],
            [f"{symbol}_{label}"],
            ["", symbol, None, label],
            [symbol, "W", label],
            [],
        ]
        return _maybe_edge_case(
            rng, 0.3, [*edge_cases, [symbol, symbol], None], [symbol, label]
        )

    downloads = []
    rows = [(999, 1, "2025-09-01", ["1"])]
    for download_id, symbols in enumerate(SYMBOL_LISTS * 2 + ["HOT,AAA"] * 8):
        fetched_at = rng.choice(FETCH_TIMES)
        headers = [random_header() for _ in range(rng.choice([0, 8, 40, 40]))]
        downloads.append((download_id, fetched_at, symbols, headers))
        blank_mask = [rng.random() < 0.6 and "Adj" in str(levels) for levels in headers]
        for row_no in rng.sample(range(-5, 60), rng.choice([0, 25, 25, 25])):
            age_days = rng.choice([-1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 365, 366])
            cells = [
                (
                    rng.choice([None, "NaN"])
                    if is_blank and age_days > 0
                    else _random_numeric_string(rng)
                )
                for is_blank in blank_mask
            ]
            cells = _maybe_edge_case(rng, 0.1, [cells[:5], [*cells, "1"], []], cells)
            rows.append(
                (
                    download_id,
                    row_no,
                    _random_timestamp_string(
                        rng, fetched_at.date() - timedelta(age_days)
                    ),
                    cells,
                )
            )
    return downloads, rows


def _generate_stock_prices(rng: Random) -> list[tuple]:
    calendar = [date(2024, 2, 20) + timedelta(days) for days in range(590)]
    weekdays = [day for day in calendar if day.weekday() < 5]
    closes = {
        "FLAT": dict.fromkeys(weekdays[-70:], 0.1),
        "LINE": {day: 0.7 * i + 3 for i, day in enumerate(calendar) if i % 3},
        "TWO": {
            date(2024, 9, 30): 9.0,
            date(2024, 10, 1): 1400.0,
            date(2025, 1, 14): 100.0,
        },
        "ONE": {date(2025, 1, 1): 4.0},
    }
    for symbol in WATCHED_SYMBOLS + UNWATCHED_SYMBOLS:
        if symbol not in closes:
            price, closes[symbol] = 10.0, {}
            for day in weekdays[
                -rng.choice(
                    [430, 430, 90] if symbol in WATCHED_SYMBOLS else [14, 15, 40]
                ) :
            ]:
                price = max(0.1, round(price * rng.lognormvariate(0, 0.02), 1))
                if rng.random() > 0.08:
                    closes[symbol][day] = _maybe_edge_case(
                        rng, 0.02, EDGE_CASE_DOUBLES, price
                    )
    closes["TWIN"] = closes["AAA"]

    def build_row(symbol: str, day: date, close: float | None) -> tuple:
        adjustment_factor = (
            1.0
            if symbol in ("FLAT", "AAA", "TWIN")
            else 0.5 if day.year < 2025 else 1 - 0.01 * (day.month < 8)
        )
        volume = _maybe_edge_case(rng, 0.05, [None, 0, -4], 100)
        return (
            day,
            symbol,
            *_random_ohlc_values(rng)[:3],
            close,
            close and close * adjustment_factor,
            volume,
            rng.choice(LOAD_TIMES),
        )

    rows = [
        build_row(symbol, day, close)
        for symbol, series in closes.items()
        for day, close in series.items()
    ]
    rng.shuffle(rows)
    return rows


def _generate_forecasts(rng: Random) -> list[tuple]:
    return [
        (
            symbol,
            date(2025, 9, 10) + timedelta(days),
            value,
            model,
            rng.choice(FETCH_TIMES[:2]),
            7,
            None,
        )
        for symbol in ("HOT", "AAA", "aaa", "NOWHERE")
        for model in ("PRICE_FORECASTER", "level", "😀", "￠")
        for days in rng.sample(range(40), 25)
        for value in [_maybe_edge_case(rng, 0.3, [NAN, INF, 0.0, -1.0, 20.0], 10.0)]
    ]


def _random_session_id(rng: Random) -> str | None:
    base_id = f"s{rng.randrange(200)}"
    session_id = _maybe_edge_case(
        rng, 0.1, [None, "", base_id.upper(), f"\t{base_id} ", base_id * 40], base_id
    )
    return _maybe_edge_case(rng, 0.33, ["undefined"], session_id)


def _random_user_id(rng: Random) -> int | None:
    return _maybe_edge_case(
        rng,
        0.33,
        [1001],
        _maybe_edge_case(rng, 0.1, [None, -(2**63), 2**63 - 1], rng.randrange(400)),
    )


def _random_timestamp(rng: Random) -> datetime | None:
    default = datetime(2024, 12, 25) + timedelta(
        days=rng.randrange(0, 280, 3), hours=rng.choice([0, 23])
    )
    edge_cases = [
        None,
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 8, 31, 23, 59, 59, 999999),
        datetime(2024, 7, 1),
    ]
    return _maybe_edge_case(
        rng, 0.12, [*edge_cases, datetime(2025, 11, 2, 1, 30)], default
    )


def _random_channel_row(rng: Random) -> tuple:
    return (
        _random_user_id(rng),
        _random_session_id(rng),
        rng.choice(CHANNELS),
        rng.choice(LOAD_DAYS),
    )


def _random_timestamp_row(rng: Random) -> tuple:
    return _random_session_id(rng), _random_timestamp(rng), rng.choice(LOAD_DAYS)


def _random_snapshot_row(rng: Random) -> tuple:
    start = _random_timestamp(rng)
    end = start and start + timedelta(
        days=rng.choice([0, 3, 3, 30]), microseconds=rng.choice([0, 0, 1])
    )
    session_fields = (
        _random_user_id(rng),
        _random_session_id(rng) or "",
        rng.choice(CHANNELS),
    )
    return (
        *session_fields,
        _random_timestamp(rng),
        start,
        rng.choice([None, end, end, _random_timestamp(rng)]),
    )


def _generate_session_files(rng: Random) -> list[tuple]:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def random_channel_line() -> str:
        user_id = _maybe_edge_case(rng, 0.1, ["+7", "-007"], _random_user_id(rng))
        channel = _maybe_edge_case(
            rng,
            0.2,
            ['a,"b"', '"', ",", " ", "\\", "#", "😀" * 64],
            rng.choice(CHANNELS),
        )
        return ",".join(
            map(format_csv_field, (user_id, _random_session_id(rng), channel))
        )

    def random_timestamp_line() -> str:
        return f"{format_csv_field(_random_session_id(rng))},{format_csv_field(_maybe_edge_case(rng, 0.2, EDGE_CASE_TIMESTAMPS, _random_timestamp(rng)))}"

    malformed_lines = [
        " ",
        ",,,",
        '1,a"b,c',
        '1,"a"b,c',
        '1,"a,c',
        '1, "a",c',
        '1,"a" ,c',
        '"',
        '1,a,"""',
        "x,a,b",
        " 1,a,b",
    ]
    malformed_lines += [
        "1.0,a,b",
        f"{2**63},a,b",
        f"1,{'é' * 65},b",
        f"1,a,{'x' * 65}",
        f"{'x' * 65},2025-01-01",
    ]
    malformed_lines += [f"a,{text}" for text in INVALID_TIMESTAMPS[:8]]
    channel_headers = ["userId,sessionId,channel"] * 8 + [
        '"USERID","sessionid",x',
        "userid,sessionid",
        "",
        'user"id,a,b',
    ]
    channel_headers += ["userid,channel,sessionid", "channel,Channel,sessionid", ",,"]
    file_specs = {
        "user_session_channel.csv": (channel_headers, random_channel_line),
        "session_timestamp.csv": (["id,ts", ""], random_timestamp_line),
    }

    files = [(1, "notes.txt", FETCH_TIMES[0], 'a\n"')]
    for drop_id in range(-1, 45):
        for file_name, (headers, generate_line) in file_specs.items():
            lines = [rng.choice(headers)]
            lines += [
                _maybe_edge_case(rng, 0.05, [""], generate_line())
                for _ in range(rng.choice([0, 6, 9]))
            ]
            lines += rng.choices(
                malformed_lines, k=_maybe_edge_case(rng, 0.2, [1, 8], 0)
            )
            line_ending = rng.choice(["\n", "\r\n"])
            content = _maybe_edge_case(
                rng,
                0.03,
                [""],
                line_ending.join(lines)
                + rng.choice(["", line_ending, line_ending * 2]),
            )
            files += [(drop_id, file_name, FETCH_TIMES[0], content)] * _maybe_edge_case(
                rng, 0.15, [0, 2], 1
            )
    rng.shuffle(files)
    return files
