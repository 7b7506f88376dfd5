"""Test the generic file and table jobs through the CLI. All files and rows are synthetic."""

import json
from datetime import date, datetime, timedelta
from unittest.mock import Mock

from daybook.plans.named_models import predict_from_stored_model
from daybook.plans.outcome import SKIPPED
from daybook.plans.price_import import (
    FEEDS,
    PRICE_FILE_LEDGER,
    import_price_files,
    read_imported_prices,
)
from daybook.plans.price_readjust import readjust_history
from daybook.queries.forecasts import forecast_any_series
from daybook.scratch import stage
from daybook.tables import RECENT_PRICES
from daybook.warehouse import Table
from tests.support import (
    create_df,
    local_path,
    collect_sorted_rows,
    run_sql,
    count_started_tasks,
)

WIDE_CSV = """Ticker,AAA,AAA,B.B\r
Price,Close,Adj Close,Close\r
Date,,,\r
2025-01-02,10,9,20\r
2025-01-03,11,,"1,204.50"\r
"""


def january_datetime(day):
    return datetime(2025, 1, day)


def overwrite_table(warehouse, table_name, schema, rows):
    rows = create_df(warehouse.spark, schema, rows)
    with warehouse.change() as transaction:
        transaction.replace(Table.shaped_like(table_name, rows), rows)


def write_landing_file(landing_dir, path, content, file_id=None, fetched=9, **metadata):
    (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / path).write_bytes(content.encode())
    if file_id is not None:
        manifest_entry = {
            "file": (landing_dir / path).name,
            "file_id": file_id,
            "fetched_at": str(january_datetime(fetched)),
            **metadata,
        }
        write_landing_file(
            landing_dir, f"manifest/{file_id}.json", json.dumps(manifest_entry)
        )


def series(day, close):
    return json.dumps({"Time Series (Daily)": {day: {"4. close": close}}}, indent=2)


def test_price_import_is_idempotent_and_keeps_latest_fetch(warehouse, run, tmp_path):
    landing_dir = tmp_path / "landing zone"
    write_landing_file(
        landing_dir, "wide/week 1+2.csv", WIDE_CSV, 1, symbols="aaa,B.B", header_lines=3
    )
    write_landing_file(
        landing_dir, "wide/other.csv", "Date,Price\n2025-01-02,5", 2, symbols="CCC"
    )
    write_landing_file(
        landing_dir,
        "json/2025/AAA.json",
        series("2025-01-02", "10.5"),
        3,
        symbols="AAA",
    )
    write_landing_file(
        landing_dir, "json/limit.json", '{"Note": "slow down"}', 4, symbols="AAA"
    )
    write_landing_file(landing_dir, "json/unannounced.json", series("2025-01-02", "99"))
    outcome = json.loads(run("import-prices", "--landing", landing_dir)[1])
    assert outcome["counts"] == {"files_read": 4, "files_without_bars": 2}

    write_landing_file(
        landing_dir,
        "wide/late.csv",
        "Date,Close\n2025-01-01,7\n2025-01-02,8",
        5,
        fetched=4,
        symbols="AAA",
    )
    assert [
        json.loads(run("import-prices", "--landing", landing_dir)[1])["counts"][
            "files_read"
        ]
        for _ in "ab"
    ] == [1, 0]
    prices_df = read_imported_prices(warehouse).selectExpr(
        "feed", "symbol", "day(trade_date)", "close", "adj_close"
    )
    assert collect_sorted_rows(prices_df) == [
        ("json", "AAA", 2, 10.5, None),
        ("wide", "AAA", 1, 7, 7),
        ("wide", "AAA", 2, 10, 9),
        ("wide", "AAA", 3, 11, None),
        ("wide", "B.B", 2, 20, 20),
    ]
    reasons_df = (
        warehouse.read(PRICE_FILE_LEDGER).filter("bars = 0").select("file_id", "reason")
    )
    assert collect_sorted_rows(reasons_df) == [(2, "no_close_column"), (4, "no_series")]


def test_multi_batch_price_import_writes_each_table_once(
    warehouse, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    for i, fetch_day in enumerate([5, 9, 7]):
        write_landing_file(
            landing_dir,
            f"json/{i}.json",
            series("2025-01-02", str(fetch_day)),
            i,
            fetch_day,
            symbols="AAA",
        )
        write_landing_file(
            landing_dir,
            f"wide/{i}.csv",
            f"Date,Close\n2025-01-02,{fetch_day}",
            10 + i,
            fetch_day,
            symbols="AAA",
        )
    write_landing_file(landing_dir, "json/unannounced.json", series("2025-01-02", "99"))
    write_landing_file(landing_dir, "wide/unannounced.csv", "Date,Close\n2025-01-02,99")
    monkeypatch.setattr("daybook.sources.landing.FILES_PER_BATCH", 2)
    assert import_price_files(warehouse, str(landing_dir)).counts == {
        "files_read": 6,
        "files_without_bars": 0,
    }
    assert collect_sorted_rows(
        read_imported_prices(warehouse).select("feed", "close", "file_id")
    ) == [("json", 9, 1), ("wide", 9, 11)]
    assert [
        len(list(local_path(warehouse.folder).glob(f"raw/{feed}_file_prices/*")))
        for feed in FEEDS
    ] == [1, 1]


def test_price_import_keeps_latest_fetch_across_small_and_large_files(
    warehouse, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.sources.binaryFile.maxLength": "500",
        }
    )
    landing_dir = tmp_path / "landing"
    for i, (day, fetch_day, blank_lines) in enumerate(
        [(2, 5, 0), (2, 9, 600), (3, 8, 0), (3, 6, 600)]
    ):
        for id_offset, path, text in (
            (0, f"json/{i}.json", series(f"2025-01-0{day}", str(fetch_day))),
            (10, f"wide/{i}.csv", f'\ufeff"Date",Close\n2025-01-0{day},{fetch_day}'),
        ):
            write_landing_file(
                landing_dir,
                path,
                text + "\n" * blank_lines,
                id_offset + i,
                fetch_day,
                symbols="AAA",
            )
    assert import_price_files(warehouse, str(landing_dir)).counts == {
        "files_read": 8,
        "files_without_bars": 0,
    }
    assert collect_sorted_rows(
        read_imported_prices(warehouse).select("file_id", "close")
    ) == [(1, 9), (2, 8), (11, 9), (12, 8)]


def test_json_price_files_are_staged_only_as_typed_bars(
    warehouse, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    stage_spy = Mock(wraps=stage)
    # The responses are synthetic; the last two are intentionally malformed.
    for i, text in enumerate([series("2025-01-02", "7"), series("no date", "8"), "{"]):
        write_landing_file(landing_dir, f"json/{i}.json", text, i, symbols="AAA")
    monkeypatch.setattr("daybook.scratch.stage", stage_spy)
    import_price_files(warehouse, str(landing_dir))
    staged_types = [
        dtype for call in stage_spy.call_args_list for _, dtype in call.args[0].dtypes
    ]
    assert "double" in staged_types and not any(
        dtype.startswith("map") for dtype in staged_types
    )
    assert collect_sorted_rows(
        read_imported_prices(warehouse).select("close", "file_id")
    ) == [(7, 0)]
    ledger_df = warehouse.read(PRICE_FILE_LEDGER).select("file_id", "bars", "reason")
    assert collect_sorted_rows(ledger_df) == [
        (0, 1, None),
        (1, 0, "no_usable_rows"),
        (2, 0, "malformed"),
    ]


def test_small_file_import_uses_fewer_tasks_than_files(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    landing_dir = tmp_path / "landing"
    num_files = 50 * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        write_landing_file(
            landing_dir, f"json/{i}.json", series("2025-01-02", "1"), i, symbols=f"S{i}"
        )
    tasks_before = count_started_tasks(spark)
    import_price_files(warehouse, str(landing_dir))
    assert count_started_tasks(spark) - tasks_before < num_files
    assert read_imported_prices(warehouse).count() == num_files


def test_stored_model_predicts_new_horizon_without_training_table(warehouse, run):
    sales = [("flat", january_datetime(day), 5) for day in (1, 2, 9)] + [
        ("rising", january_datetime(day), day) for day in range(1, 21)
    ]
    sales += [
        ("flat", january_datetime(9), 4),
        ("flat", january_datetime(9), 6),
        ("once", january_datetime(1), 1),
        (None, january_datetime(1), 1),
    ]
    overwrite_table(
        warehouse, "raw.sales", "shop string, at timestamp_ntz, sold int", sales
    )
    options = (
        "--sql",
        "TABLE raw.sales",
        "--series",
        "shop",
        "--time",
        "at",
        "--target",
        "sold",
    )
    outcome = json.loads(run("fit", "--model", "sales", *options)[1])
    assert outcome["counts"] == {"series_fitted": 2, "series_skipped": 1}
    overwrite_table(warehouse, "raw.sales", "gone int", [])

    assert "2025-01-23" in run("predict", "--model", "sales", "--horizon-days", 3)[1]
    prediction_dfs = (
        predict_from_stored_model(warehouse, "sales", days) for days in (2, 30)
    )
    short_forecast, long_forecast = (
        collect_sorted_rows(df.select("series", "ts", "predicted"))
        for df in prediction_dfs
    )
    assert set(short_forecast) < set(long_forecast) and long_forecast[:30] == [
        ("flat", date(2025, 1, 10) + timedelta(n), 5) for n in range(30)
    ]
    assert 15 < long_forecast[30][2] < long_forecast[31][2] < 20


def test_first_predictions_for_sample_series_stay_within_recent_range(
    spark, sample_folder
):
    sql = """
        SELECT symbol, max(trade_date) + 1, min(volume), max(volume) FROM (
            SELECT * FROM stock_prices WHERE volume IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 30)
        GROUP BY 1 HAVING count(*) > 1"""
    result_df = forecast_any_series(spark, sample_folder)
    predictions = {
        (row.series, row.ts): row.predicted
        for row in result_df.filter("model_name = 'volume'").collect()
    }
    recent_ranges = collect_sorted_rows(run_sql(sample_folder, sql))
    assert len(predictions) == 30 * len(recent_ranges)
    assert all(
        low <= predictions[symbol, day] <= high
        for symbol, day, low, high in recent_ranges
    )
    assert not result_df.filter(
        "model_name = 'event_value' AND predicted != last_value"
    ).isEmpty()


def test_snapshot_tracks_scd2_history_for_any_table(warehouse, run):
    def run_snapshot(day, *rows):
        overwrite_table(
            warehouse,
            "raw.stock",
            "shop string, item int, units int, changed timestamp_ntz",
            rows,
        )
        options = (
            "--sql",
            "TABLE raw.stock",
            "--primary-key",
            "shop",
            "item",
            "--updated-at",
            "changed",
        )
        return run(
            "keep-history",
            "--table",
            "snapshot.stock",
            *options,
            "--run-ts",
            january_datetime(day),
        )[0]

    run_snapshot(
        2,
        ("a", 1, 5, january_datetime(1)),
        ("a", 2, 6, january_datetime(1)),
        ("b", 1, 7, january_datetime(1)),
        (None, 1, 0, january_datetime(1)),
    )
    for _ in range(2):
        run_snapshot(
            4, ("a", 1, 8, january_datetime(3)), ("a", 2, 9, january_datetime(1))
        )
    assert (
        run_snapshot(
            5, ("a", 1, 1, january_datetime(5)), ("a", 1, 2, january_datetime(5))
        )
        == 1
    )
    assert collect_sorted_rows(warehouse.read("snapshot.stock").drop("changed")) == [
        ("a", 1, 5, january_datetime(1), january_datetime(3)),
        ("a", 1, 8, january_datetime(3), None),
        ("a", 2, 6, january_datetime(1), None),
        ("b", 1, 7, january_datetime(1), january_datetime(4)),
    ]


def test_check_tables_runs_all_checks_and_exits_nonzero_on_failure(
    warehouse, run, tmp_path
):
    overwrite_table(
        warehouse,
        "raw.people",
        "id int, name string",
        [(1, "a"), (1, ""), (None, "b"), (None, "b")],
    )
    config_path = tmp_path / "tests.toml"
    config_path.write_text(
        '["raw.people"]\nunique = ["id", ["id", "name"]]\nnot_null = ["id", "name"]'
    )
    assert run("check-tables", "--declaration", config_path)[0] == 1
    assert collect_sorted_rows(
        warehouse.read("analytics.declared_tests").drop("table_name")
    ) == [
        ("not_null", "id", 4, 2, None, False),
        ("not_null", "name", 4, 0, None, True),
        ("unique", "id", 4, 2, 1, False),
        ("unique", "id,name", 4, 0, 0, True),
    ]


def test_stock_split_adjusts_full_price_history_once(spark, warehouse):
    history_rows = [
        (symbol, january_datetime(day), 8.0, None, 8.0, 10.0, 1, None)
        for symbol in "AB"
        for day in range(1, 6)
    ]
    overwrite_table(warehouse, RECENT_PRICES.name, "recent_prices", history_rows)
    closes = [
        ("A", 3, 5.0),
        ("A", 4, 5.0),
        ("A", 5, 50.0),
        ("B", 4, 5.0),
        ("B", 5, 5.0),
    ]
    bars = [
        (n, symbol, january_datetime(6), str(january_datetime(day)), *[close] * 5)
        for n, (symbol, day, close) in enumerate(closes)
    ]
    readjust_history(warehouse, create_df(spark, "symbol_bars", bars))
    assert (
        readjust_history(warehouse, create_df(spark, "symbol_bars", bars)).status
        == SKIPPED
    )
    prices_df = warehouse.read(RECENT_PRICES).select("symbol", "open", "high", "close")
    assert (
        collect_sorted_rows(prices_df)
        == [("A", 4, None, 5)] * 5 + [("B", 8, None, 10)] * 5
    )
