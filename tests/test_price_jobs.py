"""Test the price load and export jobs. API responses and malformed values are synthetic."""

import csv
import json
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, day

from daybook.plans import price_loads
from daybook.plans.outcome import DONE, SKIPPED
from daybook.plans.price_export import export_prices, read_export
from daybook.queries.trial import create_trial_day
from daybook.sources.wide_downloads import (
    to_download,
    get_latest_daily_bars,
    extract_symbol_slices,
)
from daybook.tables import DAILY_PRICES, RECENT_PRICES, STOCK_PRICES
from tests.support import (
    assert_same_rows,
    fail_on_read,
    create_df,
    local_path,
    collect_sorted_rows,
)

FETCHED_AT = datetime(2024, 1, 31, 6)
LOAD_JOBS = [
    ("refresh_series", DAILY_PRICES),
    ("upsert_wide", STOCK_PRICES),
    ("merge_recent", RECENT_PRICES),
]


def january_date(day_number):
    return date(2024, 1, day_number)


def payload(trade_date, close):
    return json.dumps(
        {
            "Time Series (Daily)": {
                trade_date: {"1. open": "10", "4. close": close, "5. volume": "100.9"}
            }
        }
    )


def test_refresh_loads_latest_valid_payload_and_records_rejects(spark, warehouse):
    initial_df = create_df(
        spark, "series_payloads", [(1, "OLD", FETCHED_AT, payload("2024-01-01", "1"))]
    )
    price_loads.refresh_daily_prices(warehouse, initial_df)
    responses = [
        (1, "AAA", FETCHED_AT, payload("2024-01-01", "1")),
        (2, "AAA", FETCHED_AT, payload("2024-01-02", "n/a")),
        (3, "AAA", FETCHED_AT, '{"Note": "limit reached"}'),
    ]
    outcome = price_loads.refresh_daily_prices(
        warehouse, create_df(spark, "series_payloads", responses)
    )
    assert collect_sorted_rows(warehouse.read(DAILY_PRICES)) == [
        ("AAA", january_date(2), 10.0, None, None, None, 100)
    ]
    assert collect_sorted_rows(warehouse.read("raw.daily_prices_rejects")) == [
        (3, "AAA", FETCHED_AT, "no_series")
    ]
    assert outcome.counts == {"rows_loaded": 1, "payloads_rejected": 1}


def test_wide_file_is_unpivoted_and_cleaned_in_correct_order(spark):
    rows = [
        (1, "2024-01-02", 10, 9, 20),
        (2, "2024-01-03 23:30:00-05:00", 11, None, None),
        (3, "Invalid date", 12, 11, 22),
        (4, "2024-01-03", 99, 98, 21),
    ]
    wide_df = create_df(
        spark,
        "seq int, date string, AAA_Close int, `AAA_Adj Close` int, `B.B_Close` int",
        rows,
    )
    bars = get_latest_daily_bars(
        *to_download(wide_df, 1, FETCHED_AT, " aaa ,B.B,ZZZ", date="date", order="seq")
    )
    assert collect_sorted_rows(
        bars.select("symbol", "trade_date", "close", "adj_close", "open")
    ) == [
        ("AAA", january_date(2), 10, 9, None),
        ("AAA", january_date(3), 11, None, None),
        ("B.B", january_date(2), 20, 20, None),
        ("B.B", january_date(3), 21, 21, None),
    ]


def test_struct_columns_are_treated_as_two_level_headers(spark):
    schema = "seq int, date date, Close struct<AAA: double, BBB: double>, Volume struct<BBB: bigint>"
    wide_df = create_df(spark, schema, [(1, january_date(2), (1.5, 2.5), (7,))])
    slices = extract_symbol_slices(
        *to_download(wide_df, 1, FETCHED_AT, "AAA,BBB,ZZZ", date="date", order="seq")
    )
    assert collect_sorted_rows(slices.select("symbol", "close", "volume")) == [
        ("AAA", 1.5, None),
        ("BBB", 2.5, 7),
    ]


def test_latest_bars_are_selected_before_dropping_incomplete_rows(spark, warehouse):
    bars = [
        (
            n,
            "AAA",
            FETCHED_AT,
            str(january_date(n)),
            1.0,
            1.0,
            1.0,
            1.0,
            None if n == 3 else 5.0,
        )
        for n in range(1, 5)
    ]
    outcome = price_loads.merge_recent_bars(
        warehouse, create_df(spark, "symbol_bars", bars), bar_count=3
    )
    assert collect_sorted_rows(
        warehouse.read(RECENT_PRICES).select(day("trade_datetime"))
    ) == [(2,), (4,)]
    assert (outcome.status, outcome.counts) == (
        DONE,
        {"rows_loaded": 2, "rows_in_table": 2},
    )


@pytest.mark.parametrize(("job", "table"), LOAD_JOBS)
def test_load_cleans_up_on_failure_and_is_idempotent(
    spark, awkward_folder, scratch, monkeypatch, job, table
):
    trial_day = create_trial_day(spark, awkward_folder)
    getattr(trial_day, job)()
    expected = trial_day.warehouse.read(table).toArrow()
    files_before = scratch()
    assert all(
        local_path(trial_day.warehouse.folder) in path.parents for path in files_before
    )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            "daybook.warehouse.store._labelled", Mock(side_effect=KeyboardInterrupt)
        )
        getattr(trial_day, job)()
    assert sorted(scratch()) == sorted(files_before)
    getattr(trial_day, job)()
    assert_same_rows(trial_day.warehouse.read(table), expected)


def test_empty_feed_skips_upsert_but_truncates_table_on_reload(spark, awkward_folder):
    trial_day = create_trial_day(spark, awkward_folder)
    downloads = trial_day.inputs.read("wide_downloads")
    empty_df = create_df(spark, "wide_rows", [])
    folders_before = {
        table: trial_day.warehouse.folders(table)
        for table in trial_day.warehouse.tables()
    }
    assert (
        price_loads.upsert_wide_bars(trial_day.warehouse, downloads, empty_df).status
        == SKIPPED
    )
    assert (
        price_loads.merge_recent_bars(
            trial_day.warehouse, create_df(spark, "symbol_bars", [])
        ).status
        == SKIPPED
    )
    assert {
        table: trial_day.warehouse.folders(table)
        for table in trial_day.warehouse.tables()
    } == folders_before

    price_loads.reload_wide_bars(trial_day.warehouse, downloads, empty_df)
    assert trial_day.warehouse.read(STOCK_PRICES).isEmpty()


def test_export_is_sorted_across_files_and_replaced_on_rerun(
    spark, sample_folder, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "50",
        }
    )
    warehouse = create_trial_day(spark, sample_folder).warehouse
    prices = warehouse.read(STOCK_PRICES).filter(
        col("trade_date").between(date(2025, 8, 1), date(2025, 8, 31))
    )
    path = str(tmp_path / "export")
    export_prices(
        warehouse.read(STOCK_PRICES).filter("year(trade_date) = 2024").limit(3), path
    )
    export_prices(prices, path)
    with pytest.raises(Exception, match="made to fail"):
        export_prices(fail_on_read(prices), path)
    with pytest.raises(FileExistsError):
        export_prices(prices, str(tmp_path))
    assert [
        read_export(spark, str(backup_path)).count()
        for backup_path in tmp_path.glob("export.earlier/*")
    ] == [3]

    files = sorted(tmp_path.glob("export/*/*.csv"))
    records = [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    exported_keys = [(record["symbol"], record["trade_date"]) for record in records]
    assert len(files) > 8
    assert exported_keys == collect_sorted_rows(
        prices.select("symbol", col("trade_date").cast("string"))
    )
    exported_df = read_export(spark, path).select(
        "row_position", "symbol", "trade_date"
    )
    assert collect_sorted_rows(exported_df) == [
        (position, *key) for position, key in enumerate(exported_keys, start=1)
    ]
