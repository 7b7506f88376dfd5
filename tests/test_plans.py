"""Test physical plan properties that only matter at scale."""

import re

import pytest

from daybook.operators.keyed import merge
from daybook.plans.price_loads import select_latest_and_invalid_payloads
from daybook.queries.catalog import get_all_queries, get_reference_sql
from daybook.scratch import materialize
from daybook.sources.inputs import Inputs
from daybook.sources.payloads import parsed_payloads, payload_bars
from daybook.sources.wide_downloads import get_latest_daily_bars
from tests.support import assert_same_rows, get_final_plan, run_sql

QUERIES = get_all_queries()

EXPECTED_SHUFFLES = {
    "payload_inspection": 0,
    "price_bar_checks": 0,
    "price_moving_averages": 1,
    "price_returns_volatility": 1,
    "price_max_drawdown": 1,
    "price_forward_fill": 1,
    "price_ema_macd": 1,
    "price_restatements": 1,
    "session_duplicate_keys": 1,
    "session_history_audit": 1,
    "session_history_changes": 1,
    "price_calendar_gaps": 2,
    "daily_top_movers": 2,
    "session_key_checks": 2,
    "session_snapshot_missed_changes": 2,
    "forecast_backtest": 2,
    "channel_month_cube": 4,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_report_does_not_exceed_expected_shuffles(spark, sample_folder, name):
    plan = get_final_plan(QUERIES[name](spark, sample_folder))
    assert (
        len(re.findall(r"Exchange (?:hash|range)partitioning", plan))
        <= EXPECTED_SHUFFLES[name]
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


def test_training_scan_prunes_columns_and_pushes_down_lookback_filter(
    spark, sample_folder, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(QUERIES["forecast_predict"](spark, sample_folder))
    assert "GreaterThanOrEqual(trade_date,2024-10-01)" in plan
    assert "ReadSchema: struct<trade_date:date,symbol:string,close:double>" in plan


@pytest.mark.parametrize("name", ["last_n_per_series", "daily_top_movers"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_folder, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(QUERIES[name](spark, sample_folder)),
    )


@pytest.mark.parametrize(
    ("name", "parser"),
    [("payload_inspection", "parseJson"), ("drop_incomplete", "regexp_extract")],
)
def test_reused_value_is_parsed_only_once(spark, sample_folder, name, parser):
    assert get_final_plan(QUERIES[name](spark, sample_folder)).count(parser) == 1


def test_sort_series_orders_by_symbol_and_trade_date(spark, awkward_folder):
    table = QUERIES["sort_series"](spark, awkward_folder).toArrow()
    keys = list(zip(table["symbol"].to_pylist(), table["trade_date"].to_pylist()))
    assert keys == sorted(keys)


def test_single_large_payload_file_is_parsed_in_parallel(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr("daybook.sources.inputs.BYTES_WORTH_SPREADING", 0)
    inspection_df = QUERIES["payload_inspection"](spark, awkward_folder)
    assert inspection_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    for query in (
        QUERIES["json_series_full_refresh"],
        QUERIES["stream_payload_ingest"],
    ):
        assert_same_rows(
            query(spark, awkward_folder),
            run_sql(awkward_folder, get_reference_sql(query)),
        )


def test_price_loads_parse_reshape_and_join_only_once(spark, sample_folder, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    inputs = Inputs(spark, sample_folder)
    payloads = inputs.read("series_payloads")
    prices = inputs.read("stock_prices")
    for parsed_df in (
        parsed_payloads(payloads),
        select_latest_and_invalid_payloads(payloads),
    ):
        assert [
            get_final_plan(df).count("parseJson")
            for df in (parsed_df, payload_bars(materialize(parsed_df)))
        ] == [1, 0]
    assert (
        get_final_plan(get_latest_daily_bars(*inputs.wide_downloads())).count(
            "wide_rows.parquet"
        )
        == 1
    )
    merge_plan = get_final_plan(
        merge(prices, materialize(prices.limit(50)), ["symbol", "trade_date"])
    )
    assert (merge_plan.count("stock_prices.parquet"), merge_plan.count("Join ")) == (
        1,
        1,
    )
