from dataclasses import replace
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, dayofyear, max_by

from daybook.forecasting import trend
from daybook.plans.forecast_run import (
    ForecastSettings,
    SeriesFitError,
    merge_forecasts,
    model_table_name,
    run_forecast,
)
from daybook.plans.named_models import predict_from_stored_model
from daybook.plans.outcome import SKIPPED
from daybook.queries.forecasts import forecast_daily_run
from daybook.tables import FINAL_PRICES, FORECASTS, STOCK_PRICES
from tests.awkward_data import NAN
from tests.support import create_df, collect_sorted_rows

LINEAR_SETTINGS = ForecastSettings(
    datetime(2024, 1, 31), horizon_days=2, method=trend.LINEAR
)
SERIES = {
    "LIN": {1: 10, 2: 12, 3: 14},
    "GAP": {4: 10, 5: 11, 8: 14, 9: NAN},
    "FLAT": {1: 5, 2: 5},
    "ONE": {1: 7},
    "HUGE": {1: -1.7e308, 2: 1.7e308},
    "UNWATCHED": {1: 1, 2: 2},
}
SYMBOLS = ["lin", "GAP", "FLAT", "FLAT", "ONE", "HUGE", "NONE"]


def add_close_prices(warehouse, series):
    """Append close prices from a `{symbol: {day of year in 2024: close}}` mapping."""
    base_date = date(2023, 12, 31)
    rows = [
        (symbol, base_date + timedelta(day), close)
        for symbol in series
        for day, close in series[symbol].items()
    ]
    with warehouse.change() as transaction:
        transaction.append(
            STOCK_PRICES,
            create_df(
                warehouse.spark, "symbol string, trade_date date, close double", rows
            ),
        )


def read_predictions(warehouse):
    return collect_sorted_rows(
        warehouse.read(FORECASTS).select(
            "symbol", dayofyear("ts"), F.round("predicted_close", 9)
        )
    )


def get_published_folders(warehouse):
    return {table: warehouse.folders(table) for table in warehouse.tables()}


@pytest.fixture
def forecast(warehouse):
    add_close_prices(warehouse, SERIES)
    run_forecast(warehouse, SYMBOLS, LINEAR_SETTINGS)
    return warehouse


def test_extrapolates_linear_trends_and_skips_invalid_series(forecast):
    expected = [
        ("FLAT", 3, 5),
        ("FLAT", 4, 5),
        ("GAP", 9, 15),
        ("GAP", 10, 16),
        ("LIN", 4, 16),
        ("LIN", 5, 18),
    ]
    assert read_predictions(forecast) == expected
    assert collect_sorted_rows(
        forecast.read(FORECASTS).select("horizon_d", "trained_at").distinct()
    ) == [(2, LINEAR_SETTINGS.run_ts)]
    skipped_df = forecast.read(model_table_name(LINEAR_SETTINGS.model_name)).filter(
        col("status") == trend.SKIPPED
    )
    assert collect_sorted_rows(skipped_df.select("symbol")) == [
        ("HUGE",),
        ("NONE",),
        ("ONE",),
    ]

    run_forecast(forecast, SYMBOLS, LINEAR_SETTINGS)
    assert read_predictions(forecast) == expected


def test_rerun_replaces_model_and_retains_old_forecasts_with_new_actuals(forecast):
    add_close_prices(forecast, {"LIN": {4: 26}})
    run_forecast(forecast, "LIN", LINEAR_SETTINGS)
    assert collect_sorted_rows(
        forecast.read(model_table_name(LINEAR_SETTINGS.model_name)).select(
            "symbol", "points"
        )
    ) == [("LIN", 4)]
    recent_df = (
        forecast.read(FINAL_PRICES)
        .filter(F.day("ts") > 3)
        .select(F.day("ts"), "source", F.round("close", 9))
    )
    assert collect_sorted_rows(recent_df) == [
        (4, "ACTUAL", 26),
        (4, "FORECAST", 16),
        (5, "FORECAST", 28),
        (6, "FORECAST", 33),
    ]


def test_skipped_or_failed_run_leaves_tables_unchanged(forecast, monkeypatch):
    folders_before = get_published_folders(forecast)
    assert run_forecast(forecast, "ONE", LINEAR_SETTINGS).status == SKIPPED
    assert (
        merge_forecasts(
            forecast, SYMBOLS, replace(LINEAR_SETTINGS, lookback_days=3)
        ).status
        == SKIPPED
    )
    with pytest.raises(SeriesFitError, match="ONE"):
        run_forecast(forecast, "LIN,ONE", replace(LINEAR_SETTINGS, skip_unfitted=False))
    with pytest.raises(ValueError, match="horizon"):
        run_forecast(forecast, "LIN", replace(LINEAR_SETTINGS, horizon_days=0))
    monkeypatch.setattr(
        "daybook.plans.forecast_run.side_by_side", Mock(side_effect=KeyboardInterrupt)
    )
    with pytest.raises(KeyboardInterrupt):
        run_forecast(forecast, "LIN", LINEAR_SETTINGS)
    assert get_published_folders(forecast) == folders_before


@pytest.mark.parametrize(
    ("method", "after_tick"), [(trend.DAMPED_DRIFT, 100), (trend.DESPIKED_DRIFT, 10)]
)
def test_forecast_starts_from_last_close_unless_despiked(warehouse, method, after_tick):
    flat_closes = dict.fromkeys(range(200), 10.0)
    split_closes = flat_closes | dict.fromkeys(range(150, 200), 5.0)
    add_close_prices(
        warehouse,
        {
            "FLAT": flat_closes,
            "TICK": flat_closes | {200: 100.0},
            "SPLIT": split_closes,
        },
    )
    run_forecast(
        warehouse,
        "FLAT,TICK,SPLIT",
        ForecastSettings(datetime(2024, 8, 1), horizon_days=1, method=method),
    )
    first_predictions = {
        symbol: value for symbol, _, value in read_predictions(warehouse)
    }
    assert first_predictions == {
        "FLAT": 10,
        "SPLIT": pytest.approx(5, rel=0.01),
        "TICK": pytest.approx(after_tick, rel=0.2),
    }


def test_default_method_tracks_last_day_price_drop(warehouse):
    add_close_prices(
        warehouse, {"FALL": dict.fromkeys(range(200), 100.0) | {200: 70.0}}
    )
    run_forecast(
        warehouse, "FALL", ForecastSettings(datetime(2024, 8, 1), horizon_days=1)
    )
    assert read_predictions(warehouse)[0][2] == pytest.approx(70, rel=0.01)
    assert predict_from_stored_model(warehouse, "PRICE_FORECASTER", 40).count() == 40


def test_steep_near_perfect_fit_avoids_catastrophic_cancellation(spark):
    days = np.arange(250)
    closes = np.round(600_000 + 333.3333 * days, 2)
    squared_error = (
        (closes - np.polyval(np.polyfit(days, closes, 1), days)) ** 2
    ).sum()
    rows = [
        ("A", date(2024, 1, 1) + timedelta(int(day)), close)
        for day, close in zip(days, closes)
    ]
    training_df = create_df(spark, "symbol string, trade_date date, close double", rows)
    model = trend.fit_models(
        training_df, training_df.select("symbol").distinct()
    ).first()
    assert model.rmse == pytest.approx((squared_error / 250) ** 0.5, rel=1e-5)
    prediction = trend.predict_with_intervals(training_df, 1).first()
    leverage = 1 / 250 + (250 - days.mean()) ** 2 / (250 * days.var())
    margin = 1.96 * (squared_error / 248 * (1 + leverage)) ** 0.5
    assert prediction.upper_bound - prediction.predicted_close == pytest.approx(
        margin, rel=1e-5
    )


def test_first_predictions_stay_near_last_close(spark, sample_folder):
    result_df = forecast_daily_run(spark, sample_folder)
    actuals_by_symbol = result_df.filter(
        "source = 'ACTUAL' AND abs(close) < 1e300"
    ).groupBy("symbol")
    last_closes_df = actuals_by_symbol.agg(
        date_add(F.max("ts"), 1).alias("ts"), max_by("close", "ts").alias("last_close")
    )
    first_predictions_df = result_df.filter("model_name = 'PRICE_FORECASTER'").join(
        last_closes_df, ["symbol", "ts"]
    )
    within_tolerance = [
        abs(predicted - close) <= 0.02 * abs(close)
        for predicted, close in collect_sorted_rows(
            first_predictions_df.select("close", "last_close")
        )
    ]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance) > 0
