"""Queries that generate, store and evaluate forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics.audience import count_daily_channel_sessions
from daybook.forecasting import evaluation, trend
from daybook.forecasting.channels import forecast_sessions
from daybook.forecasting.robust import fit_robust_lines
from daybook.forecasting.shared import predict_held_out
from daybook.forecasting.smoothing import forecast_smoothed
from daybook.forecasting.timeline import build_timeline
from daybook.operators.columns import union_by_name
from daybook.plans import forecast_run
from daybook.plans.named_models import fit_model, predict_from_stored_model
from daybook.queries.trial import (
    RUN_DATE,
    RUN_TS,
    create_trial_day,
    watched,
    get_training_closes,
)
from daybook.sources.inputs import Inputs
from daybook.tables import FINAL_PRICES, FORECASTS, STOCK_PRICES

LINEAR_TREND = forecast_run.ForecastSettings(RUN_TS, method=trend.LINEAR)

# Training cutoff dates, chosen to leave a two-week holdout period.
PRICES_TRAINED_THROUGH = date(2025, 9, 9)
SESSIONS_TRAINED_THROUGH = date(2025, 9, 16)


def forecast_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train the model, merge its 14-day forecast and return the table of actuals and forecasts."""
    trial_day = create_trial_day(spark, folder)
    trial_day.forecast()
    return trial_day.warehouse.read(FINAL_PRICES)


def actuals_with_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the table of actuals and stored forecasts without retraining."""
    trial_day = create_trial_day(spark, folder)
    forecast_run.rebuild_final_prices(
        trial_day.warehouse, watched(trial_day.inputs), RUN_TS
    )
    return trial_day.warehouse.read(FINAL_PRICES)


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each watchlist symbol's price freshness and whether it has enough data to forecast."""
    inputs = Inputs(spark, folder)
    return evaluation.check_forecast_coverage(
        inputs.read("watchlists"), inputs.read("stock_prices"), RUN_DATE
    )


def forecast_trend_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend per watchlist symbol and return the stored models, including rows for skipped symbols."""
    trial_day = create_trial_day(spark, folder)
    train_result = forecast_run.train_model(
        trial_day.warehouse, watched(trial_day.inputs), LINEAR_TREND
    )
    return trial_day.warehouse.read(train_result.target).drop(
        "level", "drift", "damping"
    )


def forecast_trend_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a 14-day linear trend forecast for each watchlist symbol and return the forecast table."""
    trial_day = create_trial_day(spark, folder)
    forecast_run.merge_forecasts(
        trial_day.warehouse, watched(trial_day.inputs), LINEAR_TREND
    )
    return trial_day.warehouse.read(FORECASTS)


def forecast_trend_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 14-day linear forecast with 95% prediction intervals."""
    return trend.predict_with_intervals(get_training_closes(Inputs(spark, folder)))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the linear forecast from the start of each month against a naive last-close baseline."""
    return evaluation.backtest(Inputs(spark, folder).read("stock_prices"))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for each model's stored forecasts against actual closes."""
    inputs = Inputs(spark, folder)
    return evaluation.score_forecasts(
        inputs.read("model_forecasts"), inputs.read("stock_prices")
    )


def forecast_replay_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each model's stored forecasts with the daily run's method and compare predictions and accuracy."""
    inputs = Inputs(spark, folder)
    return evaluation.replay_against_stored(
        inputs.read("model_forecasts"), inputs.read("stock_prices")
    )


def forecast_single_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual close per watchlist symbol and date, falling back to the latest forecast."""
    inputs = Inputs(spark, folder)
    return build_timeline(
        inputs.read("stock_prices"), inputs.read("model_forecasts"), watched(inputs)
    )


def forecast_smoothing_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each watchlist symbol's next 14 bars with its best-fitting exponential smoothing model."""
    return forecast_smoothed(get_training_closes(Inputs(spark, folder)))


def forecast_robust_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least absolute deviations (LAD) trend line for each watchlist symbol."""
    return fit_robust_lines(get_training_closes(Inputs(spark, folder)))


def forecast_shared_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store one model for all symbols, then predict the two-week holdout period."""
    warehouse = create_trial_day(spark, folder).warehouse
    forecast_run.train_shared_model(warehouse, PRICES_TRAINED_THROUGH)
    return predict_held_out(
        warehouse.read(STOCK_PRICES),
        forecast_run.load_shared_model(warehouse),
        through=PRICES_TRAINED_THROUGH,
        active_since=PRICES_TRAINED_THROUGH.replace(day=1),
        horizon_days=trend.HORIZON_DAYS,
    )


def forecast_channel_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily sessions per channel over the two-week holdout period, using weekly seasonality."""
    return forecast_sessions(
        count_daily_channel_sessions(*Inputs(spark, folder).sessions()),
        SESSIONS_TRAINED_THROUGH,
    )


def forecast_any_series(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the trading volume and event value models once, then forecast each over 14- and 30-day horizons."""
    trial_day = create_trial_day(spark, folder)
    fit_model(
        trial_day.warehouse,
        "volume",
        trial_day.inputs.read("stock_prices"),
        "symbol",
        "trade_date",
        "volume",
    )
    fit_model(
        trial_day.warehouse,
        "event_value",
        trial_day.inputs.read("events"),
        "user_id",
        "ts",
        "value",
    )
    models = ("volume", "event_value")
    return union_by_name(
        *(
            predict_from_stored_model(trial_day.warehouse, name, days)
            for name in models
            for days in (14, 30)
        )
    )
