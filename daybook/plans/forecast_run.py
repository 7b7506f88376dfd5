"""Train forecast models, merge their predictions, and rebuild the reporting table."""

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from daybook.forecasting import trend
from daybook.forecasting.shared import fit_shared_model
from daybook.forecasting.timeline import side_by_side
from daybook.functions.times import timestamp_literal, utc_now
from daybook.operators.keyed import delete_insert
from daybook.plans.outcome import SKIPPED, Outcome, report
from daybook.sources.watchlists import Symbols, to_symbols_df
from daybook.tables import FINAL_PRICES, FORECASTS, STOCK_PRICES
from daybook.warehouse import Change, Table, Warehouse

SHARED_MODEL = "SHARED_RETURNS"
NO_FORECAST_REASON = "no symbol has enough closes to forecast"


class SeriesFitError(ValueError):
    """Raised when a series cannot be fitted and `skip_unfitted` is false."""


@dataclass(frozen=True)
class ForecastSettings:
    run_ts: datetime = field(default_factory=utc_now)
    lookback_days: int = trend.LOOKBACK_DAYS
    horizon_days: int = trend.HORIZON_DAYS
    model_name: str = "PRICE_FORECASTER"
    method: str = trend.DAMPED_DRIFT
    skip_unfitted: bool = True


def model_table_name(model_name: str) -> str:
    """Return the name of the table that stores a fitted model."""
    return f"model.{model_name.lower()}"


def run_forecast(
    warehouse: Warehouse, symbols: Symbols, settings: ForecastSettings
) -> Outcome:
    """Run the daily forecast, publishing the model, merged forecasts and final table in one transaction.

    If there are no predictions, the run is skipped and all three tables are left unchanged.
    """
    warehouse.create(STOCK_PRICES, FORECASTS, FINAL_PRICES)
    with warehouse.change(settings.run_ts) as change:
        models = _train(change, to_symbols_df(warehouse.spark, symbols), settings)
        prediction_count = _merge_predictions(change, models, settings)
        if not prediction_count:
            change.discard()
            return report(FINAL_PRICES.name, SKIPPED, [NO_FORECAST_REASON])
        final_row_count = _rebuild_final(change, models.select("symbol"))
    return report(
        FINAL_PRICES.name, predictions=prediction_count, rows_in_table=final_row_count
    )


def train_model(
    warehouse: Warehouse, symbols: Symbols, settings: ForecastSettings
) -> Outcome:
    """Fit and save the model without generating predictions, replacing any model of the same name."""
    with warehouse.change(settings.run_ts) as change:
        _train(change, to_symbols_df(warehouse.spark, symbols), settings)
    return report(model_table_name(settings.model_name))


def merge_forecasts(
    warehouse: Warehouse, symbols: Symbols, settings: ForecastSettings
) -> Outcome:
    """Train the model and merge its predictions into the forecast table without rebuilding the final table."""
    warehouse.create(FORECASTS)
    with warehouse.change(settings.run_ts) as change:
        models = _train(change, to_symbols_df(warehouse.spark, symbols), settings)
        prediction_count = _merge_predictions(change, models, settings)
        if not prediction_count:
            change.discard()
            return report(FORECASTS.name, SKIPPED, [NO_FORECAST_REASON])
    return report(FORECASTS.name, predictions=prediction_count)


def rebuild_final_prices(
    warehouse: Warehouse, symbols: Symbols, run_ts: datetime | None = None
) -> Outcome:
    """Rebuild the final table from the stored prices and forecasts without retraining."""
    warehouse.create(FORECASTS, FINAL_PRICES)
    with warehouse.change(run_ts) as change:
        final_row_count = _rebuild_final(
            change, to_symbols_df(warehouse.spark, symbols)
        )
    return report(FINAL_PRICES.name, rows_in_table=final_row_count)


def build_forecast_rows(models: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return predictions in the forecast table's schema. `horizon_d` is the full horizon, not the step."""
    return trend.predict(models, settings.horizon_days).withColumns(
        {
            "model_name": lit(settings.model_name),
            "trained_at": timestamp_literal(settings.run_ts),
            "horizon_d": lit(settings.horizon_days),
        }
    )


def train_shared_model(
    warehouse: Warehouse, end_date: date, model_name: str = SHARED_MODEL
) -> Outcome:
    """Fit one model to all symbols' closing prices up to `end_date` and save its weights under `model_name`."""
    weights = fit_shared_model(warehouse.read(STOCK_PRICES), end_date)
    weights_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    weights_df = warehouse.spark.range(1, numPartitions=1).select(
        explode(weights_map).alias("feature", "weight")
    )
    with warehouse.change() as change:
        change.replace(
            Table.shaped_like(model_table_name(model_name), weights_df), weights_df
        )
    return report(model_table_name(model_name))


def load_shared_model(
    warehouse: Warehouse, model_name: str = SHARED_MODEL
) -> dict[str, float]:
    """Load the stored weights, keyed by feature."""
    return {
        row.feature: row.weight
        for row in warehouse.read(model_table_name(model_name)).collect()
    }


def _train(change: Change, symbols: DataFrame, settings: ForecastSettings) -> DataFrame:
    start_date = trend.get_training_start(
        settings.run_ts.date(), settings.lookback_days
    )
    prices = change.read(
        STOCK_PRICES, partitions=lambda month: month >= f"{start_date:%Y-%m}"
    )
    models = trend.fit_models(
        trend.training_rows(prices, symbols, start_date), symbols, settings.method
    )
    table = Table.shaped_like(model_table_name(settings.model_name), models)
    change.replace(table, models)
    stored_models = change.read(table)
    if not settings.skip_unfitted and (
        unfitted := stored_models.filter(col("status") != trend.FITTED).first()
    ):
        raise SeriesFitError(
            f"{unfitted.symbol} cannot be fitted from {unfitted.points} closes"
        )
    return stored_models


def _merge_predictions(
    change: Change, models: DataFrame, settings: ForecastSettings
) -> int:
    # Keys are unique and matched rows are fully replaced, so delete+insert equals a merge and saves a join.
    return change.upsert(
        FORECASTS, build_forecast_rows(models, settings), delete_insert
    )


def _rebuild_final(change: Change, symbols: DataFrame) -> int:
    return change.replace(
        FINAL_PRICES,
        side_by_side(change.read(STOCK_PRICES), change.read(FORECASTS), symbols),
    )
