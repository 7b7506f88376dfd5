"""Daily forecast steps, from selecting training data to building the records to merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.forecasting import trend
from daybook.plans.forecast_run import ForecastSettings, build_forecast_rows
from daybook.queries.trial import RUN_TS, watched, get_training_closes
from daybook.sources.inputs import Inputs

SETTINGS = ForecastSettings(RUN_TS)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return finite closing prices from the last 365 days for watchlist symbols."""
    return get_training_closes(Inputs(spark, folder))


def forecast_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast's starting level and daily drift for each fitted symbol."""
    fitted_models = _fit_models(Inputs(spark, folder)).filter(
        col("status") == trend.FITTED
    )
    return fitted_models.select("symbol", "points", "last_date", "level", "drift")


def forecast_skip_bad_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return watchlist symbols that training skips instead of failing on, with their observation counts."""
    return (
        _fit_models(Inputs(spark, folder))
        .filter(col("status") == trend.SKIPPED)
        .select("symbol", "points")
    )


def forecast_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict closing prices for the 14 days after each fitted symbol's last close."""
    return trend.predict(_fit_models(Inputs(spark, folder)), SETTINGS.horizon_days)


def forecast_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 14-day predictions with the model name, training timestamp and horizon."""
    return build_forecast_rows(_fit_models(Inputs(spark, folder)), SETTINGS)


def _fit_models(inputs: Inputs) -> DataFrame:
    return trend.fit_models(
        get_training_closes(inputs), watched(inputs), SETTINGS.method
    )
