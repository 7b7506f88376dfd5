"""Combine actual closes and stored forecasts into a single timeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from daybook.functions.numbers import is_finite
from daybook.functions.times import to_epoch_micros
from daybook.operators.columns import union_by_name
from daybook.sources.watchlists import filter_by_symbols

ACTUAL, FORECAST = "ACTUAL", "FORECAST"


def as_actuals(prices: DataFrame) -> DataFrame:
    source_columns = lit(ACTUAL).alias("source"), lit(None).cast("string").alias(
        "model_name"
    )
    return prices.select(
        "symbol", col("trade_date").alias("ts"), "close", *source_columns
    )


def side_by_side(
    prices: DataFrame, forecasts: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Return all actuals and forecasts for the given symbols without deduplicating by date."""
    return _union_actuals_and_forecasts(prices, forecasts, symbols).drop("trained_at")


def build_timeline(
    prices: DataFrame, forecasts: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Deduplicate to one finite value per symbol and date, preferring the actual, then the latest forecast."""
    precedence = struct(
        (col("source") == FORECAST).alias("is_forecast"),
        (-to_epoch_micros(col("trained_at"))).alias("age"),
        "model_name",
        "close",
        "source",
    )
    grouped = (
        _union_actuals_and_forecasts(prices, forecasts, symbols)
        .filter(is_finite("close"))
        .groupBy("symbol", "ts")
    )
    deduplicated = grouped.agg(
        F.min(precedence).alias("best"), (count("*") - 1).alias("superseded")
    )
    return deduplicated.select(
        "symbol", "ts", "best.close", "best.source", "best.model_name", "superseded"
    )


def _union_actuals_and_forecasts(
    prices: DataFrame, forecasts: DataFrame, symbols: DataFrame
) -> DataFrame:
    predictions = forecasts.select(
        "symbol",
        "ts",
        col("predicted_close").alias("close"),
        lit(FORECAST).alias("source"),
        "model_name",
        "trained_at",
    )
    return filter_by_symbols(union_by_name(as_actuals(prices), predictions), symbols)
