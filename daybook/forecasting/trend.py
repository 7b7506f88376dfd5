"""Forecasts based on a per-symbol least-squares trend, fitted in a single aggregation.

The regressor is the calendar day, so weekends and gaps count as elapsed time. The methods follow Hyndman
and Athanasopoulos, "Forecasting: Principles and Practice".
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lit,
    max_by,
    regr_sxx,
    regr_sxy,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from daybook.functions.numbers import clip, is_finite
from daybook.functions.times import date_literal, day_number
from daybook.sources.watchlists import filter_by_symbols

# Training window and forecast horizon, in calendar days.
LOOKBACK_DAYS = 365
HORIZON_DAYS = 14
MIN_POINTS = 2

FITTED, SKIPPED = "fitted", "skipped"

# Extrapolate the fitted line.
LINEAR = "linear"
# Start from the last close, a much better price predictor than the fitted value, and add the damped slope.
DAMPED_DRIFT = "damped_drift"
# Like DAMPED_DRIFT, but start from the fitted value if the last close is an outlier (a possible bad tick).
DESPIKED_DRIFT = "despiked_drift"
METHODS = (DAMPED_DRIFT, DESPIKED_DRIFT, LINEAR)

DAMPING = 0.9
MAX_DAILY_DRIFT = 0.01
BAD_TICK_STD_ERRORS = 6
NORMAL_QUANTILE_95 = 1.96


def get_training_start(run_date: date, lookback_days: int = LOOKBACK_DAYS) -> date:
    return run_date - timedelta(days=lookback_days)


def is_training_row(since: date) -> Column:
    return (col("trade_date") >= date_literal(since)) & is_finite("close")


def training_rows(prices: DataFrame, symbols: DataFrame, since: date) -> DataFrame:
    """Return the finite closes for the given symbols on or after `since`."""
    return filter_by_symbols(
        prices.filter(is_training_row(since)).select("symbol", "trade_date", "close"),
        symbols,
    )


def fit_lines(df: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Regress `close` on `trade_date` per key. The aggregation state is small, so this also works on streams."""
    close = col("close")
    day = day_number(col("trade_date")).cast("double")
    stats = df.groupBy(*keys).agg(
        count("*").alias("points"),
        F.max("trade_date").alias("last_date"),
        max_by(close, "trade_date").alias("last_close"),
        avg(day).alias("mean_day"),
        avg(close).alias("mean_close"),
        regr_sxx(close, day).alias("sxx"),
        regr_sxy(close, day).alias("sxy"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return stats.withColumn("slope", try_divide("sxy", "sxx"))


def fit_lines_with_errors(df: DataFrame, *keys: str) -> DataFrame:
    """Run `fit_lines` and add `squared_error`. Expects one row per key and date.

    Squared residuals are summed directly, because subtracting variances would cause catastrophic
    cancellation for a steep trend with small residuals.
    """
    lines = fit_lines(df, *keys, closes=collect_list(struct("trade_date", "close")))
    residuals = transform(
        "closes", lambda point: point["close"] - predict_from_line(point["trade_date"])
    )
    squared_error = aggregate(
        residuals, lit(0.0), lambda acc, residual: acc + residual * residual
    )
    return lines.withColumn("squared_error", squared_error).drop("closes")


def predict_from_line(target_date: Column) -> Column:
    """Evaluate a regression line from `fit_lines` at `target_date`."""
    return col("mean_close") + col("slope") * (
        day_number(target_date) - col("mean_day")
    )


def build_model_columns(method: str) -> dict[str, Column]:
    """Build the model parameter columns from the output of `fit_lines_with_errors`.

    Of these, `predict_from_model` needs only `level`, `drift` and `damping`; the rest describe the fitted line.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")
    slope = col("slope")
    last_close = col("last_close")
    last_fitted = predict_from_line(col("last_date"))
    rmse = sqrt(col("squared_error") / col("points"))
    fit_stats = {"slope": slope, "last_fitted": last_fitted, "rmse": rmse}
    if method == LINEAR:
        return fit_stats | {"level": last_fitted, "drift": slope, "damping": lit(1.0)}
    is_spike = F.abs(last_close - last_fitted) > BAD_TICK_STD_ERRORS * rmse
    level = (
        when(is_spike, last_fitted).otherwise(last_close)
        if method == DESPIKED_DRIFT
        else last_close
    )
    return fit_stats | {
        "level": level,
        "drift": clip(slope, MAX_DAILY_DRIFT * F.abs(level)),
        "damping": lit(DAMPING),
    }


def predict_from_model(target_date: Column) -> Column:
    """Return a model's predicted close for a date after its `last_date`."""
    days = datediff(target_date, "last_date")
    damping = col("damping")
    drift_days = when(damping == 1, days).otherwise(
        damping * (1 - F.pow(damping, days)) / (1 - damping)
    )
    return col("level") + col("drift") * drift_days


def fit_models(
    train_df: DataFrame, symbols: DataFrame, method: str = LINEAR
) -> DataFrame:
    """Fit one model per symbol. A series that cannot be fitted is marked 'skipped' instead of failing the job."""
    model_columns = build_model_columns(method)
    is_fitted = (col("points") >= MIN_POINTS) & is_finite(model_columns["last_fitted"])
    return symbols.join(
        fit_lines_with_errors(train_df, "symbol"), "symbol", "left"
    ).select(
        "symbol",
        when(is_fitted, FITTED).otherwise(SKIPPED).alias("status"),
        coalesce("points", lit(0)).alias("points"),
        "last_date",
        *(when(is_fitted, value).alias(name) for name, value in model_columns.items()),
    )


def predict(models: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return `predicted_close` for each calendar day `ts` in the horizon after a fitted symbol's last date."""
    forecast_dates = explode_forecast_dates(
        models.filter(col("status") == FITTED), horizon_days
    )
    return forecast_dates.select(
        "symbol", "ts", predict_from_model(col("ts")).alias("predicted_close")
    )


def predict_with_intervals(
    train_df: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the linear forecast and its 95% prediction interval for symbols with at least three points."""
    points = col("points")
    predicted = predict_from_line(col("ts"))
    leverage = 1 / points + F.pow(day_number(col("ts")) - col("mean_day"), 2) / col(
        "sxx"
    )
    margin = NORMAL_QUANTILE_95 * sqrt(
        col("squared_error") / (points - 2) * (1 + leverage)
    )
    lines = fit_lines_with_errors(train_df, "symbol").filter(points > MIN_POINTS)
    return explode_forecast_dates(lines, horizon_days).select(
        "symbol",
        "ts",
        predicted.alias("predicted_close"),
        (predicted - margin).alias("lower_bound"),
        (predicted + margin).alias("upper_bound"),
    )


def steps(horizon: int) -> Column:
    """Explode into one row per forecast step, from 1 to `horizon` inclusive."""
    if horizon < 1:
        raise ValueError("the horizon must be at least 1")
    return explode(sequence(lit(1), lit(horizon)))


def explode_forecast_dates(models: DataFrame, horizon_days: int) -> DataFrame:
    return models.withColumn("step", steps(horizon_days)).withColumn(
        "ts", date_add("last_date", "step")
    )
