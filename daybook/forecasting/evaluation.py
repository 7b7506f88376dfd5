"""Forecast accuracy metrics, backtesting and training data coverage checks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    sequence,
    sqrt,
    when,
)

from daybook.forecasting.trend import (
    DAMPED_DRIFT,
    MIN_POINTS,
    HORIZON_DAYS,
    LOOKBACK_DAYS,
    fit_lines,
    fit_lines_with_errors,
    is_training_row,
    predict_from_line,
    build_model_columns,
    predict_from_model,
    get_training_start,
)
from daybook.functions.numbers import finite_or_null, is_finite, is_positive
from daybook.functions.times import date_literal, month_number, month_of_number
from daybook.sources.watchlists import explode_watchlists

_RUN_KEY = ["symbol", "trained_on"]


def score_forecasts(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute error metrics per symbol and model, scoring only dates with a positive actual close."""
    actuals = prices.filter(is_positive(col("close"))).select(
        "symbol", col("trade_date").alias("ts"), "close"
    )
    error = finite_or_null(col("predicted_close")) - col("close")
    joined = forecasts.join(actuals, ["symbol", "ts"], "left")
    return joined.groupBy("symbol", "model_name").agg(
        count("*").alias("forecasts"),
        count(error).alias("scored"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error) / col("close")).alias("mape"),
    )


def backtest(
    prices: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Backtest the linear forecast from the first of each month against a naive last-close baseline.

    Each close is aggregated before the shuffle into the few forecast origins whose training windows include it.
    """
    day = col("trade_date")
    closes = prices.filter(is_finite("close")).select("symbol", "trade_date", "close")

    def explode_origins(min_days: int, max_days: int) -> DataFrame:
        """Pair each close with every month that starts `min_days` to `max_days` days after it."""
        first = month_number(date_add(day, min_days - 1)) + 1
        last = month_number(date_add(day, max_days))
        return closes.filter(first <= last).withColumn(
            "month", explode(sequence(first, last))
        )

    linear_fits = fit_lines(
        explode_origins(1, lookback_days), "symbol", "month"
    ).filter(col("points") >= MIN_POINTS)
    test_df = linear_fits.join(
        explode_origins(1 - horizon_days, 0), ["symbol", "month"]
    )
    scores = test_df.groupBy("symbol", "month").agg(
        F.max("points").alias("train_points"),
        count("*").alias("test_points"),
        avg(F.abs(col("close") - predict_from_line(day))).alias("trend_mae"),
        avg(F.abs(col("close") - col("last_close"))).alias("naive_mae"),
    )
    return scores.withColumn("month", month_of_number(col("month"))).withColumnRenamed(
        "month", "origin"
    )


def replay_against_stored(
    forecasts: DataFrame,
    prices: DataFrame,
    method: str = DAMPED_DRIFT,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compare predictions from `method` with stored forecasts and actuals, per symbol and stored model.

    The method is refitted at each stored training date, on the closes before that date. `mean_gap` is
    the mean absolute difference between the two predictions; both MAEs cover dates with a positive close.
    """
    stored = col("predicted_close")
    replayed = col("replayed")
    actual = col("close")
    closes = prices.filter(is_finite("close")).select("symbol", "trade_date", "close")
    valid_forecasts = forecasts.filter(is_finite(stored)).withColumn(
        "trained_on", col("trained_at").cast("date")
    )
    runs = valid_forecasts.groupBy("symbol").agg(
        collect_set("trained_on").alias("training_dates")
    )
    training_df = closes.join(runs, "symbol").withColumn(
        "trained_on", explode("training_dates")
    )
    in_lookback = datediff("trained_on", "trade_date").between(1, lookback_days)
    linear_fits = fit_lines_with_errors(training_df.filter(in_lookback), *_RUN_KEY)
    models = linear_fits.filter(col("points") >= MIN_POINTS).withColumns(
        build_model_columns(method)
    )

    actuals = closes.filter(actual > 0).withColumnRenamed("trade_date", "ts")
    predictions = valid_forecasts.join(models, _RUN_KEY).withColumn(
        "replayed", predict_from_model(col("ts"))
    )
    grouped = predictions.join(actuals, ["symbol", "ts"], "left").groupBy(
        "symbol", "model_name"
    )
    return grouped.agg(
        count("*").alias("replayed"),
        avg(F.abs(replayed - stored)).alias("mean_gap"),
        count(actual).alias("scored"),
        avg(F.abs(stored - actual)).alias("stored_mae"),
        avg(F.abs(replayed - actual)).alias("replayed_mae"),
    )


def check_forecast_coverage(
    watchlists: DataFrame,
    prices: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report price freshness and forecast readiness (`unknown`, `too_short` or `ready`) per watched symbol."""
    watchlist_counts = (
        explode_watchlists(watchlists).groupBy("symbol").agg(count("*").alias("lists"))
    )
    price_stats = prices.groupBy("symbol").agg(
        count("*").alias("stored_rows"),
        F.max(when(is_finite("close"), col("trade_date"))).alias("last_date"),
        count_if(is_training_row(get_training_start(run_date, lookback_days))).alias(
            "training_rows"
        ),
    )
    status = (
        when(col("stored_rows") == 0, "unknown")
        .when(col("training_rows") < MIN_POINTS, "too_short")
        .otherwise("ready")
    )
    joined = watchlist_counts.join(price_stats, "symbol", "left").fillna(
        0, ["stored_rows", "training_rows"]
    )
    return joined.select(
        "symbol",
        "lists",
        "stored_rows",
        "last_date",
        datediff(date_literal(run_date), "last_date").alias("stale_days"),
        "training_rows",
        status.alias("status"),
    )
