"""A global forecasting model for all symbols: ridge regression of future log returns on recent returns.

Returns are scale-free, so all series can share the same small set of weights. Spark aggregates the normal
equations in a single pass, and only those sums are collected to the driver.
"""

from collections.abc import Mapping
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log,
    row_number,
    struct,
    when,
)

from daybook.analytics.indicators import symbol_date_window
from daybook.forecasting.trend import steps
from daybook.functions.numbers import clip, is_positive
from daybook.functions.times import date_literal

TRAINING_HORIZONS = (1, 5, 10)
MIN_BARS = 30
# Log returns are clipped to this magnitude so that splits and bad ticks do not dominate the fit.
MAX_ABS_RETURN = 0.1
# If a log close is further than this from the median of the last three, the forecast starts from the median.
BAD_TICK_THRESHOLD = 1.0
# Regularisation strength: weights shrink as if this many additional examples had shown no effect.
PRIOR_EXAMPLES = 2000
# Round away floating-point noise from the summation order so that reruns store the same model.
WEIGHT_DIGITS = 10


def fit_shared_model(prices: DataFrame, through: date) -> dict[str, float]:
    """Fit the model on closes up to and including `through` and return the weight of each feature."""

    def build_outcome(bars: int) -> Column:
        days_ahead = datediff(
            lead("trade_date", bars).over(symbol_date_window()), "trade_date"
        )
        forward_return = lead("log_close", bars).over(symbol_date_window()) - col(
            "log_start"
        )
        return struct(days_ahead.alias("days_ahead"), forward_return.alias("move"))

    history = _build_history(prices, through).withColumn(
        "outcomes", array(*map(build_outcome, TRAINING_HORIZONS))
    )
    features = _build_features(col("days_ahead"))
    examples = (
        history.select("*", inline("outcomes"))
        .filter(col("move").isNotNull())
        .withColumns(features | {"move": clip(col("move"), MAX_ABS_RETURN)})
    )
    products = [
        coalesce(F.sum(col(a) * col(b)), lit(0.0))
        for a, b in product(features, [*features, "move"])
    ]
    num_examples, *sums = examples.agg(count("*"), *products).first()

    sums = np.reshape(sums, (len(features), -1))
    gram, moments = sums[:, :-1], sums[:, -1]
    penalty = np.diag(gram.diagonal() * PRIOR_EXAMPLES / max(num_examples, 1))
    weights = np.linalg.lstsq(gram + penalty, moments)[0]
    return dict(zip(features, weights.round(WEIGHT_DIGITS).tolist()))


def predict_held_out(
    prices: DataFrame,
    weights: Mapping[str, float],
    through: date,
    active_since: date,
    horizon_days: int,
) -> DataFrame:
    """Forecast the days after `through` for active symbols with enough history, and join the actual closes."""
    history = _build_history(prices, through).withColumns(
        {
            "bars": row_number().over(symbol_date_window()),
            "is_last": lead("trade_date").over(symbol_date_window()).isNull(),
        }
    )
    eligible = history.filter(
        col("is_last")
        & (col("bars") >= MIN_BARS)
        & (col("trade_date") >= date_literal(active_since))
    )
    ts = date_add(date_literal(through), "step")
    log_return = sum(
        weights[name] * value
        for name, value in _build_features(datediff(ts, "trade_date")).items()
    )
    predictions = eligible.withColumn("step", steps(horizon_days)).select(
        "symbol",
        ts.alias("ts"),
        col("close").alias("last_close"),
        exp(col("log_start") + clip(log_return, MAX_ABS_RETURN)).alias(
            "predicted_close"
        ),
    )
    actuals = prices.filter(
        is_positive(col("close")) & (col("trade_date") > date_literal(through))
    ).select(
        "symbol", col("trade_date").alias("ts"), col("close").alias("actual_close")
    )
    with_actuals = predictions.join(actuals, ["symbol", "ts"], "left")
    return with_actuals.select(
        "symbol", "ts", "last_close", "actual_close", "predicted_close"
    )


def _build_history(prices: DataFrame, through: date) -> DataFrame:
    """Return each valid close with its point-in-time trailing returns and despiked log price."""
    closes = prices.filter(
        is_positive(col("close")) & (col("trade_date") <= date_literal(through))
    )
    current = col("log_close")
    lagged = {
        bars: coalesce(lag(current, bars).over(symbol_date_window()), current)
        for bars in (1, 2, 5, 20)
    }
    median = greatest(
        least(current, lagged[1]), least(greatest(current, lagged[1]), lagged[2])
    )
    return closes.select(
        "symbol", "trade_date", "close", log("close").alias("log_close")
    ).withColumns(
        {
            "log_start": when(
                F.abs(current - median) > BAD_TICK_THRESHOLD, median
            ).otherwise(current)
        }
        | {
            f"return_{bars}": clip(current - lagged[bars], MAX_ABS_RETURN)
            for bars in (1, 5, 20)
        }
    )


def _build_features(days_ahead: Column) -> dict[str, Column]:
    weeks = days_ahead / 7
    return {
        "drift": weeks,
        "reversal": col("return_1"),
        "week_momentum": col("return_5") * weeks,
        "month_momentum": col("return_20") * weeks,
    }
