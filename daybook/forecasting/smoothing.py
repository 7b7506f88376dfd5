"""Holt's linear exponential smoothing, tuned per symbol by grid search."""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.forecasting.trend import MIN_POINTS, HORIZON_DAYS, steps
from daybook.operators.series import SeriesBlock, map_series

ALPHAS = (0.2, 0.4, 0.6, 0.8, 1.0)
BETAS = (0.0, 0.05, 0.2)
# Errors within this tolerance of the minimum are tied. Ties go to the strongest smoothing (lowest alpha, then beta).
TIE_TOLERANCE = 1e-9


def forecast_smoothed(
    train_df: DataFrame,
    horizon: int = HORIZON_DAYS,
    alphas: Sequence[float] = ALPHAS,
    betas: Sequence[float] = BETAS,
) -> DataFrame:
    """Forecast each symbol's next bars using the `alpha` and `beta` that minimise one-step squared error."""
    tune = partial(
        _run_grid_search, grid=np.array(sorted(product(alphas, betas)), dtype=float)
    )
    schema = "symbol string, points bigint, alpha double, beta double, level double, trend double"
    models = map_series(train_df, "symbol", "trade_date", tune, schema).filter(
        col("points") >= MIN_POINTS
    )
    predicted = (col("level") + col("step") * col("trend")).alias("predicted_close")
    return models.withColumn("step", steps(horizon)).select(
        "symbol", "step", "alpha", "beta", predicted
    )


def _run_grid_search(block: SeriesBlock, grid: np.ndarray) -> pa.Table:
    """Return the best model for each series, vectorised over series (rows) and parameter pairs (columns)."""
    close, (alpha, beta) = block.values("close"), grid.T
    level = np.repeat(close[block.starts, None], len(grid), axis=1)
    trend = np.zeros_like(level)
    squared_error = np.zeros_like(level)
    for series, rows in block.steps():
        predicted = level[series] + trend[series]
        error = close[rows, None] - predicted
        level[series] = predicted + alpha * error
        trend[series] += alpha * beta * error
        squared_error[series] += error * error

    min_error = squared_error.min(axis=1, keepdims=True)
    best = (squared_error <= min_error + TIE_TOLERANCE * (1 + min_error)).argmax(axis=1)
    index = np.arange(len(best)), best
    return block.with_series_values(
        ["symbol"],
        points=block.lengths,
        alpha=alpha[best],
        beta=beta[best],
        level=level[index],
        trend=trend[index],
    )
