"""Per-symbol least absolute deviations (LAD) regression, which is robust to outliers such as bad ticks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.forecasting.trend import MIN_POINTS
from daybook.operators.series import SeriesBlock, map_series

# Bisection stops once a fit's error is provably within this relative tolerance of the minimum.
TOLERANCE = 1e-7
# Enough iterations to narrow any float64 interval to adjacent values.
MAX_BISECTION_STEPS = 2200


def fit_robust_lines(training_df: DataFrame) -> DataFrame:
    """Fit a LAD line per symbol, returning `slope` per calendar day, last fitted value and total absolute error."""
    schema = "symbol string, trade_date date, points bigint, slope double, last_fitted double, abs_error double"
    linear_fits = map_series(training_df, "symbol", "trade_date", _fit_block, schema)
    return linear_fits.filter(col("points") >= MIN_POINTS).select(
        "symbol",
        "points",
        col("trade_date").alias("last_date"),
        "slope",
        "last_fitted",
        "abs_error",
    )


def _fit_block(block: SeriesBlock) -> pa.Table:
    day = block.values("trade_date").astype(float)
    close = block.values("close")
    fits = np.zeros((3, len(block.starts)))
    # Bucket series by length into NaN-padded matrices, so padding at most doubles each matrix's size.
    length_buckets = np.ceil(np.log2(block.lengths))
    for bucket in np.unique(length_buckets[block.lengths >= MIN_POINTS]):
        in_bucket = length_buckets == bucket
        starts = block.starts[in_bucket, None]
        lengths = block.lengths[in_bucket, None]
        offsets = np.arange(lengths.max())
        row_indices = starts + np.minimum(offsets, lengths - 1)
        x = day[row_indices] - day[starts + lengths - 1]
        y = np.where(offsets < lengths, close[row_indices], np.nan)
        fits[:, in_bucket] = _fit_lad_lines(x, y, lengths)
    slope, last_fitted, abs_error = fits
    return block.with_series_values(
        ["symbol", "trade_date"],
        points=block.lengths,
        slope=slope,
        last_fitted=last_fitted,
        abs_error=abs_error,
    )


def _fit_lad_lines(x: np.ndarray, y: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the slope, intercept and absolute error for each row of points, using bisection on the slope.

    For a given slope the optimal intercept is the median residual, and the error is then convex in the
    slope. Its derivative is the sum of x for residuals below the median minus the sum for those above it.
    """
    ranks = np.arange(x.shape[1])
    signs = np.where(ranks < lengths, np.sign(lengths - 1 - 2 * ranks), 0)
    with np.errstate(invalid="ignore"):
        adjacent_slopes = np.diff(y) / np.diff(x)
    low = np.nanmin(adjacent_slopes, axis=1)
    high = np.nanmax(adjacent_slopes, axis=1)
    for _ in range(MAX_BISECTION_STEPS):
        slope = (low + high) / 2
        residual = y - slope[:, None] * x
        residual_order = np.argsort(residual, axis=1)
        intercept = np.take_along_axis(
            residual, np.take_along_axis(residual_order, lengths // 2, 1), 1
        )
        error = np.nansum(np.abs(residual - intercept), axis=1)
        derivative = (signs * np.take_along_axis(x, residual_order, 1)).sum(axis=1)
        unconverged = (
            (np.abs(derivative) * (high - low) > TOLERANCE * (1 + error))
            & (low < slope)
            & (slope < high)
        )
        if not unconverged.any():
            return np.stack([slope, intercept[:, 0], error])
        low = np.where(unconverged & (derivative < 0), slope, low)
        high = np.where(unconverged & (derivative > 0), slope, high)
    raise RuntimeError(
        f"{unconverged.sum()} robust lines did not settle in {MAX_BISECTION_STEPS} halvings"
    )
