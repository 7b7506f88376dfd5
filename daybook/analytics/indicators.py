"""Returns, moving averages and other technical indicators for each price series.

The price table has one row per symbol and date, so per-symbol windows are bounded by the number of dates.
Unless stated otherwise, indicators use positive adjusted closes and measure windows in bars, not days.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)

from daybook.functions.numbers import finite_or_null, is_finite, is_positive
from daybook.operators.series import SeriesBlock, map_series
from daybook.operators.trailing import with_trailing_range

TRADING_DAYS_PER_YEAR = 252
SHORT_BARS, LONG_BARS, RANGE_DAYS = 20, 50, 365
# Treat averages within this tolerance as equal so floating-point noise cannot trigger a crossover.
CROSSOVER_TOLERANCE = 1e-9
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
RSI_PERIOD = 14


def symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def select_adjusted_closes(prices: DataFrame) -> DataFrame:
    return prices.filter(is_positive(col("adj_close"))).select(
        "symbol", "trade_date", "adj_close"
    )


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute `ratio`, `daily_return` and `gap_days` relative to the previous close; null for the first bar."""
    ratios = select_adjusted_closes(prices).select(
        "symbol",
        "trade_date",
        datediff("trade_date", lag("trade_date").over(symbol_date_window())).alias(
            "gap_days"
        ),
        (col("adj_close") / lag("adj_close").over(symbol_date_window())).alias("ratio"),
    )
    return ratios.withColumn("daily_return", col("ratio") - 1)


def compute_returns_and_volatility(
    prices: DataFrame, window_size: int = SHORT_BARS
) -> DataFrame:
    """Compute daily returns and the annualised standard deviation of the last `window_size` returns."""
    rolling_stddev = stddev_samp("daily_return").over(
        symbol_date_window().rowsBetween(1 - window_size, 0)
    )
    volatility = when(
        row_number().over(symbol_date_window()) > window_size,
        rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR),
    )
    return (
        compute_daily_returns(prices)
        .drop("ratio")
        .withColumn(f"volatility_{window_size}", volatility)
    )


def compute_moving_averages(prices: DataFrame) -> DataFrame:
    """Compute the 20- and 50-bar moving averages, their crossovers, and the trailing 365-day high and low."""

    def moving_average(window_size: int) -> Column:
        total = F.sum("adj_close").over(
            symbol_date_window().rowsBetween(1 - window_size, 0)
        )
        return when(
            row_number().over(symbol_date_window()) >= window_size, total / window_size
        )

    ma_columns = {
        f"ma_{window_size}": moving_average(window_size)
        for window_size in (SHORT_BARS, LONG_BARS)
    }
    short_ma, long_ma = map(col, ma_columns)
    is_above = short_ma > long_ma * (1 + CROSSOVER_TOLERANCE)
    crossover = when(
        is_above != lag(is_above).over(symbol_date_window()),
        when(is_above, "up").otherwise("down"),
    )
    with_averages = (
        select_adjusted_closes(prices)
        .withColumns(ma_columns)
        .withColumn("crossing", crossover)
    )
    range_columns = (
        col(name).alias(f"{name}_{RANGE_DAYS}d") for name in ("high", "low")
    )
    with_range = with_trailing_range(
        with_averages, "symbol", "trade_date", "adj_close", RANGE_DAYS
    )
    return with_range.select(
        "symbol", "trade_date", *ma_columns, *range_columns, "crossing"
    )


def resample_bars(prices: DataFrame) -> DataFrame:
    """Resample unadjusted daily bars to weekly and monthly bars, ignoring non-finite values."""

    def period_struct(grain: str) -> Column:
        return struct(
            lit(grain).alias("grain"), trunc("trade_date", grain).alias("period_start")
        )

    periods = prices.select(
        "*", inline(array(period_struct("week"), period_struct("month")))
    )
    return periods.groupBy("symbol", "grain", "period_start").agg(
        count("*").alias("bars"),
        min_by("open", when(is_finite("open"), col("trade_date"))).alias("open"),
        F.max(finite_or_null(col("high"))).alias("high"),
        F.min(finite_or_null(col("low"))).alias("low"),
        max_by("close", when(is_finite("close"), col("trade_date"))).alias("close"),
        F.sum(col("volume").cast("decimal(38,0)")).try_cast("bigint").alias("volume"),
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    close = col("adj_close")
    trade_date = col("trade_date")
    trough = col("trough")
    peaks = select_adjusted_closes(prices).withColumn(
        "peak", F.max(close).over(symbol_date_window())
    )
    deepest_trough = F.min(
        struct((close / col("peak")).alias("ratio"), trade_date, "peak")
    ).over(Window.partitionBy("symbol"))

    def first_date_where(condition: Column) -> Column:
        return F.min(when((trough["ratio"] < 1) & condition, trade_date))

    by_symbol = peaks.withColumn("trough", deepest_trough).groupBy("symbol")
    return by_symbol.agg(
        (1 - F.min(trough["ratio"])).alias("max_drawdown"),
        first_date_where(close == trough["peak"]).alias("peak_date"),
        first_date_where(trade_date == trough["trade_date"]).alias("trough_date"),
        first_date_where(
            (trade_date > trough["trade_date"]) & (close >= trough["peak"])
        ).alias("recovery_date"),
    )


def find_top_movers(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task keeps only its local top N before the shuffle."""
    ratio = col("ratio")
    moves = (
        compute_daily_returns(prices)
        .filter(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
    )
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        when(ratio > 1, -ratio).otherwise(ratio), "symbol"
    )
    ranked = moves.select(
        "trade_date",
        "side",
        row_number().over(rank_window).alias("place"),
        "symbol",
        "daily_return",
    )
    return ranked.filter(col("place") <= top_n)


def compute_macd(prices: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, their difference (MACD) and its 9-bar signal line."""
    schema = "symbol string, trade_date date, ema_12 double, ema_26 double, macd double, macd_signal double"
    return map_series(
        select_adjusted_closes(prices),
        "symbol",
        "trade_date",
        _compute_block_macd,
        schema,
    )


def compute_rsi(prices: DataFrame) -> DataFrame:
    """Compute Wilder's 14-bar relative strength index from each series' 15th bar; null until the price changes."""
    schema = "symbol string, trade_date date, ready boolean, gain double, loss double"
    averages = map_series(
        select_adjusted_closes(prices),
        "symbol",
        "trade_date",
        _smooth_gains_and_losses,
        schema,
    ).filter("ready")
    gain, loss = col("gain"), col("loss")
    return averages.select(
        "symbol", "trade_date", (100 * try_divide(gain, gain + loss)).alias("rsi")
    )


def _compute_block_macd(block: SeriesBlock) -> pa.Table:
    def compute_ema(values: np.ndarray, span: int) -> np.ndarray:
        ema = values.copy()
        for _, rows in block.steps():
            previous_ema = ema[rows - 1]
            ema[rows] = previous_ema + 2 / (span + 1) * (values[rows] - previous_ema)
        return ema

    fast_ema, slow_ema = (
        compute_ema(block.values("adj_close"), span) for span in (FAST_SPAN, SLOW_SPAN)
    )
    macd = fast_ema - slow_ema
    return block.with_row_values(
        ["symbol", "trade_date"],
        ema_12=fast_ema,
        ema_26=slow_ema,
        macd=macd,
        macd_signal=compute_ema(macd, SIGNAL_SPAN),
    )


def _smooth_gains_and_losses(block: SeriesBlock) -> pa.Table:
    change = np.diff(block.values("adj_close"), prepend=0)
    gains_and_losses = np.maximum(np.column_stack([change, -change]), 0)
    average = np.zeros_like(gains_and_losses)
    ready = np.zeros(len(gains_and_losses), dtype=bool)
    for num_changes, (_, rows) in enumerate(block.steps(), start=1):
        # Seed with the simple mean of the first RSI_PERIOD changes, then apply Wilder's smoothing.
        decay = 1 if num_changes <= RSI_PERIOD else (RSI_PERIOD - 1) / RSI_PERIOD
        average[rows] = decay * average[rows - 1] + gains_and_losses[rows] / RSI_PERIOD
        ready[rows] = num_changes >= RSI_PERIOD
    return block.with_row_values(
        ["symbol", "trade_date"], ready=ready, gain=average[:, 0], loss=average[:, 1]
    )
