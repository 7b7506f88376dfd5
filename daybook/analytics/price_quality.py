"""Detect data quality issues, gaps and corporate actions in the stored prices.

The price table has one row per symbol and date, so per-symbol windows are bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lag,
    lead,
    least,
    sequence,
    struct,
    try_divide,
    when,
)

from daybook.analytics.indicators import symbol_date_window
from daybook.functions.numbers import finite_or_null, is_finite, is_positive
from daybook.operators.columns import all_of, any_of, not_null, union_by_name

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
BAD_TICK_FACTOR = 3.0
FEED_TOLERANCE = 0.001
# Adjustment factor changes within the first range are noise; those outside the second are splits.
STABLE_RATIO_BOUNDS = (0.998, 1.002)
DIVIDEND_RATIO_BOUNDS = (0.8, 1.25)


def find_rule_violations(prices: DataFrame) -> DataFrame:
    """Return one row per bar and failed validation rule."""
    finite_prices = {name: finite_or_null(col(name)) for name in PRICE_COLUMNS}
    low = finite_prices["low"]
    high = finite_prices["high"]
    rules = {
        "missing_value": any_of(
            col("volume").isNull(),
            *(value.isNull() for value in finite_prices.values())
        ),
        "not_positive": least(*finite_prices.values()) <= 0,
        "high_below_low": high < low,
        "outside_range": (low <= high)
        & (
            ~finite_prices["open"].between(low, high)
            | ~finite_prices["close"].between(low, high)
        ),
        "negative_volume": col("volume") < 0,
    }
    violated_rule = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return not_null(
        prices.select("symbol", "trade_date", violated_rule.alias("rule_name")),
        "rule_name",
    )


def find_bad_ticks(prices: DataFrame, factor: float = BAD_TICK_FACTOR) -> DataFrame:
    """Find positive closes more than `factor` times above or below both neighbours, and suggest a replacement.

    These outliers can pass all row-level rules. Splits are not flagged because the price change persists.
    """
    close = col("close")
    previous_close = col("previous_close")
    next_close = col("next_close")
    closes = prices.filter(is_positive(close)).select(
        "symbol",
        "trade_date",
        close,
        lag(close).over(symbol_date_window()).alias("previous_close"),
        lead(close).over(symbol_date_window()).alias("next_close"),
    )
    is_spike = (close > factor * previous_close) & (close > factor * next_close)
    is_dip = (factor * close < previous_close) & (factor * close < next_close)
    return closes.filter(is_spike | is_dip).withColumn(
        "suggested_close", (previous_close + next_close) / 2
    )


def reconcile_feeds(
    prices: DataFrame, recent_prices: DataFrame, tolerance: float = FEED_TOLERANCE
) -> DataFrame:
    """Find dates in the feeds' overlapping range where the closes differ or one feed has no value."""
    stock_close = col("stock_close")
    recent_close = col("recent_close")
    trade_date = col("trade_date")
    combined = union_by_name(
        prices.filter(is_finite("adj_close")).select(
            "symbol", "trade_date", "adj_close"
        ),
        recent_prices.filter(is_finite("close")).select(
            "symbol",
            col("trade_datetime").cast("date").alias("trade_date"),
            struct("trade_datetime", "load_ts", "close").alias("recent"),
        ),
    )
    daily_closes = combined.groupBy("symbol", "trade_date").agg(
        F.max("adj_close").alias("stock_close"),
        F.max("recent")["close"].alias("recent_close"),
    )
    symbol_window = Window.partitionBy("symbol")
    feed_dates = [
        when(value.isNotNull(), trade_date) for value in (stock_close, recent_close)
    ]
    in_overlap = all_of(
        *(
            trade_date.between(
                F.min(feed_date).over(symbol_window),
                F.max(feed_date).over(symbol_window),
            )
            for feed_date in feed_dates
        )
    )
    finding = (
        when(recent_close.isNull(), "only_stock")
        .when(stock_close.isNull(), "only_recent")
        .when(
            F.abs(recent_close - stock_close) > tolerance * F.abs(stock_close),
            "differs",
        )
    )
    compared = daily_closes.select(
        "symbol",
        trade_date,
        when(in_overlap, finding).alias("finding"),
        stock_close,
        recent_close,
    )
    return not_null(compared, "finding")


def find_calendar_gaps(prices: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each symbol's consecutive closes.

    A trading day is a date on which any symbol has a row.
    """
    # Safe to broadcast: there is at most one row per calendar date.
    trading_days = broadcast(prices.select(col("trade_date").alias("day")).distinct())
    closes = prices.filter(is_finite("close")).select(
        "symbol",
        "trade_date",
        lead("trade_date").over(symbol_date_window()).alias("next_date"),
    )
    gap_start = date_add("trade_date", 1)
    gap_end = date_sub("next_date", 1)
    missing_dates = closes.filter(gap_start <= gap_end).withColumn(
        "day", explode(sequence(gap_start, gap_end))
    )
    by_gap = missing_dates.join(trading_days, "day", "left_semi").groupBy(
        "symbol", "trade_date"
    )
    return by_gap.agg(
        F.min("day").alias("gap_start"),
        F.max("day").alias("gap_end"),
        count("*").cast("int").alias("missing_days"),
    ).drop("trade_date")


def forward_fill(prices: DataFrame) -> DataFrame:
    """Expand each series to one row per calendar day, forward-filling the last finite close."""
    last_day = coalesce(
        date_sub(lead("trade_date").over(symbol_date_window()), 1), "trade_date"
    )
    fill_ranges = prices.filter(is_finite("close")).select(
        "symbol", "close", "trade_date", last_day.alias("last_day")
    )
    return fill_ranges.withColumn(
        "calendar_date", explode(sequence("trade_date", "last_day"))
    ).select(
        "symbol",
        "calendar_date",
        "close",
        col("trade_date").alias("observed_on"),
        (col("trade_date") < col("calendar_date")).alias("filled"),
    )


def infer_adjustment_events(prices: DataFrame) -> DataFrame:
    """Infer splits and dividends from changes in the ratio of adjusted to unadjusted close."""
    factor = col("adj_close") / col("close")
    factor_step = col("factor_step")
    factor_changes = prices.filter(
        is_positive(col("close")) & is_positive(col("adj_close"))
    ).select(
        "symbol",
        "trade_date",
        lag("trade_date").over(symbol_date_window()).alias("previous_date"),
        try_divide(lag(factor).over(symbol_date_window()), factor).alias("factor_step"),
    )
    event_type = when(
        factor_step.between(*DIVIDEND_RATIO_BOUNDS), "dividend"
    ).otherwise("split")
    return factor_changes.filter(~factor_step.between(*STABLE_RATIO_BOUNDS)).withColumn(
        "kind", event_type
    )
