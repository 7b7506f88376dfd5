"""Adjusted bars fetched one symbol at a time. A fetch is identified by `symbol` and `fetched_at`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from daybook.functions.numbers import is_finite, truncate
from daybook.functions.times import parse_time
from daybook.operators.columns import all_of, evaluate_once, not_null
from daybook.operators.keyed import max_row_per_key, top_n_per_key
from daybook.operators.skew import apply_colocated, detect_hot_keys

BAR_KEY = ["symbol", "trade_datetime"]
FETCH_KEY = ["symbol", "fetched_at"]
MEASURES = ["open", "high", "low", "close", "volume"]

# Maximum number of bars to load per fetch.
RECENT_BAR_COUNT = 180


def timed_bars(bars: DataFrame) -> DataFrame:
    """Replace `bar_time` with the parsed wall-clock `trade_datetime`, dropping bars with an invalid timestamp."""
    parsed = evaluate_once(bars, trade_datetime=parse_time(col("bar_time")))
    return not_null(parsed, "trade_datetime").drop("bar_time")


def filter_fetch_window(
    bars: DataFrame, bar_count: int = RECENT_BAR_COUNT
) -> DataFrame:
    """Keep timestamped bars within the lookback window for `bar_count` bars, allowing for non-trading days."""
    lookback_days = 2 * bar_count + 60
    age_days = datediff(
        col("fetched_at").cast("date"), col("trade_datetime").cast("date")
    )
    return bars.filter(age_days <= lookback_days)


def once_per_fetch(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by fetch and `trade_datetime`, keeping the last to arrive (highest `bar_id`)."""
    return max_row_per_key(bars, [*FETCH_KEY, "trade_datetime"], ["bar_id"])


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Keep bars whose OHLCV values are all finite, and truncate the volume to an integer."""
    return bars.filter(all_of(*map(is_finite, MEASURES))).withColumn(
        "volume", truncate(col("volume"))
    )


def get_recent_bars(bars: DataFrame, bar_count: int = RECENT_BAR_COUNT) -> DataFrame:
    """Return one complete bar per symbol and timestamp, from the latest fetch whose most recent bars include it.

    Each fetch is limited to `bar_count` bars before incomplete ones are dropped, so older bars never replace them.
    """

    def select_latest_bars(candidates: DataFrame) -> DataFrame:
        latest = top_n_per_key(
            once_per_fetch(candidates), FETCH_KEY, ["trade_datetime"], bar_count
        )
        return max_row_per_key(
            filter_complete_bars(latest).drop("bar_id"), BAR_KEY, ["fetched_at"]
        )

    return apply_colocated(
        filter_fetch_window(timed_bars(bars), bar_count),
        ["symbol"],
        select_latest_bars,
        detect_hot_keys(bars, ["symbol"]),
    )
