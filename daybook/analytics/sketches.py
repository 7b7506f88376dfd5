"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from daybook.analytics.audience import collect_user_periods
from daybook.analytics.indicators import compute_daily_returns
from daybook.functions.times import day_number, from_epoch_days
from daybook.operators.columns import not_null, union_by_name
from daybook.operators.periods import unpack_periods

# 2**14 entries give distinct counts a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# Keeps the count error for frequent values below 0.05% of all rows.
MAX_TRACKED_VALUES = 10_000
HEAVY_HITTER_THRESHOLD = 0.0075


def daily_user_sketches(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Build one mergeable `sketch` of active users per `activity_date`.

    A theta sketch depends only on the set of users, so row order and duplicates do not affect it.
    """
    user_days = unpack_periods(
        collect_user_periods(channels, timestamps, day_number), "period"
    )
    by_day = user_days.groupBy(from_epoch_days(col("period")).alias("activity_date"))
    return by_day.agg(theta_sketch_agg("userid", SKETCH_BITS).alias("sketch"))


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active users by merging the daily sketches."""
    day = col("activity_date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
        "all": lit(None),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    grouped = sketches.select("*", explode(periods).alias("grain", "period")).groupBy(
        "grain", "period"
    )
    return grouped.agg(
        coalesce("period", F.min(day)).alias("period_start"),
        count("*").alias("active_days"),
        theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
            "approx_users"
        ),
    ).drop("period")


def estimate_return_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of daily returns per month, across all symbols."""
    returns = not_null(compute_daily_returns(prices), "daily_return")
    estimates = percentile_approx(
        "daily_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return returns.groupBy(trunc("trade_date", "month").alias("month_start")).agg(
        count("*").alias("return_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(df: DataFrame, column: str, label: str) -> DataFrame:
    """Find values that occur in about 1% or more of non-null rows, in one pass and without shuffling keys."""
    value = col(column).cast("string")
    total = col("total_rows")
    top_k = call_function(
        "approx_top_k",
        value,
        lit(int(2 / HEAVY_HITTER_THRESHOLD)),
        lit(MAX_TRACKED_VALUES),
    )
    summary = not_null(df, column).agg(
        count("*").alias("total_rows"), top_k.alias("top")
    )
    frequent = summary.select(total, inline("top")).filter(
        col("count") >= HEAVY_HITTER_THRESHOLD * total
    )
    return frequent.select(
        lit(label).alias("column_name"),
        col("item").alias("key_value"),
        total,
        col("count").alias("approx_rows"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, missing-value and approximate distinct counts for every column, in one pass per table."""
    return union_by_name(*(_profile_table(name, df) for name, df in tables.items()))


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    def build_column_stats(column: str, dtype: str) -> Column:
        is_missing = (
            isnull(column) | isnan(column)
            if dtype in ("float", "double")
            else isnull(column)
        )
        sketch = hll_sketch_agg(when(~is_missing, xxhash64(column)), SKETCH_BITS)
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_missing).alias("missing_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles = df.agg(
        array(*(build_column_stats(*column) for column in df.dtypes)).alias("columns")
    )
    return profiles.select(lit(table).alias("table_name"), inline("columns"))
