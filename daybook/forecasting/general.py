"""A general-purpose forecaster for daily time series, which may be far noisier than prices.

Forecasts start from an exponentially weighted mean of recent observations and follow a damped trend.
The first forecast step is clamped to the range of those observations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    regr_slope,
    row_number,
    when,
)

from daybook.forecasting import trend
from daybook.functions.numbers import finite_or_null, is_finite
from daybook.functions.times import day_number
from daybook.operators.columns import not_null

RECENT_POINTS = 30
# Exponential decay factor: the weight of an observation relative to the next one.
DECAY = 0.8


def fit_series(
    df: DataFrame, series_col: str, time_col: str, target_col: str
) -> DataFrame:
    """Fit one model row per series on the daily means of finite target values. Series ids are cast to string.

    Rows are aggregated by date first, so each window partition has at most one row per day.
    """
    day, value = col("day"), col("value")
    typed_df = df.select(
        col(series_col).cast("string"),
        col(time_col).try_cast("date"),
        col(target_col).try_cast("double"),
    )
    valid_df = not_null(
        typed_df.toDF("series", "day", "value"), "series", "day"
    ).filter(is_finite(value))
    daily_means = valid_df.groupBy("series", "day").agg(avg(value).alias("value"))
    ranked_df = daily_means.withColumn(
        "age", row_number().over(Window.partitionBy("series").orderBy(day.desc())) - 1
    )

    recent_value = when(col("age") < RECENT_POINTS, value)
    weight = when(col("age") < RECENT_POINTS, F.pow(DECAY, "age"))
    low = F.min(recent_value)
    high = F.max(recent_value)
    level = greatest(low, least(high, F.sum(weight * recent_value) / F.sum(weight)))
    slope = coalesce(
        finite_or_null(regr_slope(recent_value, day_number(day))), lit(0.0)
    )
    is_fitted = (count("*") >= trend.MIN_POINTS) & is_finite(level)
    return ranked_df.groupBy("series").agg(
        when(is_fitted, trend.FITTED).otherwise(trend.SKIPPED).alias("status"),
        count("*").alias("points"),
        F.max(day).alias("last_date"),
        max_by(value, day).alias("last_value"),
        level.alias("level"),
        greatest(low - level, least(high - level, slope)).alias("drift"),
        lit(trend.DAMPING).alias("damping"),
    )
