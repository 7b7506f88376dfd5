"""Forecast daily sessions per channel as a weekly level multiplied by each weekday's seasonal share."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    floor,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    when,
)

from daybook.forecasting.trend import MIN_POINTS, HORIZON_DAYS, steps
from daybook.functions.times import date_literal

DAYS_PER_WEEK = 7
# Exponential decay factors per week. The level changes quickly, while weekday seasonality is stable.
LEVEL_DECAY = 0.6
SEASONAL_DECAY = 0.95
# Pseudocount added to every weekday to keep seasonality near uniform for low-volume channels.
PRIOR_SESSIONS = 5.0


def forecast_sessions(
    daily_counts: DataFrame, cutoff_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Fit on `daily_counts` (`channel`, `day`, `sessions`) through `cutoff_date` and forecast the following days.

    Each prediction includes the actual count and a seasonal naive baseline: the count on the same weekday
    of the last training week. Missing days count as zero.
    """
    sessions = col("sessions")
    day_offset = datediff("day", date_literal(cutoff_date))
    weeks_back = when(day_offset <= 0, floor(-day_offset / DAYS_PER_WEEK))

    def apply_decay(decay: float) -> Column:
        return sessions * F.pow(lit(decay), weeks_back)

    def compute_weekday_weight(weekday: int) -> Column:
        weighted_sum = F.sum(
            when(
                pmod(day_offset, lit(DAYS_PER_WEEK)) == weekday,
                apply_decay(SEASONAL_DECAY),
            )
        )
        return coalesce(weighted_sum, lit(0.0)) + PRIOR_SESSIONS

    level_weight_sum = (1 - F.pow(lit(LEVEL_DECAY), F.max(weeks_back) + 1)) / (
        1 - LEVEL_DECAY
    )
    observed_entry = when(
        day_offset.between(1 - DAYS_PER_WEEK, horizon_days),
        struct(day_offset, sessions),
    )
    models = daily_counts.groupBy("channel").agg(
        count(weeks_back).alias("training_days"),
        (F.sum(apply_decay(LEVEL_DECAY)) / level_weight_sum).alias("weekly_level"),
        array(*map(compute_weekday_weight, range(DAYS_PER_WEEK))).alias(
            "weekday_weights"
        ),
        (F.sum(apply_decay(SEASONAL_DECAY)) + DAYS_PER_WEEK * PRIOR_SESSIONS).alias(
            "total_weight"
        ),
        map_from_entries(collect_list(observed_entry)).alias("observed"),
    )

    def get_observed_sessions(days_ahead: Column) -> Column:
        return coalesce(try_element_at("observed", days_ahead), lit(0))

    step = col("step")
    weekday_share = col("weekday_weights")[step % DAYS_PER_WEEK] / col("total_weight")
    forecast_steps = models.filter(col("training_days") >= MIN_POINTS).withColumn(
        "step", steps(horizon_days)
    )
    return forecast_steps.select(
        "channel",
        date_add(date_literal(cutoff_date), step).alias("forecast_date"),
        get_observed_sessions(step).alias("actual_sessions"),
        get_observed_sessions(-pmod(-step, lit(DAYS_PER_WEEK))).alias(
            "baseline_sessions"
        ),
        (col("weekly_level") * weekday_share).alias("predicted_sessions"),
    )
