"""Active users and sessions over time.

A session is counted for each of its users and in every period in which it has a timestamp. Session
periods are encoded as bitmasks, so even a hot key, such as a placeholder id shared by many users and
timestamps, produces only a few rows per channel row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from daybook.analytics.sessions import channel_model
from daybook.functions.times import (
    day_number,
    from_epoch_days,
    month_number,
    month_of_number,
    week_number,
    week_of_number,
)
from daybook.operators.columns import not_null, union_by_name
from daybook.operators.periods import pack_periods, union_periods_agg, unpack_periods
from daybook.operators.skew import aggregate_lookup_join
from daybook.scratch import stage

ROLLING_DAYS = (1, 7, 30)

PeriodNumber = Callable[[Column], Column]


def build_session_activity(
    channels: DataFrame,
    timestamps: DataFrame,
    period_number: PeriodNumber,
    *extra_aggs: Column,
) -> DataFrame:
    """Join channel rows to their session's period bitmasks and any extra timestamp aggregates.

    The `alone` column is true if the row is known to be the only one for its session.
    """

    def aggregate_periods(df: DataFrame) -> DataFrame:
        return pack_periods(df, ["sessionid"], period_number(col("ts")), *extra_aggs)

    return aggregate_lookup_join(
        channel_model(channels),
        not_null(timestamps, "sessionid", "ts"),
        ["sessionid"],
        aggregate_periods,
    )


def distinct_sessions(condition: Column | bool = True) -> Column:
    """Count distinct sessions matching `condition` in the output of `build_session_activity`.

    Only the ids of the few sessions with multiple rows are shuffled.
    """
    is_single_row = col("alone")
    return count_if(is_single_row & condition) + count_distinct(
        when(~is_single_row & condition, col("sessionid"))
    )


def members(activity: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate period bitmasks per user and per session. Each row has only one of the two ids."""
    grouping_sets = [
        [*group_cols, "block", "userid"],
        [*group_cols, "block", "sessionid"],
    ]
    return activity.groupingSets(
        grouping_sets, *group_cols, "block", "userid", "sessionid"
    ).agg(union_periods_agg())


def count_users_and_sessions(
    distinct_members: DataFrame, *group_cols: str
) -> DataFrame:
    """Return exact `users` and `sessions` counts per `period`."""
    by_period = unpack_periods(distinct_members, "period").groupBy(
        "period", *group_cols
    )
    return by_period.agg(
        count("userid").alias("users"), count("sessionid").alias("sessions")
    )


def collect_user_periods(
    channels: DataFrame, timestamps: DataFrame, period_number: PeriodNumber
) -> DataFrame:
    """Return bitmasks of the periods in which each identified user was active."""
    activity = build_session_activity(
        not_null(channels, "userid"), timestamps, period_number
    )
    return activity.groupBy("userid", "block").agg(union_periods_agg())


def count_monthly_active_users(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count monthly active users: new, retained from the previous month, or returning after a gap."""
    month = col("month")
    has_user_id = col("userid").isNotNull()
    months_since_last = col("months_since_last")
    months = unpack_periods(
        members(
            build_session_activity(
                not_null(channels, "userid"), timestamps, month_number
            )
        ),
        "month",
    )
    # Each month's sessions are aggregated into a single row with a null userid.
    per_user = months.groupBy("userid", month).agg(count("sessionid").alias("sessions"))
    last_active = lag(month).over(Window.partitionBy("userid").orderBy(month))
    with_gaps = per_user.withColumn("months_since_last", month - last_active)
    return with_gaps.groupBy(month_of_number(month).alias("month_start")).agg(
        count("userid").alias("active_users"),
        F.sum("sessions").alias("sessions"),
        count_if(has_user_id & months_since_last.isNull()).alias("new_users"),
        count_if(has_user_id & (months_since_last == 1)).alias("retained_users"),
        count_if(has_user_id & (months_since_last > 1)).alias("returning_users"),
    )


def count_weekly_active_users(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count users and sessions per week and channel, with the week-over-week change in users."""
    weekly_counts = count_users_and_sessions(
        members(build_session_activity(channels, timestamps, week_number), "channel"),
        "channel",
    )
    previous_week_window = (
        Window.partitionBy("channel").orderBy("period").rangeBetween(-1, -1)
    )
    return weekly_counts.select(
        week_of_number(col("period")).alias("week_start"),
        "channel",
        col("users").alias("active_users"),
        "sessions",
        (
            col("users") - coalesce(F.max("users").over(previous_week_window), lit(0))
        ).alias("user_change"),
    )


def count_rolling_active_users(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return exact distinct user counts for the 1-, 7- and 30-day windows ending on each calendar day.

    Each active day covers its user until their next active day, so a user is counted once per window.
    Pre-aggregating by that interval length (`reach`) leaves at most 30 rows per day to explode.
    """
    max_window_days = max(ROLLING_DAYS)
    days_until_next = lead("period").over(
        Window.partitionBy("userid").orderBy("period")
    ) - col("period")
    user_days = _explode_user_periods(channels, timestamps, day_number).withColumn(
        "reach", least(days_until_next, lit(max_window_days))
    )
    interval_counts = stage(
        user_days.groupBy("period", "reach").count(),
        first=F.min("period"),
        end=F.max("period") + 1,
    )
    start_day = interval_counts.metrics["first"] or 0
    end_day = interval_counts.metrics["end"] or 0

    exploded = interval_counts.rows.withColumn(
        "age", explode(sequence(lit(0), col("reach") - 1))
    )
    covered_days = exploded.withColumn("day", col("period") + col("age")).filter(
        col("day") < end_day
    )
    date_spine = channels.sparkSession.range(start_day, end_day).select(
        col("id").cast("int").alias("day")
    )
    by_date = union_by_name(covered_days, date_spine).groupBy(
        from_epoch_days(col("day")).alias("activity_date")
    )
    counts = by_date.agg(
        *(
            F.sum(when(col("age") < n, col("count")).otherwise(0)).alias(f"users_{n}d")
            for n in ROLLING_DAYS
        )
    )
    return counts.withColumn(
        "stickiness", try_divide("users_1d", f"users_{max_window_days}d")
    )


def build_month_channel_cube(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count distinct sessions and users by month and channel, with subtotals and a grand total."""
    activity = build_session_activity(channels, timestamps, month_number)
    # A session that spans months unpacks to multiple rows, so clear its `alone` flag.
    months = unpack_periods(
        activity.withColumn("alone", col("alone") & (bit_count("mask") == 1)), "month"
    )
    cube = months.withColumn("month_start", month_of_number(col("month"))).cube(
        "month_start", "channel"
    )
    return cube.agg(
        lit(["month_channel", "month", "channel", "total"])[
            grouping_id().cast("int")
        ].alias("grain"),
        distinct_sessions().alias("sessions"),
        count_distinct("userid").alias("users"),
        distinct_sessions(col("userid").isNull()).alias("anonymous_sessions"),
    ).select(
        "grain", "month_start", "channel", "sessions", "users", "anonymous_sessions"
    )


def compute_cohort_retention(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Compute each monthly cohort's retention rate for every month up to the latest with activity."""
    cohort, month = col("cohort"), col("period")
    user_months = _explode_user_periods(channels, timestamps, month_number)
    with_cohort = user_months.withColumn(
        "cohort", F.min(month).over(Window.partitionBy("userid"))
    )
    active_counts = stage(with_cohort.groupBy(cohort, month).count(), last=F.max(month))
    cohort_sizes = active_counts.rows.filter(month == cohort).select(
        cohort, col("count").alias("cohort_users")
    )
    cohort_months = cohort_sizes.withColumn(
        "period", explode(sequence(cohort, lit(active_counts.metrics["last"] or 0)))
    )
    active_users = coalesce("count", lit(0))
    return cohort_months.join(active_counts.rows, ["cohort", "period"], "left").select(
        month_of_number(cohort).alias("cohort_month"),
        (month - cohort).alias("months_since"),
        "cohort_users",
        active_users.alias("active_users"),
        (active_users / col("cohort_users")).alias("retention"),
    )


def count_daily_channel_sessions(
    channels: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Count distinct `sessions` per non-null `channel` and `day`, omitting days with no sessions."""
    activity = build_session_activity(
        not_null(channels, "channel"), timestamps, day_number
    )
    session_days = unpack_periods(
        activity.select("channel", "sessionid", "block", "mask").distinct(), "period"
    )
    return session_days.groupBy(
        "channel", from_epoch_days(col("period")).alias("day")
    ).agg(count("*").alias("sessions"))


def _explode_user_periods(
    channels: DataFrame, timestamps: DataFrame, period_number: PeriodNumber
) -> DataFrame:
    """Return one row per user and `period`, repartitioning by user before unpacking the bitmasks.

    The row count per user is bounded by the number of calendar periods.
    """
    return unpack_periods(
        collect_user_periods(channels, timestamps, period_number).repartition("userid"),
        "period",
    )
