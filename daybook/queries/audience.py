"""Audience queries over users, sessions and channels."""

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import audience, journeys
from daybook.analytics.sketches import estimate_users
from daybook.plans.user_sketches import USER_SKETCHES, add_user_sketches
from daybook.queries.trial import create_trial_day
from daybook.sources.inputs import Inputs


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count active users per month, split into new, retained and returning."""
    return audience.count_monthly_active_users(*Inputs(spark, folder).sessions())


def weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count active users and sessions per week and channel."""
    return audience.count_weekly_active_users(*Inputs(spark, folder).sessions())


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts for every calendar day."""
    return audience.count_rolling_active_users(*Inputs(spark, folder).sessions())


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active users from stored daily sketches."""
    trial_run = create_trial_day(spark, folder)
    add_user_sketches(trial_run.warehouse, *trial_run.inputs.sessions())
    return estimate_users(trial_run.warehouse.read(USER_SKETCHES))


def channel_month_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions and users by month and channel, with subtotals."""
    return audience.build_month_channel_cube(*Inputs(spark, folder).sessions())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each monthly cohort's retention rate for every subsequent month."""
    return audience.compute_cohort_retention(*Inputs(spark, folder).sessions())


def user_first_last_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's activity period and first-touch, last-touch and most frequent channels."""
    return journeys.compute_user_attribution(*Inputs(spark, folder).sessions())


def channel_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count channel transitions between users' consecutive sessions."""
    return journeys.transitions(*Inputs(spark, folder).sessions())


def linked_user_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of user IDs linked by shared session IDs."""
    return journeys.group_linked_users(
        Inputs(spark, folder).read("user_session_channel")
    )


def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Group each user's sessions into visits using a 30-minute inactivity timeout."""
    return journeys.stitch_visits(*Inputs(spark, folder).sessions())
