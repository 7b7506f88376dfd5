"""Queries that maintain and read the SCD Type 2 session history."""

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics.sessions import find_missed_changes
from daybook.operators.columns import not_null
from daybook.operators.history import audit_history, build_change_feed
from daybook.operators.intervals import lookup_as_of
from daybook.plans.session_history import backfill_history
from daybook.queries.trial import create_trial_day
from daybook.sources.inputs import Inputs
from daybook.tables import SESSION_SNAPSHOT

TRACKED_COLUMNS = ["userid", "channel"]


def session_models_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test the session models, take a snapshot and return the updated history."""
    trial_day = create_trial_day(spark, folder)
    trial_day.snapshot_sessions()
    return trial_day.warehouse.read(SESSION_SNAPSHOT)


def session_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the history as if a snapshot had been taken after every daily load."""
    trial_day = create_trial_day(spark, folder)
    return trial_day.warehouse.read(
        backfill_history(trial_day.warehouse, *trial_day.inputs.sessions()).target
    )


def session_history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the session's user and channel as of each logged timestamp."""
    inputs = Inputs(spark, folder)
    timestamps = not_null(inputs.read("session_timestamp"), "sessionid", "ts")
    return lookup_as_of(
        timestamps, inputs.read("session_snapshot"), "sessionid", "ts", TRACKED_COLUMNS
    )


def session_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history as a change feed of inserts, updates and deletes."""
    return build_change_feed(
        Inputs(spark, folder).read("session_snapshot"), "sessionid", TRACKED_COLUMNS
    )


def session_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions whose stored versions do not form contiguous, non-overlapping validity intervals."""
    return audit_history(Inputs(spark, folder).read("session_snapshot"), "sessionid")


def session_snapshot_missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes that snapshots will miss because the session timestamp did not advance."""
    inputs = Inputs(spark, folder)
    return find_missed_changes(*inputs.sessions(), inputs.read("session_snapshot"))
