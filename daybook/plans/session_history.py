"""Build and validate the session models, and maintain SCD Type 2 session history."""

from datetime import datetime

from pyspark.sql import DataFrame

from daybook.analytics.sessions import (
    get_sessions_with_counts,
    get_current_sessions,
    replay_history,
)
from daybook.analytics.summary_view import build_summary_view
from daybook.operators.quality import describe_repeats, key_counts, null_rows
from daybook.plans.outcome import Outcome, report
from daybook.plans.snapshots import apply_snapshot
from daybook.scratch import StagedResult, staged
from daybook.tables import SESSION_CHANNELS, SESSION_SNAPSHOT, SESSION_TIMESTAMPS
from daybook.warehouse import Field, Table, Warehouse

# This view is always current but unvalidated. The validated table is `analytics.session_summary`.
SUMMARY_MODEL = "model.session_summary"
REPLAYED_HISTORY = Table(
    "snapshot.session_history_replayed",
    (*SESSION_SNAPSHOT.fields, Field("recorded_on", "date")),
    key=SESSION_SNAPSHOT.key,
)


def read_session_tables(
    warehouse: Warehouse, schema: str
) -> tuple[DataFrame, DataFrame]:
    """Read the session channel and timestamp tables from `schema`."""
    return warehouse.read(SESSION_CHANNELS.in_schema(schema)), warehouse.read(
        SESSION_TIMESTAMPS.in_schema(schema)
    )


def build_models(warehouse: Warehouse, schema: str = "raw") -> Outcome:
    """Publish the summary model as a view over two input models built on the session tables in `schema`."""
    channels_name, timestamps_name = (
        table.in_schema(schema).name for table in (SESSION_CHANNELS, SESSION_TIMESTAMPS)
    )
    with warehouse.change() as change:
        change.define_view(
            SUMMARY_MODEL,
            build_summary_view(warehouse.spark, channels_name, timestamps_name),
        )
    return report(SUMMARY_MODEL)


def check_models(warehouse: Warehouse, schema: str = "raw") -> Outcome:
    """Check that the published summary's `sessionid` is unique and not null. Failures are reported, not raised."""
    return _validate_sessions(
        warehouse, get_sessions_with_counts(*read_session_tables(warehouse, schema))
    )


def snapshot_sessions(
    warehouse: Warehouse,
    run_ts: datetime,
    schema: str = "raw",
    close_deleted: bool = True,
) -> Outcome:
    """Record a new version of each session whose timestamp has increased in the summary.

    If `close_deleted` is set, sessions no longer in the summary are closed at `run_ts`.
    """
    with staged(
        get_current_sessions(*read_session_tables(warehouse, schema))
    ) as source:
        return _snapshot_sessions(warehouse, source, run_ts if close_deleted else None)


def build_validate_and_snapshot(
    warehouse: Warehouse, run_ts: datetime, schema: str = "raw"
) -> Outcome:
    """Build, validate and snapshot using one aggregation. Failed tests are reported but do not block the snapshot."""
    build_models(warehouse, schema)
    with staged(
        get_sessions_with_counts(*read_session_tables(warehouse, schema))
    ) as source:
        validation = _validate_sessions(warehouse, source.rows)
        snapshot = _snapshot_sessions(warehouse, source, run_ts)
    return Outcome(
        snapshot.target,
        snapshot.status,
        validation.counts | snapshot.counts,
        validation.findings,
    )


def backfill_history(
    warehouse: Warehouse, channels: DataFrame, timestamps: DataFrame
) -> Outcome:
    """Rebuild the history from the raw tables in one pass, instead of replaying a snapshot per day."""
    with warehouse.change() as change:
        written_count = change.replace(
            REPLAYED_HISTORY, replay_history(channels, timestamps)
        )
    return report(REPLAYED_HISTORY.name, versions_written=written_count)


def _validate_sessions(warehouse: Warehouse, sessions: DataFrame) -> Outcome:
    """Run the unique and not-null tests. Duplicates are counted from the inputs to avoid the view's join fan-out."""
    tests = {
        "unique": sessions.select("sessionid", "row_count").filter("row_count > 1"),
        "not_null": key_counts(
            null_rows(warehouse.read(SUMMARY_MODEL), "sessionid"), ["sessionid"]
        ),
    }
    findings = [
        f"{name}: {finding}"
        for name, failures in tests.items()
        for finding in describe_repeats(failures)
    ]
    return report(SUMMARY_MODEL, findings=findings, tests_failed=len(findings))


def _snapshot_sessions(
    warehouse: Warehouse, source: StagedResult, deleted_at: datetime | None
) -> Outcome:
    sessions = source.rows.drop("row_count")
    written_count = apply_snapshot(
        warehouse, SESSION_SNAPSHOT, sessions, ["sessionid"], "ts", deleted_at
    )
    return report(
        SESSION_SNAPSHOT.name, sessions=source.count, versions_written=written_count
    )
