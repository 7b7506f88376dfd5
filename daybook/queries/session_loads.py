"""Queries that load session files and validate and publish the session summary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.analytics import session_quality
from daybook.operators.columns import union_by_name
from daybook.plans import session_import, session_summary
from daybook.plans.publish import staging_name
from daybook.queries.trial import RUN_TS, create_trial_day
from daybook.sources.inputs import Inputs
from daybook.sources.session_files import explode_file_lines
from daybook.sources.session_records import parse_contents
from daybook.tables import SESSION_CHANNELS, SESSION_SUMMARY

INCREMENTAL_LOADS = (date(2025, 8, 31), date(2025, 9, 30), date.max)


def session_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Land the files, load each drop atomically and return the records from both raw session tables."""
    day = create_trial_day(spark, folder)
    day.import_sessions()
    return session_import.read_loaded_records(day.warehouse)


def session_append_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Append all channel files by header name, with defaults for missing columns, and return the channel table."""
    day = create_trial_day(spark, folder)
    session_import.append_by_header(
        day.warehouse,
        explode_file_lines(day.inputs.read("session_files")),
        run_ts=RUN_TS,
    )
    return day.warehouse.read(SESSION_CHANNELS).drop("loaded_on")


def session_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records that would abort a load and return the quarantine table."""
    day = create_trial_day(spark, folder)
    result = session_import.quarantine_bad_records(
        day.warehouse, explode_file_lines(day.inputs.read("session_files"))
    )
    # The int cast is safe: a file stored in a single string value has fewer than 2**31 lines.
    return day.warehouse.read(result.target).withColumn(
        "line_no", col("line_no").cast("int")
    )


def session_files_to_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the summary directly from the files, excluding bad records and conflicting IDs."""
    day = create_trial_day(spark, folder)
    parsed = parse_contents(day.inputs.read("session_files"))
    return day.warehouse.read(
        session_summary.publish_from_files(day.warehouse, parsed, "from_files").target
    )


def session_summary_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt to publish the first half of the year, then all data, and return the live and staging summaries."""
    day = create_trial_day(spark, folder)
    day.publish_sessions()
    slots = {
        "live": SESSION_SUMMARY.name,
        "staging": staging_name(SESSION_SUMMARY.name),
    }
    return union_by_name(
        *(
            day.warehouse.read(table).select(lit(slot).alias("slot"), "*")
            for slot, table in slots.items()
        )
    )


def session_summary_latest_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the summary using the most recently loaded records for each session ID."""
    day = create_trial_day(spark, folder)
    return day.warehouse.read(
        session_summary.publish_latest(day.warehouse, *day.inputs.sessions()).target
    )


def session_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the summary in three incremental loads, each appending newly matched channel/timestamp pairs."""
    day = create_trial_day(spark, folder)
    for cutoff_date in INCREMENTAL_LOADS:
        session_summary.append_incremental_load(
            day.warehouse, *day.inputs.sessions(), cutoff_date
        )
    return day.warehouse.read(session_summary.INCREMENTAL_SUMMARY)


def session_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four key checks on both raw tables and on their join."""
    return session_quality.run_key_checks(*Inputs(spark, folder).sessions())


def session_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate session IDs that block publishing."""
    return session_quality.find_duplicate_keys(*Inputs(spark, folder).sessions())


def session_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions excluded from the summary because they appear in only one raw table."""
    return session_quality.find_orphan_keys(*Inputs(spark, folder).sessions())


def session_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute arrival lag statistics for each session date."""
    return session_quality.compute_arrival_lag(
        Inputs(spark, folder).read("session_timestamp")
    )
