"""Queries that run each streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.session_import import file_report
from daybook.queries.trial import create_trial_day
from daybook.streaming import prices, sessions
from daybook.streaming.standard import STREAMS
from daybook.warehouse import Warehouse


def stream_bars_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently fetched bar for each symbol and timestamp."""
    return _after("bars", spark, folder).read(prices.LIVE_BARS).drop("bar_id")


def stream_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily prices accumulated from all valid JSON responses."""
    return (
        _after("payloads", spark, folder)
        .read(prices.ACCUMULATED_PRICES)
        .drop("fetched_at")
    )


def stream_forecast_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored forecasts from which incoming closes deviated by more than 10%."""
    return _after("alerts", spark, folder).read(prices.ALERTS).drop("first_bar_id")


def stream_trend_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watched symbol's linear forecast, updated incrementally from running sums."""
    return _after("trends", spark, folder).read(prices.LIVE_TRENDS)


def stream_csv_load_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load status and record counts for each session file."""
    return file_report(_after("files", spark, folder))


def stream_session_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated channel rows."""
    return _after("dedup", spark, folder).read(sessions.DISTINCT_CHANNELS)


def stream_session_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session summary produced by joining two streams."""
    return _after("join", spark, folder).read(sessions.LIVE_SUMMARY)


def stream_hourly_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct session and user counts per hour and channel."""
    return _after("hourly", spark, folder).read(sessions.HOURLY_COUNTS)


def stream_session_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session history, with one version per session and timestamp."""
    return _after("history", spark, folder).read(sessions.TIMESTAMP_HISTORY)


def _after(stream_name: str, spark: SparkSession, folder: str) -> Warehouse:
    day = create_trial_day(spark, folder)
    STREAMS[stream_name](day).catch_up()
    return day.warehouse
