"""Queries that load and inspect the raw price feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.analytics import feed_reports
from daybook.functions.numbers import is_finite
from daybook.operators.keyed import max_row_per_key
from daybook.plans.price_loads import reload_wide_bars
from daybook.plans.price_readjust import (
    ADJUSTMENT_FACTORS,
    readjust_history,
    with_adjustment_factors,
)
from daybook.plans.snapshots import snapshot_table
from daybook.queries.trial import RUN_TS, create_trial_day
from daybook.sources.inputs import Inputs
from daybook.sources.symbol_bars import BAR_KEY, timed_bars
from daybook.sources.wide_downloads import extract_symbol_slices
from daybook.tables import DAILY_PRICES, RECENT_PRICES, STOCK_PRICES


def json_series_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the daily price table with each symbol's latest valid JSON response and return the table."""
    trial_day = create_trial_day(spark, folder)
    trial_day.refresh_series()
    return trial_day.warehouse.read(DAILY_PRICES)


def wide_bars_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert bars from the wide-format downloads and return the price table."""
    trial_day = create_trial_day(spark, folder)
    trial_day.upsert_wide()
    return trial_day.warehouse.read(STOCK_PRICES)


def wide_bars_reset_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the price table, reload it from the wide-format downloads and return it."""
    trial_day = create_trial_day(spark, folder)
    reload_wide_bars(
        trial_day.warehouse, *trial_day.inputs.wide_downloads(), run_ts=RUN_TS
    )
    return trial_day.warehouse.read(STOCK_PRICES)


def recent_bars_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest 180 bars of each fetch into the recent prices and return the table."""
    trial_day = create_trial_day(spark, folder)
    trial_day.merge_recent()
    return trial_day.warehouse.read(RECENT_PRICES)


def merge_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a merge of all fetched bars into the recent prices and return change counts per symbol."""
    inputs = Inputs(spark, folder)
    return feed_reports.preview_merge(
        inputs.read("symbol_bars"), inputs.read("recent_prices")
    )


def wide_download_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report matched columns and row counts by validation outcome for each download and requested symbol."""
    return feed_reports.audit_downloads(*Inputs(spark, folder).wide_downloads())


def wide_symbol_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each requested symbol's rows from downloads with two-level headers, in either level order."""
    return extract_symbol_slices(*Inputs(spark, folder).wide_downloads())


def payload_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Report the status and structure of each JSON response."""
    return feed_reports.inspect_payloads(Inputs(spark, folder).read("series_payloads"))


def price_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find closing prices that were revised by a later fetch of the same bar."""
    return feed_reports.find_restatements(Inputs(spark, folder).read("symbol_bars"))


def price_history_readjust(spark: SparkSession, folder: str) -> DataFrame:
    """Rebase the recent prices to each symbol's latest fetch and return them with their adjustment factors."""
    trial_day = create_trial_day(spark, folder)
    readjust_history(trial_day.warehouse, trial_day.inputs.read("symbol_bars"))
    return with_adjustment_factors(
        trial_day.warehouse.read(RECENT_PRICES),
        trial_day.warehouse.read(ADJUSTMENT_FACTORS),
    )


def declared_table_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the stored bars, then the fetched bars, and return the SCD Type 2 history of closing prices."""
    trial_day = create_trial_day(spark, folder)
    history_table = "snapshot.bar_closes"
    sources = [
        (trial_day.inputs.read("recent_prices"), ["load_ts", "close"]),
        (timed_bars(trial_day.inputs.read("symbol_bars")), ["fetched_at", "bar_id"]),
    ]
    for bars, order_by in sources:
        latest = max_row_per_key(
            bars.filter(is_finite("close")).drop("open", "high", "low", "volume"),
            BAR_KEY,
            order_by,
        )
        closes = latest.select(*BAR_KEY, "close", col(order_by[0]).alias("updated_at"))
        snapshot_table(
            trial_day.warehouse,
            closes,
            BAR_KEY,
            "updated_at",
            history_table,
            deleted_at=RUN_TS,
        )
    return trial_day.warehouse.read(history_table)
