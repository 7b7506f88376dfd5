"""Individual data quality checks. Most return their violations, so an empty result means the check passed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.analytics.feed_reports import audit_downloads
from daybook.operators import quality
from daybook.operators.columns import union_by_name
from daybook.sources.inputs import Inputs
from daybook.sources.payloads import STATUS_OK, classify_payloads
from daybook.tables import (
    FORECASTS,
    RECENT_PRICES,
    SESSION_CHANNELS,
    SESSION_TIMESTAMPS,
    STOCK_PRICES,
)

CONSTRAINED_TABLES = {
    "stock_prices": STOCK_PRICES,
    "model_forecasts": FORECASTS,
    "user_session_channel": SESSION_CHANNELS,
    "session_timestamp": SESSION_TIMESTAMPS,
}


def column_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each not-null and maximum length constraint of the stored tables."""
    inputs = Inputs(spark, folder)
    counts = {
        name: quality.rule_counts(inputs.read(name), table.violations())
        for name, table in CONSTRAINED_TABLES.items()
    }
    return union_by_name(
        *(df.select(lit(name).alias("table_name"), "*") for name, df in counts.items())
    )


def key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count channel rows per session ID, treating nulls as one group."""
    return quality.key_counts(
        Inputs(spark, folder).read("user_session_channel"), ["sessionid"]
    )


def most_frequent_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session ID with the most channel rows."""
    return quality.most_frequent(key_counts(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The symbols and times that the recent prices hold more than once."""
    return quality.duplicate_keys(
        Inputs(spark, folder).read("recent_prices"), RECENT_PRICES.key
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate session IDs in the timestamp table, including duplicate nulls."""
    return quality.duplicate_keys(
        Inputs(spark, folder).read("session_timestamp"), SESSION_TIMESTAMPS.key
    )


def check_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (sessionid, ts) pairs in the timestamp table."""
    return quality.duplicate_keys(
        Inputs(spark, folder).read("session_timestamp"), ["sessionid", "ts"]
    )


def first_violation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one duplicate (sessionid, ts) pair, chosen deterministically."""
    return quality.first_violation(check_duplicate_rows(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate non-null session IDs in the channel table."""
    return quality.duplicate_values(
        Inputs(spark, folder).read("user_session_channel"), "sessionid"
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return channel rows with a null session ID."""
    return quality.null_rows(
        Inputs(spark, folder).read("user_session_channel"), "sessionid"
    )


def check_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Return JSON payloads that have no series data, with a status giving the reason."""
    payloads = classify_payloads(Inputs(spark, folder).read("series_payloads"))
    return payloads.filter(col("status") != STATUS_OK).select(
        "payload_id", "symbol", "status"
    )


def skip_if_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Return wide downloads that a load would skip because no bars remain after cleaning."""
    downloads, rows = Inputs(spark, folder).wide_downloads()
    loadable_downloads = audit_downloads(downloads, rows).filter(~col("skipped"))
    return downloads.join(loadable_downloads, "download_id", "left_anti").select(
        "download_id", "fetched_at"
    )
