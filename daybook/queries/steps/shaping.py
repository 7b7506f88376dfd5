"""Steps that rename columns and reshape, filter, join and sort rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, inline, lit, map_keys, posexplode

from daybook.analytics.sessions import channel_model, session_summary
from daybook.forecasting.timeline import as_actuals
from daybook.functions.text import field_name, flat_name, second_token
from daybook.functions.times import date_literal
from daybook.operators.columns import not_null, union_by_name
from daybook.operators.keyed import top_n_per_key, min_row_per_key
from daybook.queries.trial import TRAINING_START, watched
from daybook.sources import wide_downloads as wide
from daybook.sources.inputs import Inputs
from daybook.sources.payloads import explode_payload_entries
from daybook.sources.symbol_bars import (
    RECENT_BAR_COUNT,
    filter_complete_bars,
    timed_bars,
)
from daybook.sources.watchlists import filter_by_symbols


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Project prices to `series`, `ts` and `close`. All other columns are pruned from the scan."""
    prices = Inputs(spark, folder).read("stock_prices")
    return prices.select(
        col("symbol").alias("series"), col("trade_date").alias("ts"), "close"
    )


def tag_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Tag closing prices as actuals, with a null model name."""
    return as_actuals(Inputs(spark, folder).read("stock_prices"))


def rename_by_token(spark: SparkSession, folder: str) -> DataFrame:
    """Return each field key in the JSON payloads with its target column name and entry count."""
    entries = explode_payload_entries(Inputs(spark, folder).read("series_payloads"))
    keys = entries.select(explode(map_keys("fields")).alias("field_key"))
    return keys.groupBy("field_key").agg(
        second_token(col("field_key")).alias("name"), count("*").alias("entries")
    )


def flatten_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each wide download's multi-level headers into one name per column."""
    downloads = Inputs(spark, folder).read("wide_downloads")
    columns = downloads.select(
        "download_id", posexplode("headings").alias("index", "levels")
    )
    column_no = (col("index") + 1).alias("column_no")
    return columns.select(
        "download_id", column_no, flat_name(col("levels")).alias("name")
    )


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Uppercase the flattened column names and replace spaces with underscores."""
    return flatten_columns(spark, folder).withColumn("name", field_name(col("name")))


def symbol_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the column positions of each requested symbol's measures from two-level headers."""
    layouts = wide.resolve_layouts_by_level(
        Inputs(spark, folder).read("wide_downloads")
    )
    return layouts.select("download_id", inline("layouts"))


def resolve_column_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the column positions of each requested symbol's measures using the first matching alias."""
    layouts = wide.resolve_layouts_by_name(Inputs(spark, folder).read("wide_downloads"))
    return layouts.select("download_id", inline("layouts"))


def wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide downloads to one row per date and symbol, leaving values as strings."""
    return wide.unpivot_in_range(*Inputs(spark, folder).wide_downloads())


def fill_if_all_null(spark: SparkSession, folder: str) -> DataFrame:
    """Cast measures to numbers, falling back to `close` when a download has no `adj_close` values for a symbol."""
    long_rows = wide_to_long(spark, folder)
    return wide.fill_adjusted_close(
        wide.cast_measures(long_rows), wide.find_unadjusted_series(long_rows)
    )


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by download, symbol and date, keeping the first row with a non-null close."""
    key = ["download_id", "symbol", "trade_date"]
    closes = not_null(wide.cast_measures(wide_to_long(spark, folder)), "close")
    return min_row_per_key(closes.select(*key, "row_no", "close"), key, ["row_no"])


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return channel rows with a non-null session ID."""
    return channel_model(Inputs(spark, folder).read("user_session_channel"))


def drop_invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Drop fetched bars whose timestamp cannot be parsed."""
    return timed_bars(Inputs(spark, folder).read("symbol_bars"))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return fetched bars with a valid timestamp and all five OHLCV values."""
    return filter_complete_bars(drop_invalid_dates(spark, folder))


def filter_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices dated no earlier than 365 days before the run date."""
    return (
        Inputs(spark, folder)
        .read("stock_prices")
        .filter(col("trade_date") >= date_literal(TRAINING_START))
    )


def session_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join the channel and timestamp tables on session ID."""
    return session_summary(*Inputs(spark, folder).sessions())


def symbol_filter_join(spark: SparkSession, folder: str) -> DataFrame:
    """Filter prices to watchlist symbols."""
    inputs = Inputs(spark, folder)
    return filter_by_symbols(inputs.read("stock_prices"), watched(inputs))


def last_n_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 180 stored bars for each symbol."""
    return top_n_per_key(
        Inputs(spark, folder).read("stock_prices"),
        ["symbol"],
        ["trade_date"],
        RECENT_BAR_COUNT,
    )


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sort prices by symbol and date."""
    return Inputs(spark, folder).read("stock_prices").orderBy("symbol", "trade_date")


def union_series(spark: SparkSession, folder: str) -> DataFrame:
    """Union both stored feeds by column name, tagging each row with its source feed."""
    inputs = Inputs(spark, folder)
    return union_by_name(
        *(
            inputs.read(feed).withColumn("feed", lit(feed))
            for feed in ("stock_prices", "recent_prices")
        )
    )
