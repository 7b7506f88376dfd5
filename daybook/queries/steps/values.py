"""Queries that parse, cast and format individual values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, explode, posexplode, to_json

from daybook.functions import json, numbers, symbols, times
from daybook.queries.trial import RUN_TS
from daybook.sources.inputs import Inputs
from daybook.sources.watchlists import explode_watchlists
from daybook.sources.wide_downloads import LOOKBACK_DAYS
from daybook.tables import SESSION_TIMESTAMPS


def json_array_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Explode JSON array watchlists into their raw string elements."""
    entry = explode(json.string_elements(json.parse_document(col("symbols"))))
    return (
        Inputs(spark, folder).read("watchlists").select("list_id", entry.alias("entry"))
    )


def normalize_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw watchlist entry with its normalized symbol."""
    entry = explode(symbols.parse_list_entries(col("symbols")))
    entries = (
        Inputs(spark, folder).read("watchlists").select("list_id", entry.alias("entry"))
    )
    return entries.withColumn("symbol", symbols.normalize_symbol(col("entry")))


def parse_symbol_list(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each JSON or comma-separated watchlist into its distinct symbols."""
    return explode_watchlists(Inputs(spark, folder).read("watchlists"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wide download cell with its parsed number, or null if invalid."""
    wide_df = Inputs(spark, folder).read("wide_rows")
    cells = wide_df.select(
        "download_id", "row_no", posexplode("cells").alias("column_no", "cell")
    )
    return cells.withColumns(
        {"column_no": col("column_no") + 1, "number": numbers.parse_number(col("cell"))}
    )


def coerce_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each fetched volume to an integer and flag values that had a fractional part."""
    int_volume = numbers.truncate(col("volume"))
    bars = Inputs(spark, folder).read("symbol_bars")
    return bars.select(
        "bar_id",
        int_volume.alias("whole_volume"),
        (int_volume != col("volume")).alias("was_fractional"),
    )


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wide row's date string with its parsed date, or null if invalid."""
    wide_df = Inputs(spark, folder).read("wide_rows")
    return wide_df.select(
        "download_id",
        "row_no",
        "date_text",
        times.parse_day(col("date_text")).alias("trade_date"),
    )


def strip_timezone(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fetched bar's time string with its parsed local timestamp, dropping the time zone."""
    bars = Inputs(spark, folder).read("symbol_bars")
    return bars.select(
        "bar_id", "bar_time", times.parse_time(col("bar_time")).alias("trade_datetime")
    )


def temporal_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each recent bar's timestamp to a date, and that date back to a midnight timestamp."""
    trade_date = col("trade_datetime").cast("date")
    bars = Inputs(spark, folder).read("recent_prices")
    return bars.select(
        "symbol",
        "trade_datetime",
        trade_date.alias("trade_date"),
        trade_date.cast("timestamp_ntz").alias("midnight"),
    )


def format_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Format each stored bar's trade date and load timestamp as ISO 8601 strings."""
    prices = Inputs(spark, folder).read("stock_prices")
    load_ts = times.iso_time(col("load_ts")).alias("load_ts")
    return prices.select("symbol", col("trade_date").cast("string"), load_ts)


def date_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last date of each wide download's lookback window."""
    fetched_on = col("fetched_at").cast("date")
    bounds = date_sub(fetched_on, LOOKBACK_DAYS).alias("first_date"), date_sub(
        fetched_on, 1
    ).alias("last_date")
    return Inputs(spark, folder).read("wide_downloads").select("download_id", *bounds)


def audit_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Add the run's load date and load timestamp to the session timestamps as audit columns."""
    timestamps = (
        Inputs(spark, folder).read("session_timestamp").select("sessionid", "ts")
    )
    return SESSION_TIMESTAMPS.conform(timestamps, RUN_TS).drop("drop_id")


def variant_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each close with its variant series key, both serialized as JSON and cast back to a string."""
    series = col("symbol").cast("variant")
    key_cols = to_json(series).alias("series"), series.cast("string").alias("symbol")
    return (
        Inputs(spark, folder)
        .read("stock_prices")
        .select(*key_cols, "trade_date", "close")
    )
