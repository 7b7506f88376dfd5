"""Steps that read raw data from each source, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, posexplode, size

from daybook.functions.json import object_keys
from daybook.plans.session_import import ImportTables, load_files, read_loaded_records
from daybook.queries.trial import RUN_TS, create_trial_day, watched
from daybook.sources.inputs import Inputs
from daybook.sources.payloads import (
    STATUS_OK,
    SERIES_PATH,
    classify_payloads,
    payload_bars,
)
from daybook.sources.session_files import FILE_KEY, explode_file_lines
from daybook.sources.session_records import is_header, parse_contents, split_lines
from daybook.sources.symbol_bars import timed_bars, filter_fetch_window
from daybook.sources.watchlists import filter_by_symbols
from daybook.sources.wide_downloads import parse_row_dates, resolve_layouts_by_name


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per field of each parseable session record, removing quotes and skipping headers."""
    records = split_lines(
        explode_file_lines(Inputs(spark, folder).read("session_files"))
    ).filter(~is_header())
    fields = records.select(
        *FILE_KEY, "line_no", posexplode("fields").alias("field_no", "value")
    )
    return fields.withColumns(
        {"field_no": col("field_no") + 1, "value": nullif("value", lit(""))}
    )


def csv_strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each session file independently, rejecting files with any bad record, and return the loaded records."""
    day = create_trial_day(spark, folder)
    tables = ImportTables.create(day.warehouse, "raw")
    with day.warehouse.change(RUN_TS) as transaction:
        load_files(
            transaction,
            tables,
            parse_contents(day.inputs.read("session_files")),
            whole_drops=False,
        )
    return read_loaded_records(day.warehouse)


def json_series_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid JSON payloads with their entry counts."""
    valid_payloads = classify_payloads(
        Inputs(spark, folder).read("series_payloads")
    ).filter(col("status") == STATUS_OK)
    entry_count = size(object_keys(col("document"), SERIES_PATH)).alias("entries")
    return valid_payloads.select("payload_id", "symbol", "fetched_at", entry_count)


def json_series_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each JSON payload into one typed bar per date."""
    return payload_bars(Inputs(spark, folder).read("series_payloads"))


def wide_bars_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wide download's rows within the requested one-year range, with its symbol count."""
    downloads, rows = Inputs(spark, folder).wide_downloads()
    in_range_rows = parse_row_dates(resolve_layouts_by_name(downloads), rows).filter(
        col("in_range") & (size("layouts") > 0)
    )
    return in_range_rows.select(
        "download_id", "row_no", "trade_date", size("layouts").alias("symbols")
    )


def symbol_bars_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return fetched bars for watchlist symbols within each fetch's 420-day lookback window."""
    inputs = Inputs(spark, folder)
    return filter_fetch_window(
        timed_bars(filter_by_symbols(inputs.read("symbol_bars"), watched(inputs)))
    )


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the price table through SQL using its qualified name."""
    return create_trial_day(spark, folder).warehouse.sql(
        "SELECT * FROM raw.stock_prices"
    )
