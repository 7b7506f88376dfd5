"""CLI commands. Each public function defines a subcommand, and its parameters define the options."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from daybook.forecasting import trend
from daybook.plans import (
    daily_run,
    feed_fetch,
    forecast_run,
    price_loads,
    session_history,
    session_summary,
)
from daybook.plans.declared_tests import run_declared_tests
from daybook.plans.named_models import fit_model, predict_from_stored_model
from daybook.plans.outcome import DONE, REFUSED, Outcome
from daybook.plans.price_export import export_prices
from daybook.plans.price_import import import_price_files
from daybook.plans.price_readjust import readjust_history
from daybook.plans.publish import validate_and_publish, restore_previous
from daybook.plans.session_import import import_drops
from daybook.plans.snapshots import snapshot_table
from daybook.queries.catalog import get_all_queries
from daybook.session import defaults
from daybook.sources.inputs import Inputs
from daybook.sources.landing import read_lines
from daybook.sources.market_feed import ServiceConfig
from daybook.sources.session_records import parse_landed
from daybook.sources.symbol_bars import RECENT_BAR_COUNT
from daybook.sources.watchlists import Symbols, get_watched_symbols
from daybook.sources.wide_downloads import LOOKBACK_DAYS
from daybook.streaming.standard import STREAMS
from daybook.tables import DAILY_PRICES, RECENT_PRICES, STOCK_PRICES
from daybook.warehouse import Warehouse, upkeep


def daily(
    warehouse: Warehouse,
    inputs: Inputs,
    run_date: date,
    jobs: Sequence[str] = daily_run.JOB_NAMES,
    landing: str | None = None,
) -> Outcome:
    """Run the seven daily jobs, resuming where an earlier attempt stopped."""
    counts_df = daily_run.run_daily(
        inputs, warehouse.folder.location, run_date, jobs=jobs, landing=landing
    )
    outcomes = {job: daily_run.last_outcome(warehouse, job) for job in jobs}
    any_refused = any(outcome["status"] == REFUSED for outcome in outcomes.values())
    findings = [
        f"{job}: {finding}"
        for job, outcome in outcomes.items()
        for finding in outcome["findings"]
    ]
    row_counts = {row.target: row.row_count for row in counts_df.collect()}
    return Outcome(
        warehouse.folder.location,
        REFUSED if any_refused else DONE,
        row_counts,
        findings,
    )


def fetch(
    warehouse: Warehouse,
    url: str,
    run_ts: datetime,
    symbols: str | None = None,
    inputs: Inputs | None = None,
    key_variable: str | None = None,
    requests_per_second: float = ServiceConfig.requests_per_second,
) -> Outcome:
    """Fetch each symbol's daily series from a JSON API and store the raw responses."""
    service = ServiceConfig(url, key_variable, requests_per_second)
    return feed_fetch.fetch_series(
        warehouse, _resolve_symbols(symbols, inputs), service, run_ts
    )


def refresh_series(
    warehouse: Warehouse, inputs: Inputs | None = None, table: str = DAILY_PRICES.name
) -> Outcome:
    """Overwrite daily prices from the input folder's JSON responses, falling back to fetched responses."""
    payloads = daily_run.series_payloads(warehouse, inputs)
    return price_loads.refresh_daily_prices(
        warehouse, payloads, DAILY_PRICES.named(table)
    )


def load_wide(
    warehouse: Warehouse,
    inputs: Inputs,
    lookback_days: int = LOOKBACK_DAYS,
    schema: str = "raw",
    reset: bool = False,
) -> Outcome:
    """Upsert the wide-format downloads into the price table."""
    load = price_loads.reload_wide_bars if reset else price_loads.upsert_wide_bars
    return load(warehouse, *inputs.wide_downloads(), lookback_days, schema)


def merge_recent(
    warehouse: Warehouse,
    inputs: Inputs,
    bars: int = RECENT_BAR_COUNT,
    table: str = RECENT_PRICES.name,
) -> Outcome:
    """Merge the latest bars of each per-symbol fetch into the recent prices table."""
    return price_loads.merge_recent_bars(
        warehouse, inputs.read("symbol_bars"), bars, RECENT_PRICES.named(table)
    )


def import_prices(
    warehouse: Warehouse,
    landing: str,
    lookback_days: int = LOOKBACK_DAYS,
    schema: str = "raw",
) -> Outcome:
    """Load new JSON documents and wide-format CSV files from a landing folder."""
    return import_price_files(warehouse, landing, lookback_days, schema)


def readjust(warehouse: Warehouse, inputs: Inputs) -> Outcome:
    """Scale the recent prices onto the basis of each symbol's newest fetch; run it before merge-recent."""
    return readjust_history(warehouse, inputs.read("symbol_bars"))


def forecast(
    warehouse: Warehouse,
    run_ts: datetime,
    symbols: str | None = None,
    inputs: Inputs | None = None,
    lookback_days: int = trend.LOOKBACK_DAYS,
    horizon_days: int = trend.HORIZON_DAYS,
    method: str = trend.DAMPED_DRIFT,
) -> Outcome:
    """Train the models, merge their predictions and rebuild the table of actuals and forecasts."""
    settings = forecast_run.ForecastSettings(
        run_ts, lookback_days, horizon_days, method=method
    )
    return forecast_run.run_forecast(
        warehouse, _resolve_symbols(symbols, inputs), settings
    )


def fit(
    warehouse: Warehouse, model: str, sql: str, series: str, time: str, target: str
) -> Outcome:
    """Fit a forecast model on a table or query and save it under the given name."""
    return fit_model(warehouse, model, warehouse.sql(sql), series, time, target)


def predict(
    warehouse: Warehouse, model: str, horizon_days: int = trend.HORIZON_DAYS
) -> DataFrame:
    """Generate predictions from a saved model for the given horizon, without refitting."""
    return predict_from_stored_model(warehouse, model, horizon_days)


def import_sessions(
    warehouse: Warehouse, landing: str, run_ts: datetime, schema: str = "raw"
) -> Outcome:
    """Load new batches of session CSV files from a landing folder."""
    return import_drops(warehouse, landing, schema, run_ts)


def publish_summary(
    warehouse: Warehouse, inputs: Inputs | None = None, latest_wins: bool = False
) -> Outcome:
    """Build, validate and publish the session summary."""
    job = (
        session_summary.publish_latest
        if latest_wins
        else session_summary.publish_summary
    )
    return job(warehouse, *_load_sessions(warehouse, inputs))


def extend_summary(
    warehouse: Warehouse, run_date: date, inputs: Inputs | None = None
) -> Outcome:
    """Incrementally append newly matched session rows to the summary, using loads up to the run date."""
    return session_summary.append_incremental_load(
        warehouse, *_load_sessions(warehouse, inputs), run_date
    )


def summarize_files(
    warehouse: Warehouse, landing: str, schema: str = "from_files"
) -> Outcome:
    """Build a summary directly from a landing folder, quarantining invalid records and conflicting ids."""
    return session_summary.publish_from_files(
        warehouse, parse_landed(read_lines(warehouse.spark, landing)), schema
    )


def build_models(warehouse: Warehouse, inputs: Inputs | None = None) -> Outcome:
    """Publish the session summary model as a view."""
    return session_history.build_models(warehouse, daily_run.session_schema(inputs))


def check_models(warehouse: Warehouse, inputs: Inputs | None = None) -> Outcome:
    """Test that the summary model's session id is unique and not null."""
    return session_history.check_models(warehouse, daily_run.session_schema(inputs))


def snapshot(
    warehouse: Warehouse,
    run_ts: datetime,
    inputs: Inputs | None = None,
    keep_deleted: bool = False,
) -> Outcome:
    """Record the summary model's changes in the session history."""
    return session_history.snapshot_sessions(
        warehouse, run_ts, daily_run.session_schema(inputs), not keep_deleted
    )


def backfill_history(warehouse: Warehouse, inputs: Inputs | None = None) -> Outcome:
    """Rebuild the session history as if a snapshot had been taken after every daily load."""
    return session_history.backfill_history(
        warehouse, *_load_sessions(warehouse, inputs)
    )


def publish(
    warehouse: Warehouse,
    table: str,
    sql: str,
    primary_key: Sequence[str] = (),
    distinct_on: Sequence[str] = (),
) -> Outcome:
    """Publish a query result as a table if its keys pass validation."""
    return validate_and_publish(
        warehouse, *table.split(".", 1), warehouse.sql(sql), primary_key, distinct_on
    )


def restore(warehouse: Warehouse, table: str) -> Outcome:
    """Roll back a table to the version before its last validated publish."""
    return restore_previous(warehouse, *table.split(".", 1))


def keep_history(
    warehouse: Warehouse,
    table: str,
    sql: str,
    primary_key: Sequence[str],
    updated_at: str,
    run_ts: datetime,
    keep_deleted: bool = False,
) -> Outcome:
    """Record changes to a table or query result in an SCD Type 2 history table."""
    deleted_at = None if keep_deleted else run_ts
    return snapshot_table(
        warehouse, warehouse.sql(sql), primary_key, updated_at, table, deleted_at
    )


def check_tables(warehouse: Warehouse, declaration: str) -> Outcome:
    """Run the uniqueness and not-null tests declared in a TOML file."""
    return run_declared_tests(warehouse, declaration)


def export(warehouse: Warehouse, path: str) -> Outcome:
    """Export the price table as sorted CSV files partitioned by month, replacing the previous export."""
    return export_prices(warehouse.read(STOCK_PRICES), path)


def follow(
    warehouse: Warehouse,
    inputs: Inputs,
    streams: Sequence[str],
    run_date: date,
    every: str | None = None,
    landing: str | None = None,
) -> None:
    """Run streaming jobs once over the available data, or at a trigger interval until one fails."""
    jobs = [
        STREAMS[name](daily_run.Day(warehouse, inputs, run_date, landing=landing))
        for name in streams
    ]
    if not every:
        for job in jobs:
            job.catch_up()
        return
    with defaults(
        warehouse.spark,
        {name: value for job in jobs for name, value in job.source_settings.items()},
    ):
        for job in jobs:
            job.start(processingTime=every)
        warehouse.spark.streams.awaitAnyTermination()


def select(warehouse: Warehouse, sql: str) -> DataFrame:
    """Query the warehouse with Spark SQL."""
    return warehouse.sql(sql)


def report(inputs: Inputs, query: str) -> DataFrame:
    """Run a named query on an input folder without modifying any existing warehouse."""
    return get_all_queries()[query](inputs.spark, inputs.folder)


def queries() -> dict:
    """List the named queries."""
    return {name: query.__doc__ for name, query in get_all_queries().items()}


def status(warehouse: Warehouse) -> dict:
    """Show tables, views, the last outcome of each daily job, and unused folders."""
    return {
        "tables": warehouse.tables(),
        "views": warehouse.views(),
        "jobs": {
            job: daily_run.last_outcome(warehouse, job) for job in daily_run.JOB_NAMES
        },
        "unused_folders": upkeep.unused_folders(warehouse),
    }


def compact(warehouse: Warehouse) -> dict:
    """Compact the small folders created by appends and streams, and report the number of rows rewritten."""
    return {table: upkeep.compact(warehouse, table) for table in warehouse.tables()}


def _load_sessions(
    warehouse: Warehouse, inputs: Inputs | None
) -> tuple[DataFrame, DataFrame]:
    return session_history.read_session_tables(
        warehouse, daily_run.session_schema(inputs)
    )


def _resolve_symbols(symbols: str | None, inputs: Inputs | None) -> Symbols:
    if symbols is not None:
        return symbols
    if inputs is None:
        raise ValueError("give --symbols, or --inputs with watchlists")
    return get_watched_symbols(inputs.read("watchlists"))
