"""Load the three price feeds using full refresh, delete-insert and merge strategies."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from daybook.operators.keyed import delete_insert, merge
from daybook.plans.outcome import DONE, SKIPPED, Outcome, report
from daybook.scratch import staged
from daybook.sources.payloads import (
    STATUS_OK,
    classify_payloads,
    payload_bars,
    extract_series,
)
from daybook.sources.symbol_bars import RECENT_BAR_COUNT, get_recent_bars
from daybook.sources.wide_downloads import LOOKBACK_DAYS, get_latest_daily_bars
from daybook.tables import DAILY_PRICES, REASON, RECENT_PRICES, STOCK_PRICES, SYMBOL
from daybook.warehouse import Field, Table, Warehouse


def rejected_payloads_table(price_table: Table) -> Table:
    """Return the quarantine table for payloads that could not be loaded into `price_table`."""
    fields = (
        Field("payload_id", "bigint", required=True),
        SYMBOL,
        Field("fetched_at", "timestamp_ntz"),
        REASON,
    )
    return Table(f"{price_table.name}_rejects", fields, key=("payload_id",))


def refresh_daily_prices(
    warehouse: Warehouse, payloads: DataFrame, table: Table = DAILY_PRICES
) -> Outcome:
    """Overwrite the table with the bars from each symbol's latest valid JSON payload.

    Each payload is parsed once. Partial aggregation means each task shuffles only its latest valid payload per symbol.
    """
    rejects_table = rejected_payloads_table(table)
    warehouse.create(table, rejects_table)
    is_valid = col("reason") == STATUS_OK
    with staged(
        select_latest_and_invalid_payloads(payloads), responses=F.sum("responses")
    ) as staged_payloads, warehouse.change() as change:
        loaded_count = change.replace(
            table, payload_bars(staged_payloads.rows).drop("payload_id", "fetched_at")
        )
        rejected_count = change.replace(
            rejects_table,
            staged_payloads.rows.filter(~is_valid).select(*rejects_table.columns),
        )
    response_count = staged_payloads.metrics["responses"]
    findings = (
        [
            f"{rejected_count} of {response_count} responses are unusable; see {rejects_table.name}"
        ]
        if rejected_count
        else []
    )
    return report(
        table.name,
        findings=findings,
        rows_loaded=loaded_count,
        payloads_rejected=rejected_count,
    )


def upsert_wide_bars(
    warehouse: Warehouse,
    downloads: DataFrame,
    rows: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    schema: str = "raw",
) -> Outcome:
    """Upsert bars from the wide-format downloads, preserving all other history.

    The fetch time is used as the load timestamp, so replaying the downloads is idempotent.
    """
    table = STOCK_PRICES.in_schema(schema)
    bars = get_latest_daily_bars(downloads, rows, lookback_days).withColumnRenamed(
        "fetched_at", "load_ts"
    )
    warehouse.create(table)
    with warehouse.change() as change:
        loaded_count = change.upsert(table, bars, delete_insert)
    return _report_load(warehouse, table, loaded_count)


def reload_wide_bars(
    warehouse: Warehouse,
    downloads: DataFrame,
    rows: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    schema: str = "raw",
    run_ts: datetime | None = None,
) -> Outcome:
    """Truncate the price table and reload it from the wide-format downloads. Older history is lost."""
    table = STOCK_PRICES.in_schema(schema)
    with warehouse.change(run_ts) as change:
        change.reset(table)
        loaded_count = change.append(
            table,
            get_latest_daily_bars(downloads, rows, lookback_days).drop("fetched_at"),
        )
    return report(
        table.name,
        rows_loaded=loaded_count,
        rows_in_table=warehouse.read(table).count(),
    )


def merge_recent_bars(
    warehouse: Warehouse,
    bars: DataFrame,
    bar_count: int = RECENT_BAR_COUNT,
    table: Table = RECENT_PRICES,
) -> Outcome:
    """Merge the latest complete bars of each fetch into the table, keeping each bar's most recent version."""
    batch = get_recent_bars(bars, bar_count).withColumnRenamed("fetched_at", "load_ts")
    warehouse.create(table)
    with warehouse.change() as change:
        loaded_count = change.upsert(table, batch, partial(merge, check=False))
    return _report_load(warehouse, table, loaded_count)


def select_latest_and_invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Return each symbol's latest valid payload with its `series`, and every invalid payload with its `reason`."""
    is_valid = col("status") == STATUS_OK
    order_columns = ["fetched_at", "payload_id"]
    document = when(is_valid, col("document")).alias("document")
    payload_struct = struct(*order_columns, col("status").alias("reason"), document)
    grouped = classify_payloads(payloads).groupBy(
        "symbol", when(~is_valid, col("payload_id"))
    )
    latest = grouped.agg(
        max_by(payload_struct, struct(*order_columns)).alias("newest"),
        count("*").alias("responses"),
    )
    flattened = latest.select("symbol", "responses", "newest.*")
    return flattened.withColumn("series", extract_series(col("document"))).drop(
        "document"
    )


def _report_load(warehouse: Warehouse, table: Table, loaded_count: int) -> Outcome:
    status = DONE if loaded_count else SKIPPED
    return report(
        table.name,
        status,
        rows_loaded=loaded_count,
        rows_in_table=warehouse.read(table).count(),
    )
