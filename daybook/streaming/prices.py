"""Streaming price jobs. None uses a watermark, because corrections must be applied however late they arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_add, lit, struct

from daybook.forecasting.trend import (
    MIN_POINTS,
    HORIZON_DAYS,
    fit_lines,
    is_training_row,
    predict_from_line,
)
from daybook.functions.numbers import is_finite, is_positive
from daybook.operators.columns import union_by_name
from daybook.operators.keyed import delete_insert, make_latest_merge, filter_new_keys
from daybook.plans.price_loads import rejected_payloads_table
from daybook.scratch import materialize, stage
from daybook.sources.payloads import STATUS_OK, parsed_payloads, payload_bars
from daybook.sources.symbol_bars import filter_complete_bars, timed_bars
from daybook.sources.watchlists import filter_by_symbols
from daybook.streaming.sink import StreamJob
from daybook.tables import (
    CLOSE,
    FORECASTS,
    HIGH,
    LOW,
    OPEN,
    RECENT_PRICES,
    SYMBOL,
    VOLUME,
)
from daybook.warehouse import Change, Field, Table, Warehouse
from daybook.warehouse.table import partition_by_month

ALERT_TOLERANCE = 0.1
PREDICTED_DAYS = (1, HORIZON_DAYS)

LIVE_BARS = RECENT_PRICES.named("raw.live_bars").with_fields(Field("bar_id", "bigint"))
ACCUMULATED_PRICES = Table(
    "raw.accumulated_prices",
    (
        SYMBOL,
        Field("date", "date", required=True),
        *(OPEN, HIGH, LOW, CLOSE, VOLUME),
        Field("payload_id", "bigint"),
        Field("fetched_at", "timestamp_ntz"),
    ),
    key=("symbol", "date"),
    partition=partition_by_month("date"),
)
DEAD_LETTERS = rejected_payloads_table(ACCUMULATED_PRICES).with_fields(
    Field("payload", "string")
)

_FORECAST_FIELDS = (
    SYMBOL,
    Field("ts", "date", required=True),
    Field("model_name", "string", required=True),
)
BREACHES = Table(
    "analytics.forecast_breaches",
    (*_FORECAST_FIELDS, Field("bar_id", "bigint", required=True)),
    key=(*FORECASTS.key, "bar_id"),
    partition=partition_by_month("ts"),
)
ALERTS = Table(
    "analytics.forecast_alerts",
    (
        *_FORECAST_FIELDS,
        Field("predicted_close", "double"),
        Field("breaches", "bigint"),
        Field("first_fetched_at", "timestamp_ntz"),
        Field("first_close", "double"),
        Field("first_bar_id", "bigint"),
    ),
    key=FORECASTS.key,
    partition=partition_by_month("ts"),
)
LIVE_TRENDS = Table(
    "model.live_trends",
    (
        SYMBOL,
        Field("points", "bigint"),
        Field("last_date", "date"),
        *(Field(f"predicted_{days}d", "double") for days in PREDICTED_DAYS),
    ),
    key=("symbol",),
)


def upsert_bars(warehouse: Warehouse, bars: DataFrame) -> StreamJob:
    """Upsert one complete bar per symbol and timestamp, keeping the latest fetch regardless of arrival order."""
    warehouse.create(LIVE_BARS)

    def process_batch(change: Change, batch: DataFrame) -> None:
        change.upsert(LIVE_BARS, batch, make_latest_merge("load_ts", "bar_id"))

    valid_bars = filter_complete_bars(timed_bars(bars)).withColumnRenamed(
        "fetched_at", "load_ts"
    )
    return StreamJob(warehouse, LIVE_BARS.name, valid_bars, process_batch)


def ingest_payloads(warehouse: Warehouse, payloads: DataFrame) -> StreamJob:
    """Upsert the latest bar per symbol and date from JSON responses. Invalid responses go to the dead-letter table."""
    warehouse.create(ACCUMULATED_PRICES, DEAD_LETTERS)

    def process_batch(change: Change, batch: DataFrame) -> None:
        parsed = materialize(parsed_payloads(batch))
        change.upsert(
            ACCUMULATED_PRICES,
            payload_bars(parsed),
            make_latest_merge("fetched_at", "payload_id"),
        )
        rejected = parsed.filter(col("status") != STATUS_OK)
        change.append(
            DEAD_LETTERS, rejected.withColumnRenamed("status", "reason").drop("series")
        )

    return StreamJob(warehouse, ACCUMULATED_PRICES.name, payloads, process_batch)


def alert_on_forecast_breaches(
    warehouse: Warehouse, bars: DataFrame, tolerance: float = ALERT_TOLERANCE
) -> StreamJob:
    """Upsert one alert per stored forecast when an incoming close's relative deviation from it exceeds `tolerance`.

    Each batch is joined to the forecast partitions for its months, as stored at processing time. Breaches are
    recorded in monthly partitions so that redelivered bars are not double-counted.
    """
    warehouse.create(FORECASTS, BREACHES, ALERTS)
    predicted = col("predicted_close")

    def process_batch(change: Change, batch: DataFrame) -> None:
        staged = stage(batch, months=collect_set(FORECASTS.partition()))
        partition_filter = staged.metrics["months"].__contains__
        valid_forecasts = (
            change.read(FORECASTS, partition_filter)
            .filter(is_positive(predicted))
            .select(*FORECASTS.key, predicted)
        )
        # No shuffle follows this join before the write, so adaptive query execution can split skewed partitions.
        joined = staged.rows.join(valid_forecasts, ["symbol", "ts"])
        breaches = materialize(
            joined.filter(F.abs(col("close") - predicted) > tolerance * predicted)
        )
        new_breaches = materialize(
            filter_new_keys(
                breaches.distinct(),
                change.read(BREACHES, partition_filter),
                BREACHES.key,
            )
        )
        change.append(BREACHES, new_breaches.select(*BREACHES.columns))
        column_renames = {
            name: f"first_{name}" for name in ("fetched_at", "bar_id", "close")
        }
        change.upsert(
            ALERTS,
            new_breaches.withColumnsRenamed(column_renames).withColumn(
                "breaches", lit(1)
            ),
            _merge_alerts,
        )

    closes = timed_bars(bars.filter(is_finite("close"))).select(
        "symbol",
        col("trade_datetime").cast("date").alias("ts"),
        "fetched_at",
        "bar_id",
        "close",
    )
    return StreamJob(warehouse, ALERTS.name, closes, process_batch)


def update_trends(
    warehouse: Warehouse, prices: DataFrame, symbols: DataFrame, start_date: date
) -> StreamJob:
    """Incrementally update each symbol's linear forecast as closes arrive. Expects one row per symbol and date.

    The state store holds only the running sums of the regression, one row per symbol, so a batch never rereads
    history. Sums are kept for all symbols, so a symbol added to a watchlist later starts with its full history.
    """
    warehouse.create(LIVE_TRENDS)
    predictions = [
        predict_from_line(date_add("last_date", days)).alias(f"predicted_{days}d")
        for days in PREDICTED_DAYS
    ]

    def process_batch(change: Change, trend_lines: DataFrame) -> None:
        eligible_trends = filter_by_symbols(
            trend_lines.filter(col("points") >= MIN_POINTS), symbols
        )
        change.upsert(
            LIVE_TRENDS,
            eligible_trends.select("symbol", "points", "last_date", *predictions),
            delete_insert,
        )

    trend_updates = fit_lines(prices.filter(is_training_row(start_date)), "symbol")
    return StreamJob(
        warehouse, LIVE_TRENDS.name, trend_updates, process_batch, stateful=True
    )


def _merge_alerts(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    first_breach = F.min(
        struct("first_fetched_at", "first_bar_id", "first_close", "predicted_close")
    )
    alerts = (
        union_by_name(stored, batch)
        .groupBy(*key)
        .agg(F.sum("breaches").alias("breaches"), first_breach.alias("first"))
    )
    return alerts.select(*key, "breaches", "first.*")
