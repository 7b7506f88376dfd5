"""Fetch and store the daily JSON responses for the price loaders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, nullif, xxhash64

from daybook.functions.times import timestamp_literal, utc_now
from daybook.operators.keyed import anti_join
from daybook.plans.outcome import DONE, SKIPPED, Outcome, report
from daybook.scratch import staged
from daybook.sources.market_feed import ServiceConfig, fetch_responses
from daybook.sources.payloads import STATUS_OK, classify_payloads
from daybook.sources.watchlists import Symbols, to_symbols_df
from daybook.tables import SYMBOL
from daybook.warehouse import Field, Table, Warehouse

LANDED_PAYLOADS = Table(
    "raw.series_payloads",
    (
        Field("payload_id", "bigint", required=True),
        SYMBOL,
        Field("fetched_at", "timestamp_ntz", required=True),
        Field("payload", "string"),
        Field("problem", "string"),
    ),
    key=("payload_id",),
    partition=lambda: col("fetched_at").cast("date").cast("string"),
)


def fetch_series(
    warehouse: Warehouse,
    symbols: Symbols,
    service: ServiceConfig,
    run_ts: datetime | None = None,
) -> Outcome:
    """Fetch every symbol that has no valid response for the run date yet, and append all responses.

    A failed request is recorded with its `problem` instead of failing the job, and is retried on the
    next run. The table can be passed directly to `refresh_daily_prices`.
    """
    run_ts = run_ts or utc_now()
    run_counter_key = f"fetches/{LANDED_PAYLOADS.name}"
    run_number = warehouse.mark(run_counter_key, 0) + 1
    warehouse.create(LANDED_PAYLOADS)
    existing_payloads = warehouse.read(
        LANDED_PAYLOADS, lambda day: day == run_ts.date().isoformat()
    )
    pending_symbols = anti_join(
        to_symbols_df(warehouse.spark, symbols),
        existing_payloads.filter(isnull("problem")),
        ["symbol"],
    )

    payloads = _to_landed_payloads(
        fetch_responses(pending_symbols, service), run_ts, run_number
    )
    with staged(
        payloads, failed=count("problem")
    ) as fetched, warehouse.change() as change:
        change.append(LANDED_PAYLOADS, fetched.rows)
        change.mark(run_counter_key, run_number)
    failed_count = fetched.metrics["failed"]
    findings = (
        [f"{failed_count} of {fetched.count} symbols got no usable response"]
        if failed_count
        else []
    )
    status = DONE if fetched.count else SKIPPED
    return report(
        LANDED_PAYLOADS.name, status, findings, asked=fetched.count, failed=failed_count
    )


def _to_landed_payloads(
    responses: DataFrame, run_ts: datetime, run_number: int
) -> DataFrame:
    return classify_payloads(responses).select(
        xxhash64("symbol", lit(run_number)).alias("payload_id"),
        "symbol",
        timestamp_literal(run_ts).alias("fetched_at"),
        "payload",
        coalesce("error", nullif("status", lit(STATUS_OK))).alias("problem"),
    )
