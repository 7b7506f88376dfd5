"""Incrementally load price files from a landing folder into typed tables, processing each file once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, forall, lit, when

from daybook.operators.columns import not_null, union_by_name
from daybook.operators.keyed import make_latest_merge, anti_join
from daybook.operators.skew import materialize_lookup
from daybook.plans.outcome import Outcome, report
from daybook.scratch import materialize, stage, temporary_scratch
from daybook.session import defaults
from daybook.sources.landing import (
    list_files,
    read_documents,
    read_lines,
    small_file_settings,
)
from daybook.sources.payloads import STATUS_OK, parse_bars_with_status
from daybook.sources.price_files import (
    JSON_FEED,
    WIDE_FEED,
    join_manifest,
    to_downloads,
    to_payloads,
    has_files,
)
from daybook.sources.wide_downloads import (
    LOOKBACK_DAYS,
    MEASURES,
    clean_download_bars,
    resolve_layouts_by_name,
)
from daybook.tables import STOCK_PRICES
from daybook.warehouse import Change, Field, Table, Warehouse

FEEDS = (JSON_FEED, WIDE_FEED)
_FILE_ID = Field("file_id", "bigint", required=True)
PRICE_FILE_LEDGER = Table(
    "raw.price_file_ledger",
    (
        Field("feed", "string"),
        _FILE_ID,
        Field("path", "string"),
        Field("bars", "bigint"),
        Field("reason", "string"),
    ),
    key=("feed", "file_id"),
)


def feed_table(feed: str, schema: str = "raw") -> Table:
    return STOCK_PRICES.named(f"{schema}.{feed}_file_prices").with_fields(_FILE_ID)


def import_price_files(
    warehouse: Warehouse,
    landing: str,
    lookback_days: int = LOOKBACK_DAYS,
    schema: str = "raw",
) -> Outcome:
    """Upsert bars from new files (see `sources.price_files`) into one table per feed.

    For duplicate bars, the most recently fetched file takes precedence, regardless of arrival order
    or which run loads it. The ledger is committed together with the bars and records a reason for
    every file that produced none.
    """
    spark = warehouse.spark
    ledger = PRICE_FILE_LEDGER.in_schema(schema)
    warehouse.create(ledger, *(feed_table(feed, schema) for feed in FEEDS))
    files_read = files_without_bars = 0
    with defaults(spark, small_file_settings(spark)), warehouse.change() as change:
        for feed in (feed for feed in FEEDS if has_files(spark, landing, feed)):
            table, loaded_files = feed_table(feed, schema), change.read(ledger).filter(
                col("feed") == feed
            )
            parse = (
                _parse_json_bars
                if feed == JSON_FEED
                else partial(_parse_wide_bars, lookback_days=lookback_days)
            )
            with temporary_scratch():
                listing = list_files(spark, f"{landing}/{feed}")
                manifest_files = join_manifest(listing.files.rows, landing)
                pending_files = materialize(
                    anti_join(manifest_files, loaded_files, ["file_id"])
                )
                batches = listing.read(
                    pending_files,
                    ["file_id"],
                    read_documents if feed == JSON_FEED else read_lines,
                )
                if parsed := [
                    parse(materialize_lookup(files), contents)
                    for files, contents in batches
                ]:
                    # Union the batches first, since upserting each one would rewrite the table once per batch.
                    bars, invalid_files = (
                        union_by_name(*parts) for parts in zip(*parsed)
                    )
                    entries = stage(
                        _upsert_bars(change, table, pending_files, bars, invalid_files),
                        barren=count("reason"),
                    )
                    files_read += change.append(
                        ledger, entries.rows.withColumn("feed", lit(feed))
                    )
                    files_without_bars += entries.metrics["barren"]
    findings = (
        [f"{files_without_bars} files gave no bars; see {ledger.name}"]
        if files_without_bars
        else []
    )
    return report(
        ledger.name,
        findings=findings,
        files_read=files_read,
        files_without_bars=files_without_bars,
    )


def read_imported_prices(warehouse: Warehouse, schema: str = "raw") -> DataFrame:
    """Return the union of both feed tables, with a `feed` column identifying the source."""
    prices = union_by_name(
        *(
            warehouse.read(feed_table(feed, schema)).withColumn("feed", lit(feed))
            for feed in FEEDS
        )
    )
    return prices.select(
        "feed", "symbol", "trade_date", *MEASURES, "file_id", "load_ts"
    )


def _parse_json_bars(
    files: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized bars and a `reason` for each file that was rejected entirely."""
    parsed = materialize(parse_bars_with_status(to_payloads(files, documents)))
    invalid_files = (
        parsed.filter(col("status") != STATUS_OK)
        .select("payload_id", "status")
        .toDF("file_id", "reason")
    )
    bars = not_null(parsed, "date").drop("status")
    return (
        bars.withColumnsRenamed({"payload_id": "file_id", "date": "trade_date"}),
        invalid_files,
    )


def _parse_wide_bars(
    files: DataFrame, lines: DataFrame, lookback_days: int
) -> tuple[DataFrame, DataFrame]:
    downloads, rows = to_downloads(files, lines)
    downloads = materialize(downloads)
    missing_close = resolve_layouts_by_name(downloads).filter(
        forall("layouts", lambda layout: layout["close"].isNull())
    )
    invalid_files = missing_close.select("download_id", lit("no_close_column")).toDF(
        "file_id", "reason"
    )
    bars = clean_download_bars(downloads, rows, lookback_days).withColumnRenamed(
        "download_id", "file_id"
    )
    return materialize(bars), invalid_files


def _upsert_bars(
    change: Change,
    table: Table,
    files: DataFrame,
    bars: DataFrame,
    invalid_files: DataFrame,
) -> DataFrame:
    """Upsert the bars and return one ledger entry per file."""
    bars = bars.withColumnRenamed("fetched_at", "load_ts")
    change.upsert(table, bars, make_latest_merge("load_ts", "file_id"))
    by_file = union_by_name(
        files.select("file_id", "path"), bars.select("file_id", "symbol"), invalid_files
    ).groupBy("file_id")
    reason = when(
        count("symbol") == 0, coalesce(F.max("reason"), lit("no_usable_rows"))
    )
    return by_file.agg(
        F.max("path").alias("path"),
        count("symbol").alias("bars"),
        reason.alias("reason"),
    )
