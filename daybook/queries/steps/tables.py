"""Queries that create, load, overwrite and merge tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from daybook.analytics.feed_reports import classify_merge_effects
from daybook.analytics.sessions import (
    channel_model,
    get_current_sessions,
    timestamp_model,
)
from daybook.operators.columns import not_null, union_by_name
from daybook.operators.history import close_versions, open_versions
from daybook.operators.keyed import delete_insert, merge, anti_join
from daybook.plans.daily_run import session_schema, target_counts
from daybook.plans.publish import validate_and_publish
from daybook.plans.session_history import build_models
from daybook.queries.trial import RUN_TS, create_trial_day
from daybook.scratch import staged
from daybook.sources.inputs import Inputs
from daybook.sources.symbol_bars import BAR_KEY, get_recent_bars
from daybook.streaming.prices import LIVE_BARS, upsert_bars
from daybook.tables import RECENT_PRICES, SESSION_CHANNELS, STOCK_PRICES
from daybook.warehouse import Table

LATEST_CLOSES = """
SELECT symbol, max(trade_date) AS trade_date, max_by(close, trade_date) AS close
FROM raw.stock_prices GROUP BY symbol"""


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create any missing core tables, leaving existing data intact, and return each table's row count."""
    warehouse = create_trial_day(spark, folder).warehouse
    warehouse.create(STOCK_PRICES, RECENT_PRICES)
    return target_counts(warehouse).drop("job")


def reset_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the price table with an empty one and return the row counts readers see before and after."""
    warehouse = create_trial_day(spark, folder).warehouse
    before_df = warehouse.read(STOCK_PRICES)
    with warehouse.change() as txn:
        txn.reset(STOCK_PRICES)
    return _count_rows({"before": before_df, "after": warehouse.read(STOCK_PRICES)})


def clone_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Clone the recent prices schema and column defaults into an empty table, then load the fetched bars."""
    day = create_trial_day(spark, folder)
    clone = RECENT_PRICES.named("raw.recent_prices_load")
    with day.warehouse.change(RUN_TS) as txn:
        txn.append(clone, _read_fetched_bars(day.inputs).drop("load_ts"))
    return day.warehouse.read(clone)


def column_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Conform channel rows to the table schema, using defaults for missing columns and preserving nulls."""
    return SESSION_CHANNELS.conform(
        Inputs(spark, folder).read("user_session_channel"), RUN_TS
    )


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the fetched bars to the recent prices by column name, without checking for existing keys."""
    day = create_trial_day(spark, folder)
    with day.warehouse.change() as txn:
        txn.append(RECENT_PRICES, _read_fetched_bars(day.inputs))
    return day.warehouse.read(RECENT_PRICES)


def temp_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Insert bars with new keys into the recent prices from a staging table that is dropped afterwards."""
    day = create_trial_day(spark, folder)
    with staged(_read_fetched_bars(day.inputs)) as batch, day.warehouse.change() as txn:
        txn.append(
            RECENT_PRICES, anti_join(batch.rows, txn.read(RECENT_PRICES), BAR_KEY)
        )
    return day.warehouse.read(RECENT_PRICES)


def create_table_as(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table of each symbol's latest stored close from a SQL query (CTAS)."""
    warehouse = create_trial_day(spark, folder).warehouse
    closes_df = warehouse.sql(LATEST_CLOSES)
    table = Table.shaped_like("analytics.latest_closes", closes_df)
    with warehouse.change() as txn:
        txn.replace(table, closes_df)
    return warehouse.read(table)


def swap_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one row per session, validate the key and swap the result in as the live table."""
    day = create_trial_day(spark, folder)
    sessions = get_current_sessions(*day.inputs.sessions())
    return day.warehouse.read(
        validate_and_publish(
            day.warehouse, "analytics", "sessions", sessions, ["sessionid"]
        ).target
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the recent prices with the fetched bars."""
    day = create_trial_day(spark, folder)
    with day.warehouse.change() as txn:
        txn.replace(RECENT_PRICES, _read_fetched_bars(day.inputs))
    return day.warehouse.read(RECENT_PRICES)


def load_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Publish two session tables atomically and return their row counts."""
    day = create_trial_day(spark, folder)
    channels, timestamps = day.inputs.sessions()
    models = {
        "model.channels": channel_model(channels),
        "model.timestamps": timestamp_model(timestamps),
    }
    with day.warehouse.change() as txn:
        for name, df in models.items():
            txn.replace(Table.shaped_like(name, df), df)
    return _count_rows({name: day.warehouse.read(name) for name in models})


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the fetched bars and return the reported load count with the resulting table's row count."""
    day = create_trial_day(spark, folder)
    rows_loaded = lit(day.merge_recent().counts["rows_loaded"]).cast("bigint")
    return day.warehouse.read(RECENT_PRICES).select(
        rows_loaded.alias("rows_loaded"), count("*").alias("rows_in_table")
    )


def key_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recent prices with no matching key in the fetched bars."""
    inputs = Inputs(spark, folder)
    return anti_join(inputs.read("recent_prices"), _read_fetched_bars(inputs), BAR_KEY)


def merge_match_join(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every key in the recent prices or fetched bars by the effect a merge would have on it."""
    inputs = Inputs(spark, folder)
    return classify_merge_effects(
        inputs.read("symbol_bars"), inputs.read("recent_prices")
    )


def upsert_delete_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fetched bars into the recent prices, replacing all rows with matching keys."""
    inputs = Inputs(spark, folder)
    return delete_insert(
        inputs.read("recent_prices"), _read_fetched_bars(inputs), BAR_KEY
    )


def upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge into the recent prices, inserting new bars and updating only `close` and `load_ts` on a match."""
    inputs = Inputs(spark, folder)
    return merge(
        inputs.read("recent_prices"),
        _read_fetched_bars(inputs),
        BAR_KEY,
        update=["close", "load_ts"],
    )


def incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed bars into a table seeded with the recent prices, keeping the latest record per key."""
    day = create_trial_day(spark, folder)
    day.warehouse.adopt(LIVE_BARS, day.inputs.path("recent_prices"))
    upsert_bars(day.warehouse, day.inputs.stream("symbol_bars")).catch_up()
    return day.warehouse.read(LIVE_BARS).drop("bar_id")


def layered_models(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the summary model as a view over two ephemeral input models and read it back."""
    day = create_trial_day(spark, folder)
    return day.warehouse.read(
        build_models(day.warehouse, session_schema(day.inputs)).target
    )


def scd2_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a timestamp-based SCD2 snapshot to the session history, leaving deleted sessions open."""
    inputs = Inputs(spark, folder)
    history = inputs.read("session_snapshot")
    source = get_current_sessions(*inputs.sessions())
    updated_history = close_versions(
        history, source, ["sessionid"], "ts", deleted_at=None
    )
    return union_by_name(
        updated_history, open_versions(history, source, ["sessionid"], "ts")
    )


def scd2_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 versions closed at the run timestamp because their session was deleted from the source."""
    inputs = Inputs(spark, folder)
    current_versions = inputs.read("session_snapshot").filter(col("valid_to").isNull())
    source = get_current_sessions(*inputs.sessions())
    closed_df = not_null(
        close_versions(
            current_versions, source, ["sessionid"], "ts", deleted_at=RUN_TS
        ),
        "valid_to",
    )
    return anti_join(closed_df, source, ["sessionid"])


def _read_fetched_bars(inputs: Inputs) -> DataFrame:
    return get_recent_bars(inputs.read("symbol_bars")).withColumnRenamed(
        "fetched_at", "load_ts"
    )


def _count_rows(dfs_by_name: dict[str, DataFrame]) -> DataFrame:
    row_count = count("*").alias("row_count")
    return union_by_name(
        *(
            df.select(lit(name).alias("name"), row_count)
            for name, df in dfs_by_name.items()
        )
    )
