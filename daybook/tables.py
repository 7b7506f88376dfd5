"""Core warehouse table definitions, grouped by layer. Job-specific tables are defined alongside their job."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from daybook.warehouse.table import RUN_TIME, Field, Table, partition_by_month

# Maximum length, in characters, of a session id or channel in the source data.
TEXT_WIDTH = 64

SYMBOL = Field("symbol", "string", required=True)
OPEN, HIGH, LOW, CLOSE = (
    Field(name, "double") for name in ("open", "high", "low", "close")
)
VOLUME = Field("volume", "bigint")
LOAD_TS = Field("load_ts", "timestamp_ntz", default=RUN_TIME)

DROP_ID = Field("drop_id", "bigint")
USERID = Field("userid", "bigint")
SESSIONID = Field("sessionid", "string", required=True)
CHANNEL = Field("channel", "string")
TS = Field("ts", "timestamp_ntz")
LOADED_ON = Field("loaded_on", "date", default=RUN_TIME)
VALID_FROM = Field("valid_from", "timestamp_ntz")
VALID_TO = Field("valid_to", "timestamp_ntz")
REASON = Field("reason", "string", required=True)

# Raw layer: ingested source data, typed and cleaned.

DAILY_PRICES = Table(
    "raw.daily_prices",
    (SYMBOL, Field("date", "date", required=True), OPEN, CLOSE, HIGH, LOW, VOLUME),
    key=("symbol", "date"),
)

STOCK_PRICES = Table(
    "raw.stock_prices",
    (
        Field("trade_date", "date", required=True),
        SYMBOL,
        OPEN,
        HIGH,
        LOW,
        CLOSE,
        Field("adj_close", "double"),
        VOLUME,
        LOAD_TS,
    ),
    key=("symbol", "trade_date"),
    partition=partition_by_month("trade_date"),
)

RECENT_PRICES = Table(
    "raw.recent_prices",
    (
        SYMBOL,
        Field("trade_datetime", "timestamp_ntz", required=True),
        OPEN,
        HIGH,
        LOW,
        CLOSE,
        VOLUME,
        LOAD_TS,
    ),
    key=("symbol", "trade_datetime"),
    partition=partition_by_month("trade_datetime"),
)

# Schemas of the two session CSV files, in file column order.
_RAW_SESSIONID = Field("sessionid", "string", width=TEXT_WIDTH)
CHANNEL_RECORD = (
    USERID,
    _RAW_SESSIONID,
    Field("channel", "string", width=TEXT_WIDTH, default="direct"),
)
TIMESTAMP_RECORD = (_RAW_SESSIONID, TS)

SESSION_CHANNELS = Table(
    "raw.user_session_channel",
    (DROP_ID, *CHANNEL_RECORD, LOADED_ON, LOAD_TS),
    key=("sessionid",),
)
SESSION_TIMESTAMPS = Table(
    "raw.session_timestamp",
    (DROP_ID, *TIMESTAMP_RECORD, LOADED_ON, LOAD_TS),
    key=("sessionid",),
)

# Model layer: predictions from every model that has run.

FORECASTS = Table(
    "model.forecasts",
    (
        SYMBOL,
        Field("ts", "date", required=True),
        Field("predicted_close", "double", required=True),
        Field("model_name", "string", required=True),
        Field("trained_at", "timestamp_ntz", required=True),
        Field("horizon_d", "int", required=True),
        LOAD_TS,
    ),
    key=("symbol", "ts", "model_name"),
    partition=partition_by_month("ts"),
)

# Analytics layer: reporting tables.

FINAL_PRICES = Table(
    "analytics.final_prices_forecast",
    (
        SYMBOL,
        Field("ts", "date", required=True),
        CLOSE,
        Field("source", "string", required=True),
        Field("model_name", "string"),
        LOAD_TS,
    ),
    key=("symbol", "ts", "source", "model_name"),
)

SESSION_SUMMARY = Table(
    "analytics.session_summary", (USERID, SESSIONID, CHANNEL, TS), key=("sessionid",)
)

# Snapshot layer: full version history of each session (SCD Type 2).

OPEN_VERSIONS = "open"


def open_or_closed() -> Column:
    return when(col("valid_to").isNull(), OPEN_VERSIONS).otherwise("closed")


SESSION_SNAPSHOT = Table(
    "snapshot.session_snapshot",
    (*SESSION_SUMMARY.fields, VALID_FROM, VALID_TO),
    key=("sessionid", "valid_from"),
    partition=open_or_closed,
)
