"""DuckDB SQL equivalents of the queries in `values`."""

from daybook.queries.prices_sql import ISO_LOAD_TS
from daybook.queries.shared_sql import (
    RUN_TS,
    parse_json_strings_sql,
    parse_list_sql,
    listed,
    parse_number_sql,
    parse_timestamp_sql,
    trim_sql,
    truncate_to_bigint_sql,
    upper,
)

JSON_ARRAY_EXPLODE = f"SELECT list_id, unnest({parse_json_strings_sql('symbols')}) AS entry FROM watchlists"

NORMALIZE_SYMBOL = f"""
SELECT *, {upper(trim_sql("entry"))} AS symbol
FROM (SELECT list_id, unnest({parse_list_sql("symbols")}) AS entry FROM watchlists)"""

PARSE_SYMBOL_LIST = listed("watchlists", "list_id")

COERCE_NUMERIC = f"""
SELECT *, {parse_number_sql("cell")} AS number FROM (
    SELECT download_id, row_no, CAST(generate_subscripts(cells, 1) AS INTEGER) AS column_no, unnest(cells) AS cell
    FROM wide_rows)"""

COERCE_INTEGER = f"""
SELECT bar_id, {truncate_to_bigint_sql("volume")} AS whole_volume, whole_volume <> volume AS was_fractional FROM symbol_bars"""

PARSE_DATE = f"""
SELECT download_id, row_no, date_text, CAST({parse_timestamp_sql("date_text")} AS DATE) AS trade_date FROM wide_rows"""

STRIP_TIMEZONE = f"SELECT bar_id, bar_time, {parse_timestamp_sql('bar_time')} AS trade_datetime FROM symbol_bars"

TEMPORAL_CASTS = """
SELECT symbol, trade_datetime, CAST(trade_datetime AS DATE) AS trade_date, CAST(trade_date AS TIMESTAMP) AS midnight
FROM recent_prices"""

FORMAT_ISO = f"""
SELECT symbol, strftime(trade_date, '%Y-%m-%d') AS trade_date, {ISO_LOAD_TS} AS load_ts FROM stock_prices"""

DATE_OFFSET = """
SELECT download_id, CAST(fetched_at AS DATE) - 365 AS first_date, CAST(fetched_at AS DATE) - 1 AS last_date
FROM wide_downloads"""

AUDIT_TIMESTAMP = f"""
SELECT sessionid, ts, CAST({RUN_TS} AS DATE) AS loaded_on, {RUN_TS} AS load_ts FROM session_timestamp"""

VARIANT_ROUNDTRIP = "SELECT CAST(to_json(symbol) AS VARCHAR) AS series, symbol, trade_date, close FROM stock_prices"
