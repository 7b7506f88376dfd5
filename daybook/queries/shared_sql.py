"""DuckDB parsing expressions and CTEs shared by the `_sql` modules.

These modules define the expected results as directly as possible, for example by joining before aggregating.
They share no logic with the Spark code and are intended for small datasets.
"""

import string

RUN_TS = "TIMESTAMP '2025-10-01 00:00:00'"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"


def upper(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def truncate_to_bigint_sql(expr: str) -> str:
    return f"TRY_CAST(trunc({expr}) AS BIGINT)"


def parse_number_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({trim_sql(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN {finite_or_null_sql(f"TRY_CAST({trim_sql(expr)} AS DOUBLE)")} END"""


def parse_integer_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS BIGINT) END"


def parse_volume_sql(expr: str) -> str:
    return f"coalesce({parse_integer_sql(trim_sql(expr))}, {truncate_to_bigint_sql(parse_number_sql(expr))})"


def date_text(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST({expr} AS DATE) END"""


def parse_timestamp_sql(expr: str) -> str:
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d({time_pattern}(Z|[+-]\d\d:\d\d)?)?')
        AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST(regexp_extract({expr}, '^\d\d\d\d-\d\d-\d\d({time_pattern})?') AS TIMESTAMP) END"""


def parse_json_strings_sql(expr: str) -> str:
    return f"""CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'ARRAY' THEN list_transform(
        list_filter(json_extract(TRY_CAST({expr} AS JSON), '$[*]'), lambda e: json_type(e) = 'VARCHAR'),
        lambda e: json_extract_string(e, '$')) END"""


def parse_list_sql(expr: str) -> str:
    return f"coalesce({parse_json_strings_sql(expr)}, string_split({expr}, ','))"


def listed(table: str, columns: str) -> str:
    """Build a query that explodes a table's `symbols` into distinct rows of `columns` and normalized `symbol`."""
    return f"""SELECT DISTINCT {columns}, {upper(trim_sql("entry"))} AS symbol
        FROM (SELECT *, unnest({parse_list_sql("symbols")}) AS entry FROM {table}) WHERE symbol <> ''"""


WATCHED_CTE = f"""
listed AS ({listed("watchlists", "list_id")}),
watched AS (SELECT DISTINCT symbol FROM listed)"""

TRAINING_CTE = f"""{WATCHED_CTE},
training AS (
    SELECT symbol, trade_date, close, trade_date - DATE '2025-01-01' AS x
    FROM stock_prices SEMI JOIN watched USING (symbol)
    WHERE trade_date >= DATE '2024-10-01' AND isfinite(close))"""

TREND_LINES_CTE = f"""{TRAINING_CTE},
fits AS (
    SELECT symbol, count(*) AS points, max(trade_date) AS last_date, max(x) AS last_x, avg(x) AS mean_x,
        arg_max(close, x) AS last_close, regr_slope(close, x) AS slope, regr_intercept(close, x) AS intercept
    FROM training GROUP BY symbol),
lines AS (
    SELECT fits.*, intercept + slope * last_x AS last_fitted,
        sum((close - intercept - slope * x) ** 2) AS squared_error, sum((x - mean_x) ** 2) AS sxx
    FROM fits JOIN training USING (symbol) WHERE points >= 2 GROUP BY ALL),
steps AS (SELECT CAST(range AS INTEGER) AS step FROM range(1, 15))"""

ADJUSTED_CTE = """
adjusted AS (
    SELECT symbol, trade_date, adj_close, row_number() OVER series AS bar_no,
        adj_close / lag(adj_close) OVER series AS ratio, adj_close - lag(adj_close) OVER series AS rise,
        CAST(trade_date - lag(trade_date) OVER series AS INTEGER) AS gap_days
    FROM stock_prices WHERE isfinite(adj_close) AND adj_close > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date))"""

JOINED_CTE = """
joined AS (
    SELECT userid, sessionid, channel, ts, greatest(u.loaded_on, t.loaded_on) AS available_on
    FROM user_session_channel u JOIN session_timestamp t USING (sessionid))"""

CURRENT_SESSIONS_CTE = f"""{JOINED_CTE},
source AS (
    SELECT userid, sessionid, channel, ts FROM joined
    QUALIFY row_number() OVER (
        PARTITION BY sessionid ORDER BY ts DESC NULLS LAST, userid DESC NULLS LAST, channel DESC NULLS LAST) = 1)"""

COMPLETE_BAR_PREDICATE = "isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)"
BAR_COLUMNS = f"symbol, trade_datetime, open, high, low, close, {truncate_to_bigint_sql('volume')} AS volume, fetched_at AS load_ts"

TIMED_BARS_CTE = f"""
timed AS (
    SELECT * EXCLUDE (bar_time), {parse_timestamp_sql("bar_time")} AS trade_datetime FROM symbol_bars
    WHERE trade_datetime IS NOT NULL)"""

LATEST_BARS_CTE = f"""{TIMED_BARS_CTE},
newest AS (
    SELECT {BAR_COLUMNS} FROM timed WHERE {COMPLETE_BAR_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_datetime ORDER BY fetched_at DESC, bar_id DESC) = 1)"""

RECENT_BATCH_CTE = f"""{TIMED_BARS_CTE},
once AS (
    SELECT * FROM timed WHERE CAST(fetched_at AS DATE) - CAST(trade_datetime AS DATE) <= 420
    QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at, trade_datetime ORDER BY bar_id DESC) = 1),
latest AS (
    SELECT * FROM once QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY trade_datetime DESC) <= 180),
batch AS (
    SELECT {BAR_COLUMNS} FROM latest WHERE {COMPLETE_BAR_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_datetime ORDER BY fetched_at DESC) = 1)"""

PAYLOADS_CTE = """
parsed_payloads AS (
    SELECT *, TRY_CAST(payload AS JSON) AS document, json_extract(document, '$."Time Series (Daily)"') AS series
    FROM series_payloads),
payloads AS (
    SELECT *, CASE
        WHEN payload IS NULL THEN 'missing'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(series) IS DISTINCT FROM 'OBJECT' THEN 'no_series'
        WHEN len(json_keys(series)) = 0 THEN 'empty_series' ELSE 'ok' END AS status
    FROM parsed_payloads),
entries AS (
    SELECT payload_id, symbol, fetched_at, entry.key AS date_key,
        CASE WHEN json_type(entry.value) = 'OBJECT' THEN entry.value END AS body
    FROM (
        SELECT payload_id, symbol, fetched_at, unnest(map_entries(TRY_CAST(series AS MAP(VARCHAR, JSON)))) AS entry
        FROM payloads WHERE status = 'ok')),
fields AS (
    SELECT payload_id, date_key, field.key AS field_key, string_split(field.key, ' ')[2] AS name, field.value AS text
    FROM (SELECT *, unnest(map_entries(CAST(body AS MAP(VARCHAR, VARCHAR)))) AS field FROM entries))"""

PAYLOAD_BARS_CTE = f"""{PAYLOADS_CTE},
payload_bars AS (
    SELECT payload_id, symbol, fetched_at, {date_text("date_key")} AS date,
        max({parse_number_sql("text")}) FILTER (name = 'open') AS open,
        max({parse_number_sql("text")}) FILTER (name = 'high') AS high,
        max({parse_number_sql("text")}) FILTER (name = 'low') AS low,
        max({parse_number_sql("text")}) FILTER (name = 'close') AS close,
        max({parse_volume_sql("text")}) FILTER (name = 'volume') AS volume
    FROM entries LEFT JOIN fields USING (payload_id, date_key) WHERE date IS NOT NULL GROUP BY ALL)"""


def _column_position_sql(*labels: str) -> str:
    aliases = [
        name for label in labels for name in (f"symbol || '_{label}'", f"'{label}'")
    ]
    return f"coalesce({', '.join(f'list_position(names, {name})' for name in aliases)})"


def flatten_header_sql(levels: str) -> str:
    return f"coalesce(array_to_string(list_filter({levels}, lambda level: level <> ''), '_'), '')"


WIDE_CELLS = f"""
requested AS (
    SELECT *, list_transform(headings, lambda levels: {flatten_header_sql("levels")}) AS names
    FROM wide_downloads JOIN ({listed("wide_downloads", "download_id")}) USING (download_id)),
layouts AS (
    SELECT download_id, fetched_at, symbol, names, {_column_position_sql("Open")} AS open_at, {_column_position_sql("High")} AS high_at,
        {_column_position_sql("Low")} AS low_at, {_column_position_sql("Close")} AS close_at,
        {_column_position_sql("Adj Close", "Adj_Close")} AS adj_at, {_column_position_sql("Volume")} AS volume_at
    FROM requested),
long_cells AS (
    SELECT download_id, fetched_at, row_no, CAST({parse_timestamp_sql("date_text")} AS DATE) AS trade_date, symbol,
        cells[open_at] AS open, cells[high_at] AS high, cells[low_at] AS low, cells[close_at] AS close,
        cells[adj_at] AS adj_close, cells[volume_at] AS volume,
        CAST(fetched_at AS DATE) - trade_date BETWEEN 1 AND 365 AS in_range
    FROM layouts JOIN wide_rows USING (download_id))"""

WIDE_BARS = f"""{WIDE_CELLS},
filled AS (
    SELECT * REPLACE (
        CASE WHEN bool_and(adj_close IS NULL OR adj_close = 'NaN') OVER (PARTITION BY download_id, symbol)
            THEN close ELSE adj_close END AS adj_close)
    FROM long_cells WHERE in_range),
typed AS (
    SELECT download_id, fetched_at, row_no, trade_date, symbol, {parse_number_sql("f.open")} AS open,
        {parse_number_sql("f.high")} AS high, {parse_number_sql("f.low")} AS low, {parse_number_sql("f.close")} AS close,
        {parse_number_sql("f.adj_close")} AS adj_close, {parse_volume_sql("f.volume")} AS volume
    FROM filled f),
wide_bars AS (
    SELECT trade_date, symbol, open, high, low, close, adj_close, volume, fetched_at AS load_ts
    FROM typed WHERE close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, download_id DESC, row_no) = 1)"""

_CSV_FIELD = '("([^"]|"")*"|[^",]*)'

CSV_LINES = rf"""
files AS (
    SELECT DISTINCT drop_id, file_name, content FROM session_files
    WHERE file_name IN ('user_session_channel.csv', 'session_timestamp.csv')),
text_lines AS (
    SELECT drop_id, file_name, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS line_no, unnest(pieces) AS line
    FROM (SELECT *, string_split_regex(content, '\r?\n') AS pieces FROM files)),
csv_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD})*') THEN list_transform(
        regexp_extract_all(line || ',', '{_CSV_FIELD},', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) END AS fields
    FROM text_lines WHERE line <> '')"""

CSV_RECORDS = f"""{CSV_LINES},
placed AS (
    SELECT *, file_name = 'user_session_channel.csv' AS is_channel,
        if(is_channel, fields[1], NULL) AS userid_text, if(is_channel, fields[2], fields[1]) AS sessionid,
        if(is_channel, fields[3], NULL) AS channel, if(is_channel, NULL, fields[2]) AS ts_text
    FROM csv_lines WHERE line_no > 1),
records AS (
    SELECT *, {parse_integer_sql("userid_text")} AS userid, {parse_timestamp_sql("ts_text")} AS ts, CASE
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) <> if(is_channel, 3, 2) THEN 'field_count'
        WHEN userid_text IS NOT NULL AND userid IS NULL THEN 'userid'
        WHEN ts_text IS NOT NULL AND ts IS NULL THEN 'ts'
        WHEN length(sessionid) > 64 OR length(channel) > 64 THEN 'too_long' END AS reason
    FROM placed)"""
