"""DuckDB SQL equivalents of the queries in `feeds`."""

from daybook.queries.shared_sql import (
    LATEST_BARS_CTE,
    PAYLOAD_BARS_CTE,
    PAYLOADS_CTE,
    RECENT_BATCH_CTE,
    RUN_TS,
    TIMED_BARS_CTE,
    WIDE_BARS,
    WIDE_CELLS,
    date_text,
    listed,
    parse_number_sql,
    parse_timestamp_sql,
    upper,
    parse_volume_sql,
)

JSON_SERIES_FULL_REFRESH = f"""
WITH {PAYLOAD_BARS_CTE},
newest AS (
    SELECT payload_id FROM payloads WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT symbol, date, open, close, high, low, volume FROM payload_bars JOIN newest USING (payload_id)"""

WIDE_BARS_UPSERT = f"""
WITH {WIDE_BARS}
SELECT * FROM stock_prices ANTI JOIN wide_bars USING (symbol, trade_date) UNION ALL SELECT * FROM wide_bars"""

WIDE_BARS_RESET_RELOAD = (
    f"WITH {WIDE_BARS} SELECT * REPLACE ({RUN_TS} AS load_ts) FROM wide_bars"
)

RECENT_BARS_MERGE = f"""
WITH {RECENT_BATCH_CTE}
SELECT * FROM recent_prices ANTI JOIN batch USING (symbol, trade_datetime)
UNION ALL SELECT batch.* FROM batch LEFT JOIN recent_prices USING (symbol, trade_datetime)"""

MERGE_EFFECTS = f"""
WITH {LATEST_BARS_CTE}
SELECT symbol, trade_datetime, CASE
    WHEN count(r.symbol) = 0 THEN 'inserted'
    WHEN count(n.symbol) = 0 THEN 'untouched'
    WHEN bool_and(coalesce(r.open = n.open AND r.high = n.high AND r.low = n.low AND r.close = n.close
        AND r.volume = n.volume, false)) THEN 'unchanged'
    ELSE 'changed' END AS effect
FROM newest n FULL JOIN recent_prices r USING (symbol, trade_datetime) GROUP BY 1, 2"""

MERGE_CHANGE_PREVIEW = f"""
SELECT symbol, count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'changed') AS changed,
    count(*) FILTER (effect = 'unchanged') AS unchanged, count(*) FILTER (effect = 'untouched') AS untouched
FROM ({MERGE_EFFECTS}) GROUP BY symbol"""

WIDE_DOWNLOAD_REPORT = f"""
WITH {WIDE_CELLS},
tested AS (
    SELECT *, CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN NOT in_range THEN 'out_of_range'
        WHEN {parse_number_sql("close")} IS NULL THEN 'no_close' END AS failure
    FROM long_cells),
fates AS (
    SELECT download_id, symbol, coalesce(failure, if(
        row_no > min(row_no) OVER (PARTITION BY download_id, symbol, trade_date, failure), 'repeated', 'loadable'
    )) AS fate FROM tested)
SELECT download_id, symbol, names[close_at] AS close_heading, names[adj_at] AS adj_heading, count(fate) AS rows_read,
    count(*) FILTER (fate = 'bad_date') AS bad_dates, count(*) FILTER (fate = 'out_of_range') AS out_of_range,
    count(*) FILTER (fate = 'no_close') AS no_close, count(*) FILTER (fate = 'repeated') AS repeated_dates,
    count(*) FILTER (fate = 'loadable') AS loadable, loadable = 0 AS skipped
FROM layouts LEFT JOIN fates USING (download_id, symbol) GROUP BY 1, 2, 3, 4"""

SYMBOL_COLUMNS = f"""
WITH headed AS (
    SELECT download_id, CAST(generate_subscripts(headings, 1) AS INTEGER) AS column_no,
        list_filter(unnest(headings), lambda level: level <> '') AS levels
    FROM wide_downloads),
owned AS (
    SELECT *, replace({upper("if(levels[1] = symbol, levels[2], levels[1])")}, ' ', '_') AS field
    FROM headed JOIN ({listed("wide_downloads", "download_id")}) USING (download_id)
    WHERE len(levels) = 2 AND list_contains(levels, symbol))
SELECT download_id, symbol, min(column_no) FILTER (field = 'OPEN') AS open,
    min(column_no) FILTER (field = 'HIGH') AS high, min(column_no) FILTER (field = 'LOW') AS low,
    min(column_no) FILTER (field = 'CLOSE') AS close, min(column_no) FILTER (field = 'ADJ_CLOSE') AS adj_close,
    min(column_no) FILTER (field = 'VOLUME') AS volume
FROM owned GROUP BY download_id, symbol"""

WIDE_SYMBOL_SLICES = f"""
SELECT download_id, symbol, row_no, {parse_timestamp_sql("date_text")} AS trade_datetime,
    {parse_number_sql("cells[c.open]")} AS open, {parse_number_sql("cells[c.high]")} AS high,
    {parse_number_sql("cells[c.low]")} AS low, {parse_number_sql("cells[c.close]")} AS close,
    {parse_number_sql("cells[c.adj_close]")} AS adj_close, {parse_volume_sql("cells[c.volume]")} AS volume
FROM ({SYMBOL_COLUMNS}) c JOIN wide_rows USING (download_id)"""

PAYLOAD_INSPECTION = f"""
WITH {PAYLOADS_CTE},
dates AS (
    SELECT payload_id, count(*) AS entries, count(*) - count(day) AS bad_dates,
        min(day) AS first_date, max(day) AS last_date
    FROM (SELECT payload_id, {date_text("date_key")} AS day FROM entries) GROUP BY payload_id),
spelled AS (
    SELECT payload_id, string_agg(DISTINCT field_key, '|' ORDER BY field_key) AS keys FROM fields GROUP BY payload_id)
SELECT payload_id, symbol, status, CASE WHEN status NOT IN ('missing', 'malformed')
        THEN coalesce(array_to_string(list_sort(json_keys(document)), '|'), '') END AS members,
    entries, bad_dates, first_date, last_date, CASE WHEN status = 'ok' THEN coalesce(keys, '') END AS field_keys
FROM payloads LEFT JOIN dates USING (payload_id) LEFT JOIN spelled USING (payload_id)"""

PRICE_RESTATEMENTS = f"""
WITH {TIMED_BARS_CTE},
once AS (
    SELECT * FROM timed WHERE isfinite(close)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_datetime, fetched_at ORDER BY bar_id DESC) = 1)
SELECT symbol, trade_datetime, fetched_at, lag(fetched_at) OVER bar AS previous_fetched_at,
    lag(close) OVER bar AS old_close, close AS new_close
FROM once WINDOW bar AS (PARTITION BY symbol, trade_datetime ORDER BY fetched_at) QUALIFY old_close <> new_close"""

PRICE_HISTORY_READJUST = f"""
WITH {TIMED_BARS_CTE},
last_fetch AS (
    SELECT * FROM timed WHERE isfinite(close) AND close > 0
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY symbol)),
kept AS (SELECT symbol, trade_datetime, arg_max(close, bar_id) AS fetched FROM last_fetch GROUP BY ALL),
factors AS (
    SELECT symbol, median(fetched / close) AS ratio FROM recent_prices JOIN kept USING (symbol, trade_datetime)
    WHERE isfinite(close) AND close > 0 GROUP BY symbol HAVING count(*) >= 3)
SELECT * REPLACE (open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close)
FROM (SELECT r.*, coalesce(ratio, 1) AS factor FROM recent_prices r LEFT JOIN factors USING (symbol))"""

DECLARED_TABLE_SNAPSHOT = f"""
WITH {TIMED_BARS_CTE},
stored AS (
    SELECT symbol, trade_datetime, close, load_ts AS updated_at FROM recent_prices WHERE isfinite(close)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_datetime ORDER BY load_ts DESC NULLS LAST, close DESC) = 1),
fetched AS (
    SELECT symbol, trade_datetime, close, fetched_at AS updated_at FROM timed WHERE isfinite(close)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_datetime ORDER BY fetched_at DESC, bar_id DESC) = 1)
SELECT s.*, s.updated_at AS valid_from,
    CASE WHEN f.updated_at IS NULL THEN {RUN_TS} WHEN f.updated_at > s.updated_at THEN f.updated_at END AS valid_to
FROM stored s LEFT JOIN fetched f USING (symbol, trade_datetime)
UNION ALL SELECT f.*, f.updated_at, NULL FROM fetched f LEFT JOIN stored s USING (symbol, trade_datetime)
WHERE s.close IS NULL OR f.updated_at > s.updated_at"""
