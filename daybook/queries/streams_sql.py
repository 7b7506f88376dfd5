"""DuckDB SQL equivalents of the queries in `streams`, run as a single batch over the full input."""

from daybook.queries.shared_sql import (
    CSV_RECORDS,
    JOINED_CTE,
    LATEST_BARS_CTE,
    PAYLOAD_BARS_CTE,
    TIMED_BARS_CTE,
    TREND_LINES_CTE,
)

STREAM_BARS_UPSERT = f"WITH {LATEST_BARS_CTE} SELECT * FROM newest"

STREAM_PAYLOAD_INGEST = f"""
WITH {PAYLOAD_BARS_CTE}
SELECT symbol, date, open, high, low, close, volume, payload_id FROM payload_bars
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, payload_id DESC) = 1"""

STREAM_FORECAST_ALERTS = f"""
WITH {TIMED_BARS_CTE}
SELECT f.symbol, ts, model_name, predicted_close, count(DISTINCT bar_id) AS breaches,
    min(fetched_at) AS first_fetched_at, first(close ORDER BY fetched_at, bar_id) AS first_close
FROM timed b JOIN model_forecasts f ON b.symbol = f.symbol AND CAST(trade_datetime AS DATE) = ts
WHERE isfinite(close) AND isfinite(predicted_close) AND predicted_close > 0
    AND abs(close - predicted_close) > 0.1 * predicted_close
GROUP BY 1, 2, 3, 4"""

STREAM_TREND_UPDATE = f"""
WITH {TREND_LINES_CTE}
SELECT symbol, points, last_date, last_fitted + slope AS predicted_1d, last_fitted + 14 * slope AS predicted_14d
FROM lines"""

STREAM_CSV_LOAD_ONCE = f"""
WITH {CSV_RECORDS}
SELECT drop_id, file_name, if(count(reason) = 0, 'loaded', 'refused') AS status, count(reason) AS bad_records,
    if(bad_records = 0, count(line_no), 0) AS rows_loaded,
    if(bad_records = 0, count(DISTINCT sessionid), 0) AS distinct_sessions
FROM files LEFT JOIN records USING (drop_id, file_name) GROUP BY drop_id, file_name"""

STREAM_SESSION_DEDUP = """
SELECT DISTINCT userid, sessionid, channel FROM user_session_channel WHERE sessionid IS NOT NULL"""

STREAM_SESSION_JOIN = (
    f"WITH {JOINED_CTE} SELECT userid, sessionid, channel, ts FROM joined"
)

STREAM_HOURLY_SESSIONS = f"""
WITH {JOINED_CTE}
SELECT date_trunc('hour', ts) AS hour_start, channel, count(DISTINCT sessionid) AS sessions,
    count(DISTINCT userid) AS users
FROM joined WHERE ts IS NOT NULL GROUP BY 1, 2"""

STREAM_SESSION_HISTORY = """
SELECT sessionid, ts AS valid_from, lead(ts) OVER chain AS valid_to,
    CAST(row_number() OVER chain AS INTEGER) AS version_no, min(loaded_on) AS first_loaded_on
FROM session_timestamp WHERE sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY sessionid, ts
WINDOW chain AS (PARTITION BY sessionid ORDER BY ts)"""
