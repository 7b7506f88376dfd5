"""DuckDB reference SQL for the `reading` queries."""

from daybook.queries.shared_sql import (
    CSV_LINES,
    CSV_RECORDS,
    PAYLOAD_BARS_CTE,
    PAYLOADS_CTE,
    TIMED_BARS_CTE,
    WATCHED_CTE,
    WIDE_CELLS,
)

CSV_SCAN = f"""
WITH {CSV_LINES}
SELECT drop_id, file_name, line_no, CAST(generate_subscripts(fields, 1) AS INTEGER) AS field_no, unnest(fields) AS value
FROM csv_lines WHERE line_no > 1"""

CSV_STRICT_LOAD = f"""
WITH {CSV_RECORDS}
SELECT replace(file_name, '.csv', '') AS target, drop_id, userid, sessionid, channel, ts FROM records
QUALIFY count(reason) OVER (PARTITION BY drop_id, file_name) = 0"""

JSON_SERIES_SOURCE = f"""
WITH {PAYLOADS_CTE} SELECT payload_id, symbol, fetched_at, CAST(count(*) AS INTEGER) AS entries FROM entries GROUP BY ALL"""

JSON_SERIES_TO_ROWS = f"WITH {PAYLOAD_BARS_CTE} SELECT * FROM payload_bars"

WIDE_BARS_SOURCE = f"""
WITH {WIDE_CELLS}
SELECT download_id, row_no, trade_date, CAST(count(*) AS INTEGER) AS symbols FROM long_cells WHERE in_range
GROUP BY ALL"""

SYMBOL_BARS_SOURCE = f"""
WITH {WATCHED_CTE}, {TIMED_BARS_CTE}
SELECT * FROM timed SEMI JOIN watched USING (symbol)
WHERE CAST(fetched_at AS DATE) - CAST(trade_datetime AS DATE) <= 420"""

TABLE_SCAN = "SELECT * FROM stock_prices"
