"""DuckDB reference SQL for the `shaping` queries."""

from daybook.queries.feeds_sql import SYMBOL_COLUMNS
from daybook.queries.shared_sql import (
    COMPLETE_BAR_PREDICATE,
    JOINED_CTE,
    PAYLOADS_CTE,
    TIMED_BARS_CTE,
    WATCHED_CTE,
    WIDE_BARS,
    WIDE_CELLS,
    flatten_header_sql,
    truncate_to_bigint_sql,
    upper,
)

PROJECT_COLUMNS = "SELECT symbol AS series, trade_date AS ts, close FROM stock_prices"

TAG_LITERALS = """
SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, CAST(NULL AS VARCHAR) AS model_name FROM stock_prices"""

RENAME_BY_TOKEN = f"WITH {PAYLOADS_CTE} SELECT field_key, name, count(*) AS entries FROM fields GROUP BY ALL"

FLATTEN_COLUMNS = f"""
SELECT download_id, column_no, {flatten_header_sql("levels")} AS name FROM (
    SELECT download_id, CAST(generate_subscripts(headings, 1) AS INTEGER) AS column_no, unnest(headings) AS levels
    FROM wide_downloads)"""

NORMALIZE_COLUMN_NAMES = f"SELECT * REPLACE (replace({upper('name')}, ' ', '_') AS name) FROM ({FLATTEN_COLUMNS})"

SYMBOL_SLICE = SYMBOL_COLUMNS

RESOLVE_COLUMN_ALIASES = f"""
WITH {WIDE_CELLS}
SELECT download_id, symbol, open_at AS open, high_at AS high, low_at AS low, close_at AS close, adj_at AS adj_close,
    volume_at AS volume
FROM layouts"""

WIDE_TO_LONG = (
    f"WITH {WIDE_CELLS} SELECT * EXCLUDE (in_range) FROM long_cells WHERE in_range"
)

FILL_IF_ALL_NULL = f"WITH {WIDE_BARS} SELECT * FROM typed"

DEDUPE_KEEP_FIRST = f"""
WITH {WIDE_BARS}
SELECT download_id, symbol, trade_date, min(row_no) AS row_no, arg_min(close, row_no) AS close
FROM typed WHERE close IS NOT NULL GROUP BY 1, 2, 3"""

FILTER_NOT_NULL = "SELECT userid, sessionid, channel FROM user_session_channel WHERE sessionid IS NOT NULL"

DROP_INVALID_DATES = f"WITH {TIMED_BARS_CTE} SELECT * FROM timed"

DROP_INCOMPLETE = f"WITH {TIMED_BARS_CTE} SELECT * REPLACE ({truncate_to_bigint_sql('volume')} AS volume) FROM timed WHERE {COMPLETE_BAR_PREDICATE}"

FILTER_LOOKBACK = (
    "SELECT * FROM stock_prices WHERE trade_date >= DATE '2025-10-01' - 365"
)

SESSION_JOIN = f"WITH {JOINED_CTE} SELECT userid, sessionid, channel, ts FROM joined"

SYMBOL_FILTER_JOIN = (
    f"WITH {WATCHED_CTE} SELECT * FROM stock_prices SEMI JOIN watched USING (symbol)"
)

LAST_N_PER_SERIES = """
SELECT * FROM stock_prices QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 180"""

SORT_SERIES = "SELECT * FROM stock_prices ORDER BY symbol, trade_date"

UNION_SERIES = """
SELECT *, 'stock_prices' AS feed FROM stock_prices
UNION ALL BY NAME SELECT *, 'recent_prices' AS feed FROM recent_prices"""
