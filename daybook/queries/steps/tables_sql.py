"""DuckDB SQL equivalents of the queries in `tables`."""

from daybook.queries.feeds_sql import MERGE_EFFECTS, RECENT_BARS_MERGE
from daybook.queries.session_history_sql import snapshot
from daybook.queries.shared_sql import (
    CURRENT_SESSIONS_CTE,
    JOINED_CTE,
    LATEST_BARS_CTE,
    RECENT_BATCH_CTE,
    RUN_TS,
)

ENSURE_TABLE = """
SELECT 'stock_prices' AS target, count(*) AS row_count FROM stock_prices
UNION ALL SELECT 'recent_prices', count(*) FROM recent_prices
UNION ALL SELECT 'forecasts', count(*) FROM model_forecasts
UNION ALL SELECT 'session_snapshot', count(*) FROM session_snapshot
UNION ALL SELECT unnest(
    ['daily_prices', 'final_prices_forecast', 'user_session_channel', 'session_timestamp', 'session_summary']), 0"""

RESET_TABLE = "SELECT 'before' AS name, count(*) AS row_count FROM stock_prices UNION ALL SELECT 'after', 0"

CLONE_SCHEMA = (
    f"WITH {RECENT_BATCH_CTE} SELECT * REPLACE ({RUN_TS} AS load_ts) FROM batch"
)

COLUMN_DEFAULTS = f"SELECT CAST(NULL AS BIGINT) AS drop_id, *, {RUN_TS} AS load_ts FROM user_session_channel"

APPEND_ROWS = (
    f"WITH {RECENT_BATCH_CTE} SELECT * FROM recent_prices UNION ALL SELECT * FROM batch"
)

TEMP_STAGING = f"""
WITH {RECENT_BATCH_CTE}
SELECT * FROM recent_prices UNION ALL SELECT * FROM batch ANTI JOIN recent_prices USING (symbol, trade_datetime)"""

CREATE_TABLE_AS = """
SELECT symbol, trade_date, close FROM stock_prices QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"""

SWAP_PUBLISH = f"WITH {CURRENT_SESSIONS_CTE} SELECT * FROM source"

FULL_REFRESH = f"WITH {RECENT_BATCH_CTE} SELECT * FROM batch"

LOAD_ALL_OR_NOTHING = """
SELECT 'model.channels' AS name, count(sessionid) AS row_count FROM user_session_channel
UNION ALL SELECT 'model.timestamps', count(sessionid) FROM session_timestamp"""

LOAD_COUNTS = f"""
SELECT (WITH {RECENT_BATCH_CTE} SELECT count(*) FROM batch) AS rows_loaded, count(*) AS rows_in_table
FROM ({RECENT_BARS_MERGE})"""

KEY_ANTI_JOIN = f"WITH {RECENT_BATCH_CTE} SELECT * FROM recent_prices ANTI JOIN batch USING (symbol, trade_datetime)"

MERGE_MATCH_JOIN = MERGE_EFFECTS

UPSERT_DELETE_INSERT = f"{KEY_ANTI_JOIN} UNION ALL SELECT * FROM batch"

UPSERT_MERGE = f"""{KEY_ANTI_JOIN}
UNION ALL SELECT r.* REPLACE (b.close AS close, b.load_ts AS load_ts)
FROM recent_prices r JOIN batch b USING (symbol, trade_datetime)
UNION ALL SELECT * FROM batch ANTI JOIN recent_prices USING (symbol, trade_datetime)"""

INCREMENTAL_UPSERT = f"""
WITH {LATEST_BARS_CTE}
SELECT r.* FROM recent_prices r LEFT JOIN newest n USING (symbol, trade_datetime)
WHERE n.load_ts IS NULL OR n.load_ts < r.load_ts
UNION ALL SELECT n.* FROM newest n LEFT JOIN recent_prices r USING (symbol, trade_datetime)
WHERE r.load_ts IS NULL OR n.load_ts >= r.load_ts"""

LAYERED_MODELS = f"WITH {JOINED_CTE} SELECT userid, sessionid, channel, ts FROM joined"

SCD2_SNAPSHOT = snapshot(deleted_at="NULL")

SCD2_HARD_DELETES = f"""
WITH {JOINED_CTE}
SELECT * REPLACE ({RUN_TS} AS valid_to) FROM session_snapshot ANTI JOIN joined USING (sessionid)
WHERE session_snapshot.valid_to IS NULL"""
