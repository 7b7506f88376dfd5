"""DuckDB SQL equivalents of the exact (non-approximate) queries in `operations`."""

from daybook.queries.feeds_sql import (
    JSON_SERIES_FULL_REFRESH,
    RECENT_BARS_MERGE,
    WIDE_BARS_UPSERT,
)
from daybook.queries.forecasts_sql import DAILY_MERGED_FORECASTS, FORECAST_DAILY_RUN
from daybook.queries.session_history_sql import SESSION_MODELS_SNAPSHOT
from daybook.queries.session_loads_sql import (
    SESSION_CSV_IMPORT,
    SESSION_SUMMARY_PUBLISH,
)

WAREHOUSE_DAILY_RUN = f"""
WITH upserted AS ({WIDE_BARS_UPSERT}), imported AS ({SESSION_CSV_IMPORT})
SELECT 'json_series_full_refresh' AS job, 'daily_prices' AS target, count(*) AS row_count
FROM ({JSON_SERIES_FULL_REFRESH})
UNION ALL SELECT 'wide_bars_upsert', 'stock_prices', count(*) FROM upserted
UNION ALL SELECT 'recent_bars_merge', 'recent_prices', count(*) FROM ({RECENT_BARS_MERGE})
UNION ALL SELECT 'forecast_daily_run', 'forecasts', count(*)
FROM (WITH stock_prices AS (FROM upserted) FROM ({DAILY_MERGED_FORECASTS}))
UNION ALL SELECT 'forecast_daily_run', 'final_prices_forecast', count(*)
FROM (WITH stock_prices AS (FROM upserted) FROM ({FORECAST_DAILY_RUN}))
UNION ALL SELECT 'session_csv_import', 'user_session_channel', count(*)
FROM imported WHERE imported.target = 'user_session_channel'
UNION ALL SELECT 'session_csv_import', 'session_timestamp', count(*)
FROM imported WHERE imported.target = 'session_timestamp'
UNION ALL SELECT 'session_summary_publish', 'session_summary', count(*)
FROM ({SESSION_SUMMARY_PUBLISH}) WHERE slot = 'live'
UNION ALL SELECT 'session_models_snapshot', 'session_snapshot', count(*) FROM ({SESSION_MODELS_SNAPSHOT})"""


def _unique_test_sql(table: str, columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'unique' AS test_name, '{columns}' AS column_names,
    (SELECT count(*) FROM {table}) AS rows_tested, CAST(coalesce(sum(copies), 0) AS BIGINT) AS failing_rows,
    count(*) AS failing_keys, count(*) = 0 AS passed
FROM (
    SELECT count(*) AS copies FROM (SELECT {columns} FROM {table}) WHERE COLUMNS(*) IS NOT NULL
    GROUP BY {columns} HAVING copies > 1)"""


def _not_null_test_sql(table: str, column: str) -> str:
    null_count = f"count(*) - count({column})"
    return f"SELECT '{table}', 'not_null', '{column}', count(*), {null_count}, NULL, {null_count} = 0 FROM {table}"


DECLARED_TABLE_TESTS = " UNION ALL ".join(
    [
        _unique_test_sql("stock_prices", "symbol,trade_date"),
        _unique_test_sql("recent_prices", "symbol,trade_datetime"),
        _unique_test_sql("model_forecasts", "symbol,ts,model_name"),
        _unique_test_sql("symbol_bars", "symbol,fetched_at,bar_time"),
        *(
            _not_null_test_sql(table, "close")
            for table in ("stock_prices", "recent_prices", "symbol_bars")
        ),
        *(
            _not_null_test_sql(table, "volume")
            for table in ("stock_prices", "recent_prices", "symbol_bars")
        ),
        _not_null_test_sql("symbol_bars", "bar_time"),
        _not_null_test_sql("model_forecasts", "predicted_close"),
    ]
)
