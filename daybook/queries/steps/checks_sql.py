"""DuckDB reference SQL for the `checks` queries."""

from daybook.queries.shared_sql import PAYLOADS_CTE, WIDE_BARS

_REQUIRED_COLUMNS = {
    "stock_prices": ["trade_date", "symbol"],
    "model_forecasts": [
        "symbol",
        "ts",
        "predicted_close",
        "model_name",
        "trained_at",
        "horizon_d",
    ],
}
_LENGTH_LIMITED_COLUMNS = {
    "user_session_channel": ["sessionid", "channel"],
    "session_timestamp": ["sessionid"],
}


def _build_violation_count_queries(
    columns_by_table: dict[str, list[str]], rule: str, predicate_template: str
) -> list[str]:
    return [
        f"""SELECT '{table}' AS table_name, '{column} {rule}' AS rule, count(*) AS row_count
        FROM {table} WHERE {predicate_template.format(column)}"""
        for table, columns in columns_by_table.items()
        for column in columns
    ]


COLUMN_CONSTRAINTS = "\nUNION ALL ".join(
    _build_violation_count_queries(_REQUIRED_COLUMNS, "is required", "{} IS NULL")
    + _build_violation_count_queries(
        _LENGTH_LIMITED_COLUMNS, "is at most 64 long", "length({}) > 64"
    )
)

KEY_COUNTS = "SELECT sessionid, count(*) AS row_count FROM user_session_channel GROUP BY sessionid"

MOST_FREQUENT_KEY = (
    f"{KEY_COUNTS} ORDER BY row_count DESC, sessionid NULLS FIRST LIMIT 1"
)

DUPLICATE_GROUPS = """
SELECT symbol, trade_datetime, count(*) AS row_count FROM recent_prices GROUP BY 1, 2 HAVING row_count > 1"""

CHECK_PRIMARY_KEY = "SELECT sessionid, count(*) AS row_count FROM session_timestamp GROUP BY 1 HAVING row_count > 1"

CHECK_DUPLICATE_ROWS = """
SELECT sessionid, ts, count(*) AS row_count FROM session_timestamp GROUP BY 1, 2 HAVING row_count > 1"""

FIRST_VIOLATION = (
    f"{CHECK_DUPLICATE_ROWS} ORDER BY sessionid NULLS FIRST, ts NULLS FIRST LIMIT 1"
)

CHECK_UNIQUE = f"{KEY_COUNTS} HAVING row_count > 1 AND sessionid IS NOT NULL"

CHECK_NOT_NULL = "SELECT * FROM user_session_channel WHERE sessionid IS NULL"

CHECK_PAYLOAD = f"WITH {PAYLOADS_CTE} SELECT payload_id, symbol, status FROM payloads WHERE status <> 'ok'"

SKIP_IF_EMPTY = f"""
WITH {WIDE_BARS}
SELECT download_id, fetched_at FROM wide_downloads
WHERE download_id NOT IN (SELECT download_id FROM typed WHERE close IS NOT NULL)"""
