"""DuckDB reference SQL for the `forecasting` queries."""

from daybook.queries.forecasts_sql import DRIFT_FORECASTS_CTE, FORECAST_ROWS
from daybook.queries.shared_sql import TRAINING_CTE

TRAINING_SET = f"WITH {TRAINING_CTE} SELECT symbol, trade_date, close FROM training"

FORECAST_FIT = f"WITH {DRIFT_FORECASTS_CTE} SELECT symbol, points, last_date, level, drift FROM anchored"

FORECAST_SKIP_BAD_SERIES = f"""
WITH {TRAINING_CTE}
SELECT symbol, count(close) AS points FROM watched LEFT JOIN training USING (symbol) GROUP BY 1 HAVING points < 2"""

FORECAST_PREDICT = f"WITH {DRIFT_FORECASTS_CTE} SELECT * FROM predicted"

FORECAST_RECORDS = f"WITH {DRIFT_FORECASTS_CTE} {FORECAST_ROWS}"
