"""DuckDB SQL equivalents of the queries in `forecasts`."""

from daybook.queries.shared_sql import (
    RUN_TS,
    TRAINING_CTE,
    TREND_LINES_CTE,
    WATCHED_CTE,
)

LINEAR_FORECASTS_CTE = f"""{TREND_LINES_CTE},
predicted AS (
    SELECT symbol, last_date + step AS ts, last_fitted + slope * step AS predicted_close FROM lines, steps)"""

DRIFT_FORECASTS_CTE = f"""{TREND_LINES_CTE},
anchored AS (
    SELECT *, last_close AS level, greatest(least(slope, abs(level) / 100), -abs(level) / 100) AS drift
    FROM lines),
predicted AS (
    SELECT symbol, last_date + step AS ts,
        level + drift * sum(0.9 ** step) OVER (PARTITION BY symbol ORDER BY step) AS predicted_close
    FROM anchored, steps)"""

FORECAST_ROWS = f"""
SELECT *, 'PRICE_FORECASTER' AS model_name, {RUN_TS} AS trained_at, 14 AS horizon_d FROM predicted"""

_MERGED_CTE = f"""
fresh AS (SELECT *, {RUN_TS} AS load_ts FROM ({FORECAST_ROWS})),
merged AS (
    SELECT * FROM model_forecasts ANTI JOIN fresh USING (symbol, ts, model_name) UNION ALL SELECT * FROM fresh)"""


def _final_table_sql(forecasts_table: str) -> str:
    return f"""
SELECT *, {RUN_TS} AS load_ts FROM (
    SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, NULL AS model_name FROM stock_prices
    UNION ALL SELECT symbol, ts, predicted_close, 'FORECAST', model_name FROM {forecasts_table})
SEMI JOIN watched USING (symbol)"""


DAILY_MERGED_FORECASTS = (
    f"WITH {DRIFT_FORECASTS_CTE}, {_MERGED_CTE} SELECT * FROM merged"
)

FORECAST_DAILY_RUN = f"WITH {DRIFT_FORECASTS_CTE}, {_MERGED_CTE} {_final_table_sql('merged')} WHERE EXISTS (FROM predicted)"

ACTUALS_WITH_FORECASTS = f"WITH {WATCHED_CTE} {_final_table_sql('model_forecasts')}"

WATCHLIST_COVERAGE = f"""
WITH {WATCHED_CTE}
SELECT symbol, lists, count(trade_date) AS stored_rows, max(trade_date) FILTER (isfinite(close)) AS last_date,
    CAST(DATE '2025-10-01' - last_date AS INTEGER) AS stale_days,
    count(*) FILTER (isfinite(close) AND trade_date >= DATE '2024-10-01') AS training_rows,
    CASE WHEN stored_rows = 0 THEN 'unknown' WHEN training_rows < 2 THEN 'too_short' ELSE 'ready' END AS status
FROM (SELECT symbol, count(*) AS lists FROM listed GROUP BY symbol) LEFT JOIN stock_prices USING (symbol)
GROUP BY symbol, lists"""

FORECAST_TREND_MODELS = f"""
WITH {TREND_LINES_CTE}
SELECT symbol, if(fits.points >= 2, 'fitted', 'skipped') AS status, coalesce(fits.points, 0) AS points,
    fits.last_date, lines.slope, last_fitted, sqrt(squared_error / fits.points) AS rmse
FROM watched LEFT JOIN fits USING (symbol) LEFT JOIN lines USING (symbol)"""

FORECAST_TREND_MERGE = (
    f"WITH {LINEAR_FORECASTS_CTE}, {_MERGED_CTE} SELECT * FROM merged"
)

FORECAST_TREND_INTERVALS = f"""
WITH {TREND_LINES_CTE},
margins AS (
    SELECT symbol, last_date + step AS ts, last_fitted + slope * step AS predicted_close,
        1.96 * sqrt(squared_error / (points - 2)) * sqrt(1 + 1 / points + (last_x + step - mean_x) ** 2 / sxx) AS margin
    FROM lines, steps WHERE points >= 3)
SELECT symbol, ts, predicted_close, predicted_close - margin AS lower_bound, predicted_close + margin AS upper_bound
FROM margins"""

FORECAST_BACKTEST = """
WITH closes AS (SELECT symbol, trade_date, close FROM stock_prices WHERE isfinite(close)),
tests AS (SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS origin FROM closes WHERE day(trade_date) <= 14),
fits AS (
    SELECT symbol, origin, count(*) AS train_points, regr_slope(close, trade_date - origin) AS slope,
        regr_intercept(close, trade_date - origin) AS intercept, arg_max(close, trade_date) AS last_close
    FROM (SELECT DISTINCT symbol, origin FROM tests) JOIN closes USING (symbol)
    WHERE origin - trade_date BETWEEN 1 AND 365 GROUP BY symbol, origin HAVING train_points >= 2)
SELECT symbol, origin, train_points, count(*) AS test_points,
    avg(abs(close - intercept - slope * (trade_date - origin))) AS trend_mae, avg(abs(close - last_close)) AS naive_mae
FROM fits JOIN tests USING (symbol, origin) GROUP BY symbol, origin, train_points"""

FORECAST_ACCURACY = """
WITH errors AS (
    SELECT f.symbol, model_name, close,
        if(isfinite(predicted_close) AND isfinite(close) AND close > 0, predicted_close - close, NULL) AS miss
    FROM model_forecasts f LEFT JOIN stock_prices p ON f.symbol = p.symbol AND ts = trade_date)
SELECT symbol, model_name, count(*) AS forecasts, count(miss) AS scored, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss) / close) AS mape
FROM errors GROUP BY symbol, model_name"""

FORECAST_REPLAY_DRIFT = """
WITH dated AS (SELECT *, CAST(trained_at AS DATE) AS run FROM model_forecasts WHERE isfinite(predicted_close)),
training AS (
    SELECT symbol, run, close, trade_date - run AS x
    FROM (SELECT DISTINCT symbol, run FROM dated) JOIN stock_prices USING (symbol)
    WHERE isfinite(close) AND x BETWEEN -365 AND -1),
fits AS (
    SELECT symbol, run, max(x) AS last_x, arg_max(close, x) AS last_close, regr_slope(close, x) AS slope,
        regr_intercept(close, x) + slope * last_x AS last_fitted
    FROM training GROUP BY symbol, run HAVING count(*) >= 2),
errors AS (
    SELECT fits.*, sqrt(avg((close - last_fitted - slope * (x - last_x)) ** 2)) AS rmse
    FROM fits JOIN training USING (symbol, run) GROUP BY ALL),
compared AS (
    SELECT symbol, model_name, ts AS trade_date, predicted_close,
        if(abs(last_close - last_fitted) > 6 * rmse, last_fitted, last_close) AS level,
        greatest(least(slope, abs(level) / 100), -abs(level) / 100) AS drift,
        level + drift * 9 * (1 - 0.9 ** (ts - run - last_x)) AS own
    FROM dated JOIN errors USING (symbol, run))
SELECT symbol, model_name, count(*) AS replayed, avg(abs(own - predicted_close)) AS mean_gap, count(close) AS scored,
    avg(abs(predicted_close - close)) AS stored_mae, avg(abs(own - close)) AS replayed_mae
FROM compared LEFT JOIN (FROM stock_prices WHERE isfinite(close) AND close > 0) USING (symbol, trade_date)
GROUP BY symbol, model_name"""

FORECAST_SINGLE_TIMELINE = f"""
WITH {WATCHED_CTE},
candidates AS (
    SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, NULL AS model_name, NULL AS trained_at FROM stock_prices
    UNION ALL SELECT symbol, ts, predicted_close, 'FORECAST', model_name, trained_at FROM model_forecasts)
SELECT symbol, ts, close, source, model_name, count(*) OVER (PARTITION BY symbol, ts) - 1 AS superseded
FROM candidates SEMI JOIN watched USING (symbol) WHERE isfinite(close)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY source, trained_at DESC, model_name) = 1"""

FORECAST_SMOOTHING_TUNED = f"""
WITH RECURSIVE {TRAINING_CTE},
bars AS (
    SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS bar_no,
        count(*) OVER (PARTITION BY symbol) AS points
    FROM training),
runs AS (
    SELECT symbol, bar_no, points, alpha, beta, close AS level, 0e0 AS trend, 0e0 AS total
    FROM bars, unnest([0.2e0, 0.4, 0.6, 0.8, 1]) a(alpha), unnest([0e0, 0.05, 0.2]) b(beta) WHERE bar_no = 1
    UNION ALL
    SELECT b.symbol, b.bar_no, b.points, alpha, beta, level + trend + alpha * (close - (level + trend)),
        trend + alpha * beta * (close - (level + trend)), total + (close - (level + trend)) ** 2
    FROM runs r JOIN bars b ON b.symbol = r.symbol AND b.bar_no = r.bar_no + 1),
tied AS (
    SELECT *, min(total) OVER (PARTITION BY symbol) AS best FROM runs WHERE bar_no = points AND points >= 2
    QUALIFY total <= best + 1e-9 * (1 + best)),
chosen AS (SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY alpha, beta) = 1)
SELECT symbol, CAST(range AS INTEGER) AS step, alpha, beta, level + step * trend AS predicted_close
FROM chosen, range(1, 15)"""
