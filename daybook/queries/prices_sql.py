"""DuckDB SQL equivalents of the queries in `prices`."""

from daybook.queries.shared_sql import ADJUSTED_CTE, WATCHED_CTE, finite_or_null_sql

ISO_LOAD_TS = "strftime(load_ts, '%Y-%m-%dT%H:%M:%S') || replace(strftime(load_ts, '.%f'), '.000000', '')"

FINITE_PRICES = f"""
SELECT symbol, trade_date, {finite_or_null_sql("open")} AS open, {finite_or_null_sql("high")} AS high, {finite_or_null_sql("low")} AS low,
    {finite_or_null_sql("close")} AS close, {finite_or_null_sql("adj_close")} AS adj_close, volume, load_ts
FROM stock_prices"""

PRICE_EXPORT_SORTED = f"""
SELECT strftime(trade_date, '%Y-%m') AS folder,
    row_number() OVER (PARTITION BY folder ORDER BY symbol, trade_date) AS row_position,
    * REPLACE (strftime(trade_date, '%Y-%m-%d') AS trade_date, {ISO_LOAD_TS} AS load_ts)
FROM ({FINITE_PRICES})"""

PRICE_BAR_CHECKS = f"""
WITH bars AS ({FINITE_PRICES})
SELECT symbol, trade_date, 'missing_value' AS rule_name FROM bars
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL OR volume IS NULL
UNION ALL SELECT symbol, trade_date, 'not_positive' FROM bars
WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0
UNION ALL SELECT symbol, trade_date, 'high_below_low' FROM bars WHERE high < low
UNION ALL SELECT symbol, trade_date, 'outside_range' FROM bars
WHERE low <= high AND (open < low OR open > high OR close < low OR close > high)
UNION ALL SELECT symbol, trade_date, 'negative_volume' FROM bars WHERE volume < 0"""

PRICE_BAD_TICKS = """
SELECT symbol, trade_date, close, lag(close) OVER series AS previous_close, lead(close) OVER series AS next_close,
    (previous_close + next_close) / 2 AS suggested_close
FROM stock_prices WHERE isfinite(close) AND close > 0 WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY suggested_close IS NOT NULL
    AND (close > 3 * greatest(previous_close, next_close) OR 3 * close < least(previous_close, next_close))"""

PRICE_FEED_RECONCILIATION = """
WITH stock AS (SELECT symbol, trade_date, adj_close AS stock_close FROM stock_prices WHERE isfinite(adj_close)),
recent AS (
    SELECT symbol, CAST(trade_datetime AS DATE) AS trade_date, close AS recent_close
    FROM recent_prices WHERE isfinite(close)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY trade_datetime DESC, load_ts DESC NULLS LAST, close DESC) = 1),
spans AS (
    SELECT symbol, greatest(s.first_date, r.first_date) AS first_date, least(s.last_date, r.last_date) AS last_date
    FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM stock GROUP BY 1) s
    JOIN (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM recent GROUP BY 1) r
    USING (symbol))
SELECT symbol, trade_date, CASE WHEN recent_close IS NULL THEN 'only_stock' WHEN stock_close IS NULL THEN 'only_recent'
    WHEN abs(recent_close - stock_close) > 0.001 * abs(stock_close) THEN 'differs' END AS finding,
    stock_close, recent_close
FROM (SELECT * FROM stock FULL JOIN recent USING (symbol, trade_date)) JOIN spans USING (symbol)
WHERE trade_date BETWEEN first_date AND last_date AND finding IS NOT NULL"""

PRICE_CALENDAR_GAPS = """
WITH days AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM stock_prices GROUP BY trade_date),
covered AS (
    SELECT symbol, day_no, lead(day_no) OVER (PARTITION BY symbol ORDER BY day_no) AS next_no
    FROM stock_prices JOIN days USING (trade_date) WHERE isfinite(close))
SELECT symbol, a.trade_date AS gap_start, b.trade_date AS gap_end,
    CAST(next_no - c.day_no - 1 AS INTEGER) AS missing_days
FROM covered c JOIN days a ON a.day_no = c.day_no + 1 JOIN days b ON b.day_no = next_no - 1
WHERE missing_days > 0"""

PRICE_FORWARD_FILL = """
WITH observed AS (SELECT symbol, trade_date, close FROM stock_prices WHERE isfinite(close)),
calendar AS (
    SELECT symbol, CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM observed GROUP BY symbol)
SELECT c.symbol, day AS calendar_date, close, trade_date AS observed_on, trade_date < day AS filled
FROM calendar c ASOF JOIN observed o ON c.symbol = o.symbol AND day >= trade_date"""

PRICE_ADJUSTMENT_EVENTS = """
SELECT symbol, trade_date, lag(trade_date) OVER series AS previous_date,
    lag(adj_close / close) OVER series / (adj_close / close) AS factor_step,
    if(factor_step < 0.8 OR factor_step > 1.25, 'split', 'dividend') AS kind
FROM stock_prices WHERE isfinite(close) AND close > 0 AND isfinite(adj_close) AND adj_close > 0
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY factor_step < 0.998 OR factor_step > 1.002"""

PRICE_MOVING_AVERAGES = f"""
WITH {ADJUSTED_CTE},
means AS (
    SELECT symbol, trade_date,
        if(bar_no >= 20, avg(adj_close) OVER (series ROWS 19 PRECEDING), NULL) AS ma_20,
        if(bar_no >= 50, avg(adj_close) OVER (series ROWS 49 PRECEDING), NULL) AS ma_50,
        max(adj_close) OVER (series RANGE INTERVAL 364 DAYS PRECEDING) AS high_365d,
        min(adj_close) OVER (series RANGE INTERVAL 364 DAYS PRECEDING) AS low_365d,
        ma_20 > ma_50 * (1 + 1e-9) AS above
    FROM adjusted WINDOW series AS (PARTITION BY symbol ORDER BY trade_date))
SELECT * EXCLUDE (above), CASE WHEN above AND NOT lag(above) OVER dated THEN 'up'
    WHEN NOT above AND lag(above) OVER dated THEN 'down' END AS crossing
FROM means WINDOW dated AS (PARTITION BY symbol ORDER BY trade_date)"""

PRICE_RETURNS_VOLATILITY = f"""
WITH {ADJUSTED_CTE}
SELECT symbol, trade_date, gap_days, ratio - 1 AS daily_return,
    if(count(ratio) OVER recent = 20, stddev_samp(ratio - 1) OVER recent * sqrt(252), NULL) AS volatility_20
FROM adjusted WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)"""

PRICE_PERIOD_BARS = f"""
SELECT symbol, grain, CAST(date_trunc(grain, trade_date) AS DATE) AS period_start, count(*) AS bars,
    arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close,
    TRY_CAST(sum(volume) AS BIGINT) AS volume
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ({FINITE_PRICES})) GROUP BY 1, 2, 3"""

PRICE_MAX_DRAWDOWN = f"""
WITH {ADJUSTED_CTE},
peaks AS (SELECT *, max(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM adjusted),
troughs AS (
    SELECT symbol, peak, adj_close / peak AS share, if(share < 1, trade_date, NULL) AS trough_date FROM peaks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY share, trade_date) = 1)
SELECT symbol, 1 - share AS max_drawdown,
    min(trade_date) FILTER (trade_date <= trough_date AND adj_close = peak) AS peak_date, trough_date,
    min(trade_date) FILTER (trade_date > trough_date AND adj_close >= peak) AS recovery_date
FROM troughs JOIN adjusted USING (symbol) GROUP BY symbol, share, trough_date"""

DAILY_TOP_MOVERS = f"""
WITH {ADJUSTED_CTE}
SELECT trade_date, if(ratio > 1, 'gainer', 'loser') AS side, CAST(row_number() OVER (
    PARTITION BY trade_date, side ORDER BY if(ratio > 1, -ratio, ratio), symbol) AS INTEGER) AS place,
    symbol, ratio - 1 AS daily_return
FROM adjusted WHERE ratio <> 1 QUALIFY place <= 10"""

PRICE_EMA_MACD = f"""
WITH RECURSIVE {ADJUSTED_CTE},
smoothed AS (
    SELECT symbol, trade_date, bar_no, adj_close AS fast, adj_close AS slow, 0e0 AS signal
    FROM adjusted WHERE bar_no = 1
    UNION ALL
    SELECT a.symbol, a.trade_date, a.bar_no, fast + 2 / 13 * (adj_close - fast) AS new_fast,
        slow + 2 / 27 * (adj_close - slow) AS new_slow, signal + 2 / 10 * (new_fast - new_slow - signal)
    FROM smoothed s JOIN adjusted a ON a.symbol = s.symbol AND a.bar_no = s.bar_no + 1)
SELECT symbol, trade_date, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal AS macd_signal FROM smoothed"""

PRICE_RSI = f"""
WITH RECURSIVE {ADJUSTED_CTE},
averages AS (
    SELECT symbol, max(trade_date) AS trade_date, max(bar_no) AS bar_no,
        avg(greatest(rise, 0)) AS gain, avg(greatest(-rise, 0)) AS loss
    FROM adjusted WHERE bar_no BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT a.symbol, a.trade_date, a.bar_no, (13 * gain + greatest(rise, 0)) / 14, (13 * loss + greatest(-rise, 0)) / 14
    FROM averages s JOIN adjusted a ON a.symbol = s.symbol AND a.bar_no = s.bar_no + 1)
SELECT symbol, trade_date, 100 * gain / nullif(gain + loss, 0) AS rsi FROM averages"""

WATCHLIST_CORRELATIONS = f"""
WITH {WATCHED_CTE}, {ADJUSTED_CTE},
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_lists
    FROM listed a JOIN listed b ON a.list_id = b.list_id AND a.symbol < b.symbol GROUP BY 1, 2)
SELECT symbol_a, symbol_b, shared_lists, count(*) AS common_days, if(
    min(a.ratio) < max(a.ratio) AND min(b.ratio) < max(b.ratio), corr(a.ratio - 1, b.ratio - 1), NULL) AS correlation
FROM pairs JOIN adjusted a ON a.symbol = symbol_a JOIN adjusted b ON b.symbol = symbol_b AND b.trade_date = a.trade_date
WHERE a.ratio IS NOT NULL AND b.ratio IS NOT NULL GROUP BY 1, 2, 3 HAVING common_days >= 30"""
