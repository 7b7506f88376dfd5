"""Data quality checks, technical indicators and exports for the stored prices."""

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import indicators, peers, price_quality, sketches
from daybook.plans.price_export import export_prices, read_export
from daybook.queries.trial import create_trial_day
from daybook.sources.inputs import Inputs
from daybook.tables import STOCK_PRICES


def price_export_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Export prices as sorted CSV files partitioned by month and read them back."""
    warehouse = create_trial_day(spark, folder).warehouse
    return read_export(
        spark,
        export_prices(
            warehouse.read(STOCK_PRICES), warehouse.folder.path("export")
        ).target,
    )


def price_bar_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stored bars and return one row per rule violation."""
    return price_quality.find_rule_violations(_read_prices(spark, folder))


def price_bad_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Find single-bar spikes in closing prices and suggest corrected values."""
    return price_quality.find_bad_ticks(_read_prices(spark, folder))


def price_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates where the adjusted close differs between the two stored feeds or is missing from one."""
    return price_quality.reconcile_feeds(
        _read_prices(spark, folder), Inputs(spark, folder).read("recent_prices")
    )


def price_calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's ranges of missing trading days to backfill."""
    return price_quality.find_calendar_gaps(_read_prices(spark, folder))


def price_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each series to every calendar day and forward-fill missing closes."""
    return price_quality.forward_fill(_read_prices(spark, folder))


def price_adjustment_events(spark: SparkSession, folder: str) -> DataFrame:
    """Infer splits and dividends from the adjusted closes."""
    return price_quality.infer_adjustment_events(_read_prices(spark, folder))


def price_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute short and long moving averages, their crossovers and the one-year high and low."""
    return indicators.compute_moving_averages(_read_prices(spark, folder))


def price_returns_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily returns and their rolling annualised volatility."""
    return indicators.compute_returns_and_volatility(_read_prices(spark, folder))


def price_period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return indicators.resample_bars(_read_prices(spark, folder))


def price_max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return indicators.compute_max_drawdowns(_read_prices(spark, folder))


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    return indicators.find_top_movers(_read_prices(spark, folder))


def price_ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages, MACD and its signal line over each symbol's full history."""
    return indicators.compute_macd(_read_prices(spark, folder))


def price_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return indicators.compute_rsi(_read_prices(spark, folder))


def watchlist_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for symbols that share a watchlist."""
    return peers.compute_watchlist_correlations(
        Inputs(spark, folder).read("watchlists"), _read_prices(spark, folder)
    )


def symbol_return_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbols into eight peer groups by return similarity."""
    return peers.cluster_by_returns(_read_prices(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per month, for setting outlier thresholds."""
    return sketches.estimate_return_quantiles(_read_prices(spark, folder))


def _read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read("stock_prices")
