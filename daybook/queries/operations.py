"""Queries that run the daily pipeline and monitor its tables."""

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics.sketches import find_heavy_hitters, profile_columns
from daybook.operators.columns import union_by_name
from daybook.plans.daily_run import run_daily
from daybook.plans.declared_tests import evaluate_declared_tests
from daybook.queries.trial import RUN_DATE, SUMMARY_CUTOFFS
from daybook.scratch import create_scratch_folder
from daybook.sources.inputs import Inputs

JOIN_KEYS = [
    ("user_session_channel", "userid"),
    ("user_session_channel", "sessionid"),
    ("session_timestamp", "sessionid"),
    ("symbol_bars", "symbol"),
]
PROFILED_TABLES = [
    "user_session_channel",
    "session_timestamp",
    "stock_prices",
    "recent_prices",
]
PRICE_TESTS = """
[stock_prices]
unique = [["symbol", "trade_date"]]
not_null = ["close", "volume"]

[recent_prices]
unique = [["symbol", "trade_datetime"]]
not_null = ["close", "volume"]

[model_forecasts]
unique = [["symbol", "ts", "model_name"]]
not_null = ["predicted_close"]

[symbol_bars]
unique = [["symbol", "fetched_at", "bar_time"]]
not_null = ["close", "volume", "bar_time"]
"""


def warehouse_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the seven daily jobs and return the row count of each target table."""
    return run_daily(
        Inputs(spark, folder),
        create_scratch_folder(spark).location,
        RUN_DATE,
        SUMMARY_CUTOFFS,
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find user IDs, session IDs and symbols that are frequent enough to cause join skew."""
    inputs = Inputs(spark, folder)
    return union_by_name(
        *(
            find_heavy_hitters(inputs.read(table), column, f"{table}.{column}")
            for table, column in JOIN_KEYS
        )
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, missing-value and approximate distinct counts for each column of the raw tables."""
    inputs = Inputs(spark, folder)
    return profile_columns({table: inputs.read(table) for table in PROFILED_TABLES})


def declared_table_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the uniqueness and not-null tests declared for the price and forecast tables and return the results."""
    return evaluate_declared_tests(PRICE_TESTS, Inputs(spark, folder).read)
