"""Parse team watchlists and filter data by symbol."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from daybook.functions.symbols import parse_symbol_list

Symbols = DataFrame | str | Iterable[str]


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return one row per `list_id` and distinct `symbol` in that watchlist."""
    return watchlists.select(
        "list_id", explode(parse_symbol_list(col("symbols"))).alias("symbol")
    )


def get_watched_symbols(watchlists: DataFrame) -> DataFrame:
    return explode_watchlists(watchlists).select("symbol").distinct()


def to_symbols_df(spark: SparkSession, symbols: Symbols) -> DataFrame:
    """Return one row per distinct `symbol`.

    Accepts a DataFrame with that column, a JSON or comma-separated list, or an iterable of strings.
    """
    if isinstance(symbols, DataFrame):
        return symbols.select("symbol").distinct()
    text = symbols if isinstance(symbols, str) else json.dumps(list(symbols))
    return spark.range(1).select(explode(parse_symbol_list(lit(text))).alias("symbol"))


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter to `symbols` with a semi join, which never duplicates rows. Spark broadcasts `symbols` if it is small."""
    return df.join(symbols, "symbol", "left_semi").select(*df.columns)
