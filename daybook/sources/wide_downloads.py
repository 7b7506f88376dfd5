"""Unpivot and clean wide downloads, which have one row per date and a group of columns per symbol.

Columns vary between downloads, so each download lists its `headings` and each row holds `cells`. Headers
are resolved to cell positions once per download; the rows are then unpivoted without a shuffle per symbol
or a pass per download.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    datediff,
    exists,
    inline,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from daybook.functions.arrays import first_position
from daybook.functions.numbers import parse_number, parse_whole_number
from daybook.functions.symbols import parse_symbol_list
from daybook.functions.text import field_name, flat_name, non_empty
from daybook.functions.times import parse_day, parse_time, timestamp_literal
from daybook.operators.columns import evaluate_once, not_null
from daybook.operators.keyed import max_row_per_key
from daybook.operators.skew import (
    HotKeys,
    apply_by_key_size,
    detect_hot_keys,
    lookup_join,
    repartition_evenly,
)
from daybook.warehouse.table import quoted

# Number of calendar days before the fetch date to load from a download.
LOOKBACK_DAYS = 365

# Source column labels for each measure, in order of preference.
MEASURE_ALIASES = {
    "open": ["Open"],
    "high": ["High"],
    "low": ["Low"],
    "close": ["Close"],
    "adj_close": ["Adj Close", "Adj_Close"],
    "volume": ["Volume"],
}
MEASURES = list(MEASURE_ALIASES)
# Sentinel the feed uses for missing values, in addition to null.
BLANK_CELL = "NaN"


def resolve_layouts_by_name(downloads: DataFrame) -> DataFrame:
    """Return each download's flattened header `names` and `layouts`, the measure positions for each symbol.

    Measures are matched by `<symbol>_<label>`, falling back to the unprefixed label.
    """
    with_names = evaluate_once(downloads, names=transform("headings", flat_name))

    def build_layout(symbol: Column) -> Column:
        def find_position(measure: str) -> Column:
            candidate_names = [
                (concat(symbol, lit(f"_{label}")), label)
                for label in MEASURE_ALIASES[measure]
            ]
            return first_position(
                col("names"), *(name for pair in candidate_names for name in pair)
            )

        return _build_layout_struct(symbol, find_position)

    layouts = transform(parse_symbol_list(col("symbols")), build_layout)
    return evaluate_once(with_names, layouts=layouts).select(
        "download_id", "fetched_at", "names", "layouts"
    )


def resolve_layouts_by_level(downloads: DataFrame) -> DataFrame:
    """Resolve layouts like `resolve_layouts_by_name`, but for two-level headers with the levels in either order.

    Labels are matched case-insensitively. Symbols with no matching column are omitted.
    """
    with_levels = evaluate_once(downloads, levels=transform("headings", non_empty))

    def extract_field_name(heading: Column, symbol: Column) -> Column:
        label = when(heading[0] == symbol, heading[1]).when(
            heading[1] == symbol, heading[0]
        )
        return when(size(heading) == 2, field_name(label))

    def get_symbol_fields(symbol: Column) -> Column:
        fields = transform(
            "levels", lambda heading: extract_field_name(heading, symbol)
        )
        return struct(symbol.alias("symbol"), fields.alias("fields"))

    def build_layout(entry: Column) -> Column:
        return _build_layout_struct(
            entry["symbol"],
            lambda measure: first_position(entry["fields"], measure.upper()),
        )

    requested = transform(parse_symbol_list(col("symbols")), get_symbol_fields)
    matched = F.filter(
        requested, lambda entry: exists(entry["fields"], lambda name: name.isNotNull())
    )
    return evaluate_once(with_levels, layouts=transform(matched, build_layout)).select(
        "download_id", "fetched_at", "layouts"
    )


def parse_row_dates(
    layouts: DataFrame,
    rows: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join rows to their download's layouts, adding the parsed `trade_date` and an `in_range` flag.

    The range excludes the fetch date, whose bar is not yet final. Both columns are null for an invalid date.
    """
    with_dates = evaluate_once(rows, trade_date=parse_day(col("date_text")))
    age_days = datediff(col("fetched_at").cast("date"), "trade_date")
    return _join_layouts(with_dates, layouts, rows, hot_keys).withColumn(
        "in_range", age_days.between(1, lookback_days)
    )


def long_cells(wide_rows: DataFrame) -> DataFrame:
    """Unpivot rows with `layouts` and `cells` into one row per symbol, with its six measures as strings."""
    cells = {measure: try_element_at("cells", col(measure)) for measure in MEASURES}
    return (
        wide_rows.select("*", inline("layouts"))
        .withColumns(cells)
        .drop("layouts", "cells")
    )


def unpivot_in_range(
    downloads: DataFrame,
    rows: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Unpivot the rows in each download's lookback window for every requested symbol, using `long_cells`."""
    cells = long_cells(
        parse_row_dates(
            resolve_layouts_by_name(downloads), rows, lookback_days, hot_keys
        ).filter("in_range")
    )
    return cells.select(
        "download_id", "fetched_at", "row_no", "trade_date", "symbol", *MEASURES
    )


def cast_measures(cells: DataFrame) -> DataFrame:
    prices = {measure: parse_number(col(measure)) for measure in MEASURES}
    return cells.withColumns(prices | {"volume": parse_whole_number(col("volume"))})


def find_unadjusted_series(cells: DataFrame) -> DataFrame:
    """Return the `download_id` and `symbol` pairs for which every adjusted close is missing."""
    adj_close_count = count_if(col("adj_close") != BLANK_CELL).alias("filled")
    return (
        cells.groupBy("download_id", "symbol")
        .agg(adj_close_count)
        .filter(col("filled") == 0)
        .drop("filled")
    )


def fill_adjusted_close(bars: DataFrame, unadjusted: DataFrame) -> DataFrame:
    """Set `adj_close` to `close` for the `unadjusted` series only."""
    flagged = bars.join(
        unadjusted.withColumn("_copy", lit(True)), ["download_id", "symbol"], "left"
    )
    adj_close = when(col("_copy"), col("close")).otherwise(col("adj_close"))
    return flagged.withColumn("adj_close", adj_close).select(*bars.columns)


def clean_download_bars(
    downloads: DataFrame, rows: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each download's cleaned bars, keeping the first row with a valid close per symbol and date.

    Downloads that are not hot keys are shuffled only once, before unpivoting.
    """
    hot_keys = detect_hot_keys(rows, ["download_id"])

    def clean_rows(subset: DataFrame, subset_hot_keys: HotKeys) -> DataFrame:
        return _clean_series(
            unpivot_in_range(downloads, subset, lookback_days, subset_hot_keys)
        )

    def clean_unskewed_rows(subset: DataFrame) -> DataFrame:
        return clean_rows(repartition_evenly(subset, "download_id"), HotKeys())

    return apply_by_key_size(
        rows,
        ["download_id"],
        clean_unskewed_rows,
        lambda subset: clean_rows(subset, hot_keys),
        hot_keys,
    )


def get_latest_daily_bars(
    downloads: DataFrame, rows: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one cleaned bar per symbol and date, from the latest download that has one."""
    bars = clean_download_bars(downloads, rows, lookback_days)
    return max_row_per_key(
        bars, ["symbol", "trade_date"], ["fetched_at", "download_id"]
    ).drop("download_id")


def extract_symbol_slices(downloads: DataFrame, rows: DataFrame) -> DataFrame:
    """Extract all rows for each requested symbol from downloads with two-level headers, typed but not cleaned."""
    with_timestamps = rows.withColumn("trade_datetime", parse_time(col("date_text")))
    bars = cast_measures(
        long_cells(
            _join_layouts(with_timestamps, resolve_layouts_by_level(downloads), rows)
        )
    )
    return bars.select("download_id", "symbol", "row_no", "trade_datetime", *MEASURES)


def to_download(
    df: DataFrame,
    download_id: int,
    fetched_at: datetime,
    symbols: str,
    date: str,
    order: str,
) -> tuple[DataFrame, DataFrame]:
    """Convert a wide DataFrame, such as one read from a landing file, to a download and its rows.

    Struct columns produce two-level headers. `date` and `order` name the date column and the row number
    column.
    """
    headings = []
    for field in df.drop(date, order).schema:
        is_struct = isinstance(field.dataType, StructType)
        headings += (
            [[field.name, subfield] for subfield in field.dataType.names]
            if is_struct
            else [[field.name]]
        )
    download_id_col = lit(download_id).cast("bigint").alias("download_id")
    download = df.sparkSession.range(1).select(
        download_id_col,
        timestamp_literal(fetched_at).alias("fetched_at"),
        lit(symbols).alias("symbols"),
        lit(headings).alias("headings"),
    )
    cells = array(
        *(col(".".join(map(quoted, levels))).cast("string") for levels in headings)
    )
    rows = df.select(
        download_id_col,
        col(order).cast("int").alias("row_no"),
        col(date).cast("string").alias("date_text"),
        cells.alias("cells"),
    )
    return download, rows


def _clean_series(cells: DataFrame) -> DataFrame:
    """Keep the first row with a valid close per series and date, using `close` if the series has no `adj_close`.

    Aggregating to one row per date first keeps each series small enough for the adjusted close window.
    """
    series_key = ["download_id", "fetched_at", "symbol"]
    candidate = when(
        parse_number(col("close")).isNotNull(), struct("row_no", *MEASURES)
    )
    with_candidates = cells.withColumns(
        {"first": candidate, "is_adjusted": col("adj_close") != BLANK_CELL}
    )
    daily = with_candidates.groupBy(*series_key, "trade_date")
    daily = daily.agg(
        F.min("first").alias("first"), count_if("is_adjusted").alias("filled")
    )
    flagged = daily.withColumn(
        "filled", F.max("filled").over(Window.partitionBy(*series_key))
    )
    bars = not_null(flagged, "first").select(
        *series_key, "trade_date", "filled", "first.*"
    )
    adj_close = when(col("filled") > 0, col("adj_close")).otherwise(col("close"))
    return cast_measures(bars.withColumn("adj_close", adj_close)).drop(
        "filled", "row_no"
    )


def _join_layouts(
    parsed: DataFrame,
    layouts: DataFrame,
    rows: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    return lookup_join(
        parsed,
        layouts,
        ["download_id"],
        hot=detect_hot_keys(rows, ["download_id"]) if hot_keys is None else hot_keys,
    )


def _build_layout_struct(
    symbol: Column, find_position: Callable[[str], Column]
) -> Column:
    return struct(
        symbol.alias("symbol"),
        *(find_position(measure).alias(measure) for measure in MEASURES),
    )
