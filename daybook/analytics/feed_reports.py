"""Reports that profile the landed price feeds and preview the effect of loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    flatten,
    inline,
    map_keys,
    map_values,
    sort_array,
    transform,
    try_element_at,
    when,
)

from daybook.functions.json import object_keys
from daybook.functions.numbers import is_finite, parse_number
from daybook.functions.times import parse_iso_date
from daybook.operators.columns import evaluate_once
from daybook.operators.keyed import classify_keys, max_row_per_key
from daybook.operators.ordered import with_neighbours
from daybook.operators.skew import detect_hot_keys
from daybook.sources.payloads import STATUS_OK, classify_payloads, extract_series
from daybook.sources.symbol_bars import (
    BAR_KEY,
    MEASURES,
    filter_complete_bars,
    once_per_fetch,
    timed_bars,
)
from daybook.sources.wide_downloads import (
    LOOKBACK_DAYS,
    parse_row_dates,
    resolve_layouts_by_name,
    long_cells,
)

MERGE_EFFECTS = ("inserted", "changed", "unchanged", "untouched")


def inspect_payloads(payloads: DataFrame) -> DataFrame:
    """Summarise each response's status and structure to detect service errors and renamed fields."""

    def format_keys(keys: Column) -> Column:
        return array_join(sort_array(array_distinct(keys)), "|")

    document = col("document")
    with_series = evaluate_once(
        classify_payloads(payloads),
        series=when(col("status") == STATUS_OK, extract_series(document)),
    )
    with_dates = evaluate_once(
        with_series, dates=array_compact(transform(map_keys("series"), parse_iso_date))
    )
    entry_count = array_size(map_keys("series")).cast("bigint")
    field_keys = flatten(
        transform(array_compact(map_values("series")), lambda fields: map_keys(fields))
    )
    return with_dates.select(
        "payload_id",
        "symbol",
        "status",
        format_keys(object_keys(document)).alias("members"),
        entry_count.alias("entries"),
        (entry_count - array_size("dates")).alias("bad_dates"),
        array_min("dates").alias("first_date"),
        array_max("dates").alias("last_date"),
        format_keys(field_keys).alias("field_keys"),
    )


def audit_downloads(
    downloads: DataFrame, rows: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Report the resolved columns and row counts by load outcome for each download and requested symbol."""
    layouts = resolve_layouts_by_name(downloads)
    usable_date = when(
        col("in_range") & parse_number(col("close")).isNotNull(), col("trade_date")
    )
    cells = evaluate_once(
        long_cells(parse_row_dates(layouts, rows, lookback_days)),
        usable_date=usable_date,
    )
    counts = cells.groupBy("download_id", "symbol").agg(
        count("*").alias("rows_read"),
        count_if(col("trade_date").isNull()).alias("bad_dates"),
        count_if(~col("in_range")).alias("out_of_range"),
        count_if(col("in_range") & col("usable_date").isNull()).alias("no_close"),
        (count("usable_date") - count_distinct("usable_date")).alias("repeated_dates"),
        count_distinct("usable_date").alias("loadable"),
    )
    requested = layouts.select("download_id", "names", inline("layouts")).select(
        "download_id",
        "symbol",
        try_element_at("names", col("close")).alias("close_heading"),
        try_element_at("names", col("adj_close")).alias("adj_heading"),
    )
    audit = requested.join(counts, ["download_id", "symbol"], "left").fillna(0)
    return audit.withColumn("skipped", col("loadable") == 0)


def classify_merge_effects(bars: DataFrame, target: DataFrame) -> DataFrame:
    """Classify the `effect` of upserting the latest complete bar for each key."""
    latest_bars = max_row_per_key(
        filter_complete_bars(timed_bars(bars)), BAR_KEY, ["fetched_at", "bar_id"]
    )
    return classify_keys(target, latest_bars, BAR_KEY, MEASURES)


def preview_merge(bars: DataFrame, target: DataFrame) -> DataFrame:
    """Count, per symbol, the keys a merge of all complete bars would insert, update, rewrite unchanged or leave untouched."""
    by_symbol = classify_merge_effects(bars, target).groupBy("symbol")
    return by_symbol.agg(
        *(count_if(col("effect") == effect).alias(effect) for effect in MERGE_EFFECTS)
    )


def find_restatements(bars: DataFrame) -> DataFrame:
    """Find closing prices that changed between consecutive fetches of the same bar."""
    closes = timed_bars(bars.filter(is_finite("close"))).select(
        *BAR_KEY, "fetched_at", "bar_id", "close"
    )
    versions = with_neighbours(
        closes,
        BAR_KEY,
        ["fetched_at"],
        once_per_fetch,
        detect_hot_keys(bars, BAR_KEY, timed_bars),
    )
    return versions.filter(col("close") != col("previous.close")).select(
        *BAR_KEY,
        "fetched_at",
        col("previous.fetched_at").alias("previous_fetched_at"),
        col("previous.close").alias("old_close"),
        col("close").alias("new_close"),
    )
