"""Back-adjust stored bars to match the adjustment basis of each symbol's latest fetch.

After a split or dividend, the feed restates a symbol's full history, but a merge replaces only its recent bars.
Unless the older bars are also rescaled, this leaves an artificial price jump at the merge boundary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from daybook.functions.numbers import is_positive
from daybook.operators.keyed import delete_insert, max_row_per_key
from daybook.operators.ordered import median_per_key
from daybook.operators.skew import lookup_join
from daybook.plans.outcome import SKIPPED, Outcome, report
from daybook.scratch import materialize, stage, temporary_scratch
from daybook.sources.symbol_bars import BAR_KEY, timed_bars
from daybook.tables import RECENT_PRICES, SYMBOL
from daybook.warehouse import Field, Table, Warehouse

# With fewer overlapping bars, price differences could be corrections rather than a new adjustment basis.
MIN_RATIO_COUNT = 3
SCALED_COLUMNS = ("open", "high", "low", "close")
ADJUSTMENT_FACTORS = Table(
    f"{RECENT_PRICES.name}_factors",
    (SYMBOL, Field("fetched_at", "timestamp_ntz"), Field("factor", "double")),
    key=("symbol",),
)


def readjust_history(warehouse: Warehouse, bars: DataFrame) -> Outcome:
    """Scale each symbol's stored prices by the median ratio of its latest fetched closes to its stored closes.

    Each factor and its fetch timestamp are committed atomically with the prices, so no factor is applied twice.
    """
    warehouse.create(RECENT_PRICES, ADJUSTMENT_FACTORS)
    with temporary_scratch(), warehouse.change() as change:
        stored_prices = change.read(RECENT_PRICES)
        factors = stage(
            _compute_new_factors(stored_prices, bars, change.read(ADJUSTMENT_FACTORS)),
            changed=count_if(col("factor") != 1),
        )
        if not factors.count:
            return report(RECENT_PRICES.name, SKIPPED)
        if factors.metrics["changed"]:
            scaled_columns = {
                column: col(column) * col("factor") for column in SCALED_COLUMNS
            }
            change.replace(
                RECENT_PRICES,
                with_adjustment_factors(stored_prices, factors.rows)
                .withColumns(scaled_columns)
                .drop("factor"),
            )
        change.upsert(ADJUSTMENT_FACTORS, factors.rows, delete_insert)
    return report(
        RECENT_PRICES.name,
        symbols_compared=factors.count,
        symbols_scaled=factors.metrics["changed"],
    )


def with_adjustment_factors(prices: DataFrame, factors: DataFrame) -> DataFrame:
    return lookup_join(
        prices, factors.select("symbol", "factor"), ["symbol"], "left"
    ).fillna({"factor": 1.0})


def _compute_new_factors(
    stored_prices: DataFrame, bars: DataFrame, applied_factors: DataFrame
) -> DataFrame:
    closes = timed_bars(bars.filter(is_positive(col("close")))).select(
        *BAR_KEY, "fetched_at", "bar_id", "close"
    )
    latest_closes = materialize(
        max_row_per_key(closes, BAR_KEY, ["fetched_at", "bar_id"])
    )
    fetches = latest_closes.groupBy("symbol").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    fetches = fetches.join(
        applied_factors.select("symbol", col("fetched_at").alias("basis")),
        "symbol",
        "left",
    )
    fetches = materialize(
        fetches.filter(col("basis").isNull() | (col("fetched_at") > col("basis"))).drop(
            "basis"
        )
    )

    fetched_closes = lookup_join(
        latest_closes, fetches, ["symbol", "fetched_at"]
    ).select(*BAR_KEY, col("close").alias("fetched"))
    matched_bars = lookup_join(
        stored_prices.filter(is_positive(col("close"))), fetched_closes, BAR_KEY
    )
    ratios = median_per_key(
        matched_bars.withColumn("factor", col("fetched") / col("close")),
        ["symbol"],
        "factor",
    )
    return (
        ratios.filter(col("row_count") >= MIN_RATIO_COUNT)
        .join(fetches, "symbol")
        .drop("row_count")
    )
