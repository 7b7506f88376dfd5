"""Return correlations and peer group clustering for symbols."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    size,
    sqrt,
    transform,
    xxhash64,
)

from daybook.analytics.indicators import compute_daily_returns
from daybook.functions.symbols import parse_symbol_list
from daybook.functions.times import day_number
from daybook.operators.columns import evaluate_once, not_null
from daybook.operators.kmeans import cluster_vectors
from daybook.operators.skew import (
    detect_hot_keys_with_count,
    lookup_join,
    repartition_evenly,
    skew_join,
)
from daybook.operators.vectors import as_matrix, collect_vector
from daybook.operators.workers import map_cogroups
from daybook.scratch import materialize, stage
from daybook.sources.watchlists import filter_by_symbols

MIN_RETURNS = 30
NUM_PEER_GROUPS = 8

# Long watchlists are split into chunks of about this many symbols. A tile is the set of pairs between two chunks.
SYMBOLS_PER_CHUNK = 32
PAIRS_PER_BATCH = 1000
PAIRS_PER_STEP = 128
CORRELATION_SCHEMA = "symbol_a string, symbol_b string, shared_lists bigint, common_days bigint, correlation double"


def compute_watchlist_correlations(
    watchlists: DataFrame, prices: DataFrame, min_common_days: int = MIN_RETURNS
) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols that share a watchlist.

    Each pair is one output row and is computed once, however many watchlists contain it. Joining
    returns to pairs would shuffle two series per pair. Instead, whole tiles of pairs are hashed into
    small batches, and each series is sent once to every batch that needs it.
    """
    watchlist_symbols = _chunk_watchlists(watchlists)
    series = materialize(
        _build_return_vectors(
            filter_by_symbols(prices, watchlist_symbols),
            col("daily_return"),
            min_common_days,
        )
    )
    pairs = stage(_build_symbol_pairs(filter_by_symbols(watchlist_symbols, series)))
    batch_id = pmod("tile", lit(max(1, math.ceil(pairs.count / PAIRS_PER_BATCH))))

    batch_symbols = pairs.rows.select(
        batch_id.alias("batch"), explode(array("symbol_a", "symbol_b")).alias("symbol")
    )
    batch_series = lookup_join(
        batch_symbols.distinct(),
        series,
        ["symbol"],
        hot=detect_hot_keys_with_count(batch_symbols, pairs.count, ["symbol"]),
    )
    cogroup_inputs = (
        repartition_evenly(df, "batch")
        for df in (pairs.rows.withColumn("batch", batch_id), batch_series)
    )
    return map_cogroups(
        *cogroup_inputs, "batch", _correlate, CORRELATION_SCHEMA
    ).filter(col("common_days") >= min_common_days)


def cluster_by_returns(
    prices: DataFrame, k: int = NUM_PEER_GROUPS, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Cluster symbols into peer groups using k-means on L2-normalised vectors of daily log returns."""
    l2_norm = sqrt(
        aggregate("values", lit(0.0), lambda acc, value: acc + value * value)
    )
    with_norm = evaluate_once(
        _build_return_vectors(prices, log("ratio"), min_returns), length=l2_norm
    )
    vectors = with_norm.filter(col("length") > 0).select(
        "symbol",
        size("axes").cast("bigint").alias("return_count"),
        "axes",
        transform("values", lambda value: value / col("length")).alias("values"),
    )
    return cluster_vectors(vectors, k)


def _build_return_vectors(
    prices: DataFrame, value: Column, min_returns: int
) -> DataFrame:
    """Build a sparse vector indexed by day for each symbol with at least `min_returns` returns.

    Vector size is bounded by the number of dates.
    """
    by_symbol = not_null(compute_daily_returns(prices), "ratio").groupBy("symbol")
    return by_symbol.agg(*collect_vector(day_number(col("trade_date")), value)).filter(
        size("axes") >= min_returns
    )


def _chunk_watchlists(watchlists: DataFrame) -> DataFrame:
    parsed = evaluate_once(watchlists, members=parse_symbol_list(col("symbols")))
    with_chunk_count = parsed.withColumn(
        "chunks", ceil(size("members") / SYMBOLS_PER_CHUNK)
    )
    chunk_id = pmod(xxhash64("symbol"), "chunks").alias("chunk")
    return with_chunk_count.withColumn("symbol", explode("members")).select(
        "list_id", "symbol", chunk_id
    )


def _build_symbol_pairs(watchlist_symbols: DataFrame) -> DataFrame:
    """Return each distinct symbol pair with its shared watchlist count and minimum tile id."""
    left, right = (
        watchlist_symbols.toDF("list_id", f"symbol_{suffix}", f"chunk_{suffix}")
        for suffix in "ab"
    )
    pairs = skew_join(left, right, ["list_id"]).filter(
        col("symbol_a") < col("symbol_b")
    )
    tile_id = xxhash64(
        "list_id", least("chunk_a", "chunk_b"), greatest("chunk_a", "chunk_b")
    )
    return pairs.groupBy("symbol_a", "symbol_b").agg(
        count("*").alias("shared_lists"), F.min(tile_id).alias("tile")
    )


def _correlate(pairs: pa.Table, series: pa.Table) -> pa.Table:
    returns = as_matrix(
        series, np.unique(pc.list_flatten(series["axes"])), absent=np.nan
    )
    indices_a, indices_b = (
        pc.index_in(pairs[name], series["symbol"]).to_numpy()
        for name in ("symbol_a", "symbol_b")
    )
    slices = [
        slice(start, start + PAIRS_PER_STEP)
        for start in range(0, pairs.num_rows, PAIRS_PER_STEP)
    ]
    common_days, correlation = map(
        np.concatenate,
        zip(
            *(
                _pearson_correlation(returns[indices_a[rows]], returns[indices_b[rows]])
                for rows in slices
            )
        ),
    )
    pair_columns = {
        name: pairs[name] for name in ("symbol_a", "symbol_b", "shared_lists")
    }
    return pa.table(
        pair_columns
        | {
            "common_days": common_days,
            "correlation": pa.array(correlation, mask=np.isnan(correlation)),
        }
    )


def _pearson_correlation(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the number of columns that are non-NaN in both arrays and the correlation over them.

    The correlation is NaN if either row is constant over those columns.
    """
    common_mask = ~np.isnan(a + b)
    common_days = common_mask.sum(axis=1)
    first_common_index = common_mask.argmax(axis=1)[:, None]

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Shift each row by one of its own values first so a constant row becomes exactly zero.
        shifted = np.where(
            common_mask, values - np.take_along_axis(values, first_common_index, 1), 0
        )
        return (shifted - (shifted.sum(axis=1) / common_days)[:, None]) * common_mask

    with np.errstate(invalid="ignore", divide="ignore"):
        a, b = subtract_mean(a), subtract_mean(b)
        return common_days, np.clip(
            (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)),
            -1,
            1,
        )
