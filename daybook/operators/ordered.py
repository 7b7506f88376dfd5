"""Skew-aware ordered window functions for groups of any size.

Groups of normal size use a standard window. A hot key's group is range-partitioned into consecutive
slices. The window runs within each slice, and one summary row per slice propagates values across
slice boundaries.

Rows are sorted ascending with nulls first, and `order` must be unique within each group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from daybook.operators.quality import key_counts
from daybook.operators.skew import (
    HotKeys,
    Plan,
    apply_by_key_size,
    detect_hot_keys,
    lookup_join,
    unchanged,
)
from daybook.scratch import materialize

_SLICE_KEY = ["_group", "_slice"]


def with_neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    prepare: Plan = unchanged,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the 1-based row number `position`, and the lag and lead rows as structs `previous` and `next`.

    `prepare` runs first and reduces the rows to one per key and `order`. For keys that are not hot, it
    shares the window's shuffle.
    """

    def get_struct_cols(input_df: DataFrame) -> list[str]:
        return [
            *order,
            *(
                column
                for column in input_df.columns
                if column not in (*key, *order, *_SLICE_KEY)
            ),
        ]

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        row = struct(*get_struct_cols(input_df))
        return input_df.select(
            "*",
            row_number().over(window).cast("bigint").alias("position"),
            lag(row).over(window).alias("previous"),
            lead(row).over(window).alias("next"),
        )

    def apply_sliced(hot_df: DataFrame) -> DataFrame:
        slices = _range_partition(prepare(hot_df), key, order)
        row = struct(*get_struct_cols(slices))
        per_slice = slices.groupBy(*_SLICE_KEY).agg(
            count("*").alias("rows"),
            F.min(row).alias("first"),
            F.max(row).alias("last"),
        )
        boundaries = per_slice.select(
            *_SLICE_KEY,
            coalesce(F.sum("rows").over(_preceding_slices_window()), lit(0)).alias(
                "_offset"
            ),
            lag("last").over(_slice_window()).alias("_before"),
            lead("first").over(_slice_window()).alias("_after"),
        )
        joined = apply_window(slices, _SLICE_KEY).join(boundaries, _SLICE_KEY)
        return joined.select(
            *slices.drop(*_SLICE_KEY).columns,
            (col("_offset") + col("position")).alias("position"),
            coalesce("previous", "_before").alias("previous"),
            coalesce("next", "_after").alias("next"),
        )

    return apply_by_key_size(
        df,
        key,
        lambda cold_df: apply_window(prepare(cold_df.repartition(*key)), key),
        apply_sliced,
        hot,
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Replace each of `sums` (never null) with its running total and each of `maxima` with its running maximum."""
    agg_fns = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: fn(name).over(window) for name, fn in agg_fns.items()}
        )

    def apply_sliced(hot_df: DataFrame) -> DataFrame:
        slices = _range_partition(hot_df, key, order)
        per_slice = slices.groupBy(*_SLICE_KEY).agg(
            *(fn(name).alias(name) for name, fn in agg_fns.items())
        )
        preceding = struct(
            *(
                fn(name).over(_preceding_slices_window()).alias(name)
                for name, fn in agg_fns.items()
            )
        )
        joined = apply_window(slices, _SLICE_KEY).join(
            per_slice.select(*_SLICE_KEY, preceding.alias("_before")), _SLICE_KEY
        )
        return joined.withColumns(
            {name: col(name) + coalesce(col("_before")[name], lit(0)) for name in sums}
            | {name: greatest(name, col("_before")[name]) for name in maxima}
        ).select(*hot_df.columns)

    return apply_by_key_size(
        df, key, lambda cold_df: apply_window(cold_df, key), apply_sliced
    )


def median_per_key(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the `row_count` and exact median of `value_col` per non-null key, without collecting its values."""
    counts = materialize(key_counts(df, [*key, value_col]))
    cumulative = with_running_aggregates(
        counts.withColumn("_reached", col("row_count")),
        key,
        [value_col],
        ["_reached"],
        [],
    )
    totals = counts.groupBy(*key).agg(F.sum("row_count").alias("_total"))
    joined = lookup_join(cumulative, totals, key, hot=detect_hot_keys(counts, key))
    median_rows = joined.filter(
        (col("_total") / 2).between(col("_reached") - col("row_count"), col("_reached"))
    )
    return median_rows.groupBy(*key).agg(
        F.max("_total").alias("row_count"), avg(value_col).alias(value_col)
    )


def _range_partition(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    partitioned = df.repartitionByRange(*key, *order)
    # Range bounds come from a sample, so materialize to ensure that both consumers see the same slices.
    return materialize(
        partitioned.withColumns(
            {"_group": struct(*key), "_slice": spark_partition_id()}
        )
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _preceding_slices_window() -> WindowSpec:
    return _slice_window().rowsBetween(Window.unboundedPreceding, -1)
