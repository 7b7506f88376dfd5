"""Row numbering in file order, without shuffling a whole file to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from daybook.operators.skew import (
    Plan,
    materialize_lookup,
    shuffle_partitions,
    unchanged,
)
from daybook.scratch import materialize

# Temporary columns: an ID that increases within each split, and the offset from it to the row number in the group.
SERIAL, OFFSET = "_serial", "_offset"


def with_scan_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    split_cols: Sequence[str],
    output_col: str,
    transform_splits: Plan = unchanged,
    split_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Add `output_col`, the 1-based row number per group. `df` must come from a file scan without a shuffle.

    `split_cols` identify and order the splits: runs of rows, such as files or parts of files, read by a
    single task. Each task numbers and materializes its own rows, and the split sizes give the offsets.
    `transform_splits` may filter or change the columns of the small per-split table, which includes the
    aggregates in `split_aggs`.
    """
    # Coalesce so that many small files do not produce as many small tasks, each writing its own file.
    num_partitions = max(
        shuffle_partitions(df.sparkSession),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    scanned = materialize(
        df.withColumn(SERIAL, monotonically_increasing_id()).coalesce(num_partitions)
    )
    splits = scanned.groupBy(*group_cols, *split_cols).agg(
        F.min(SERIAL).alias("_first"), count("*").alias("_rows"), *split_aggs
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(*split_cols)
    ) - col("_rows")
    offsets = splits.withColumn(OFFSET, preceding_rows - col("_first") + 1).drop(
        "_first", "_rows"
    )
    with_offsets = scanned.join(
        materialize_lookup(transform_splits(offsets)), [*group_cols, *split_cols]
    )
    return with_offsets.withColumn(output_col, col(SERIAL) + col(OFFSET)).drop(
        SERIAL, OFFSET
    )
