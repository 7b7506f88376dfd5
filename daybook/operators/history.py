"""Row history (type-2 slowly changing dimensions).

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). It is open if `valid_to` is null.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from daybook.functions.times import timestamp_literal
from daybook.operators.columns import any_of, not_null
from daybook.operators.keyed import min_row_per_key
from daybook.operators.ordered import with_neighbours
from daybook.operators.quality import key_counts
from daybook.operators.skew import lookup_join


def close_versions(
    versions: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    updated_at: str,
    deleted_at: datetime | None,
) -> DataFrame:
    """Close the open versions that were updated or deleted in the source (step 1 of a snapshot).

    `source` must have one row per key. A version is closed at the source's `updated_at` if that is later
    than its own; changes to other columns are ignored. If its key is missing from the source, it is
    closed at `deleted_at`, or stays open when that is None.
    """
    current = source.select(
        *key, col(updated_at).alias("_updated"), lit(True).alias("_present")
    )
    closed_at = when(col("_updated") > col(updated_at), col("_updated"))
    if deleted_at is not None:
        closed_at = closed_at.when(
            col("_present").isNull(), timestamp_literal(deleted_at)
        )
    joined = lookup_join(versions, current, key, "left")
    return joined.withColumn("valid_to", coalesce("valid_to", closed_at)).select(
        *versions.columns
    )


def open_versions(
    history: DataFrame, source: DataFrame, key: Sequence[str], updated_at: str
) -> DataFrame:
    """Return a new version for each source row with no open version after `close_versions` (step 2).

    `history` is the full history before the snapshot. A key that reappears starts no earlier than the
    end of its last version.
    """
    is_open = col("valid_to").isNull()
    key_state = history.groupBy(*key).agg(
        F.max(when(is_open, col(updated_at))).alias("_newest_open"),
        bool_or(is_open & col(updated_at).isNull()).alias("_undated_open"),
        F.max("valid_to").alias("_last_end"),
    )
    is_newer = col("_newest_open").isNull() | (col(updated_at) > col("_newest_open"))
    to_insert = source.join(key_state, list(key), "left").filter(
        is_newer & ~col("_undated_open").eqNullSafe(True)
    )
    return to_insert.select(
        *source.columns,
        greatest(updated_at, "_last_end").alias("valid_from"),
        lit(None).cast(history.schema["valid_to"].dataType).alias("valid_to"),
    )


def build_version_history(records: DataFrame, key: str, observed_at: str) -> DataFrame:
    """Build one version per key and `valid_from`, keeping the earliest record by `observed_at`.

    Each version gets a `version_no` and a `valid_to` equal to the next version's `valid_from`.
    """
    windowed = with_neighbours(
        records,
        [key],
        ["valid_from"],
        prepare=lambda df: min_row_per_key(df, [key, "valid_from"], [observed_at]),
    )
    version_no = col("position").cast("int").alias("version_no")
    return windowed.select(
        *records.columns, col("next.valid_from").alias("valid_to"), version_no
    )


def build_change_feed(
    history: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Convert versions to 'insert', 'update' and 'delete' events with `old_` and `new_` values.

    A version is an update of the previous one unless there is a gap between them. A version that is
    closed without an update produces a delete. Versions are deduplicated, and those with a null
    `valid_from` are ignored.
    """
    versions = not_null(history, "valid_from").select(
        key, "valid_from", _open_versions_last(), "valid_to", *value_cols
    )
    windowed = with_neighbours(
        versions, [key], versions.columns[1:], prepare=lambda df: df.distinct()
    )
    previous = col("previous")
    current = struct(*value_cols)
    is_update = previous["_open"] | (previous["valid_to"] >= col("valid_from"))
    is_deleted = ~col("_open") & (
        col("next").isNull() | (col("valid_to") < col("next.valid_from"))
    )

    is_end = col("_is_end")
    events = windowed.withColumn("_is_end", explode(lit([False, True]))).filter(
        ~is_end | is_deleted
    )
    return events.select(
        key,
        when(is_end, col("valid_to")).otherwise(col("valid_from")).alias("changed_at"),
        when(is_end, "delete")
        .when(is_update, "update")
        .otherwise("insert")
        .alias("change_type"),
        *(
            when(is_end, current[name])
            .when(is_update, previous[name])
            .alias(f"old_{name}")
            for name in value_cols
        ),
        *(when(~is_end, current[name]).alias(f"new_{name}") for name in value_cols),
    )


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Return the keys with an invalid history, with counts of each violation.

    Checks for multiple open versions, null `valid_from`, empty or inverted intervals, overlaps and gaps.
    """
    intervals = history.select(key, "valid_from", _open_versions_last(), "valid_to")
    windowed = with_neighbours(
        intervals,
        [key],
        intervals.columns[1:],
        prepare=lambda df: key_counts(df, df.columns),
    )
    start = col("valid_from")
    end = col("valid_to")
    row_count = col("row_count")
    previous = col("previous")

    def sum_if(condition: Column, weight: Column | int = row_count) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    # Compare an interval's first occurrence with the previous interval, and each duplicate with the interval itself.
    has_dated_previous = previous["valid_from"].isNotNull()
    overlaps_previous = has_dated_previous & (
        previous["_open"] | (previous["valid_to"] > start)
    )
    overlaps_itself = start.isNotNull() & (col("_open") | (end > start))
    has_gap_before = has_dated_previous & (previous["valid_to"] < start)
    violations = {
        "undated": sum_if(start.isNull()),
        "inverted": sum_if(end <= start),
        "overlap_count": sum_if(overlaps_previous, 1)
        + sum_if(overlaps_itself, row_count - 1),
        "gap_count": sum_if(has_gap_before, 1) + sum_if(end < start, row_count - 1),
    }
    counts = windowed.groupBy(key).agg(
        F.sum(row_count).alias("versions"),
        sum_if(col("_open")).alias("open_versions"),
        *(count.alias(name) for name, count in violations.items()),
    )
    return counts.filter(
        any_of(col("open_versions") > 1, *(col(name) > 0 for name in violations))
    )


def _open_versions_last() -> Column:
    """Return a sort key that, placed before `valid_to`, sorts open versions after closed ones."""
    return col("valid_to").isNull().alias("_open")
