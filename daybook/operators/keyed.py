"""Per-key row selection, and strategies for merging a batch into a keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from daybook.operators.columns import all_of, not_null, union_by_name
from daybook.operators.quality import describe_repeats, duplicate_keys
from daybook.operators.skew import (
    detect_hot_keys,
    hot_lookup_join,
    replicate_rows_evenly,
)


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """One whole row per key: the greatest by `order`, nulls lowest, then by the other columns.

    Each task reduces its rows before the shuffle, so a hot key sends one row per task.
    """
    return _pick_row_per_key(df, key, order, F.max)


def min_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `max_row_per_key`, but keep the smallest row."""
    return _pick_row_per_key(df, key, order, F.min)


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, by `order` descending.

    Spark limits each task to `n` rows per key before the shuffle, for any `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*map(desc, order))
    )
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other`. Null keys never match."""
    return df.join(other.select(*key), list(key), "left_anti").select(*df.columns)


def filter_new_keys(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the much larger `stored` table, using null-safe equality.

    The table is first filtered to the batch's keys, so it is not shuffled when the batch is small.
    """
    key_struct = struct(*key).alias("_key")
    batch = batch.select("*", key_struct)
    existing_keys = (
        stored.select(key_struct).distinct().join(batch, "_key", "left_semi")
    )
    return batch.join(existing_keys, "_key", "left_anti").drop("_key")


def delete_insert(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Delete the stored rows whose key is in the batch, then insert the whole batch."""
    return anti_join(stored, batch, key).unionByName(batch)


def except_all(df: DataFrame, other: DataFrame) -> DataFrame:
    """Compute `EXCEPT ALL`, spreading the replication of heavily duplicated rows across tasks."""
    signed = union_by_name(
        df.withColumn("_copies", lit(1)), other.withColumn("_copies", lit(-1))
    )
    net_counts = (
        signed.groupBy(*df.columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter(col("_copies") > 0)
    )
    return replicate_rows_evenly(net_counts, col("_copies")).drop("_copies")


def merge(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    update: Sequence[str] | None = None,
    check: bool = True,
    if_greater: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch into a table with the same columns, like SQL `MERGE`, using one outer join.

    Every matching stored row gets the batch's `update` columns (all by default), including nulls, so
    duplicate stored keys are preserved. With `if_greater`, a row is updated only if the batch row is
    greater in those columns. Unmatched batch rows are inserted. Null keys never match.

    Duplicate keys in the batch raise a ValueError; disable `check` if its keys are known to be unique.
    """
    if check and (
        duplicates := describe_repeats(duplicate_keys(not_null(batch, *key), key))
    ):
        raise ValueError(f"the batch has a key more than once: {duplicates[0]}")
    value_cols = [column for column in stored.columns if column not in key]
    old, new = col("_old"), col("_new")
    joined = _outer_join(
        stored.select(*key, struct(*value_cols).alias("_old")),
        batch.select(*key, struct(*value_cols).alias("_new")),
        key,
    )
    should_update = new.isNotNull()
    if if_greater:
        should_update &= struct(*(new[name] for name in if_greater)) > struct(
            *(old[name] for name in if_greater)
        )

    def merge_column(column: str) -> Column:
        use_new = old.isNull() | (
            should_update & lit(update is None or column in update)
        )
        return when(use_new, new[column]).otherwise(old[column])

    return joined.withColumns(
        {column: merge_column(column) for column in value_cols}
    ).select(*stored.columns)


def make_latest_merge(
    *order: str,
) -> Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]:
    """Build a `merge` that upserts each key's latest row by `order`, so late and replayed batches are safe."""

    def merge_latest(
        stored: DataFrame, batch: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        return merge(
            stored,
            max_row_per_key(batch, key, order),
            key,
            check=False,
            if_greater=order,
        )

    return merge_latest


def classify_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each distinct key with the `effect` that `merge` would have on it.

    The effect is 'inserted' (only in the batch), 'untouched' (only in the table), 'unchanged' (every stored
    row for the key equals the batch row in all `value_cols`) or 'changed'. Null values never compare equal.
    """
    payload = struct(*value_cols)
    combined = union_by_name(
        stored.select(*key, payload.alias("old")),
        batch.select(*key, payload.alias("new")),
    )
    per_key = combined.groupBy(*key).agg(
        F.min("old").alias("least"),
        F.max("old").alias("greatest"),
        F.max("new").alias("new"),
    )
    is_unchanged = all_of(
        *(
            col(bound)[name] == col("new")[name]
            for bound in ("least", "greatest")
            for name in value_cols
        )
    )
    effect = (
        when(col("least").isNull(), "inserted")
        .when(col("new").isNull(), "untouched")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    return per_key.select(*key, effect.alias("effect"))


def _outer_join(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a full outer join, using a lookup join for the hot keys of `stored`.

    Hot keys are handled separately because Spark cannot split skewed partitions in a full outer join.
    """
    hot = detect_hot_keys(stored, key)
    if not hot:
        return stored.join(batch, list(key), "full")
    (cold_stored, hot_stored), (cold_batch, hot_batch) = hot.split(
        stored, key
    ), hot.split(batch, key)
    return union_by_name(
        cold_stored.join(cold_batch, list(key), "full"),
        hot_lookup_join(hot_stored, hot_batch, key, "left", hot),
        anti_join(hot_batch, hot_stored.select(*key).distinct(), key),
    )


def _pick_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*key, *order)]
    deduplicated = df.groupBy(*key).agg(
        agg_fn(struct(*order, *other_cols)).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(*df.columns)
