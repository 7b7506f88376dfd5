"""Skew handling: prevent a hot key from overloading a single task.

Adaptive query execution splits a skewed join partition only in the simplest plans, does not detect
join fan-out, and never splits a window partition. These operators therefore detect hot keys up front
by sampling, and process their rows with a separate plan. Sampling only affects the choice of plan:
every row is processed, and the result is the same. Hot keys are stored in a table and matched with a
join, so there is no limit on their number.

Each operator detects hot keys in its own input unless `hot` is provided: the result of
`detect_hot_keys` on a cheaper DataFrame with the same keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from daybook.operators.columns import union_by_name
from daybook.scratch import stage, staged

HOT_KEY_ROWS_SETTING = "spark.daybook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLED_PER_HOT_KEY = 1000
MOST_BROADCAST_ROWS = 200_000
MOST_BROADCAST_BYTES = 2**25
COPIES_AT_ONCE = 10_000
# Salt buckets are hash-partitioned, so the load is only balanced with several buckets per task.
PIECES_PER_TASK = 4

Plan = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The `_hash` of each hot key and its salt bucket count for the `_left` and `_right` sides of a join."""

    pieces: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.pieces is not None

    def split(self, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into cold-key rows and hot-key rows."""
        return self.matched(rows, key, "left_anti"), self.matched(
            rows, key, "left_semi"
        )

    def matched(self, rows: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        return rows.join(self.pieces, xxhash64(*key) == col("_hash"), how)


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(
    rows: DataFrame, key: Sequence[str], derive_keys: Plan = unchanged
) -> HotKeys:
    """Detect keys with too many rows for a single task.

    Only the key columns are read. For keys that require parsing, `derive_keys` can add them to just the sample.
    """
    sizes = (
        _sample_keys(rows, key, "left", derive_keys)
        .groupBy("_hash")
        .agg(F.sum("left").alias("left"))
    )
    return _select_hot_keys(sizes.withColumn("right", lit(1)))


def detect_hot_keys_with_count(
    rows: DataFrame, row_count: int, key: Sequence[str]
) -> HotKeys:
    """Run `detect_hot_keys`, skipping the sample if `row_count` is too low for any key to be hot."""
    return (
        detect_hot_keys(rows, key)
        if row_count > hot_key_threshold(rows.sparkSession)
        else HotKeys()
    )


def detect_hot_join_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> HotKeys:
    """Detect join keys that produce too many output rows for a single task.

    Sampling can miss the few rows on one side that fan out the many rows on the other. The sample
    therefore only selects candidates (keys sampled more than twice), which are then counted exactly.
    """
    sampled = union_by_name(
        _sample_keys(left, key, "rows"), _sample_keys(right, key, "rows")
    )
    with staged(
        sampled.groupBy("_hash").count().filter(col("count") > 2).select("_hash")
    ) as candidates:
        if not candidates.count:
            return HotKeys()
        sides = {"left": left, "right": right}
        keys = union_by_name(
            *(
                df.select(xxhash64(*key), lit(1.0)).toDF("_hash", side)
                for side, df in sides.items()
            )
        )
        grouped = keys.join(
            broadcast_if_small(candidates.rows, candidates.count), "_hash", "left_semi"
        ).groupBy("_hash")
        return _select_hot_keys(
            grouped.agg(
                *(coalesce(F.sum(side), lit(1.0)).alias(side) for side in sides)
            )
        )


def apply_by_key_size(
    rows: DataFrame,
    key: Sequence[str],
    cold_plan: Plan,
    hot_plan: Plan,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply the cheaper `cold_plan` to cold keys and `hot_plan`, which handles any key size, to hot keys."""
    hot = detect_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return cold_plan(rows)
    cold_rows, hot_rows = hot.split(rows, key)
    return cold_plan(cold_rows).unionByName(hot_plan(hot_rows))


def apply_colocated(
    rows: DataFrame, key: Sequence[str], work: Plan, hot: HotKeys | None = None
) -> DataFrame:
    """Apply `work` with a single shuffle. All of its groupings and windows must include `key`.

    Hot keys are not repartitioned up front: they shuffle at each step, after partial aggregation.
    """
    return apply_by_key_size(
        rows, key, lambda cold_rows: work(cold_rows.repartition(*key)), work, hot
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner or left join skewed `rows` to a `lookup` that has only a few rows per key.

    If the hot-key subset of the lookup is small enough, it is broadcast and the hot rows avoid a
    shuffle; otherwise they are salted. Both sides must have the same key types.
    """
    hot = detect_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(key), how)
    (cold_rows, hot_rows), (cold_lookup, hot_lookup) = hot.split(rows, key), hot.split(
        lookup, key
    )
    return cold_rows.join(cold_lookup, list(key), how).unionByName(
        hot_lookup_join(hot_rows, hot_lookup, key, how, hot)
    )


def hot_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    """Perform a `lookup_join` on inputs that contain only hot keys."""
    materialized, is_small = _materialize_and_check_size(lookup)
    if is_small:
        return rows.join(broadcast(materialized), list(key), how)
    return _salted_join(rows, materialized, key, hot, how)


def aggregate_lookup_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], aggregate: Plan
) -> DataFrame:
    """Perform an inner `lookup_join` with `aggregate(other)`, handling hot keys on either side.

    `aggregate` must group by the key and return only a few rows per key. For cold keys it shares the
    join's shuffle. The added `alone` column is true only if the row's key is unique in the result.
    """

    def join_cold_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        is_unique = count("*").over(Window.partitionBy(*key)) == 1
        return left.join(aggregate(right.repartition(*key)), list(key)).withColumn(
            "alone", is_unique
        )

    hot = detect_hot_keys(union_by_name(rows.select(*key), other.select(*key)), key)
    if not hot:
        return join_cold_keys(rows, other)
    (cold_rows, hot_rows), (cold_other, hot_other) = hot.split(rows, key), hot.split(
        other, key
    )
    hot_joined = hot_lookup_join(hot_rows, aggregate(hot_other), key, "inner", hot)
    return join_cold_keys(cold_rows, cold_other).unionByName(
        hot_joined.withColumn("alone", lit(False))
    )


def skew_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Perform a skew-aware many-to-many inner join. Both sides must have the same key types.

    Each hot key is salted on its larger side and replicated to every salt bucket on the other.
    """
    hot = detect_hot_join_keys(left, right, key) if hot is None else hot
    if not hot:
        return left.join(right, list(key))
    (cold_left, hot_left), (cold_right, hot_right) = hot.split(left, key), hot.split(
        right, key
    )
    return cold_left.join(cold_right, list(key)).unionByName(
        _salted_join(hot_left, hot_right, key, hot, "inner")
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the measured `row_count` is small enough. Assumes narrow rows."""
    return broadcast(rows) if row_count <= MOST_BROADCAST_ROWS else rows


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint.

    The hint avoids sorting the other side, and also avoids shuffling it if this side can be broadcast.
    """
    materialized, is_small = _materialize_and_check_size(rows)
    return materialized.hint("broadcast" if is_small else "shuffle_hash")


def repartition_evenly(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input before a fan-out, so Spark does not coalesce it into too few tasks."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *key)


def replicate_rows_evenly(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row, spreading its copies across tasks. `num_copies` must be positive."""
    return _replicate_rows(
        rows, num_copies, lambda batches: repartition_evenly(batches, *batches.columns)
    )


def _materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    materialized = stage(rows, size=F.sum(octet_length(to_json(struct("*")))))
    return (
        materialized.rows,
        (materialized.metrics["size"] or 0) <= MOST_BROADCAST_BYTES,
    )


def _salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], hot: HotKeys, how: str
) -> DataFrame:
    salted_left = _add_salt(left, key, hot, "_left", "_right")
    salted_right = _add_salt(right, key, hot, "_right", "_left")
    joined = salted_left.join(salted_right, [*key, "_salt"], how).drop("_salt")
    return _replicate_rows(joined, col("_left") * coalesce("_right", lit(1))).drop(
        "_left", "_right"
    )


def _add_salt(
    rows: DataFrame,
    key: Sequence[str],
    hot: HotKeys,
    side_col: str,
    other_side_col: str,
) -> DataFrame:
    """Return distinct rows with a `_salt`, and the number of duplicates assigned to that salt in `side_col`.

    A hash alone would give all duplicates of a row the same salt, and a random salt would change on retry.
    """
    counted = hot.matched(
        rows.groupBy(*rows.columns).agg(count("*").alias("_copies")), key, "inner"
    )
    num_buckets = col(side_col)
    num_copies = col("_copies")
    offset = col("_hand")
    distributed = counted.withColumn(
        "_hand", explode(sequence(lit(0), least(num_copies, num_buckets) - 1))
    )
    replicated = distributed.withColumn(
        "_copy", explode(sequence(lit(0), col(other_side_col) - 1))
    )
    salt = (pmod(xxhash64(*rows.columns), num_buckets) + offset) % num_buckets + col(
        "_copy"
    )
    bucket_copies = call_function(
        "div", num_copies - offset + num_buckets - 1, num_buckets
    )
    return repartition_evenly(
        replicated.select(
            *rows.columns, salt.alias("_salt"), bucket_copies.alias(side_col)
        ),
        *key,
        "_salt",
    )


def _replicate_rows(
    rows: DataFrame, num_copies: Column, partition_batches: Plan = unchanged
) -> DataFrame:
    """Replicate each row `num_copies` times, exploding in two steps to keep the arrays small."""
    batches = rows.withColumn(
        "_done", explode(sequence(lit(0), num_copies - 1, lit(COPIES_AT_ONCE)))
    )
    batch_size = least(num_copies - col("_done"), lit(COPIES_AT_ONCE))
    return (
        partition_batches(batches)
        .withColumn("_done", explode(sequence(lit(1), batch_size)))
        .drop("_done")
    )


def _sample_keys(
    rows: DataFrame, key: Sequence[str], weight: str, derive_keys: Plan = unchanged
) -> DataFrame:
    fraction = min(1.0, SAMPLED_PER_HOT_KEY / hot_key_threshold(rows.sparkSession))
    sample = derive_keys(rows.sample(fraction=fraction, seed=0))
    return sample.select(xxhash64(*key).alias("_hash"), lit(1 / fraction).alias(weight))


def _select_hot_keys(sizes: DataFrame) -> HotKeys:
    """Select keys where `left` * `right` exceeds the threshold, assigning salt buckets to the larger side."""
    spark = sizes.sparkSession
    left = col("left")
    right = col("right")
    num_tasks = ceil(left * right / hot_key_threshold(spark))
    num_buckets = PIECES_PER_TASK * least(num_tasks, lit(shuffle_partitions(spark)))
    bucket_counts = [
        when(left >= right, num_buckets).otherwise(1),
        when(left < right, num_buckets).otherwise(1),
    ]
    hot_keys = stage(
        sizes.filter(num_tasks > 1)
        .select("_hash", *bucket_counts)
        .toDF("_hash", "_left", "_right")
    )
    if not hot_keys.count:
        hot_keys.folder.remove()
        return HotKeys()
    return HotKeys(broadcast_if_small(hot_keys.rows, hot_keys.count))
