"""Sharding based on a fixed set of virtual slots.

A record's id permanently determines its virtual slot. A small persisted map assigns each slot to a shard, and
rebalancing publishes a new version of that map. When the corpus drifts or a shard is added, only the
reassigned slots have to move.

Rows with a duplicate or null id also include their text and duplicate index in the hash, so any number of
them are distributed across the slots like other records.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
)

from daybook.llm.frames import (
    deterministic_uniform,
    unused_column_name,
    with_record_keys,
)
from daybook.operators.columns import union_by_name
from daybook.operators.skew import shuffle_partitions
from daybook.scratch import staged
from daybook.warehouse import Field, Table, Warehouse

# Limits the size of the broadcast slot map and offsets, and of the windows computed over them.
MAX_SLOTS = 2**20
SLICES_PER_TASK = 8


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text (zero if null), plus one byte for the record delimiter."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map, stored in the warehouse table `name`.

    The number of `slots` cannot change later. Allow at least 100 per shard at the largest expected shard count.
    """

    warehouse: Warehouse
    name: str = "corpus.slot_map"
    slots: int = 4096

    def __post_init__(self) -> None:
        stored_slots = self.warehouse.mark(self.name, {}).get("slots", self.slots)
        if not 1 <= self.slots <= MAX_SLOTS or stored_slots != self.slots:
            raise ValueError(
                f"{self.name} needs a fixed number of slots up to {MAX_SLOTS}; it has {stored_slots}"
            )

    @property
    def version(self) -> int:
        """The latest version, or zero before the first `rebalance`."""
        return self.warehouse.mark(self.name, {}).get("version", 0)

    def slot_of(self, key: Column) -> Column:
        """Return the virtual slot for a key produced by `with_record_keys`."""
        return pmod(key, self.slots).cast("int")

    def read(self, version: int | None = None) -> DataFrame:
        """Return each `virtual_slot` with its `shard` and its size in `bytes` when the version was created."""
        return self.warehouse.read(self.name, str(version or self.version).__eq__).drop(
            "version"
        )

    def moves(self, since: int) -> DataFrame:
        """Return the slots whose current `shard` differs from their `old_shard` in version `since`."""
        previous = self.read(since).select(
            "virtual_slot", col("shard").alias("old_shard")
        )
        return (
            self.read()
            .join(previous, "virtual_slot")
            .filter(col("shard") != col("old_shard"))
        )

    def rebalance(
        self, docs: DataFrame, num_shards: int, tolerance: float = 0.01
    ) -> int:
        """Publish a map that balances `docs` (doc_id, text) by size across `num_shards`, and return its version.

        No slot moves if every shard is within `tolerance` of the target size. Slots are never split, so a
        record larger than the target size produces an oversized shard.
        """
        if not 1 <= num_shards <= self.slots:
            raise ValueError(f"shards must be from 1 to {self.slots}")
        with self.warehouse.change() as transaction:
            version = self.version + 1
            slot = col("id").cast("int")
            round_robin = (
                docs.sparkSession.range(self.slots)
                .select(slot, slot % num_shards)
                .toDF("virtual_slot", "shard")
            )
            assignments = self.read().drop("bytes") if version > 1 else round_robin
            records = with_record_keys(docs.select("doc_id", "text"), "key")
            sizes = records.groupBy(self.slot_of(col("key")).alias("virtual_slot"))
            sizes = sizes.agg(F.sum(record_size(col("text"))).alias("bytes"))
            with staged(
                assignments.join(sizes, "virtual_slot", "left").fillna(0),
                total=F.sum("bytes"),
            ) as loads:
                rebalanced = _rebalance_slots(
                    loads.rows,
                    num_shards,
                    loads.metrics["total"] / num_shards,
                    tolerance,
                )
                transaction.append(
                    self._table(), rebalanced.withColumn("version", lit(version))
                )
            transaction.mark(self.name, {"version": version, "slots": self.slots})
        return version

    def _table(self) -> Table:
        fields = (
            *(Field(name, "int") for name in ("version", "virtual_slot", "shard")),
            Field("bytes", "bigint"),
        )
        return Table(
            self.name,
            fields,
            ("version", "virtual_slot"),
            lambda: col("version").cast("string"),
        )


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, version: int | None = None
) -> DataFrame:
    """Add `virtual_slot`, `shard` and a gapless, zero-based `position` within the shard to `docs` (doc_id, text).

    Rows are ordered by virtual slot and then by a hash of the record key. They are numbered within slices of
    the hash range, with enough slices to keep all tasks busy, so no task sorts a whole shard. Duplicate rows
    get distinct positions.
    """
    target_slices = min(
        SLICES_PER_TASK * shuffle_partitions(docs.sparkSession), MAX_SLOTS
    )
    key_col, slice_col, offset_col = (
        unused_column_name(docs, prefix) for prefix in ("record", "slice", "offset")
    )
    slices_per_slot = max(1, target_slices // slot_map.slots)
    sort_key = deterministic_uniform(col(key_col))
    slice_id = slot_map.slot_of(col(key_col)) * slices_per_slot + floor(
        sort_key * slices_per_slot
    )
    sliced = with_record_keys(
        docs.drop("virtual_slot", "shard", "position"), key_col
    ).withColumn(slice_col, slice_id)

    counts = (
        sliced.groupBy(slice_col)
        .count()
        .withColumn("virtual_slot", floor(col(slice_col) / slices_per_slot).cast("int"))
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy(slice_col)
    ) - col("count")
    offsets = counts.join(broadcast(slot_map.read(version)), "virtual_slot")
    offsets = offsets.select(
        slice_col, "virtual_slot", "shard", preceding_rows.alias(offset_col)
    )

    index_in_slice = (
        row_number().over(Window.partitionBy(slice_col).orderBy(sort_key, key_col)) - 1
    )
    assigned = sliced.join(broadcast(offsets), slice_col).withColumn(
        "position", col(offset_col) + index_in_slice
    )
    return assigned.drop(key_col, slice_col, offset_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as sorted Parquet files, partitioned by shard."""
    sharded_docs.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _rebalance_slots(
    slots: DataFrame, num_shards: int, target_bytes: float, tolerance: float
) -> DataFrame:
    """Reassign the smallest slots of overloaded shards in proportion to each shard's remaining capacity."""
    size, shard = col("bytes"), col("shard")
    empty_shards = slots.sparkSession.range(num_shards).select(
        col("id").cast("int").alias("shard"), lit(0).alias("bytes")
    )

    def get_remaining_capacity(assigned: DataFrame) -> DataFrame:
        return (
            union_by_name(assigned, empty_shards)
            .groupBy("shard")
            .agg((target_bytes - F.sum("bytes")).alias("bytes"))
        )

    if (
        get_remaining_capacity(slots)
        .filter((F.abs(size) > tolerance * target_bytes) | (shard >= num_shards))
        .isEmpty()
    ):
        return slots

    running_size = F.sum(size).over(
        Window.partitionBy("shard").orderBy(size.desc(), "virtual_slot")
    )
    slots = slots.withColumn(
        "stays",
        (size == 0)
        | (shard < num_shards)
        & ((running_size <= target_bytes) | (running_size == size)),
    )
    valid_shard = when(shard < num_shards, shard).otherwise(
        col("virtual_slot") % num_shards
    )
    retained = slots.filter("stays").select(
        "virtual_slot", valid_shard.alias("shard"), "bytes"
    )

    # Map both the free capacity and the slots to move onto intervals of [0, 1].
    # Each slot goes to the shard whose interval contains the slot's midpoint.
    def cumulative_fraction(order: list[Column], row_offset: float) -> Column:
        return (F.sum(size).over(Window.orderBy(*order)) - row_offset * size) / F.sum(
            size
        ).over(Window.partitionBy())

    interval_starts = (
        get_remaining_capacity(retained)
        .filter(size > 0)
        .select("shard", cumulative_fraction([shard], 1.0).alias("at"))
    )
    midpoint = cumulative_fraction([size.desc(), col("virtual_slot")], 0.5)
    slots_to_move = slots.filter(~col("stays")).select(
        "virtual_slot", "bytes", midpoint.alias("at")
    )
    reassigned = union_by_name(interval_starts, slots_to_move).withColumn(
        "shard", F.max("shard").over(Window.orderBy("at"))
    )
    return retained.unionByName(
        reassigned.filter(col("virtual_slot").isNotNull()).drop("at")
    )
