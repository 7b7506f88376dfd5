"""Exactly-once streaming sink that writes micro-batches to the warehouse."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.scratch import materialize, temporary_scratch
from daybook.session import defaults
from daybook.warehouse import Change, Warehouse

# Without a watermark, state outgrows memory. Keep it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each of its micro-batches to the warehouse.

    Spark replays an interrupted micro-batch. The batch id is committed atomically with the data, so a replay
    of a committed batch is detected and writes nothing. The checkpoint is stored in the warehouse, because
    batch ids are only meaningful relative to it. The small directories that micro-batches produce are
    compacted as they accumulate.

    A `stateful` job aggregates in update mode, so its micro-batches contain the updated groups. A file source
    rereads the session config on every micro-batch, so callers of `start` should keep `source_settings` applied
    while the query runs.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    apply: Callable[[Change, DataFrame], None]
    stateful: bool = False
    source_settings: Mapping[str, str] = field(default_factory=dict)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        with defaults(self.rows.sparkSession, self.source_settings):
            self.start(availableNow=True).awaitTermination()

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start the query in the background with the given trigger, e.g. `processingTime="5 minutes"`."""
        with defaults(self.rows.sparkSession, STATE_SETTINGS if self.stateful else {}):
            return (
                self.rows.writeStream.outputMode(
                    "update" if self.stateful else "append"
                )
                .option(
                    "checkpointLocation",
                    self.warehouse.folder.path(f"_streams/{self.name}"),
                )
                .foreachBatch(self.process_batch)
                .trigger(**trigger_options)
                .start()
            )

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        marker_key = f"streams/{self.name}"
        with temporary_scratch():
            if self.stateful:
                # State is committed as the batch is consumed, so read it once and in full, even on a replay.
                batch_df = materialize(batch_df)
            if batch_id > self.warehouse.mark(marker_key, -1):
                with self.warehouse.change() as change:
                    self.apply(change, batch_df)
                    for table_name in change.changed_tables():
                        change.compact(table_name)
                    change.mark(marker_key, batch_id)
