"""Recurrences and model fits that SQL cannot express, vectorized over many daily time series.

Spark partitions by series and sorts within partitions. Each task then processes blocks of complete
series with numpy. A daily series has at most one row per date, so its length is bounded by the date
range regardless of the table size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybook.operators.workers import map_batches

BLOCK_ROWS = 200_000


class SeriesBlock:
    """Complete series stored contiguously. Per-series arrays are ordered by descending series length."""

    def __init__(self, table: pa.Table, starts: np.ndarray):
        lengths = np.diff(starts, append=table.num_rows)
        longest_first = np.argsort(-lengths, kind="stable")
        self.table = table
        self.starts = starts[longest_first]
        self.lengths = lengths[longest_first]

    def values(self, column: str) -> np.ndarray:
        return self.table[column].to_numpy()

    def steps(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield a slice of the series still active and their row indices, for each step after the first row."""
        offsets = np.arange(1, self.lengths[0])
        for offset, num_active in zip(
            offsets, np.searchsorted(-self.lengths, -offsets)
        ):
            yield slice(num_active), self.starts[:num_active] + offset

    def with_row_values(self, key: list[str], **columns: np.ndarray) -> pa.Table:
        """Return the `key` columns of every row, followed by `columns`, which have one value per row."""
        return pa.table({name: self.table[name] for name in key} | columns)

    def with_series_values(self, key: list[str], **columns: np.ndarray) -> pa.Table:
        """Return the `key` columns of each series' last row, followed by `columns`, which have one value per series."""
        last_rows = self.starts + self.lengths - 1
        return pa.table(
            {name: self.table[name].take(last_rows) for name in key} | columns
        )


def map_series(
    df: DataFrame,
    key: str,
    order: str,
    block_fn: Callable[[SeriesBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `block_fn` to blocks of complete series, each sorted by `order`. `key` must not be null."""
    block_rows = BLOCK_ROWS

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_series_blocks(batches, key, block_rows):
            yield from block_fn(block).to_batches()

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, order), process_partition, schema
    )


def _iter_series_blocks(
    batches: Iterator[pa.RecordBatch], key: str, block_rows: int
) -> Iterator[SeriesBlock]:
    buffer, rows_since_flush = [], 0
    for batch in batches:
        buffer.append(batch)
        rows_since_flush += batch.num_rows
        if rows_since_flush >= block_rows:
            table = pa.Table.from_batches(buffer)
            starts = _series_start_offsets(table[key])
            # Keep the last series buffered, as it may continue in the next batch.
            if len(starts) > 1:
                yield SeriesBlock(table.slice(0, starts[-1]), starts[:-1])
            buffer, rows_since_flush = table.slice(starts[-1]).to_batches(), 0
    if any(batch.num_rows for batch in buffer):
        table = pa.Table.from_batches(buffer)
        yield SeriesBlock(table, _series_start_offsets(table[key]))


def _series_start_offsets(keys: pa.ChunkedArray) -> np.ndarray:
    key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy()
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])
