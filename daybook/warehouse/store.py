"""Atomic table commits on plain Parquet.

Overwriting Parquet in place leaves a table empty or partially written if the job fails. Instead, Spark always
writes to a new directory, and a small JSON manifest lists the directories that make up each table. A commit
adds the next manifest. This atomically updates any number of tables, along with the progress markers
that make retries idempotent, without affecting readers of earlier versions.
"""

import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_if, lit

from daybook.folders import Folder, UniqueFolder
from daybook.functions.times import utc_now
from daybook.scratch import staged
from daybook.warehouse.catalog import run_sql, quote_table_name
from daybook.warehouse.table import ConstraintViolation, Table, quoted
from daybook.warehouse.versions import State, VersionLog

PARTITION_COLUMN = "in_partition"
MAX_FOLDERS = 16

PartitionFilter = Callable[[str], bool]


class ConcurrentChange(RuntimeError):
    """A concurrent commit modified the same table or marker. This change was not committed; retry it."""


class Warehouse:
    """A collection of tables stored under one root location.

    Instances are thread-safe. Writes from multiple processes are safe only on file systems where a rename
    fails if the destination exists, such as HDFS.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._versions = VersionLog(Folder(spark, self.folder.path("_versions")))
        self._lock = threading.RLock()

    def tables(self) -> list[str]:
        return sorted(self._current()["tables"])

    def views(self) -> list[str]:
        return sorted(self._current()["views"])

    def folders(self, table: Table | str) -> dict[str, str | None]:
        """Return the table's current Parquet directories, mapped to their partition values."""
        return dict(_get_table_entry(self._current(), table)["folders"])

    def read(
        self, table: Table | str, partitions: PartitionFilter | None = None
    ) -> DataFrame:
        """Read the latest committed table or view. `partitions` only prunes directories; it does not filter rows."""
        state = self._current()
        if isinstance(table, str) and table in state["views"]:
            return run_sql(self.spark, state, f"TABLE {quote_table_name(table)}")
        return _read(self.spark, _get_table_entry(state, table), partitions)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query with all committed tables and views registered in the catalog by name."""
        return run_sql(self.spark, self._current(), query)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last committed value of the progress marker `name`."""
        return self._current()["marks"].get(name, default)

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables. Existing tables are unchanged."""
        with self.change() as change:
            for table in tables:
                change.create(table)

    def adopt(self, table: Table, path: str) -> None:
        """Create a table over existing Parquet files if it is missing. The files are never copied or modified."""
        with self.change() as change:
            change.create(table, start_from=path)

    @contextmanager
    def change(self, run_ts: datetime | None = None) -> Iterator["Change"]:
        """Open a transaction that commits atomically when the block exits, or rolls back if it raises."""
        base_state = self._current()
        change = Change(self, base_state, run_ts or utc_now())
        try:
            yield change
        except BaseException:
            change.discard()
            raise
        try:
            self._publish(base_state, change.state)
        except ConcurrentChange:
            change.discard()
            raise

    def _current(self) -> State:
        with self._lock:
            return self._versions.latest()

    def _publish(self, base_state: State, new_state: State) -> None:
        with self._lock:
            committed = new_state == base_state
            while not committed:
                committed = self._versions.add(
                    _rebase_state(base_state, new_state, self._current())
                )


class Change:
    """A transaction whose writes are invisible to warehouse readers until `Warehouse.change` commits them."""

    def __init__(self, warehouse: Warehouse, state: State, run_ts: datetime):
        self.state = _copy(state)
        self._before = state
        self._warehouse = warehouse
        self._run_ts = run_ts
        self._made: list[UniqueFolder] = []

    def read(
        self, table: Table | str, partitions: PartitionFilter | None = None
    ) -> DataFrame:
        """Read the table, including this transaction's uncommitted writes."""
        return _read(
            self._warehouse.spark, _get_table_entry(self.state, table), partitions
        )

    def mark(self, name: str, value: Any) -> None:
        """Set a progress marker to any JSON value. It is committed atomically with the data."""
        self.state["marks"][name] = value

    def create(self, table: Table, start_from: str | None = None) -> None:
        """Like `reset`, but only if the table does not exist."""
        if table.name not in self.state["tables"]:
            self.reset(table, start_from)

    def reset(self, table: Table, start_from: str | None = None) -> None:
        """Replace the table with an empty one, or with the existing Parquet at `start_from`."""
        self._point(
            table,
            (
                {Folder(self._warehouse.spark, start_from).location: None}
                if start_from
                else {}
            ),
        )

    def define_view(self, name: str, query: str) -> None:
        """Define a non-materialized view that can be queried through `Warehouse.sql`.

        The query is analyzed first, so the tables it references must already be committed.
        """
        self._warehouse.sql(query)
        self.state["views"][name] = query

    def swap(self, first_name: str, second_name: str) -> None:
        """Swap the data and schemas of two tables by name. This is a metadata-only operation."""
        tables = self.state["tables"]
        tables[first_name], tables[second_name] = (
            tables[second_name],
            tables[first_name],
        )

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table with `rows` and, like the other write methods, return the input row count."""
        return self._write(table, rows, kept={})

    def append(self, table: Table, rows: DataFrame) -> int:
        return self._write(table, rows, kept=self._folders(table))

    def rewrite(
        self,
        table: Table,
        partition_values: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Rewrite the given partitions by applying `transform` to their rows, leaving other partitions untouched.

        Rows that are not yet partitioned, such as those registered with `adopt`, also go through `transform`.
        Output rows that belong to another partition are appended to it.
        """
        affected = set(partition_values)
        kept = {
            path: value
            for path, value in self._folders(table).items()
            if value and value not in affected
        }
        return self._write(
            table, transform(self.read(table, affected.__contains__)), kept
        )

    def upsert(
        self,
        table: Table,
        batch_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
    ) -> int:
        """Apply `merge(stored_df, batch_df, key)` to the partitions the batch affects. An empty batch is a no-op.

        A row's key must determine its partition.
        """
        batch_df = table.conform(batch_df, self._run_ts)
        key = list(table.key)
        if not self._folders(table):
            return self.append(table, merge(self.read(table), batch_df, key))
        partition_expr = table.partition() if table.partition else lit("all")
        with staged(batch_df, labels=collect_set(partition_expr)) as updates:
            if updates.count:
                self.rewrite(
                    table,
                    updates.metrics["labels"],
                    lambda stored_df: merge(stored_df, updates.rows, key),
                )
            return updates.count

    def compact(self, name: str, most_folders: int = MAX_FOLDERS) -> int:
        """Compact small directories in each partition that exceeds `most_folders`. Return the rewritten row count.

        A directory larger than all smaller ones combined is skipped, which limits write amplification.
        """
        paths_by_partition = defaultdict(list)
        rewritten_count = 0
        for path, partition in _get_table_entry(self.state, name)["folders"].items():
            paths_by_partition[partition].append(path)
        for partition, paths in paths_by_partition.items():
            if len(paths) > most_folders:
                entry, small_paths = _get_table_entry(self.state, name), self._small(
                    paths, most_folders // 2
                )
                df = _read(
                    self._warehouse.spark,
                    entry | {"folders": dict.fromkeys(small_paths)},
                    None,
                )
                table = replace(
                    Table.shaped_like(name, df),
                    partition=partial(lit, partition) if partition else None,
                )
                kept = {
                    path: value
                    for path, value in entry["folders"].items()
                    if path not in small_paths
                }
                rewritten_count += self._write(table, df.hint("rebalance"), kept)
        return rewritten_count

    def changed_tables(self) -> list[str]:
        return [
            name
            for name, entry in self.state["tables"].items()
            if entry != self._before["tables"].get(name)
        ]

    def new_folder(self, name: str) -> UniqueFolder:
        """Return a new, unique directory under `name` in the warehouse. It is deleted on rollback."""
        self._made.append(
            UniqueFolder(self._warehouse.spark, self._warehouse.folder.path(name))
        )
        return self._made[-1]

    def discard(self) -> None:
        """Roll back all pending changes and delete the directories they created."""
        self.state = _copy(self._before)
        for folder in self._made:
            folder.remove()

    def _folders(self, table: Table) -> dict[str, str | None]:
        self.create(table)
        entry = _get_table_entry(self.state, table)
        if not entry["columns"].items() <= _get_column_types(table).items():
            raise ValueError(
                f"{table.name} is stored with other columns: {entry['columns']}"
            )
        return entry["folders"]

    def _small(self, paths: list[str], max_skipped: int) -> set[str]:
        candidates = sorted(
            (Folder(self._warehouse.spark, path).size(), path) for path in paths
        )
        while len(paths) - len(candidates) < max_skipped and 2 * candidates[-1][
            0
        ] > sum(size for size, _ in candidates):
            candidates.pop()
        return {path for _, path in candidates}

    def _point(self, table: Table, folders: dict[str, str | None]) -> None:
        self.state["tables"][table.name] = {
            "columns": _get_column_types(table),
            "folders": folders,
        }

    def _write(self, table: Table, rows: DataFrame, kept: dict[str, str | None]) -> int:
        folder = self.new_folder(table.name.replace(".", "/"))
        rows = table.conform(rows, self._run_ts)
        partition_columns = [PARTITION_COLUMN] if table.partition else []
        if table.partition:
            # Rebalancing splits a large partition over many tasks and keeps a small one in one file.
            rows = rows.withColumn(PARTITION_COLUMN, table.partition()).hint(
                "rebalance", PARTITION_COLUMN
            )
        observation = Observation()
        violation_aggs = [
            count_if(condition).alias(rule)
            for rule, condition in table.violations().items()
        ]
        rows = rows.observe(observation, F.count("*").alias("rows"), *violation_aggs)
        rows.write.partitionBy(*partition_columns).parquet(folder.location)

        metrics = dict(observation.get)
        row_count = metrics.pop("rows")
        if violations := {rule: count for rule, count in metrics.items() if count}:
            folder.remove()
            raise ConstraintViolation(
                f"rows for {table.name} break its rules: {violations}"
            )
        if not row_count:
            folder.remove()
        self._point(table, kept | (_labelled(folder) if row_count else {}))
        return row_count


def _copy(state: State) -> State:
    return {section: dict(entries) for section, entries in state.items()}


def _rebase_state(base_state: State, new_state: State, latest_state: State) -> State:
    """Apply the diff from `base_state` to `new_state` onto `latest_state`. Raise `ConcurrentChange` on conflict."""
    state = _copy(latest_state)
    for section, entries in new_state.items():
        for name, entry in entries.items():
            if entry != base_state[section].get(name):
                if state[section].get(name) != base_state[section].get(name):
                    raise ConcurrentChange(name)
                state[section][name] = entry
    return state


def _get_column_types(table: Table) -> dict[str, str]:
    return {field.name: field.type for field in table.fields}


def _get_table_entry(state: State, table: Table | str) -> dict[str, Any]:
    name = table if isinstance(table, str) else table.name
    if name not in state["tables"]:
        raise LookupError(f"the warehouse has no table {name}")
    return state["tables"][name]


def _labelled(folder: Folder) -> dict[str, str | None]:
    """Map each partition directory to its partition value, or `folder` itself to None if it is unpartitioned."""
    prefix = f"{PARTITION_COLUMN}="
    partition_dirs = [name for name in folder.names() if name.startswith(prefix)]
    return {
        folder.path(name): name.removeprefix(prefix) for name in partition_dirs
    } or {folder.location: None}


def _read(
    spark: SparkSession, entry: dict[str, Any], partitions: PartitionFilter | None
) -> DataFrame:
    columns = entry["columns"].items()
    paths = [
        path
        for path, value in entry["folders"].items()
        if not (partitions and value) or partitions(value)
    ]
    if not paths:
        return (
            spark.range(0)
            .select(*(lit(None).cast(dtype).alias(name) for name, dtype in columns))
            .limit(0)
        )
    return spark.read.schema(
        ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns)
    ).parquet(*paths)
