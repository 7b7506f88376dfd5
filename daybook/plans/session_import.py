"""Load session CSV files into the raw tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    pmod,
    struct,
    when,
)

from daybook.operators.columns import union_by_name
from daybook.operators.keyed import delete_insert, anti_join
from daybook.plans.outcome import MAX_EXAMPLES, Outcome, report
from daybook.scratch import materialize, stage, stage_result, staged, temporary_scratch
from daybook.session import defaults
from daybook.sources.landing import (
    FileListing,
    list_files,
    read_lines,
    small_file_settings,
)
from daybook.sources.session_files import (
    CHANNEL_FILE,
    FILE_KEY,
    FILE_NAMES,
    FILE_METADATA_COLUMNS,
    TIMESTAMP_FILE,
    deduplicate_session_files,
)
from daybook.sources.session_records import (
    FIELDS,
    bad_records,
    good_records,
    parse_header_layouts,
    parse_by_header,
    parse_by_position,
    parse_landed,
)
from daybook.tables import DROP_ID, REASON, SESSION_CHANNELS, SESSION_TIMESTAMPS
from daybook.warehouse import Change, Field, Table, Warehouse

LOADED, REFUSED = "loaded", "refused"

# Partition by drop ID range so each load rewrites only a small part of the ledger and quarantine tables.
DROPS_PER_RANGE = 1000
RANGE_PARTITIONS = 1024


def _drop_range_partition() -> Column:
    return pmod(floor(col("drop_id") / DROPS_PER_RANGE), RANGE_PARTITIONS).cast(
        "string"
    )


_FILE_NAME = Field("file_name", "string", required=True)

FILE_LEDGER = Table(
    "raw.session_file_ledger",
    (
        DROP_ID,
        _FILE_NAME,
        Field("status", "string", required=True),
        Field("bad_records", "bigint"),
        Field("file_bytes", "bigint"),
        Field("modified_at", "timestamp"),
    ),
    key=("drop_id", "file_name"),
    partition=_drop_range_partition,
)
BAD_RECORDS = Table(
    "raw.session_bad_records",
    (
        DROP_ID,
        _FILE_NAME,
        Field("line_no", "bigint"),
        REASON,
        Field("record_text", "string"),
    ),
    key=("drop_id", "file_name", "line_no"),
    partition=_drop_range_partition,
)


@dataclass(frozen=True)
class ImportTables:
    """Target tables for a session import."""

    channels: Table
    timestamps: Table
    ledger: Table
    bad_records: Table

    @classmethod
    def create(cls, warehouse: Warehouse, schema: str) -> Self:
        """Return the import tables in `schema`, creating any that do not exist."""
        tables = [
            table.in_schema(schema)
            for table in (
                SESSION_CHANNELS,
                SESSION_TIMESTAMPS,
                FILE_LEDGER,
                BAD_RECORDS,
            )
        ]
        warehouse.create(*tables)
        return cls(*tables)

    @property
    def by_file(self) -> dict[str, Table]:
        return {CHANNEL_FILE: self.channels, TIMESTAMP_FILE: self.timestamps}


def import_drops(
    warehouse: Warehouse,
    landing: str,
    schema: str = "raw",
    run_ts: datetime | None = None,
) -> Outcome:
    """Atomically load each new file drop in `landing`, rejecting drops with a missing file or a bad record.

    A drop is read only if one of its files is new or has changed since it was rejected, so corrected
    files are picked up automatically on the next run.
    """
    tables = ImportTables.create(warehouse, schema)
    spark = warehouse.spark
    counts = {table.short_name: 0 for table in tables.by_file.values()}
    with (
        defaults(spark, small_file_settings(spark)),
        temporary_scratch(),
        warehouse.change(run_ts) as change,
    ):
        listing = list_files(spark, landing)
        if parsed_batches := parse_listed_files(
            listing, _find_pending_files(listing.files.rows, change.read(tables.ledger))
        ):
            # Union the batches to avoid rewriting the ledger and quarantine tables once per batch.
            counts = load_files(
                change, tables, union_by_name(*parsed_batches), whole_drops=True
            )

    rejected_drops = (
        _filter_by_status(warehouse.read(tables.ledger), REFUSED)
        .select("drop_id")
        .distinct()
    )
    examples = [
        row.drop_id
        for row in rejected_drops.orderBy(desc("drop_id")).take(MAX_EXAMPLES)
    ]
    findings = (
        [f"refused drops include {examples}; {tables.ledger.name} lists them all"]
        if examples
        else []
    )
    return report(tables.ledger.name, findings=findings, **counts)


def parse_listed_files(listing: FileListing, files: DataFrame) -> list[DataFrame]:
    """Parse and stage `files` in batches. They must be a subset of the listing after `deduplicate_session_files`."""
    return [
        stage_result(partial(parse_landed, text)).rows
        for _, text in listing.read(files, ["drop_id"], read_lines)
    ]


def load_files(
    change: Change, tables: ImportTables, parsed_lines: DataFrame, whole_drops: bool
) -> dict[str, int]:
    """Append valid, not yet loaded files from the materialized `parsed_lines`, and reject invalid files.

    If `whole_drops` is set, a file loads only if the other file in its drop is also valid. The ledger is updated
    in the same transaction as the data, so no file is loaded twice. Returns the appended row count per table.
    """
    metadata_aggs = [F.max(column).alias(column) for column in FILE_METADATA_COLUMNS]
    files = parsed_lines.groupBy(*FILE_KEY).agg(
        count("reason").alias("bad_records"), *metadata_aggs
    )
    with temporary_scratch():
        staged_files = stage(files, ranges=collect_set(_drop_range_partition()))
        partitions = staged_files.metrics["ranges"]
        loaded_files = _filter_by_status(
            change.read(tables.ledger, partitions.__contains__), LOADED
        )
        file_statuses = materialize(
            _classify_files(
                anti_join(staged_files.rows, loaded_files, FILE_KEY),
                loaded_files,
                whole_drops,
            )
        )
        invalid_records = bad_records(parsed_lines).join(
            file_statuses, FILE_KEY, "left_semi"
        )
        change.rewrite(
            tables.ledger,
            partitions,
            lambda existing: delete_insert(existing, file_statuses, FILE_KEY),
        )
        change.rewrite(
            tables.bad_records,
            partitions,
            lambda existing: union_by_name(
                anti_join(existing, staged_files.rows, FILE_KEY), invalid_records
            ),
        )

        accepted_lines = parsed_lines.join(
            _filter_by_status(file_statuses, LOADED), FILE_KEY, "left_semi"
        )
        return {
            table.short_name: change.append(
                table, good_records(accepted_lines, file_name)
            )
            for file_name, table in tables.by_file.items()
        }


def append_by_header(
    warehouse: Warehouse,
    lines: DataFrame,
    schema: str = "raw",
    run_ts: datetime | None = None,
) -> Outcome:
    """Append new channel files by header, allowing reordered or missing columns and skipping only bad records."""
    tables = ImportTables.create(warehouse, schema)
    lines = lines.filter(col("file_name") == CHANNEL_FILE)
    with warehouse.change(run_ts) as change:
        loaded_files = _filter_by_status(change.read(tables.ledger), LOADED)
        with (
            staged(
                anti_join(
                    parse_header_layouts(lines, CHANNEL_FILE), loaded_files, FILE_KEY
                )
            ) as layouts,
            staged(
                parse_by_header(lines, layouts.rows), bad=count("reason")
            ) as parsed_lines,
        ):
            appended_count = change.append(
                tables.channels, good_records(parsed_lines.rows, CHANNEL_FILE)
            )
            files = parsed_lines.rows.groupBy(*FILE_KEY).agg(
                count("reason").alias("bad_records")
            )
            change.upsert(
                tables.ledger, files.withColumn("status", lit(LOADED)), delete_insert
            )
    return report(
        tables.channels.name,
        rows_appended=appended_count,
        records_left_out=parsed_lines.metrics["bad"],
    )


def quarantine_bad_records(
    warehouse: Warehouse, lines: DataFrame, table: Table = BAD_RECORDS
) -> Outcome:
    """Overwrite `table` with every record that would cause its file to be rejected, without loading any files."""
    with warehouse.change() as change:
        bad_count = change.replace(table, bad_records(parse_by_position(lines)))
    return report(table.name, bad_records=bad_count)


def read_loaded_records(warehouse: Warehouse, schema: str = "raw") -> DataFrame:
    """Return the union of both raw tables, with each row's table name in `target`."""
    tables = ImportTables.create(warehouse, schema).by_file.values()
    records = union_by_name(
        *(
            warehouse.read(table).withColumn("target", lit(table.short_name))
            for table in tables
        )
    )
    return records.select("target", "drop_id", *FIELDS)


def file_report(warehouse: Warehouse, schema: str = "raw") -> DataFrame:
    """Return the ledger with each file's current row and distinct session counts in its target table."""
    tables = ImportTables.create(warehouse, schema)
    loaded_dfs = (
        warehouse.read(table).withColumn("file_name", lit(name))
        for name, table in tables.by_file.items()
    )
    grouped = union_by_name(*loaded_dfs).groupBy(*FILE_KEY)
    counts = grouped.agg(
        count("*").alias("rows_loaded"),
        count_distinct("sessionid").alias("distinct_sessions"),
    )
    return (
        warehouse.read(tables.ledger)
        .drop(*FILE_METADATA_COLUMNS)
        .join(counts, FILE_KEY, "left")
        .fillna(0)
    )


def _find_pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the unloaded files from drops where at least one of them is new or modified."""
    files = deduplicate_session_files(listing)
    tracked_files = ledger.select(
        *FILE_KEY, "status", struct(*FILE_METADATA_COLUMNS).alias("stamp")
    )
    unloaded_files = files.join(tracked_files, FILE_KEY, "left").filter(
        ~col("status").eqNullSafe(LOADED)
    )
    has_changes = bool_or(
        ~struct(*FILE_METADATA_COLUMNS).eqNullSafe(col("stamp"))
    ).over(Window.partitionBy("drop_id"))
    return unloaded_files.withColumn("has_news", has_changes).filter("has_news")


def _classify_files(
    files: DataFrame, loaded_files: DataFrame, whole_drops: bool
) -> DataFrame:
    """Assign a load `status` to each file. Previously loaded files count as valid when checking drop completeness."""
    is_valid = col("bad_records") == 0
    if not whole_drops:
        return files.withColumn("status", when(is_valid, LOADED).otherwise(REFUSED))
    is_new = col("status").isNull()
    is_complete = count_if(is_valid | ~is_new).over(
        Window.partitionBy("drop_id")
    ) == len(FILE_NAMES)
    file_statuses = union_by_name(files, loaded_files).withColumn(
        "status", when(is_new, when(is_complete, LOADED).otherwise(REFUSED))
    )
    return file_statuses.filter(col("status").isNotNull())


def _filter_by_status(ledger: DataFrame, status: str) -> DataFrame:
    return ledger.filter(col("status") == status)
