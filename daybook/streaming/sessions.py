"""Streaming jobs for session data.

Late data is always accepted, so no stream uses a watermark. Per-session jobs keep their state in warehouse
tables, because Spark's state store would permanently pin a hot key to one task. Those tables are bucketed by
session id: each micro-batch reads only the buckets it needs, once, and filters them to its own ids.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, current_timestamp, floor, lit

from daybook.analytics.audience import (
    build_session_activity,
    count_users_and_sessions,
    members,
)
from daybook.analytics.sessions import channel_model, join_incremental, timestamp_model
from daybook.functions.times import hour_number, hour_of_number
from daybook.operators.columns import not_null, union_by_name
from daybook.operators.history import build_version_history
from daybook.operators.keyed import delete_insert, filter_new_keys
from daybook.operators.periods import block_of, union_periods_agg
from daybook.operators.quality import null_rows
from daybook.operators.skew import broadcast_if_small
from daybook.plans.session_import import ImportTables, load_files, parse_listed_files
from daybook.scratch import StagedResult, materialize, stage
from daybook.sources.landing import list_batch_files, small_file_settings, stream_files
from daybook.sources.session_files import deduplicate_session_files
from daybook.sources.session_records import parse_contents
from daybook.streaming.sink import StreamJob
from daybook.tables import (
    CHANNEL,
    LOADED_ON,
    SESSION_SUMMARY,
    SESSIONID,
    TS,
    USERID,
    VALID_TO,
)
from daybook.warehouse import Change, Field, Table, Warehouse
from daybook.warehouse.table import partition_by_hash, partition_by_month

# Each partition spans 30 days: 12 blocks of 60 hours.
BLOCKS_PER_PARTITION = 12
SESSION_BUCKETS_SETTING = "spark.daybook.sessionBuckets"
DEFAULT_SESSION_BUCKETS = 32


def _partition_by_block() -> Column:
    return floor(col("block") / BLOCKS_PER_PARTITION).cast("string")


DISTINCT_CHANNELS = Table(
    "raw.distinct_session_channel",
    (USERID, SESSIONID, CHANNEL),
    key=("sessionid", "userid", "channel"),
)
CHANNELS_WITHOUT_ID = Table(
    "raw.session_channel_without_id", (USERID, CHANNEL, LOADED_ON)
)

LIVE_SUMMARY = SESSION_SUMMARY.named("analytics.live_session_summary")
JOINED_CHANNELS = Table(f"{LIVE_SUMMARY.name}_channels", (USERID, SESSIONID, CHANNEL))
JOINED_TIMESTAMPS = Table(f"{LIVE_SUMMARY.name}_timestamps", (SESSIONID, TS))

HOURLY_COUNTS = Table(
    "analytics.hourly_sessions",
    (
        Field("hour_start", "timestamp_ntz", required=True),
        CHANNEL,
        Field("sessions", "bigint"),
        Field("users", "bigint"),
    ),
    key=("hour_start", "channel"),
    partition=partition_by_month("hour_start"),
)
HOURLY_CHANNELS = Table(f"{HOURLY_COUNTS.name}_channels", (USERID, SESSIONID, CHANNEL))
HOURLY_MEMBERS = Table(
    f"{HOURLY_COUNTS.name}_members",
    (
        CHANNEL,
        Field("block", "int", required=True),
        USERID,
        Field("sessionid", "string"),
        Field("mask", "bigint"),
    ),
    partition=_partition_by_block,
)

TIMESTAMP_HISTORY = Table(
    "snapshot.session_timestamp_history",
    (
        SESSIONID,
        Field("valid_from", "timestamp_ntz", required=True),
        VALID_TO,
        Field("version_no", "int"),
        Field("first_loaded_on", "date"),
    ),
    key=("sessionid", "valid_from"),
)


def load_listed_files(
    warehouse: Warehouse, files_df: DataFrame, schema: str = "raw"
) -> StreamJob:
    """Ingest each valid file from a stream of file contents exactly once, and quarantine the rest."""
    tables = ImportTables.create(warehouse, schema)

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        load_files(change, tables, parse_contents(batch_df), whole_drops=False)

    return StreamJob(warehouse, f"{schema}.listed_session_files", files_df, write_batch)


def load_landed_files(
    warehouse: Warehouse, landing_path: str, schema: str = "raw"
) -> StreamJob:
    """Like `load_listed_files`, but for CSV files of any size as they arrive in a landing directory."""
    tables = ImportTables.create(warehouse, schema)

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        listing = list_batch_files(batch_df, landing_path)
        parsed_dfs = parse_listed_files(
            listing, deduplicate_session_files(listing.files.rows)
        )
        load_files(change, tables, union_by_name(*parsed_dfs), whole_drops=False)

    files_df = stream_files(warehouse.spark, landing_path)
    settings = small_file_settings(warehouse.spark)
    return StreamJob(
        warehouse,
        f"{schema}.arrived_session_files",
        files_df,
        write_batch,
        source_settings=settings,
    )


def deduplicate_channels(warehouse: Warehouse, channels_df: DataFrame) -> StreamJob:
    """Append each distinct channel row once, and quarantine rows with a null session id.

    The state store tracks seen rows, so a micro-batch never reads the target table. Unlike `dropDuplicates`, an
    aggregation collapses duplicates before the shuffle. A row is new if it has appeared in only one micro-batch.
    """
    warehouse.create(DISTINCT_CHANNELS, CHANNELS_WITHOUT_ID)

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        change.append(DISTINCT_CHANNELS, channel_model(batch_df))
        change.append(
            CHANNELS_WITHOUT_ID, null_rows(batch_df, "sessionid").drop("sessionid")
        )

    # In a streaming query, `current_timestamp` is the micro-batch timestamp, which is stable across retries.
    grouped = (
        channel_model(channels_df)
        .withColumn("batch", current_timestamp())
        .groupBy(*DISTINCT_CHANNELS.key)
    )
    new_df = (
        grouped.agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    stream_df = union_by_name(new_df, null_rows(channels_df, "sessionid"))
    return StreamJob(
        warehouse, DISTINCT_CHANNELS.name, stream_df, write_batch, stateful=True
    )


def join_sessions(
    warehouse: Warehouse, channels_df: DataFrame, timestamps_df: DataFrame
) -> StreamJob:
    """Join the two streams incrementally, appending each match to the summary as soon as both sides arrive."""
    warehouse.create(LIVE_SUMMARY)
    tables = _ensure_bucketed_table(warehouse, JOINED_CHANNELS), _ensure_bucketed_table(
        warehouse, JOINED_TIMESTAMPS
    )

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        new_dfs = channel_model(batch_df.filter("is_channel")), timestamp_model(
            batch_df.filter(~col("is_channel"))
        )
        session_ids = _stage_session_ids(batch_df, tables[0])
        change.append(
            LIVE_SUMMARY,
            join_incremental(
                *(_read_session_rows(change, table, session_ids) for table in tables),
                *new_dfs,
            ),
        )
        for table, new_df in zip(tables, new_dfs):
            change.append(table, new_df)

    stream_df = union_by_name(
        channel_model(channels_df).withColumn("is_channel", lit(True)),
        timestamp_model(timestamps_df).withColumn("is_channel", lit(False)),
    )
    return StreamJob(warehouse, LIVE_SUMMARY.name, stream_df, write_batch)


def count_hourly_sessions(
    warehouse: Warehouse, channels_df: DataFrame, timestamps_df: DataFrame
) -> StreamJob:
    """Maintain exact session and user counts per hour and channel, from streaming timestamps and static channels.

    The active hours of each user and session are appended as bitmasks. A micro-batch recomputes only the hour
    blocks it affects. `channels_df` is loaded into a bucketed lookup table once, when the stream starts.
    """
    warehouse.create(HOURLY_COUNTS, HOURLY_MEMBERS)
    lookup_table = _ensure_bucketed_table(warehouse, HOURLY_CHANNELS)
    with warehouse.change() as change:
        change.replace(lookup_table, channel_model(channels_df).distinct())

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        lookup_df = _read_session_rows(
            change, lookup_table, _stage_session_ids(batch_df, lookup_table)
        )
        change.append(
            HOURLY_MEMBERS,
            members(
                build_session_activity(lookup_df, batch_df, hour_number), "channel"
            ),
        )
        # Both sets are small enough to collect: a year has only 146 blocks.
        blocks_df = batch_df.select(block_of(hour_number(col("ts"))))
        blocks, partitions = blocks_df.agg(
            collect_set("block"), collect_set(_partition_by_block())
        ).first()
        affected_df = change.read(
            HOURLY_MEMBERS, lambda value: value in partitions
        ).filter(col("block").isin(blocks))
        members_df = affected_df.groupBy("channel", "block", "userid", "sessionid").agg(
            union_periods_agg()
        )
        counts_df = count_users_and_sessions(members_df, "channel").withColumn(
            "hour_start", hour_of_number(col("period"))
        )
        change.upsert(HOURLY_COUNTS, counts_df.drop("period"), _replace_hours)

    return StreamJob(
        warehouse, HOURLY_COUNTS.name, timestamp_model(timestamps_df), write_batch
    )


def update_timestamp_history(
    warehouse: Warehouse, timestamps_df: DataFrame
) -> StreamJob:
    """Maintain an SCD Type 2 history with one version per session and timestamp.

    Late-arriving timestamps are inserted between existing versions. History is rebuilt only for the sessions
    in a micro-batch, and only buckets with a changed version are rewritten.
    """
    history_table = _ensure_bucketed_table(warehouse, TIMESTAMP_HISTORY)
    columns = ["sessionid", "valid_from", "first_loaded_on"]

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        affected_df = _read_session_rows(
            change, history_table, _stage_session_ids(batch_df, history_table)
        )
        versions_df = build_version_history(
            union_by_name(affected_df.select(*columns), batch_df),
            "sessionid",
            "first_loaded_on",
        )
        change.upsert(
            history_table,
            filter_new_keys(versions_df, affected_df, history_table.columns),
            delete_insert,
        )

    stream_df = (
        not_null(timestamps_df, "sessionid", "ts")
        .select("sessionid", "ts", "loaded_on")
        .toDF(*columns)
    )
    return StreamJob(warehouse, TIMESTAMP_HISTORY.name, stream_df, write_batch)


def _ensure_bucketed_table(warehouse: Warehouse, table: Table) -> Table:
    """Return the table bucketed by session id. Create it if missing, and rebucket it if the bucket count changed."""
    marker_key = f"buckets/{table.name}"
    num_buckets = int(
        warehouse.spark.conf.get(
            SESSION_BUCKETS_SETTING,
            str(warehouse.mark(marker_key, DEFAULT_SESSION_BUCKETS)),
        )
    )
    table = replace(table, partition=partition_by_hash("sessionid", num_buckets))
    with warehouse.change() as change:
        change.create(table)
        if (
            warehouse.mark(marker_key) != num_buckets
            and table.name in warehouse.tables()
        ):
            change.replace(table, change.read(table))
        change.mark(marker_key, num_buckets)
    return table


def _stage_session_ids(batch: DataFrame, table: Table) -> StagedResult:
    return stage(
        batch.select("sessionid").distinct(), buckets=collect_set(table.partition())
    )


def _read_session_rows(
    change: Change, table: Table, session_ids: StagedResult
) -> DataFrame:
    """Read the stored rows for the given session ids.

    The join is the last step before the write, so adaptive query execution can split a skewed key.
    """
    stored_df = change.read(table, set(session_ids.metrics["buckets"]).__contains__)
    return materialize(
        stored_df.join(
            broadcast_if_small(session_ids.rows, session_ids.count),
            "sessionid",
            "left_semi",
        )
    )


def _replace_hours(stored: DataFrame, batch: DataFrame, _key: list[str]) -> DataFrame:
    """Replace all rows for each hour in the batch, including null channels, since hours are recomputed in full."""
    return delete_insert(stored, batch, ["hour_start"])
