"""Publish the session summary with strict validation, with deduplication, directly from files, or incrementally."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from daybook.analytics.sessions import (
    get_sessions_with_conflict_flag,
    union_sides,
    join_incremental,
    get_latest_deliveries,
    session_summary,
    select_summary_rows,
)
from daybook.functions.times import date_literal
from daybook.operators.columns import not_null, union_by_name
from daybook.operators.keyed import except_all
from daybook.operators.skew import broadcast_if_small, lookup_join
from daybook.plans.outcome import SKIPPED, Outcome, report
from daybook.plans.publish import validate_and_publish, replace_with_unique_key
from daybook.plans.session_import import BAD_RECORDS
from daybook.scratch import staged
from daybook.sources.session_files import CHANNEL_FILE, TIMESTAMP_FILE
from daybook.sources.session_records import bad_records, good_records
from daybook.tables import (
    CHANNEL,
    LOADED_ON,
    REASON,
    SESSION_CHANNELS,
    SESSION_SUMMARY,
    SESSION_TIMESTAMPS,
    SESSIONID,
    TS,
    USERID,
)
from daybook.warehouse import Field, Table, Warehouse

LATEST_SUMMARY = SESSION_SUMMARY.named("analytics.session_summary_latest").with_fields(
    Field("superseded", "bigint")
)
EXCLUDED_SESSION_ROWS = Table(
    "analytics.session_rows_set_aside",
    (
        Field("found_in", "string", required=True),
        USERID,
        Field("sessionid", "string"),
        CHANNEL,
        TS,
        LOADED_ON,
        Field("copies", "bigint", required=True),
        REASON,
    ),
)
INCREMENTAL_SUMMARY = SESSION_SUMMARY.named(
    "analytics.session_summary_incremental"
).with_fields(Field("available_on", "date"), Field("load_no", "int"))
HELD_BACK_SESSIONS = Table(
    "analytics.sessions_held_back", (SESSIONID, REASON), key=("sessionid",)
)


def publish_summary(
    warehouse: Warehouse,
    channels: DataFrame,
    timestamps: DataFrame,
    through: date = date.max,
) -> Outcome:
    """Rebuild the summary from rows loaded on or before `through`. Duplicate session IDs block publishing."""
    summary = session_summary(
        _loaded_between(channels, None, through),
        _loaded_between(timestamps, None, through),
    )
    schema, table = SESSION_SUMMARY.name.split(".")
    return validate_and_publish(
        warehouse,
        schema,
        table,
        summary,
        ["sessionid"],
        distinct_on=["sessionid", "ts"],
    )


def publish_latest(
    warehouse: Warehouse, channels: DataFrame, timestamps: DataFrame
) -> Outcome:
    """Publish the latest record per session, quarantining superseded rows and rows with a null session ID."""
    deliveries = get_latest_deliveries(channels, timestamps)
    has_duplicates = col("superseded") > 0
    with staged(
        deliveries, contested=count_if(has_duplicates)
    ) as latest, warehouse.change() as change:
        published_count = replace_with_unique_key(
            change, LATEST_SUMMARY, select_summary_rows(latest.rows, "superseded")
        )
        duplicated_sessions = broadcast_if_small(
            latest.rows.filter(has_duplicates), latest.metrics["contested"]
        )
        excluded_count = change.replace(
            EXCLUDED_SESSION_ROWS,
            _find_excluded_rows(channels, timestamps, duplicated_sessions),
        )
    return report(
        LATEST_SUMMARY.name,
        rows_published=published_count,
        distinct_rows_set_aside=excluded_count,
    )


def publish_from_files(
    warehouse: Warehouse, parsed_lines: DataFrame, schema: str
) -> Outcome:
    """Build the summary from materialized, parsed CSV lines, quarantining bad records and conflicting sessions.

    Overwrites both raw tables, both quarantine tables and the summary in `schema` in a single transaction.
    """
    (
        channels_table,
        timestamps_table,
        summary_table,
        bad_records_table,
        conflicts_table,
    ) = (
        table.in_schema(schema)
        for table in (
            SESSION_CHANNELS,
            SESSION_TIMESTAMPS,
            SESSION_SUMMARY,
            BAD_RECORDS,
            HELD_BACK_SESSIONS,
        )
    )
    with warehouse.change() as change:
        change.replace(channels_table, good_records(parsed_lines, CHANNEL_FILE))
        change.replace(timestamps_table, good_records(parsed_lines, TIMESTAMP_FILE))
        bad_count = change.replace(bad_records_table, bad_records(parsed_lines))
        with staged(
            get_sessions_with_conflict_flag(
                change.read(channels_table), change.read(timestamps_table)
            )
        ) as sessions:
            conflicts = sessions.rows.filter("conflicting").select(
                "sessionid", lit("conflicting").alias("reason")
            )
            conflict_count = change.replace(conflicts_table, conflicts)
            valid_sessions = sessions.rows.filter(~col("conflicting")).drop(
                "conflicting"
            )
            published_count = replace_with_unique_key(
                change, summary_table, valid_sessions
            )
    return report(
        summary_table.name,
        rows_published=published_count,
        bad_records=bad_count,
        sessions_held_back=conflict_count,
    )


def append_incremental_load(
    warehouse: Warehouse,
    channels: DataFrame,
    timestamps: DataFrame,
    through: date,
    table: Table = INCREMENTAL_SUMMARY,
) -> Outcome:
    """Append the join results produced by rows that arrived since the last run, loaded on or before `through`.

    Each load checkpoints its date and input row count in the same transaction as its output. This makes reruns
    idempotent and detects late-arriving rows: dates after the last unchanged checkpoint are joined again, and
    only the results missing from the summary are appended. The raw tables must be append-only.
    """
    checkpoint_key = f"loads/{table.name}"
    checkpoints = [
        (date.fromisoformat(day), row_count)
        for day, row_count in warehouse.mark(checkpoint_key, [])
    ]
    # Safe to collect: there is only one row per load date.
    daily_counts = (
        union_by_name(channels.select("loaded_on"), timestamps.select("loaded_on"))
        .groupBy("loaded_on")
        .count()
        .collect()
    )

    def count_rows_through(end_date: date) -> int:
        return sum(
            row_count for day, row_count in daily_counts if day and day <= end_date
        )

    resume_after = max(
        (day for day, row_count in checkpoints if row_count == count_rows_through(day)),
        default=None,
    )
    high_watermark = max((day for day, _ in checkpoints), default=None)
    through = max(through, high_watermark or through)
    if resume_after == through:
        return report(table.name, SKIPPED)

    def get_join_inputs(after: date | None, end_date: date) -> list[DataFrame]:
        channel_rows, timestamp_rows = (
            not_null(_loaded_between(df, after, end_date), "sessionid")
            for df in (channels, timestamps)
        )
        return [
            channel_rows.select(
                "userid", "sessionid", "channel", col("loaded_on").alias("who_on")
            ),
            timestamp_rows.select("sessionid", "ts", col("loaded_on").alias("when_on")),
        ]

    new_inputs = get_join_inputs(resume_after, through)
    processed_inputs = (
        get_join_inputs(None, resume_after)
        if resume_after
        else [df.limit(0) for df in new_inputs]
    )
    joined = join_incremental(*processed_inputs, *new_inputs).withColumn(
        "available_on", greatest("who_on", "when_on")
    )
    joined = joined.drop("who_on", "when_on")
    if resume_after != high_watermark:
        existing = warehouse.read(table).drop("load_no")
        joined = except_all(
            joined,
            (
                existing.filter(col("available_on") > date_literal(resume_after))
                if resume_after
                else existing
            ),
        )
    with warehouse.change() as change:
        appended_count = change.append(
            table, joined.withColumn("load_no", lit(len(checkpoints) + 1))
        )
        change.mark(
            checkpoint_key,
            [
                [day.isoformat(), count_rows_through(day)]
                for day in [*(day for day, _ in checkpoints), through]
            ],
        )
    return report(table.name, rows_appended=appended_count)


def _loaded_between(df: DataFrame, after: date | None, through: date) -> DataFrame:
    df = df.filter(col("loaded_on") <= date_literal(through))
    return df.filter(col("loaded_on") > date_literal(after)) if after else df


def _find_excluded_rows(
    channels: DataFrame, timestamps: DataFrame, duplicated_sessions: DataFrame
) -> DataFrame:
    """Return the distinct raw rows that are superseded or have a null session ID, with their excluded copy counts."""
    source_rows = union_sides(channels, timestamps, "loaded_on")
    latest = duplicated_sessions.select(
        "sessionid", col("who").alias("kept_who"), col("when").alias("kept_when")
    )
    is_latest = (col("who") == col("kept_who")) | (col("when") == col("kept_when"))
    candidates = union_by_name(
        lookup_join(source_rows, latest, ["sessionid"]),
        source_rows.filter(col("sessionid").isNull()),
    )
    excluded_count = count("*") - F.max(when(is_latest, 1).otherwise(0))
    row_counts = candidates.groupBy("sessionid", "loaded_on", "who", "when").agg(
        excluded_count.alias("copies")
    )
    source_name = when(col("who").isNull(), SESSION_TIMESTAMPS.short_name).otherwise(
        SESSION_CHANNELS.short_name
    )
    return row_counts.filter(col("copies") > 0).select(
        source_name.alias("found_in"),
        "who.userid",
        "sessionid",
        "who.channel",
        "when.ts",
        "loaded_on",
        "copies",
        when(col("sessionid").isNull(), "no_sessionid")
        .otherwise("superseded")
        .alias("reason"),
    )
