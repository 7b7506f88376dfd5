"""Cleaned models of the two raw session tables, and the transformations that combine them.

`channels` holds each session's user and channel; `timestamps` holds its time. Neither table enforces
key uniqueness, so duplicate ids fan out in a join. Only `session_summary` and `join_incremental`
need that many-to-many join. Everything else aggregates each side per session first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, least, lit, struct

from daybook.operators.columns import not_null, union_by_name
from daybook.operators.keyed import max_row_per_key
from daybook.operators.skew import apply_colocated, detect_hot_join_keys, skew_join

SUMMARY_COLUMNS = ["userid", "sessionid", "channel", "ts"]
# Deduplication keeps the greatest row per session, ordered by these columns.
PRECEDENCE_COLUMNS = ["ts", "userid", "channel"]
SIDES = ("who", "when")


def channel_model(channels: DataFrame) -> DataFrame:
    return not_null(channels, "sessionid").select("userid", "sessionid", "channel")


def timestamp_model(timestamps: DataFrame) -> DataFrame:
    return not_null(timestamps, "sessionid").select("sessionid", "ts")


def session_summary(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Inner join channels and timestamps on `sessionid`, returning one row per matching pair."""
    return skew_join(
        channel_model(channels), timestamp_model(timestamps), ["sessionid"]
    ).select(*SUMMARY_COLUMNS)


def join_incremental(
    old_channels: DataFrame,
    old_timestamps: DataFrame,
    new_channels: DataFrame,
    new_timestamps: DataFrame,
) -> DataFrame:
    """Join on `sessionid`, returning only the pairs in which at least one row is new."""
    all_timestamps = union_by_name(old_timestamps, new_timestamps)
    hot_keys = detect_hot_join_keys(
        union_by_name(old_channels, new_channels), all_timestamps, ["sessionid"]
    )
    return union_by_name(
        skew_join(new_channels, all_timestamps, ["sessionid"], hot_keys),
        skew_join(old_channels, new_timestamps, ["sessionid"], hot_keys),
    )


def union_sides(
    channels: DataFrame, timestamps: DataFrame, *leading_columns: str
) -> DataFrame:
    """Union both tables into rows of `sessionid` and a `who` or `when` struct, leaving the other null.

    Grouping the result by session replaces a join: it needs one shuffle, and hot keys are aggregated map-side.
    The structs start with `leading_columns`, so those columns take precedence in comparisons.
    """
    return union_by_name(
        channels.select(
            "sessionid",
            *leading_columns,
            struct(*leading_columns, "userid", "channel").alias("who"),
        ),
        timestamps.select(
            "sessionid", *leading_columns, struct(*leading_columns, "ts").alias("when")
        ),
    )


def select_summary_rows(sessions: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten sessions that have both `who` and `when` into summary rows."""
    return not_null(sessions, *SIDES).select(
        "who.userid", "sessionid", "who.channel", "when.ts", *extra_columns
    )


def get_current_sessions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return the highest-precedence summary row for each session, without building the full summary."""
    return select_summary_rows(
        _aggregate_max_per_side(union_sides(channels, timestamps))
    )


def get_sessions_with_counts(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Like `get_current_sessions`, with each session's number of summary rows as `row_count`."""
    row_count = (count("who") * count("when")).alias("row_count")
    return select_summary_rows(
        _aggregate_max_per_side(union_sides(channels, timestamps), row_count),
        "row_count",
    )


def get_sessions_with_conflict_flag(
    channels: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Like `get_current_sessions`, with a `conflicting` flag for sessions whose summary rows differ."""
    conflicting = (F.min("who") != F.max("who")) | (F.min("when") != F.max("when"))
    sessions = _aggregate_max_per_side(
        union_sides(channels, timestamps), conflicting.alias("conflicting")
    )
    return select_summary_rows(sessions, "conflicting")


def get_latest_deliveries(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return the last loaded `who` and `when` and the `superseded` row count for each id in either table."""
    retained_count = least(count("who"), lit(1)) + least(count("when"), lit(1))
    return _aggregate_max_per_side(
        union_sides(channels, timestamps, "loaded_on"),
        (count("*") - retained_count).alias("superseded"),
    )


def replay_history(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Rebuild the SCD Type 2 history that a snapshot after every daily load would have recorded.

    Rows are first aggregated per session and load date, so each window partition has at most one row per day.
    """
    sides = not_null(
        union_sides(channels, not_null(timestamps, "ts"), "loaded_on"), "sessionid"
    )
    return apply_colocated(sides, ["sessionid"], _build_daily_versions)


def find_missed_changes(
    channels: DataFrame, timestamps: DataFrame, history: DataFrame
) -> DataFrame:
    """Find sessions that differ from their open history version although their timestamp did not advance."""
    value_columns = ("userid", "channel", "ts")

    def as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("sessionid", struct(*value_columns).alias(name))

    open_versions = history.filter(col("valid_to").isNull()).select(*SUMMARY_COLUMNS)
    stored = as_struct(
        max_row_per_key(open_versions, ["sessionid"], PRECEDENCE_COLUMNS), "stored"
    )
    joined = stored.join(
        as_struct(get_current_sessions(channels, timestamps), "source"), "sessionid"
    )
    is_newer = (col("source.ts") > col("stored.ts")).eqNullSafe(True)
    return joined.filter((col("stored") != col("source")) & ~is_newer).select(
        "sessionid",
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in value_columns
            for side in ("stored", "source")
        ),
    )


def _aggregate_max_per_side(sides: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        not_null(sides, "sessionid")
        .groupBy("sessionid")
        .agg(*extra_aggs, *(F.max(side).alias(side) for side in SIDES))
    )


def _build_daily_versions(sides: DataFrame) -> DataFrame:
    daily_max = sides.groupBy("sessionid", col("loaded_on").alias("recorded_on")).agg(
        *(F.max(col(side).dropFields("loaded_on")).alias(side) for side in SIDES)
    )
    window = Window.partitionBy("sessionid").orderBy("recorded_on")
    running_max = daily_max.withColumns(
        {side: F.max(side).over(window) for side in SIDES}
    )
    states = select_summary_rows(running_max, "recorded_on").withColumn(
        "earlier_ts", lag("ts").over(window)
    )
    return states.filter(~col("ts").eqNullSafe(col("earlier_ts"))).select(
        *SUMMARY_COLUMNS,
        col("ts").alias("valid_from"),
        lead("ts").over(window).alias("valid_to"),
        "recorded_on",
    )
