"""Data quality checks for the raw session tables, computed from per-session counts without joining them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from daybook.analytics.sessions import union_sides
from daybook.functions.text import ascii_lower, strip
from daybook.operators.columns import not_null, union_by_name
from daybook.operators.skew import apply_colocated

CHANNELS = "user_session_channel"
TIMESTAMPS = "session_timestamp"
SUMMARY = "session_summary"
KEY_CHECKS = ["primary_key", "unique", "not_null", "duplicate_rows"]
EXPECTED_LAG_DAYS = 1
COMPLETENESS_PERCENTILE = 99


def find_duplicate_keys(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Find session ids duplicated in either table and flag whether their rows conflict or are redeliveries."""
    channel_counts = col("who")
    timestamp_counts = col("when")
    sessions = not_null(_count_session_rows(channels, timestamps), "sessionid")
    return sessions.filter(
        (channel_counts["rows"] > 1) | (timestamp_counts["rows"] > 1)
    ).select(
        "sessionid",
        channel_counts["rows"].alias("channel_rows"),
        channel_counts["variants"].alias("channel_variants"),
        timestamp_counts["rows"].alias("timestamp_rows"),
        timestamp_counts["variants"].alias("timestamp_variants"),
        (channel_counts["rows"] * timestamp_counts["rows"]).alias("joined_rows"),
        ((channel_counts["variants"] > 1) | (timestamp_counts["variants"] > 1)).alias(
            "conflicting"
        ),
    )


def run_key_checks(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Run the four key checks on both tables and their join, reporting each check's largest failing group."""
    channel_counts = col("who")
    timestamp_counts = col("when")
    has_id = col("sessionid").isNotNull()
    # The join repeats each of a session's timestamps once per channel row.
    has_fanout = channel_counts["rows"] > 1
    joined_counts = struct(
        (channel_counts["rows"] * timestamp_counts["rows"]).alias("rows"),
        timestamp_counts["variants"].alias("variants"),
        when(has_fanout, timestamp_counts["variants"])
        .otherwise(timestamp_counts["repeated_variants"])
        .alias("repeated_variants"),
        (
            channel_counts["rows"]
            * when(has_fanout, timestamp_counts["rows"]).otherwise(
                timestamp_counts["repeated_rows"]
            )
        ).alias("repeated_rows"),
        (channel_counts["rows"] * timestamp_counts["most_copies"]).alias("most_copies"),
    )
    relation_names = lit([CHANNELS, TIMESTAMPS, SUMMARY])
    counts_by_relation = map_from_arrays(
        relation_names,
        array(channel_counts, timestamp_counts, when(has_id, joined_counts)),
    )
    failures = (
        _count_session_rows(channels, timestamps)
        .filter(~has_id | has_fanout | (timestamp_counts["rows"] > 1))
        .select(
            "sessionid", explode(counts_by_relation).alias("relation_name", "counts")
        )
        .select(
            "sessionid",
            "relation_name",
            inline(_build_check_results(col("counts"), has_id)),
        )
        .filter("fails")
    )
    all_checks = (
        channels.sparkSession.range(1, numPartitions=1)
        .select(explode(relation_names).alias("relation_name"))
        .withColumn("check_name", explode(lit(KEY_CHECKS)))
    )
    largest_failure = F.min(when(col("fails"), struct(-col("largest"), "sessionid")))
    by_check = union_by_name(failures, all_checks).groupBy(
        "relation_name", "check_name"
    )
    return by_check.agg(
        F.sum("groups").alias("failing_groups"),
        F.sum("rows").alias("failing_rows"),
        largest_failure["sessionid"].alias("worst_sessionid"),
        F.max("largest").alias("worst_count"),
        (count("fails") == 0).alias("passed"),
    ).fillna(0)


def find_orphan_keys(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Find session ids present in only one table and flag those that match after trimming and lowercasing."""
    by_session = not_null(
        union_sides(channels, timestamps, "loaded_on"), "sessionid"
    ).groupBy("sessionid")
    session_ids = by_session.agg(
        bool_or(col("who").isNotNull()).alias("in_channels"),
        bool_or(col("when").isNotNull()).alias("in_timestamps"),
        count("*").alias("row_count"),
        F.min("loaded_on").alias("first_loaded_on"),
    )
    normalised_id_window = Window.partitionBy(ascii_lower(strip(col("sessionid"))))
    near_match = bool_or("in_channels").over(normalised_id_window) & bool_or(
        "in_timestamps"
    ).over(normalised_id_window)
    orphans = session_ids.withColumn("near_match", near_match).filter(
        col("in_channels") != col("in_timestamps")
    )
    found_in = (
        when(col("in_channels"), CHANNELS).otherwise(TIMESTAMPS).alias("found_in")
    )
    return orphans.select(
        "sessionid", found_in, "row_count", "first_loaded_on", "near_match"
    )


def compute_arrival_lag(timestamps: DataFrame) -> DataFrame:
    """Summarise load lag in days per session date. The percentile is exact, computed from row counts per lag."""
    lag = col("lag")
    row_count = col("count")
    session_date = col("ts").cast("date")
    by_date_and_lag = not_null(timestamps, "ts").groupBy(
        session_date.alias("session_date"),
        datediff("loaded_on", session_date).alias("lag"),
    )
    date_window = Window.partitionBy("session_date")
    reaches_percentile = 100 * F.sum(row_count).over(
        date_window.orderBy(lag)
    ) >= COMPLETENESS_PERCENTILE * F.sum(row_count).over(date_window)
    by_date = (
        by_date_and_lag.count()
        .withColumn("complete", reaches_percentile)
        .groupBy("session_date")
    )
    return by_date.agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(lag > EXPECTED_LAG_DAYS, row_count).otherwise(0)).alias("late_rows"),
        F.sum(when(lag < 0, row_count).otherwise(0)).alias("early_rows"),
        F.min(when(col("complete"), lag)).alias("p99_lag"),
        F.max(lag).alias("max_lag"),
    )


def _count_session_rows(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count rows and distinct variants per session id, including null, for channels (`who`) and timestamps (`when`)."""

    def build_counts_struct(side: str) -> Column:
        occurrences = when(col(side).isNotNull(), col("count")).otherwise(0)
        return struct(
            F.sum(occurrences).alias("rows"),
            count(side).alias("variants"),
            count_if(occurrences > 1).alias("repeated_variants"),
            F.sum(when(occurrences > 1, occurrences).otherwise(0)).alias(
                "repeated_rows"
            ),
            F.max(occurrences).alias("most_copies"),
        ).alias(side)

    def count_variants(df: DataFrame) -> DataFrame:
        variants = df.groupBy("sessionid", "who", "when").count()
        return variants.groupBy("sessionid").agg(
            build_counts_struct("who"), build_counts_struct("when")
        )

    return apply_colocated(
        union_sides(channels, timestamps), ["sessionid"], count_variants
    )


def _build_check_results(counts: Column, has_id: Column) -> Column:
    """Build the array of key check results for one session id in one relation.

    Each result has a failure flag, the failing group and row counts, and the largest group size.
    """
    row_count = counts["rows"]
    key_metrics = (lit(1), row_count, row_count)
    duplicate_metrics = (
        counts["repeated_variants"],
        counts["repeated_rows"],
        counts["most_copies"],
    )
    results = {
        "primary_key": (row_count > 1, *key_metrics),
        "unique": (has_id & (row_count > 1), *key_metrics),
        "not_null": (~has_id & (row_count > 0), *key_metrics),
        "duplicate_rows": (counts["repeated_rows"] > 0, *duplicate_metrics),
    }
    schema = "struct<check_name: string, fails: boolean, groups: bigint, rows: bigint, largest: bigint>"
    return array(
        *(struct(lit(name), *results[name]).cast(schema) for name in KEY_CHECKS)
    )
